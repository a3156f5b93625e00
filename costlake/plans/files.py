"""File, ledger and failure-log jobs over a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import files as ops
from costlake.plans.common import DEFAULT_AS_OF, start
from costlake.plans.sqlparts import clean_sql, day_sql
from costlake.schemas import COST_COLUMNS
from costlake.sources import tables


def files_in_window(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days_back: float = 1
) -> DataFrame:
    """Report objects a load with this look-back picks up, ledger not consulted."""
    start(spark)
    return ops.files_in_window(tables.report_objects(spark, root), as_of, days_back)


def pending_files(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days_back: float = 1
) -> DataFrame:
    """Files in the window the ledger does not hold, numbered in load order."""
    start(spark)
    return ops.pending_files(
        tables.report_objects(spark, root), tables.file_ledger(spark, root), as_of, days_back
    )


def file_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Count of report files of any age never loaded."""
    start(spark)
    return ops.file_backlog(tables.report_objects(spark, root), tables.file_ledger(spark, root))


def failed_loads(spark: SparkSession, root: str) -> DataFrame:
    """The failure log, newest first."""
    start(spark)
    return ops.failed_loads(tables.load_failures(spark, root))


def failing_files(spark: SparkSession, root: str) -> DataFrame:
    """Per failed file: attempts, times, last error, and whether it has loaded since."""
    start(spark)
    return ops.failing_files(tables.load_failures(spark, root), tables.file_ledger(spark, root))


def ledger_without_object(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries whose object is gone from the listing."""
    start(spark)
    return ops.ledger_without_object(tables.file_ledger(spark, root), tables.report_objects(spark, root))


def copied_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose lines exactly copy another file's."""
    start(spark)
    return ops.copied_report_files(tables.cost_report_lines(spark, root))


def repeated_cost_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line contents occurring more than once."""
    start(spark)
    return ops.repeated_cost_lines(tables.cost_report_lines(spark, root))


def load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Landing-to-load delay of loaded files per landing day."""
    start(spark)
    return ops.load_latency(tables.file_ledger(spark, root), tables.report_objects(spark, root))


def late_charge_files(spark: SparkSession, root: str, lag_days: int = 2) -> DataFrame:
    """Files carrying charges more than ``lag_days`` older than the file."""
    start(spark)
    return ops.late_charge_files(tables.cost_report_lines(spark, root), tables.report_objects(spark, root), lag_days)


FILES_IN_WINDOW_SQL = (
    "SELECT object_name, last_modified FROM report_objects WHERE object_name LIKE '%.csv.gz' "
    "AND last_modified >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 1 DAY"
)

PENDING_FILES_SQL = (
    "SELECT object_name, last_modified, CAST(row_number() OVER (ORDER BY last_modified, object_name) AS INTEGER) "
    f"AS load_rank FROM ({FILES_IN_WINDOW_SQL}) o WHERE NOT EXISTS "
    "(SELECT 1 FROM file_ledger f WHERE f.filename = o.object_name)"
)

FILE_BACKLOG_SQL = (
    "SELECT COUNT(*) AS files_not_loaded FROM report_objects o WHERE object_name LIKE '%.csv.gz' "
    "AND NOT EXISTS (SELECT 1 FROM file_ledger f WHERE f.filename = o.object_name)"
)

LEDGER_WITHOUT_OBJECT_SQL = (
    "SELECT filename, load_date FROM file_ledger f WHERE NOT EXISTS "
    "(SELECT 1 FROM report_objects o WHERE o.object_name = f.filename)"
)

FAILING_FILES_SQL = """
SELECT filename, COUNT(*) AS attempts, MIN(error_time) AS first_error_time, MAX(error_time) AS last_error_time,
  arg_max(error_message, (error_time IS NOT NULL, error_time, error_message IS NOT NULL, error_message))
    AS last_error_message,
  filename IN (SELECT filename FROM file_ledger WHERE filename IS NOT NULL) AND filename IS NOT NULL AS loaded
FROM load_failures GROUP BY filename
"""

REPEATED_COST_LINES_SQL = f"""
SELECT MIN(object_name) AS first_object, arg_min(line_no, (object_name, line_no)) AS first_line,
  COUNT(*) AS occurrences, COUNT(DISTINCT object_name) AS files
FROM cost_report_lines GROUP BY {", ".join(COST_COLUMNS)}
HAVING COUNT(*) >= 2
"""

FAILED_LOADS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY error_time DESC NULLS FIRST, filename ASC NULLS LAST, "
    "error_message ASC NULLS LAST) AS INTEGER) AS pos, filename, error_message, error_time FROM load_failures"
)

LOAD_LATENCY_SQL = (
    "SELECT CAST(o.last_modified AS DATE) AS landing_day, COUNT(*) AS loaded_files, "
    "AVG(epoch_us(CAST(f.load_date AS TIMESTAMPTZ)) - epoch_us(o.last_modified)) / 1e6 AS mean_latency_seconds, "
    "CAST(trunc(MAX(epoch_us(CAST(f.load_date AS TIMESTAMPTZ)) - epoch_us(o.last_modified)) / 1e6) AS BIGINT) "
    "AS max_latency_seconds FROM file_ledger f JOIN report_objects o ON o.object_name = f.filename GROUP BY 1"
)

_LINE_DAY = day_sql(clean_sql("ChargePeriodStart"))

LATE_CHARGE_FILES_SQL = (
    f"SELECT o.object_name, o.last_modified, l.earliest_cost_day, l.latest_cost_day, l.lines FROM "
    f"(SELECT object_name, MIN({_LINE_DAY}) AS earliest_cost_day, MAX({_LINE_DAY}) AS latest_cost_day, "
    "COUNT(*) AS lines FROM cost_report_lines GROUP BY object_name) l "
    "JOIN report_objects o ON o.object_name = l.object_name "
    "WHERE date_diff('day', l.earliest_cost_day, CAST(o.last_modified AS DATE)) > 2"
)

_CONTENT = "struct_pack(" + ", ".join(f"{c} := {c}" for c in COST_COLUMNS) + ")"

COPIED_REPORT_FILES_SQL = f"""
WITH content AS (
  SELECT object_name, list_sort(list(to_json({_CONTENT}))) AS lines FROM cost_report_lines GROUP BY object_name
),
groups AS (SELECT lines, MIN(object_name) AS first_object, COUNT(*) AS group_size FROM content GROUP BY lines)
SELECT c.object_name, g.first_object, g.group_size FROM content c JOIN groups g ON g.lines = c.lines
WHERE g.group_size >= 2
"""
