"""Daily cost rollup and line-level jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import lines as line_ops
from costlake.operators import rollup as rollup_ops
from costlake.plans.common import dimension, start, typed_lines
from costlake.plans.sqlparts import DAILY_COST_BODY, TYPED_LINES, cap_sql, clean_sql, day_sql
from costlake.schemas import COST_COLUMNS, DEFAULT_REJECT_LIMIT, FIELD_WIDTH, TAGS_WIDTH
from costlake.sources import tables


def daily_cost(spark: SparkSession, root: str) -> DataFrame:
    """Daily cost per day and 17 descriptive keys, with the compartment path: the flagship rollup."""
    start(spark)
    comps, n = dimension(spark, root)
    return rollup_ops.daily_cost(typed_lines(spark, root), comps, n)


def parsed_cost_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line typed: trimmed, blanks NULL, numbers and billing timestamps parsed."""
    start(spark)
    return typed_lines(spark, root)


def rejected_cost_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines a load rejects because a trimmed field is wider than its column."""
    start(spark)
    return line_ops.rejected_cost_lines(tables.cost_report_lines(spark, root))


def reject_limit_failures(
    spark: SparkSession, root: str, reject_limit: int = DEFAULT_REJECT_LIMIT
) -> DataFrame:
    """Per file, its rejected lines and whether they exceed the reject limit."""
    start(spark)
    return line_ops.reject_limit_failures(tables.cost_report_lines(spark, root), reject_limit)


def charge_days(spark: SparkSession, root: str) -> DataFrame:
    """Start and end charge day of every line."""
    start(spark)
    return rollup_ops.charge_days(tables.cost_report_lines(spark, root))


def capped_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag text of every tagged line, capped to the rollup's 4000-byte key width."""
    start(spark)
    return rollup_ops.capped_tags(tables.cost_report_lines(spark, root))


def compartment_paths(spark: SparkSession, root: str) -> DataFrame:
    """One hierarchy path per compartment key."""
    start(spark)
    return rollup_ops.compartment_paths(tables.compartments(spark, root))


def enrich_with_path(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its compartment's current path."""
    start(spark)
    comps, n = dimension(spark, root)
    return rollup_ops.enrich_with_path(typed_lines(spark, root), comps, n)


# Expected answers stated in DuckDB SQL over the raw tables.

DAILY_COST_SQL = f"WITH {TYPED_LINES}, {DAILY_COST_BODY} SELECT * FROM daily"

PARSED_COST_LINES_SQL = f"WITH {TYPED_LINES} SELECT * FROM typed"

CHARGE_DAYS_SQL = (
    f"SELECT object_name, line_no, {day_sql(clean_sql('ChargePeriodStart'))} AS COST_DAY, "
    f"{day_sql(clean_sql('ChargePeriodEnd'))} AS COST_END_DAY FROM cost_report_lines"
)

CAPPED_TAGS_SQL = (
    f"SELECT object_name, line_no, {cap_sql('t')} AS TAGS, CAST(strlen(t) AS INTEGER) AS tag_bytes "
    f"FROM (SELECT object_name, line_no, {clean_sql('Tags')} AS t FROM cost_report_lines) WHERE t IS NOT NULL"
)

COMPARTMENT_PATHS_SQL = (
    "SELECT compartment_ocid, MAX(hierarchy_path) AS hierarchy_path FROM compartments GROUP BY compartment_ocid"
)

ENRICH_WITH_PATH_SQL = (
    f"WITH {TYPED_LINES} SELECT _source_file AS object_name, _line AS line_no, oci_CompartmentId, "
    "cp.hierarchy_path AS COMPARTMENTPATH FROM typed LEFT JOIN (" + COMPARTMENT_PATHS_SQL + ") cp "
    "ON cp.compartment_ocid = typed.oci_CompartmentId"
)

_REJECT_LENGTHS = ", ".join(
    f"strlen(trim({c}, ' ' || chr(9))) AS len_{i}" for i, c in enumerate(COST_COLUMNS)
)
_FIRST_LONG = " ".join(
    f"WHEN len_{i} > {TAGS_WIDTH if c == 'Tags' else FIELD_WIDTH} THEN '{c}'"
    for i, c in enumerate(COST_COLUMNS)
)
_FIRST_LONG_BYTES = " ".join(
    f"WHEN len_{i} > {TAGS_WIDTH if c == 'Tags' else FIELD_WIDTH} THEN len_{i}"
    for i, c in enumerate(COST_COLUMNS)
)
REJECTED_COST_LINES_SQL = (
    f"SELECT object_name, line_no, first_long_field, field_bytes FROM (SELECT object_name, line_no, "
    f"CASE {_FIRST_LONG} END AS first_long_field, CAST(CASE {_FIRST_LONG_BYTES} END AS INTEGER) AS field_bytes "
    f"FROM (SELECT object_name, line_no, {_REJECT_LENGTHS} FROM cost_report_lines)) WHERE first_long_field IS NOT NULL"
)

REJECT_LIMIT_FAILURES_SQL = (
    f"SELECT object_name, COUNT(*) AS rejected_lines, COUNT(*) > {DEFAULT_REJECT_LIMIT} AS fails "
    f"FROM ({REJECTED_COST_LINES_SQL}) GROUP BY object_name"
)
