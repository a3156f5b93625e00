"""Stateful jobs run against a folder of tables.

Each function opens a new store under the session's shared checkpoint folder,
adopts the folder's existing state (ledger, failure log, dimension, run log or
stored lines, as the job needs), runs the job and returns what it stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.functions import charge_day, zero_if_null
from costlake.operators.files import copied_report_files, pending_files
from costlake.operators.lines import parsed_cost_lines
from costlake.operators.runs import run_state
from costlake.plans import loading, refresh
from costlake.plans.adopt import adopt, lines_of_ledger_files
from costlake.plans.common import DEFAULT_AS_OF, start, stored_tenancy
from costlake.plans.sqlparts import (
    day_sql,
    REJECTED_LINE,
    daily_cost_cte,
    loadable_where,
    pending_files_cte,
    refreshed_dimension_ctes,
    typed_lines_cte,
)
from costlake.plans.files import COPIED_REPORT_FILES_SQL
from costlake.plans.rollup import REJECTED_COST_LINES_SQL
from costlake.plans.store import Store
from costlake.schemas import COST_COLUMNS, DEFAULT_REGION, DEFAULT_REJECT_LIMIT, QUARANTINE_SCHEMA
from costlake.sources import tables


def _load(spark: SparkSession, root: str, as_of: datetime, days_back: float, reject_limit: int, label: str):
    store = adopt(
        Store.scratch(spark, label),
        ledger=tables.file_ledger(spark, root),
        failures=tables.load_failures(spark, root),
    )
    batches = loading.load_cost_files(
        store,
        tables.report_objects(spark, root),
        loading.LandedLines(tables.cost_report_lines(spark, root)),
        as_of,
        days_back,
        reject_limit,
    )
    return loading.loaded_lines(store, batches)


def load_cost_files(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_back: float = 1,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
) -> DataFrame:
    """Load every pending file once; returns the lines this run stored."""
    start(spark)
    return _load(spark, root, as_of, days_back, reject_limit, "load")


def backfill_cost_files(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, reject_limit: int = DEFAULT_REJECT_LIMIT
) -> DataFrame:
    """The one-time 90-day backfill; returns the lines it stored."""
    start(spark)
    return _load(spark, root, as_of, 90, reject_limit, "backfill")


def load_incremental_cost_files(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, reject_limit: int = DEFAULT_REJECT_LIMIT
) -> DataFrame:
    """The hourly one-day load; returns the lines it stored."""
    start(spark)
    return _load(spark, root, as_of, 1, reject_limit, "incremental")


def _refresh_store(spark: SparkSession, root: str, label: str) -> tuple[Store, str]:
    comps = tables.compartments(spark, root)
    store = adopt(Store.scratch(spark, label), dimension=comps, run_events=tables.job_runs(spark, root))
    return store, stored_tenancy(comps)


def load_batches(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, max_files_per_batch: int = 10
) -> DataFrame:
    """Audit of a 90-day backfill run in bounded batches: per batch, what was loaded, quarantined and failed."""
    start(spark)
    store = adopt(
        Store.scratch(spark, "batches"),
        ledger=tables.file_ledger(spark, root),
        failures=tables.load_failures(spark, root),
    )
    loading.load_cost_files(
        store,
        tables.report_objects(spark, root),
        loading.LandedLines(tables.cost_report_lines(spark, root)),
        as_of,
        90,
        max_files_per_batch=max_files_per_batch,
    )
    return store.batch_report().where(F.col("batch_id") > 0)


def quarantine_report(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Lines a 90-day backfill set aside: file, line number, the over-wide field and its size."""
    start(spark)
    store = adopt(
        Store.scratch(spark, "quarantine"),
        ledger=tables.file_ledger(spark, root),
        failures=tables.load_failures(spark, root),
    )
    loading.load_cost_files(
        store,
        tables.report_objects(spark, root),
        loading.LandedLines(tables.cost_report_lines(spark, root)),
        as_of,
        90,
    )
    quarantined = store.quarantine()
    if quarantined is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return quarantined


def refresh_compartments(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    tenancy: str | None = None,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Refresh the stored dimension from the snapshot; returns the new dimension."""
    start(spark)
    store, stored = _refresh_store(spark, root, "refresh")
    return refresh.refresh_compartments(
        store, tables.compartment_snapshot(spark, root), tenancy or stored, as_of, region
    )


def compartment_refresh_log(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, region: str = DEFAULT_REGION
) -> DataFrame:
    """The run-log row a successful refresh leaves behind."""
    start(spark)
    store, tenancy = _refresh_store(spark, root, "refresh-log")
    refresh.refresh_compartments(store, tables.compartment_snapshot(spark, root), tenancy, as_of, region)
    runs = run_state(store.run_events())
    last = runs.agg(F.max("run_id")).first()[0]
    return runs.where(F.col("run_id") == F.lit(last)).select(
        "run_id", "job_name", "run_start_ts", "run_end_ts", "status", "rows_loaded", "error_message"
    )


def initial_compartment_load(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    tenancy: str | None = None,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """First refresh into an empty dimension; returns the dimension it built."""
    start(spark)
    tenancy = tenancy or stored_tenancy(tables.compartments(spark, root))
    store = Store.scratch(spark, "initial")
    return refresh.refresh_compartments(store, tables.compartment_snapshot(spark, root), tenancy, as_of, region)


def refresh_daily_cost(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild and store the rollup over every stored line; returns the stored rows."""
    start(spark)
    store = adopt(
        Store.scratch(spark, "rollup"),
        lines_in_place=parsed_cost_lines(tables.cost_report_lines(spark, root)),
        dimension=tables.compartments(spark, root),
    )
    return refresh.refresh_daily_cost(store, as_of)


def refresh_daily_cost_incremental(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """After an hourly load, recompute only the touched days of the stored rollup."""
    start(spark)
    raw = tables.cost_report_lines(spark, root)
    ledger = tables.file_ledger(spark, root)
    store = adopt(
        Store.scratch(spark, "rollup-update"),
        ledger=ledger,
        dimension=tables.compartments(spark, root),
        lines_in_place=lines_of_ledger_files(raw, ledger, drop_rejected=False),
    )
    refresh.refresh_daily_cost(store, as_of)
    batches = loading.load_cost_files(
        store, tables.report_objects(spark, root), loading.LandedLines(raw), as_of, days_back=1
    )
    if batches:
        return refresh.update_daily_cost(store, batches, as_of)
    return store.daily_cost()


def restated_days(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, days_back: float = 1
) -> DataFrame:
    """Cost days whose totals change when the pending files load, before and after."""
    start(spark)
    raw = tables.cost_report_lines(spark, root)
    ledger = tables.file_ledger(spark, root)
    pending = pending_files(tables.report_objects(spark, root), ledger, as_of, days_back).checkpoint(eager=True)
    added = loading.loadable_lines(pending, loading.LandedLines(raw), DEFAULT_REJECT_LIMIT, files_bound=pending.count())
    before = lines_of_ledger_files(raw, ledger, drop_rejected=False)

    marked = before.select(
        charge_day("ChargePeriodStart").alias("COST_DAY"), F.lit(False).alias("_added"), "EffectiveCost"
    ).unionByName(
        added.select(charge_day("ChargePeriodStart").alias("COST_DAY"), F.lit(True).alias("_added"), "EffectiveCost")
    )
    per_day = marked.groupBy("COST_DAY").agg(
        F.count_if("_added").alias("lines_added"),
        F.sum(F.when(~F.col("_added"), zero_if_null("EffectiveCost"))).alias("_before"),
        F.sum(F.when(F.col("_added"), zero_if_null("EffectiveCost"))).alias("_added_cost"),
    )
    before_cost = F.coalesce(F.col("_before"), F.lit(0).cast("decimal(38,12)"))
    after = before_cost.cast("decimal(37,12)") + F.coalesce(F.col("_added_cost"), F.lit(0)).cast("decimal(37,12)")
    return per_day.where(F.col("lines_added") > 0).select(
        "COST_DAY",
        "lines_added",
        before_cost.cast("decimal(38,12)").alias("effective_before"),
        after.cast("decimal(38,12)").alias("effective_after"),
    )


def remove_copied_files(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Remove the stored lines of files that copy another file; returns the cost days that lose lines."""
    start(spark)
    raw = tables.cost_report_lines(spark, root)
    store = adopt(
        Store.scratch(spark, "copies"), dimension=tables.compartments(spark, root), lines_in_place=parsed_cost_lines(raw)
    )
    copies = copied_report_files(raw).where("object_name != first_object")
    return refresh.remove_files(store, copies.select(F.col("object_name").alias("filename")), as_of)


def scheduled_cycle(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, region: str = DEFAULT_REGION
) -> DataFrame:
    """One hourly cycle over the folder's state; returns the rebuilt rollup."""
    start(spark)
    raw = tables.cost_report_lines(spark, root)
    ledger = tables.file_ledger(spark, root)
    comps = tables.compartments(spark, root)
    store = adopt(
        Store.scratch(spark, "cycle"),
        ledger=ledger,
        failures=tables.load_failures(spark, root),
        dimension=comps,
        lines_in_place=lines_of_ledger_files(raw, ledger, drop_rejected=True),
        run_events=tables.job_runs(spark, root),
    )
    return refresh.scheduled_cycle(
        store,
        tables.report_objects(spark, root),
        loading.LandedLines(raw),
        tables.compartment_snapshot(spark, root),
        stored_tenancy(comps),
        as_of,
        region,
    )


def first_deployment(
    spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, region: str = DEFAULT_REGION
) -> DataFrame:
    """First deployment into an empty store; returns the first rollup."""
    start(spark)
    tenancy = stored_tenancy(tables.compartments(spark, root))
    return refresh.first_deployment(
        Store.scratch(spark, "deploy"),
        tables.report_objects(spark, root),
        loading.LandedLines(tables.cost_report_lines(spark, root)),
        tables.compartment_snapshot(spark, root),
        tenancy,
        as_of,
        region,
    )



# Expected answers stated in DuckDB SQL over the raw tables.

_STORED_COLUMNS = ", ".join(COST_COLUMNS) + ", _source_file"


def _loaded_lines_sql(days_back: float) -> str:
    return (
        f"WITH {pending_files_cte(days_back)}, {typed_lines_cte('typed', loadable_where('pend'))} "
        f"SELECT {_STORED_COLUMNS} FROM typed"
    )


LOAD_COST_FILES_SQL = _loaded_lines_sql(1)
LOAD_INCREMENTAL_COST_FILES_SQL = _loaded_lines_sql(1)
BACKFILL_COST_FILES_SQL = _loaded_lines_sql(90)

_LEDGER_FILES = "object_name IN (SELECT filename FROM file_ledger)"

REFRESH_DAILY_COST_SQL = f"WITH {typed_lines_cte()}, {daily_cost_cte()} SELECT * FROM daily"

REFRESH_DAILY_COST_INCREMENTAL_SQL = (
    f"WITH {pending_files_cte(1)}, "
    f"{typed_lines_cte('typed', f'({_LEDGER_FILES}) OR ({loadable_where('pend')})')}, "
    f"{daily_cost_cte()} SELECT * FROM daily"
)

REFRESH_COMPARTMENTS_SQL = f"WITH RECURSIVE {refreshed_dimension_ctes()} SELECT * FROM refreshed"

INITIAL_COMPARTMENT_LOAD_SQL = (
    f"WITH RECURSIVE {refreshed_dimension_ctes(start_empty=True)} SELECT * FROM refreshed"
)

SCHEDULED_CYCLE_SQL = (
    f"WITH RECURSIVE {refreshed_dimension_ctes()}, {pending_files_cte(1)}, "
    f"{typed_lines_cte('typed', f'({_LEDGER_FILES} AND NOT {REJECTED_LINE}) OR ({loadable_where('pend')})')}, "
    f"{daily_cost_cte(dimension='refreshed')} SELECT * FROM daily"
)

FIRST_DEPLOYMENT_SQL = (
    f"WITH RECURSIVE {refreshed_dimension_ctes(start_empty=True)}, "
    "pend AS (SELECT object_name FROM report_objects WHERE object_name LIKE '%.csv.gz' "
    "AND last_modified >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 90 DAY), "
    f"{typed_lines_cte('typed', loadable_where('pend'))}, "
    f"{daily_cost_cte(dimension='refreshed')} SELECT * FROM daily"
)

RESTATED_DAYS_SQL = (
    f"WITH {pending_files_cte(1)}, {typed_lines_cte('before', _LEDGER_FILES)}, "
    f"{typed_lines_cte('added', loadable_where('pend'))}, "
    "b AS (SELECT " + day_sql("ChargePeriodStart") + " AS d, SUM(COALESCE(EffectiveCost, 0)) AS c FROM before GROUP BY 1), "
    "a AS (SELECT " + day_sql("ChargePeriodStart") + " AS d, COUNT(*) AS n, SUM(COALESCE(EffectiveCost, 0)) AS c "
    "FROM added GROUP BY 1) "
    "SELECT a.d AS COST_DAY, a.n AS lines_added, CAST(COALESCE(b.c, 0) AS DECIMAL(38,12)) AS effective_before, "
    "CAST(COALESCE(b.c, 0) + a.c AS DECIMAL(38,12)) AS effective_after FROM a LEFT JOIN b ON a.d IS NOT DISTINCT FROM b.d"
)

LOAD_BATCHES_SQL = f"""
WITH {pending_files_cte(90)},
ranked AS (
  SELECT p.object_name, CAST((row_number() OVER (ORDER BY o.last_modified, p.object_name) - 1) // 10 AS INTEGER) + 1
    AS batch_id
  FROM pend p JOIN report_objects o ON o.object_name = p.object_name
),
marked AS (SELECT object_name, {REJECTED_LINE} AS rejected FROM cost_report_lines),
per_file AS (
  SELECT r.batch_id, r.object_name, COUNT(m.object_name) FILTER (WHERE NOT m.rejected) AS ok_lines,
    COUNT(m.object_name) FILTER (WHERE m.rejected) AS bad_lines
  FROM ranked r LEFT JOIN marked m ON m.object_name = r.object_name GROUP BY 1, 2
)
SELECT batch_id,
  COUNT(*) FILTER (WHERE bad_lines <= 100000) AS files_loaded,
  COALESCE(SUM(ok_lines) FILTER (WHERE bad_lines <= 100000), 0) AS lines_stored,
  COALESCE(SUM(bad_lines) FILTER (WHERE bad_lines <= 100000), 0) AS lines_quarantined,
  COUNT(*) FILTER (WHERE bad_lines > 100000) AS files_failed
FROM per_file GROUP BY batch_id
"""

QUARANTINE_REPORT_SQL = (
    f"WITH {pending_files_cte(90)}, "
    "bad AS (SELECT object_name FROM cost_report_lines WHERE " + REJECTED_LINE + " GROUP BY object_name "
    "HAVING COUNT(*) > 100000) "
    "SELECT object_name, line_no, first_long_field, field_bytes FROM (" + REJECTED_COST_LINES_SQL + ") r "
    "WHERE object_name IN (SELECT object_name FROM pend) AND object_name NOT IN (SELECT object_name FROM bad)"
)

REMOVE_COPIED_FILES_SQL = f"""
WITH {typed_lines_cte()},
copies AS (SELECT object_name FROM ({COPIED_REPORT_FILES_SQL}) WHERE object_name <> first_object),
marked AS (
  SELECT {day_sql("ChargePeriodStart")} AS COST_DAY, COALESCE(EffectiveCost, 0) AS cost,
    _source_file IN (SELECT object_name FROM copies) AS gone
  FROM typed
)
SELECT COST_DAY, COUNT(*) FILTER (WHERE gone) AS lines_removed, SUM(cost) AS effective_before,
  COALESCE(SUM(cost) FILTER (WHERE NOT gone), 0) AS effective_after
FROM marked GROUP BY COST_DAY HAVING COUNT(*) FILTER (WHERE gone) > 0
"""
