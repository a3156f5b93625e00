"""Job run log: append-only start and end events collapsed into runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.functions import ntz_as_utc, seconds_between
from costlake.operators.ordering import global_position, top_n_positions
from costlake.schemas import JOB_REFRESH, JOB_ROLLUP


def run_state(events: DataFrame) -> DataFrame:
    """Current state of every run: start, end, and the status of its highest event.

    Min and max ignore exact repeats and arrival order, so one partial
    aggregation per ``run_id`` is enough; no de-duplication shuffle is needed.
    """
    last = F.max(
        F.struct("event_seq", "event_ts", "status", "rows_loaded", "error_message", "job_name")
    )
    runs = events.groupBy("run_id").agg(
        last.alias("_last"),
        F.min(F.when(F.col("event_seq") == 1, F.col("event_ts"))).alias("run_start_ts"),
        F.max(F.when(F.col("event_seq") == 2, F.col("event_ts"))).alias("run_end_ts"),
    )
    return runs.select(
        "run_id",
        F.col("_last.job_name").alias("job_name"),
        F.col("_last.status").alias("status"),
        "run_start_ts",
        "run_end_ts",
        F.col("_last.rows_loaded").alias("rows_loaded"),
        F.col("_last.error_message").alias("error_message"),
    )


def latest_run_status(events: DataFrame, jobs: tuple[str, ...]) -> DataFrame:
    """Per job: status, start and duration of its run with the latest start."""
    runs = run_state(events).where(F.col("job_name").isin(*jobs))
    latest = F.max_by(
        F.struct("status", "run_start_ts", "run_end_ts"), F.struct("run_start_ts", "run_id")
    )
    return runs.groupBy("job_name").agg(latest.alias("_r")).select(
        "job_name",
        F.col("_r.status").alias("status"),
        F.col("_r.run_start_ts").alias("last_start_ts"),
        seconds_between("_r.run_start_ts", "_r.run_end_ts").alias("last_run_seconds"),
    )


def recent_refresh_runs(events: DataFrame, n: int) -> DataFrame:
    """The latest ``n`` compartment refresh runs, by descending run id."""
    runs = run_state(events).where(F.col("job_name") == JOB_REFRESH)
    top = top_n_positions(runs, [F.col("run_id").desc()], n)
    return top.select("pos", "run_id", "status", "rows_loaded", "run_start_ts", "run_end_ts", "error_message")


def run_history(events: DataFrame, jobs: tuple[str, ...], n: int | None) -> DataFrame:
    """Finished runs of the jobs, newest end first, with duration; all of them when ``n`` is None."""
    runs = (
        run_state(events)
        .where(F.col("job_name").isin(*jobs) & F.col("run_end_ts").isNotNull())
        .withColumn("run_seconds", seconds_between("run_start_ts", "run_end_ts"))
    )
    order = [F.col("run_end_ts").desc(), F.col("run_id").desc()]
    if n is None:
        ranked = global_position(runs, order).withColumn("pos", F.col("pos").cast("int"))
    else:
        ranked = top_n_positions(runs, order, n)
    return ranked.select("pos", "run_id", "job_name", "run_end_ts", "status", "error_message", "run_seconds")


def stuck_runs(events: DataFrame, as_of: datetime, max_hours: float) -> DataFrame:
    """Runs without an end event that started more than ``max_hours`` before ``as_of``."""
    hours = seconds_between("run_start_ts", F.lit(as_of)) / F.lit(3600.0)
    return (
        run_state(events)
        .where(F.col("run_end_ts").isNull())
        .withColumn("hours_running", hours)
        .where(F.col("hours_running") > F.lit(float(max_hours)))
        .select("run_id", "job_name", "run_start_ts", "hours_running")
    )


def job_reliability(events: DataFrame) -> DataFrame:
    """Per job: runs, successes, failures, unfinished runs, mean and longest duration."""
    runs = run_state(events).withColumn("_secs", seconds_between("run_start_ts", "run_end_ts"))
    return runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("run_end_ts").isNull()).alias("unfinished"),
        F.avg("_secs").alias("mean_seconds"),
        F.max("_secs").alias("max_seconds"),
    )


def rollup_freshness(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Last successful rollup rebuild, last load and last dimension refresh, and whether the rollup is stale.

    The three instants come from one aggregation over the union of both
    sources, so no cross join of one-row results is needed.
    """
    runs = run_state(events).where(F.col("status") == "SUCCESS")
    marks = runs.select(
        F.when(F.col("job_name") == JOB_ROLLUP, F.col("run_start_ts")).alias("_rebuild"),
        F.when(F.col("job_name") == JOB_REFRESH, F.col("run_end_ts")).alias("_refresh"),
        F.lit(None).cast("timestamp").alias("_load"),
    ).unionByName(
        ledger.select(
            F.lit(None).cast("timestamp").alias("_rebuild"),
            F.lit(None).cast("timestamp").alias("_refresh"),
            ntz_as_utc("load_date").alias("_load"),
        )
    )
    agg = marks.agg(
        F.max("_rebuild").alias("last_rebuild_ts"),
        F.max("_load").alias("last_load_ts"),
        F.max("_refresh").alias("last_dimension_refresh_ts"),
    )
    rebuild = F.col("last_rebuild_ts")
    stale = F.when(rebuild.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("last_load_ts") > rebuild, F.lit(False))
        | F.coalesce(F.col("last_dimension_refresh_ts") > rebuild, F.lit(False))
    )
    return agg.select("last_rebuild_ts", "last_load_ts", "last_dimension_refresh_ts", stale.alias("stale"))
