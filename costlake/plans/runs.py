"""Run-log jobs over a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import runs as ops
from costlake.plans.common import DEFAULT_AS_OF, start
from costlake.schemas import SCHEDULED_JOBS
from costlake.sources import tables


def run_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every run."""
    start(spark)
    return ops.run_state(tables.job_runs(spark, root))


def latest_run_status(spark: SparkSession, root: str, jobs: tuple[str, ...] = SCHEDULED_JOBS) -> DataFrame:
    """Per scheduled job: state, start and duration of its latest run."""
    start(spark)
    return ops.latest_run_status(tables.job_runs(spark, root), jobs)


def recent_refresh_runs(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The latest ``n`` compartment refreshes."""
    start(spark)
    return ops.recent_refresh_runs(tables.job_runs(spark, root), n)


def run_history(
    spark: SparkSession, root: str, jobs: tuple[str, ...] = SCHEDULED_JOBS, n: int | None = 30
) -> DataFrame:
    """Finished runs, newest first."""
    start(spark)
    return ops.run_history(tables.job_runs(spark, root), jobs, n)


def stuck_runs(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, max_hours: float = 6) -> DataFrame:
    """Runs that never ended and started more than ``max_hours`` ago."""
    start(spark)
    return ops.stuck_runs(tables.job_runs(spark, root), as_of, max_hours)


def job_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Per job: outcomes and durations."""
    start(spark)
    return ops.job_reliability(tables.job_runs(spark, root))


def rollup_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Last rollup rebuild and whether loads or refreshes happened since."""
    start(spark)
    return ops.rollup_freshness(tables.job_runs(spark, root), tables.file_ledger(spark, root))


# A run collapsed from its events, in SQL.
_RUNS = """
runs AS (
  SELECT run_id,
    arg_max(job_name, (event_seq, event_ts)) AS job_name,
    arg_max(status, (event_seq, event_ts)) AS status,
    MIN(event_ts) FILTER (WHERE event_seq = 1) AS run_start_ts,
    MAX(event_ts) FILTER (WHERE event_seq = 2) AS run_end_ts,
    arg_max(rows_loaded, (event_seq, event_ts)) AS rows_loaded,
    arg_max(error_message, (event_seq, event_ts)) AS error_message
  FROM job_runs GROUP BY run_id
)"""

RUN_STATE_SQL = f"WITH {_RUNS} SELECT * FROM runs"

JOB_RELIABILITY_SQL = f"""
WITH {_RUNS}
SELECT job_name, COUNT(*) AS runs, COUNT(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
  COUNT(*) FILTER (WHERE status = 'FAILED') AS failed, COUNT(*) FILTER (WHERE run_end_ts IS NULL) AS unfinished,
  AVG(epoch(run_end_ts) - epoch(run_start_ts)) AS mean_seconds,
  MAX(epoch(run_end_ts) - epoch(run_start_ts)) AS max_seconds
FROM runs GROUP BY job_name
"""

STUCK_RUNS_SQL = f"""
WITH {_RUNS}
SELECT run_id, job_name, run_start_ts,
  (epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch(run_start_ts)) / 3600.0 AS hours_running
FROM runs WHERE run_end_ts IS NULL
  AND (epoch(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch(run_start_ts)) / 3600.0 > 6
"""

LATEST_RUN_STATUS_SQL = f"""
WITH {_RUNS}
SELECT job_name, arg_max(status, (run_start_ts, run_id)) AS status, MAX(run_start_ts) AS last_start_ts,
  arg_max(epoch(run_end_ts) - epoch(run_start_ts), (run_start_ts, run_id)) AS last_run_seconds
FROM runs WHERE job_name IN ('load_cost_files', 'refresh_compartments', 'refresh_daily_cost') GROUP BY job_name
"""

RECENT_REFRESH_RUNS_SQL = f"""
WITH {_RUNS}
SELECT CAST(row_number() OVER (ORDER BY run_id DESC) AS INTEGER) AS pos,
  run_id, status, rows_loaded, run_start_ts, run_end_ts, error_message
FROM runs WHERE job_name = 'refresh_compartments'
ORDER BY run_id DESC LIMIT 5
"""

RUN_HISTORY_SQL = f"""
WITH {_RUNS}
SELECT CAST(row_number() OVER (ORDER BY run_end_ts DESC, run_id DESC) AS INTEGER) AS pos, run_id, job_name,
  run_end_ts, status, error_message, epoch(run_end_ts) - epoch(run_start_ts) AS run_seconds
FROM runs WHERE run_end_ts IS NOT NULL
  AND job_name IN ('load_cost_files', 'refresh_compartments', 'refresh_daily_cost')
ORDER BY run_end_ts DESC, run_id DESC LIMIT 30
"""

ROLLUP_FRESHNESS_SQL = f"""
WITH {_RUNS},
marks AS (
  SELECT (SELECT MAX(run_start_ts) FROM runs WHERE status = 'SUCCESS' AND job_name = 'refresh_daily_cost')
           AS last_rebuild_ts,
         (SELECT MAX(CAST(load_date AS TIMESTAMPTZ)) FROM file_ledger) AS last_load_ts,
         (SELECT MAX(run_end_ts) FROM runs WHERE status = 'SUCCESS' AND job_name = 'refresh_compartments')
           AS last_dimension_refresh_ts
)
SELECT last_rebuild_ts, last_load_ts, last_dimension_refresh_ts,
  CASE WHEN last_rebuild_ts IS NULL THEN NULL
       ELSE COALESCE(last_load_ts > last_rebuild_ts, FALSE)
            OR COALESCE(last_dimension_refresh_ts > last_rebuild_ts, FALSE) END AS stale
FROM marks
"""
