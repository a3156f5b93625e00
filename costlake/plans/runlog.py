"""Bracketing a job with start and end events in the store's run log."""

from __future__ import annotations

import time
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from costlake.plans.store import Store
from costlake.schemas import RUN_EVENT_SCHEMA

ERROR_CHARS = 4000


class Run:
    """A running job: set ``rows_loaded`` before the block ends."""

    def __init__(self, run_id: int, job_name: str, start: datetime):
        self.run_id = run_id
        self.job_name = job_name
        self.start = start
        self.rows_loaded: int | None = None


def _event(store: Store, run: Run, seq: int, status: str, ts: datetime, rows, error):
    return store.spark.createDataFrame(
        [(run.run_id, seq, run.job_name, status, ts, rows, error)], RUN_EVENT_SCHEMA
    )


def next_run(store: Store, job_name: str, as_of: datetime) -> Run:
    """A run with the next free id that starts at ``as_of``.

    The steps of one cycle share their ``as_of`` and store, but each begins when the one before has ended.
    """
    last_id = store.run_events().agg(F.max("run_id")).first()[0]
    begin = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    return Run((last_id or 0) + 1, job_name, store.step_ends.get(as_of, begin))


@contextmanager
def logged_run(store: Store, job_name: str, as_of: datetime):
    """Log RUNNING at the start, then SUCCESS or FAILED (with the error, re-raised) at the end.

    The job clock is injected: the end time is the start plus the measured run time.
    """
    run = next_run(store, job_name, as_of)
    store.append_run_event(_event(store, run, 1, "RUNNING", run.start, None, None))
    t0 = time.monotonic()
    try:
        yield run
    except Exception as exc:
        end = store.step_ends[as_of] = run.start + timedelta(seconds=time.monotonic() - t0)
        message = f"{type(exc).__name__}: {exc}"[:ERROR_CHARS]
        store.append_run_event(_event(store, run, 2, "FAILED", end, run.rows_loaded, message))
        raise
    end = store.step_ends[as_of] = run.start + timedelta(seconds=time.monotonic() - t0)
    store.append_run_event(_event(store, run, 2, "SUCCESS", end, run.rows_loaded, None))
