"""Times and numbers that must not depend on where a job runs or on stray line breaks."""

from __future__ import annotations

import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from costlake.functions.columns import parse_billing_timestamp, parse_decimal
from costlake.plans.runlog import logged_run
from costlake.plans.store import Store, as_of_ntz
from costlake.session import scratch_path

AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)


@pytest.fixture
def pacific_driver(monkeypatch):
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_load_time_is_utc_in_any_zone(spark, pacific_driver):
    row = spark.range(1).select(as_of_ntz(AS_OF).cast("string").alias("t")).first()
    assert row["t"] == "2025-04-01 00:00:00"


def test_final_line_break_is_no_number_and_no_time(spark):
    rows = spark.createDataFrame([("5\n", "2025-01-01T00:00:00.000Z\n"), ("5", "2025-01-01T00:00:00.000Z")], "n string, t string")
    found = rows.select(parse_decimal("n").isNull(), parse_billing_timestamp("t").isNull()).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]


def test_steps_of_a_cycle_start_one_after_the_other(spark):
    store = Store(spark, scratch_path(spark, "store"))
    for job in ("first", "second"):
        with logged_run(store, job, AS_OF):
            pass
    events = [r.event_ts for r in store.run_events().orderBy("run_id", "event_seq").select(F.col("event_ts")).collect()]
    assert events == sorted(events) and events[2] >= events[1]
