"""Damaged pages, wrong rollups, copied files, tags and interrupted streams, on made-up rows."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from costlake.operators.files import copied_report_files
from costlake.operators.lines import parsed_cost_lines
from costlake.plans import loading, refresh
from costlake.plans.adopt import adopt
from costlake.plans.store import Store
from costlake.streaming.ingest import ingest_arrivals
from tests.builders import compartments, line, raw_lines

AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)


def _page(*ids):
    return [{"id": i, "compartmentId": "root", "name": i.upper(), "lifecycleState": "ACTIVE", "isAccessible": True} for i in ids]


@pytest.mark.parametrize(
    "damage",
    [
        lambda text: text[: len(text) // 2],
        lambda text: "",
        lambda text: text + " <html>made-up error page</html>",
        lambda text: json.dumps({"code": "429", "message": "made-up refusal"}),
        lambda text: "null",
    ],
    ids=["cut", "empty", "followed by text", "error object", "null"],
)
def test_a_damaged_page_leaves_the_dimension_in_place(spark, damage):
    folder = tempfile.mkdtemp(prefix="pages-")
    store = adopt(Store.scratch(spark, "pages-test"), dimension=compartments(spark, [{"compartment_ocid": "old"}]))
    texts = {1: json.dumps(_page("a", "b")), 2: damage(json.dumps(_page("c", "d")))}
    for number, text in texts.items():
        with open(os.path.join(folder, f"page-{number}.json"), "w", encoding="utf-8") as fh:
            fh.write(text)
    with pytest.raises(Exception):
        refresh.refresh_from_api_pages(store, folder, "root", AS_OF)
    assert [(r.compartment_ocid, r.lifecycle_state) for r in store.dimension().collect()] == [("old", "ACTIVE")]
    assert [r.status for r in store.run_events().orderBy("event_seq").collect()] == ["RUNNING", "FAILED"]


def test_whole_pages_refresh_the_dimension(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    for number, page in ((2, _page("c")), (1, _page("a", "c")), (3, [])):
        with open(os.path.join(folder, f"page-{number}.json"), "w", encoding="utf-8") as fh:
            json.dump(page, fh, indent=1)
    store = adopt(Store.scratch(spark, "pages-test"), dimension=compartments(spark, [{"compartment_ocid": "old"}]))
    got = refresh.refresh_from_api_pages(store, folder, "root", AS_OF).collect()
    assert {r.compartment_ocid: r.lifecycle_state for r in got} == {
        "a": "ACTIVE", "c": "ACTIVE", "old": "DELETED", "root": "ACTIVE"
    }


def _lines_of_three_files(spark):
    """File b copies a in another order; c shares a line with both; lines without a day are among them."""
    a = [line(), line(ChargePeriodStart=None, EffectiveCost="7"), line(ChargePeriodStart="2025-01-06", EffectiveCost="0")]
    rows = [{**r, "object_name": "a", "line_no": i} for i, r in enumerate(a)]
    rows += [{**r, "object_name": "b", "line_no": i} for i, r in enumerate(reversed(a))]
    rows += [{**a[0], "object_name": "c", "line_no": i} for i in range(2)]
    return raw_lines(spark, rows)


@pytest.mark.parametrize("rollup_first", [True, False])
def test_copied_files_leave_fact_and_rollup_together(spark, rollup_first):
    raw = _lines_of_three_files(spark)
    dims = compartments(spark, [{"compartment_ocid": "x"}])
    ledger = spark.createDataFrame([(n, datetime(2025, 3, 1)) for n in "abc"], "filename string, load_date timestamp_ntz")
    store = adopt(Store.scratch(spark, "copies"), ledger=ledger, dimension=dims, typed_lines=parsed_cost_lines(raw))
    if rollup_first:
        refresh.refresh_daily_cost(store, AS_OF)
    copies = copied_report_files(raw).where("object_name != first_object").select(F.col("object_name").alias("filename"))

    class Crashing(Store):
        def publish_rollup(self, *args, **kwargs):
            raise RuntimeError("made-up crash for the test")

    with pytest.raises(RuntimeError):
        refresh.remove_files(Crashing(spark, store.root), copies, AS_OF)
    assert store.cost_lines().count() == 8

    money = lambda text: Decimal(text)
    report = {tuple(r) for r in refresh.remove_files(store, copies, AS_OF).collect()}
    assert report == {
        (date(2025, 1, 5), 1, money("6"), money("4.5")), (None, 1, money("14"), money("7")), (date(2025, 1, 6), 1, 0, 0)
    }
    assert sorted(r._source_file for r in store.cost_lines().collect()) == ["a", "a", "a", "c", "c"]
    assert {r.filename for r in store.ledger().collect()} == {"a", "b", "c"}
    kept = parsed_cost_lines(raw.where("object_name != 'b'"))
    want = refresh.daily_cost(kept, dims, 1)
    assert sorted(map(repr, store.daily_cost().collect())) == sorted(map(repr, want.collect()))
    assert refresh.remove_files(store, copies, AS_OF).collect() == []
    assert refresh.audit_stored_rollup(store).collect() == []


def test_audit_finds_a_row_that_was_stored_wrong(spark):
    dims = compartments(spark, [{"compartment_ocid": "x", "hierarchy_path": "R / X"}])
    raw = raw_lines(spark, [
        line(oci_CompartmentId="x"), line(ServiceName="B"), line(ChargePeriodStart="2025-01-06"), line(ChargePeriodStart=None),
        line(ChargePeriodStart="2025-01-07", Region=None, ServiceName="r"),
    ])
    store = adopt(Store.scratch(spark, "audit"), dimension=dims, lines_in_place=parsed_cost_lines(raw))
    rows = refresh.refresh_daily_cost(store, AS_OF)
    assert refresh.audit_stored_rollup(store).collect() == []

    b = F.col("SERVICENAME") == "B"
    wrong = rows.where("COST_DAY = '2025-01-05'").withColumn("DAILY_USAGE", F.when(b, 99).otherwise(F.col("DAILY_USAGE")))
    lost = rows.where("COST_DAY IS NULL")
    # The same values under other keys: a text that moved to the column beside it.
    shifted = rows.where("COST_DAY = '2025-01-07'").withColumn("SERVICECATEGORY", F.col("SERVICENAME")).withColumn(
        "SERVICENAME", F.lit(None).cast("string")
    )
    days = spark.createDataFrame([(date(2025, 1, 5),), (None,), (date(2025, 1, 7),)], "COST_DAY date")
    stored = wrong.union(lost.union(lost)).union(shifted).checkpoint()
    store.publish_rollup(stored, days, full=False)
    cost = Decimal("1.5")
    assert {tuple(r) for r in refresh.audit_stored_rollup(store).collect()} == {
        (date(2025, 1, 5), 0, 0, 1, 2 * cost, 2 * cost), (None, 0, 1, 1, 2 * cost, cost), (date(2025, 1, 7), 1, 1, 0, cost, cost)
    }


def test_crash_between_the_commits_of_one_micro_batch(spark):
    names = [f"{i}.csv.gz" for i in range(5)]
    arrivals = spark.createDataFrame([(n,) for n in [*names, "manifest.json", names[0]]], "object_name string")
    source = loading.LandedLines(raw_lines(spark, [{**line(), "object_name": n, "line_no": 1} for n in names]))
    store = adopt(Store.scratch(spark, "micro-batch"))

    class CrashingLater(Store):
        def commit_ledger(self, batch, files):
            if len(self.committed_batches()) > 2:
                raise RuntimeError("made-up crash for the test")
            super().commit_ledger(batch, files)

    with pytest.raises(RuntimeError):
        ingest_arrivals(CrashingLater(spark, store.root), arrivals, source, max_files_per_commit=2)
    assert store.cost_lines().count() == 4
    assert len(ingest_arrivals(store, arrivals, source, max_files_per_commit=2)) == 1
    assert ingest_arrivals(store, arrivals, source) == []
    assert sorted(r._source_file for r in store.cost_lines().collect()) == names
    assert sorted(r.filename for r in store.ledger().collect()) == names


def test_steps_of_a_cycle_follow_each_other(spark):
    """A run starts at its clock, whatever was logged before, and the next step when it has ended."""
    store = adopt(Store.scratch(spark, "clock"), dimension=compartments(spark, [{"compartment_ocid": "x"}]))
    refresh.refresh_daily_cost(store, AS_OF)
    refresh.refresh_daily_cost(store, AS_OF)
    refresh.refresh_daily_cost(store, AS_OF - timedelta(days=9))
    times = [r.event_ts for r in store.run_events().select(F.unix_micros("event_ts").alias("event_ts"), "run_id", "event_seq").orderBy("run_id", "event_seq").collect()]
    clock = lambda t: int(t.timestamp() * 1_000_000)
    assert times[0] == clock(AS_OF) and times[2] == times[1] and times[4] == clock(AS_OF - timedelta(days=9))


@pytest.mark.parametrize("how", ["nothing set", "set on the context"])
def test_intermediate_tables_in_an_ordinary_session(how):
    """A session whose checkpoint folder was not configured at its start."""
    folder = tempfile.mkdtemp(prefix="conf-")
    code = (
        "from pyspark.sql import SparkSession\n"
        "from costlake.session import scratch_path, stage_table\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        f"{'' if how == 'nothing set' else f'spark.sparkContext.setCheckpointDir({folder!r})'}\n"
        "assert stage_table(spark.range(3), 'a').count() == stage_table(spark.range(3), 'b').count() == 3\n"
        f"assert {how == 'nothing set'} or {folder!r} in scratch_path(spark, 'c')\n"
    )
    env = os.environ | {"SPARK_CONF_DIR": folder, "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    subprocess.run([sys.executable, "-c", code], env=env, check=True, capture_output=True)
