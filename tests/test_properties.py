"""Properties: the rollup conserves money, batching a load changes nothing, and a refresh logs its run."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costlake.functions import zero_if_null
from costlake.operators.lines import parsed_cost_lines
from costlake.operators.rollup import daily_cost
from costlake.plans import loading, stateful
from costlake.plans.adopt import adopt
from costlake.plans.store import Store
from costlake.sources import tables
from tests.builders import compartments, line, raw_lines
from tests.conftest import data_folder

UTC = timezone.utc
AS_OF = datetime(2025, 4, 1, tzinfo=UTC)

amounts = st.one_of(
    st.none(), st.just(" "), st.just("abc"), st.just("1,000.00"),
    st.decimals(min_value=-1000, max_value=1000, places=6, allow_nan=False).map(str),
)
days = st.sampled_from(["2025-01-01T00:00:00.000Z", "2025-01-01T23:00:00.000Z", "2025-01-02T05:00-08:00", None])
services = st.sampled_from(["A", "B", None, " A "])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(amounts, amounts, days, services), min_size=0, max_size=25))
def test_rollup_conserves_every_measure(spark, rows):
    lines = parsed_cost_lines(raw_lines(spark, [
        line(EffectiveCost=e, UsageQuantity=u, ChargePeriodStart=d, ServiceName=s) for e, u, d, s in rows
    ]))
    dims = compartments(spark, [{"compartment_ocid": "c", "hierarchy_path": "R"}])
    rolled = daily_cost(lines, dims, 1).agg(F.sum("DAILY_EFFECTIVECOST"), F.sum("DAILY_USAGE")).first()
    raw = lines.agg(F.sum(zero_if_null("EffectiveCost")), F.sum(zero_if_null("UsageQuantity"))).first()
    assert (rolled[0] or Decimal(0)) == (raw[0] or Decimal(0))
    assert (rolled[1] or Decimal(0)) == (raw[1] or Decimal(0))


def test_batching_a_load_changes_nothing(spark):
    folder = data_folder("sf0.001")
    objects = tables.report_objects(spark, folder)
    source = loading.LandedLines(tables.cost_report_lines(spark, folder))
    stored, counts = [], []
    for per_batch in (100_000, 3):
        store = adopt(Store.scratch(spark, "batching"), ledger=tables.file_ledger(spark, folder))
        batches = loading.load_cost_files(store, objects, source, AS_OF, 90, max_files_per_batch=per_batch)
        stored.append(sorted(map(tuple, loading.loaded_lines(store, batches).collect()), key=repr))
        counts.append(len(batches))
    assert counts[0] == 1 and counts[1] > 1
    assert stored[0] == stored[1] and stored[0]


def test_refresh_log_row(spark):
    folder = data_folder("sf0.001")
    row = stateful.compartment_refresh_log(spark, folder).collect()
    assert len(row) == 1
    r = row[0]
    snap = tables.compartment_snapshot(spark, folder)
    kept = snap.where((F.col("lifecycle_state") == "ACTIVE") & F.coalesce(F.col("is_accessible") != 0, F.lit(True))).count()
    previous = tables.job_runs(spark, folder).agg(F.max("run_id")).first()[0]
    assert (r.job_name, r.status, r.rows_loaded, r.error_message) == ("refresh_compartments", "SUCCESS", kept, None)
    assert r.run_id > previous
    start = tables.job_runs(spark, folder).sparkSession.createDataFrame([(AS_OF,)], "t timestamp").first()[0]
    assert r.run_start_ts == start and r.run_end_ts >= r.run_start_ts
    assert r.run_end_ts - r.run_start_ts < timedelta(hours=1)
