"""The physical plans keep their scale properties: pruned scans, broadcast dimensions, per-task top-k."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from costlake.operators.lines import parsed_cost_lines
from costlake.plans import rollup
from costlake.plans.adopt import adopt
from costlake.plans.store import Store, days_filter
from costlake.sources import tables
from tests.conftest import data_folder


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_rollup_scans_only_its_columns_and_broadcasts_paths(spark, capsys):
    plan = _plan(rollup.daily_cost(spark, data_folder("sf0.001")), capsys)
    lines_scan = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema") and "Tags" in ln]
    assert lines_scan and "ChargeDescription" not in lines_scan[0] and "SkuId" not in lines_scan[0]
    assert "BroadcastHashJoin" in plan


def test_enrichment_broadcasts_the_dimension(spark, capsys):
    plan = _plan(rollup.enrich_with_path(spark, data_folder("sf0.001")), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fact_scan_prunes_days(spark, capsys):
    folder = data_folder("sf0.001")
    store = adopt(Store.scratch(spark, "plan-test"), typed_lines=parsed_cost_lines(tables.cost_report_lines(spark, folder)))
    plan = _plan(store.cost_lines().where(days_filter("charge_day", [date(2025, 1, 5), None])), capsys)
    assert "PartitionFilters: [" in plan and "charge_day" in plan.split("PartitionFilters: [", 1)[1].split("]")[0]


def test_dimension_filters_reach_the_scan(spark, capsys):
    comps = tables.compartments(spark, data_folder("sf0.001"))
    plan = _plan(comps.where(F.col("lifecycle_state") == "ACTIVE").select("compartment_ocid"), capsys)
    assert "PushedFilters: [IsNotNull(lifecycle_state), EqualTo(lifecycle_state,ACTIVE)]" in plan
    assert "ReadSchema: struct<compartment_ocid:string,lifecycle_state:string>" in plan
