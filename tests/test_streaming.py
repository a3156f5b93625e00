"""Streaming ingestion from landed files, and the streaming rollup against the batch rollup."""

from __future__ import annotations

import gzip
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from costlake.operators.lines import parsed_cost_lines
from costlake.operators.rollup import daily_cost
from costlake.plans import loading
from costlake.plans.adopt import adopt
from costlake.plans.store import Store
from costlake.schemas import COST_COLUMNS, RAW_LINE_SCHEMA
from costlake.streaming.ingest import report_arrivals, start_cost_file_stream
from costlake.streaming.rollup import start_rollup_stream
from tests.builders import compartments, line, raw_lines


def _report(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    body = "".join(",".join("" if ln.get(c) is None else '"' + ln[c] + '"' for c in COST_COLUMNS) + "\n" for ln in lines)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(",".join(COST_COLUMNS) + "\n" + body)


def test_stream_loads_landed_files_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    store = adopt(Store.scratch(spark, "stream-files"))
    source = loading.ReportFiles(spark, landing)
    _report(landing, "2025/01/a.csv.gz", [line(), line(EffectiveCost="2")])
    _report(landing, "2025/01/skip.csv", [line()])

    def run():
        q = start_cost_file_stream(store, report_arrivals(spark, landing, 1), source, os.path.join(work, "cp"))
        q.awaitTermination()
        assert q.exception() is None

    run()
    _report(landing, "2025/02/b.csv.gz", [line(EffectiveCost="3")])
    run()
    run()
    got = sorted((r._source_file, r.EffectiveCost) for r in store.cost_lines().collect())
    assert got == [("2025/01/a.csv.gz", Decimal("1.5")), ("2025/01/a.csv.gz", Decimal("2")),
                   ("2025/02/b.csv.gz", Decimal("3"))]
    assert sorted(r.filename for r in store.ledger().collect()) == ["2025/01/a.csv.gz", "2025/02/b.csv.gz"]


def test_streaming_rollup_equals_batch_across_a_restart(spark):
    landing = tempfile.mkdtemp(prefix="lines-")
    checkpoint = tempfile.mkdtemp(prefix="rollup-cp-")
    dims = compartments(spark, [{"compartment_ocid": "c1", "hierarchy_path": "R / C1"}])
    store = Store.scratch(spark, "stream-rollup")
    first = [line(oci_CompartmentId="c1"), line(ServiceName=None, EffectiveCost="-1"), line(Tags="x" * 4100)]
    late = [line(oci_CompartmentId="c1", EffectiveCost="10"), line(ChargePeriodStart="2024-12-01T00:00:00.000Z")]
    everything = raw_lines(spark, first + late)

    def run():
        stream = spark.readStream.schema(RAW_LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        q = start_rollup_stream(store, stream, dims, 10, os.path.join(checkpoint, "cp"))
        q.awaitTermination()
        assert q.exception() is None

    raw_lines(spark, first).coalesce(1).write.mode("append").parquet(landing)
    run()
    raw_lines(spark, late).coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    want = daily_cost(parsed_cost_lines(everything), dims, 10)
    got = store.daily_cost()
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.where(F.col("COST_DAY").isNull()).count() == 0
