"""Exactly-once loading, failure isolation, report files on disk, and versioned rollups."""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from costlake.operators.files import files_in_window
from costlake.plans import loading, refresh
from costlake.plans.adopt import adopt
from costlake.plans.store import FACT, Store
from costlake.schemas import COST_COLUMNS
from costlake.session import METHOD_BYTES, METHOD_BYTES_CONF
from costlake.sources import reports
from tests.builders import compartments, line, raw_lines, snapshot

UTC = timezone.utc
AS_OF = datetime(2025, 4, 1, tzinfo=UTC)


def _objects(spark, rows):
    return spark.createDataFrame(rows, "object_name string, last_modified timestamp")


def _store(spark, label):
    return adopt(Store.scratch(spark, label))


def test_window_edges(spark):
    cutoff = AS_OF - timedelta(days=1)
    objs = _objects(spark, [
        ("at.csv.gz", cutoff), ("before.csv.gz", cutoff - timedelta(microseconds=1)),
        ("upper.CSV.GZ", AS_OF), ("plain.csv", AS_OF), ("future.csv.gz", AS_OF + timedelta(days=3)),
    ])
    got = {r.object_name for r in files_in_window(objs, AS_OF, 1).collect()}
    assert got == {"at.csv.gz", "future.csv.gz"}
    half = {r.object_name for r in files_in_window(objs, AS_OF, 0.5).collect()}
    assert half == {"future.csv.gz"}


def test_load_is_exactly_once_and_isolates_failures(spark):
    store = _store(spark, "load-test")
    objs = _objects(spark, [
        ("a.csv.gz", AS_OF - timedelta(hours=3)),
        ("empty.csv.gz", AS_OF - timedelta(hours=2)),
        ("bad.csv.gz", AS_OF - timedelta(hours=1)),
    ])
    raw = raw_lines(spark, [
        {**line(), "object_name": "a.csv.gz", "line_no": 1},
        {**line(ChargeDescription="x" * 4001), "object_name": "a.csv.gz", "line_no": 2},
        {**line(), "object_name": "a.csv.gz", "line_no": 3},
        {**line(Tags="t" * 40000), "object_name": "bad.csv.gz", "line_no": 1},
        {**line(ServiceName="X" * 5000), "object_name": "bad.csv.gz", "line_no": 2},
        {**line(), "object_name": "bad.csv.gz", "line_no": 3},
    ])
    source = loading.LandedLines(raw)
    first = loading.load_cost_files(store, objs, source, AS_OF, 1, reject_limit=1)
    stored = loading.loaded_lines(store, first).collect()
    assert sorted(r._source_file for r in stored) == ["a.csv.gz", "a.csv.gz"]
    assert {r.filename for r in store.ledger().collect()} == {"a.csv.gz", "empty.csv.gz"}
    assert [r.first_long_field for r in store.quarantine().collect()] == ["ChargeDescription"]
    assert [r.filename for r in store.failures().collect()] == ["bad.csv.gz"]

    again = loading.load_cost_files(store, objs, source, AS_OF + timedelta(hours=1), 1, reject_limit=1)
    assert loading.loaded_lines(store, again).count() == 0
    assert [r.filename for r in store.failures().collect()] == ["bad.csv.gz", "bad.csv.gz"]
    assert store.cost_lines().count() == 2
    events = store.run_events().where(F.col("event_seq") == 2).collect()
    assert sorted(e.rows_loaded for e in events) == [0, 2]


def test_many_batches_are_loaded_in_one_pass_over_the_lines(spark):
    """Seven files in batches of two: rejects, a failed file and an empty one, each counted in its own batch."""
    store = _store(spark, "batches-test")
    names = [f"{i}.csv.gz" for i in range(7)]
    objs = _objects(spark, [(name, AS_OF - timedelta(hours=9 - i)) for i, name in enumerate(names)])
    long = "x" * 4001
    raw = raw_lines(spark, [
        {**line(ChargeDescription=text), "object_name": names[i], "line_no": n}
        for i, texts in enumerate([["a"], ["b", long], [long, long, "c"], ["d", "e"], [], ["f"], [long, long]])
        for n, text in enumerate(texts)
    ])
    reads = []

    class Counted(loading.LandedLines):
        def lines_of(self, files, files_bound=None):
            reads.append(files_bound)
            return super().lines_of(files, files_bound)

    batches = loading.load_cost_files(store, objs, Counted(raw), AS_OF, 1, reject_limit=1, max_files_per_batch=2)
    assert len(reads) == 1 and len(set(batches)) == 4
    report = {r.batch_id: r for r in store.batch_report().collect()}
    told = sorted((r.files_loaded, r.lines_stored, r.lines_quarantined, r.files_failed) for b, r in report.items() if b in batches)
    assert told == [(0, 0, 0, 1), (1, 2, 0, 1), (2, 1, 0, 0), (2, 2, 1, 0)]
    assert {r.filename for r in store.ledger().collect()} == set(names) - {names[2], names[6]}
    assert sorted(r.ChargeDescription for r in store.cost_lines(batches).collect()) == list("abdef")
    assert sorted(r.filename for r in store.failures().collect()) == [names[2], names[6]]
    again = loading.load_cost_files(store, objs, Counted(raw), AS_OF, 1, reject_limit=1, max_files_per_batch=1)
    assert store.cost_lines(again).count() == 0 and store.failures().count() == 4


@pytest.mark.parametrize("per_batch", [None, 1])
def test_lines_are_written_by_compiled_code(spark, per_batch):
    """Java interprets methods beyond METHOD_BYTES, so the writes must keep to that; other jobs keep their setting."""
    limits = []

    class Watched(Store):
        def path(self, *parts):
            if parts[0] == FACT:
                limits.append(self.spark.conf.get(METHOD_BYTES_CONF))
            return super().path(*parts)

    before = spark.conf.get(METHOD_BYTES_CONF)
    store = Watched(spark, adopt(Store.scratch(spark, "compiled")).root)
    lines = raw_lines(spark, [line(object_name="a.csv.gz"), line(object_name="b.csv.gz")])
    objects = _objects(spark, [("a.csv.gz", AS_OF), ("b.csv.gz", AS_OF)])
    loading.load_cost_files(store, objects, loading.LandedLines(lines), AS_OF, max_files_per_batch=per_batch)
    assert store.cost_lines().count() == 2
    assert str(METHOD_BYTES) in limits and spark.conf.get(METHOD_BYTES_CONF) == before


class _CrashBeforeLedger(Store):
    def commit_ledger(self, batch, files):
        raise RuntimeError("made-up crash for the test")


def test_crash_between_lines_and_ledger_loses_and_duplicates_nothing(spark):
    store = _store(spark, "crash-test")
    objs = _objects(spark, [("a.csv.gz", AS_OF - timedelta(hours=1))])
    source = loading.LandedLines(raw_lines(spark, [{**line(), "object_name": "a.csv.gz", "line_no": 1}]))
    with pytest.raises(RuntimeError):
        loading.load_cost_files(_CrashBeforeLedger(spark, store.root), objs, source, AS_OF)
    assert store.cost_lines().count() == 0 and store.ledger().count() == 0
    loading.load_cost_files(store, objs, source, AS_OF)
    loading.load_cost_files(store, objs, source, AS_OF)
    assert store.cost_lines().count() == 1 and store.ledger().count() == 1
    failed = store.run_events().where(F.col("status") == "FAILED").collect()
    assert len(failed) == 1 and "made-up crash" in failed[0].error_message


def _csv_value(v):
    return "" if v is None else '"' + v.replace('"', '""') + '"'


def _write_report(folder, name, rows, header=None, raw_text=None):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    header = header or ",".join(COST_COLUMNS)
    text = raw_text if raw_text is not None else header + "\n" + "".join(
        ",".join(_csv_value(v) for v in r) + "\n" for r in rows
    )
    with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_report_files_parse_by_position(spark):
    folder = tempfile.mkdtemp(prefix="reports-")
    fields = [None] * len(COST_COLUMNS)
    fields[COST_COLUMNS.index("Tags")] = '{"team": "a,b", "note": "say ""hi"""}'
    fields[COST_COLUMNS.index("ChargeDescription")] = "two\nlines"
    fields[COST_COLUMNS.index("Region")] = "  padded  "
    fields[COST_COLUMNS.index("ResourceId")] = ""
    header = ",".join(reversed(COST_COLUMNS))
    _write_report(folder, "with space/2025/a.csv.gz", [fields, fields], header=header)
    short = ",".join(['"v"'] * 40) + "\n"
    longer = ",".join(['"w"'] * 50) + "\n"
    _write_report(folder, "b.csv.gz", [], raw_text=",".join(COST_COLUMNS) + "\n" + short + longer)
    _write_report(folder, "odd name.csv", [fields])
    got = reports.read_cost_reports(spark, folder).collect()
    by = {(r._source_file, r._line): r for r in got}
    a1 = by[("with space/2025/a.csv.gz", 1)]
    assert a1.Tags == fields[COST_COLUMNS.index("Tags")]
    assert a1.ChargeDescription == "two\nlines" and a1.Region == "  padded  " and a1.ResourceId is None
    assert ("with space/2025/a.csv.gz", 2) in by
    b1, b2 = by[("b.csv.gz", 1)], by[("b.csv.gz", 2)]
    assert b1.oci_AttributedUsage is None and b1.AvailabilityZone == "v" and b1.ListUnitPrice == "v"
    assert b2.oci_BackReferenceNumber == "w"
    assert by[("odd name.csv", 1)].Tags == fields[COST_COLUMNS.index("Tags")]
    listed = {r.object_name for r in reports.list_report_files(spark, folder).collect()}
    assert listed == {"with space/2025/a.csv.gz", "b.csv.gz", "odd name.csv"}


def test_corrupt_file_is_set_aside_and_logged(spark):
    folder = tempfile.mkdtemp(prefix="reports-")
    good = [None] * len(COST_COLUMNS)
    good[COST_COLUMNS.index("ChargePeriodStart")] = "2025-03-31T10:00:00.000Z"
    _write_report(folder, "good.csv.gz", [good])
    truncated = _write_report(folder, "cut.csv.gz", [good] * 200)
    with open(truncated, "rb") as fh:
        data = fh.read()
    with open(truncated, "wb") as fh:  # made-up damage: keep only the first half of the gzip stream
        fh.write(data[: len(data) // 2])
    objs = reports.list_report_files(spark, folder)
    store = _store(spark, "files-test")
    source = loading.ReportFiles(spark, folder)
    for hour in range(2):
        loading.load_cost_files(store, objs, source, AS_OF + timedelta(hours=hour), days_back=10_000)
    assert [r._source_file for r in store.cost_lines().collect()] == ["good.csv.gz"]
    fails = store.failures().collect()
    assert [r.filename for r in fails] == ["cut.csv.gz", "cut.csv.gz"]
    assert "gzip" in fails[0].error_message


def test_damaged_files_stand_alone_and_the_others_load(spark):
    """Truncated, missing and foreign files among good ones, all in one batch."""
    folder = tempfile.mkdtemp(prefix="reports-")
    good = [None] * len(COST_COLUMNS)
    good[COST_COLUMNS.index("ChargePeriodStart")] = "2025-03-31T10:00:00.000Z"
    for i in range(6):
        _write_report(folder, f"good {i}.csv.gz", [good] * i)
    with open(_write_report(folder, "cut.csv.gz", [[str(k)] * 49 for k in range(20_000)]), "r+b") as fh:
        fh.truncate(50_000)  # made-up damage
    with open(os.path.join(folder, "text.csv.gz"), "w", encoding="utf-8") as fh:
        fh.write("made-up text that is no gzip stream")
    objs = reports.list_report_files(spark, folder).union(_objects(spark, [("gone.csv.gz", AS_OF)]))
    store = _store(spark, "damage-test")
    for hour in range(2):
        loading.load_cost_files(
            store, objs, loading.ReportFiles(spark, folder), AS_OF + timedelta(hours=hour), days_back=10_000
        )
    assert {r.filename for r in store.ledger().collect()} == {f"good {i}.csv.gz" for i in range(6)}
    assert store.cost_lines().count() == 15
    failed = [r.filename for r in store.failures().collect()]
    assert sorted(failed) == sorted(["cut.csv.gz", "gone.csv.gz", "text.csv.gz"] * 2)


def test_damaged_files_are_found_together(spark):
    """Eight damaged files among twelve cost one more read, not several for each of them."""
    folder = tempfile.mkdtemp(prefix="reports-")
    for i in range(12):
        path = _write_report(folder, f"{i}.csv.gz", [[str(k)] * 49 for k in range(50)])
        if i % 3:
            os.truncate(path, os.path.getsize(path) // 2)  # made-up damage
    with open(os.path.join(folder, "0.csv.gz"), "ab") as fh:
        fh.write(gzip.compress(b'"more"\n'))  # a second gzip stream in one file is sound
    reads = []

    class Counted(loading.ReportFiles):
        def lines_of(self, files, files_bound=None):
            reads.append(files.count())
            return super().lines_of(files, files_bound)

    store = _store(spark, "together-test")
    loading.load_cost_files(store, reports.list_report_files(spark, folder), Counted(spark, folder), AS_OF, days_back=10_000)
    assert reads == [12, 4]
    assert {r.filename for r in store.ledger().collect()} == {f"{i}.csv.gz" for i in range(0, 12, 3)}
    assert store.cost_lines().count() == 201 and store.failures().count() == 8


def test_each_report_file_is_read_once(spark, capsys):
    """The lines are written as they are read: no join or shuffle of whole lines by file name."""
    folder = tempfile.mkdtemp(prefix="reports-")
    _write_report(folder, "a.csv.gz", [["1"] * len(COST_COLUMNS)])
    written = []

    class Watched(Store):
        def write_fact(self, batch, lines):
            lines.explain()
            written.append(capsys.readouterr().out)
            super().write_fact(batch, lines)

    store = Watched(spark, _store(spark, "once-test").root)
    loading.load_cost_files(store, reports.list_report_files(spark, folder), loading.ReportFiles(spark, folder), AS_OF, 10_000)
    assert len(written) == 1 and store.cost_lines().count() == 1
    assert "SortMergeJoin" not in written[0] and "BroadcastHashJoin" in written[0]


def test_rollup_versions_replace_touched_days_only(spark):
    store = adopt(Store.scratch(spark, "rollup-test"), dimension=compartments(spark, [{"compartment_ocid": "c"}]))
    objs = _objects(spark, [("a.csv.gz", AS_OF - timedelta(hours=5)), ("b.csv.gz", AS_OF - timedelta(hours=1))])
    raw = raw_lines(spark, [
        {**line(ChargePeriodStart="2025-01-01T00:00:00.000Z"), "object_name": "a.csv.gz", "line_no": 1},
        {**line(ChargePeriodStart="2025-01-02T00:00:00.000Z"), "object_name": "a.csv.gz", "line_no": 2},
        {**line(ChargePeriodStart="2025-01-02T00:00:00.000Z", EffectiveCost="10"), "object_name": "b.csv.gz", "line_no": 1},
    ])
    source = loading.LandedLines(raw)
    loading.load_cost_files(store, objs.where("object_name = 'a.csv.gz'"), source, AS_OF)
    before = {r.COST_DAY.day: r.DAILY_EFFECTIVECOST for r in refresh.refresh_daily_cost(store, AS_OF).collect()}
    batches = loading.load_cost_files(store, objs, source, AS_OF)
    after = {r.COST_DAY.day: r.DAILY_EFFECTIVECOST for r in refresh.update_daily_cost(store, batches, AS_OF).collect()}
    assert before == {1: 1.5, 2: 1.5} and after == {1: 1.5, 2: 11.5}
    again = {r.COST_DAY.day: r.DAILY_EFFECTIVECOST for r in refresh.update_daily_cost(store, batches, AS_OF).collect()}
    full = {r.COST_DAY.day: r.DAILY_EFFECTIVECOST for r in refresh.refresh_daily_cost(store, AS_OF).collect()}
    assert full == again == after


def test_rollup_update_reads_no_old_lines(spark):
    """An update after a move and a late charge equals a full rebuild, with the old lines out of reach."""
    moved = compartments(spark, [{"compartment_ocid": "c", "hierarchy_path": "R / old"}])
    store = adopt(Store.scratch(spark, "update-test"), dimension=moved)
    objs = _objects(spark, [("a.csv.gz", AS_OF - timedelta(hours=5)), ("b.csv.gz", AS_OF - timedelta(hours=1))])
    raw = raw_lines(spark, [
        {**line(oci_CompartmentId="c"), "object_name": "a.csv.gz", "line_no": 1},
        {**line(ChargePeriodStart=None, Tags="t"), "object_name": "a.csv.gz", "line_no": 2},
        {**line(oci_CompartmentId="c", EffectiveCost="-4"), "object_name": "b.csv.gz", "line_no": 1},
        {**line(ChargePeriodStart=None, EffectiveCost=None), "object_name": "b.csv.gz", "line_no": 2},
    ])
    source = loading.LandedLines(raw)
    loading.load_cost_files(store, objs.where("object_name = 'a.csv.gz'"), source, AS_OF)
    refresh.refresh_daily_cost(store, AS_OF)
    store.publish_dimension(compartments(spark, [{"compartment_ocid": "c", "hierarchy_path": "R / new"}]))
    batches = loading.load_cost_files(store, objs, source, AS_OF)

    class NewLinesOnly(Store):
        def cost_lines(self, batches=None):
            assert batches is not None
            return super().cost_lines(batches)

    updated = refresh.update_daily_cost(NewLinesOnly(spark, store.root), batches, AS_OF).collect()
    rebuilt = refresh.refresh_daily_cost(store, AS_OF).collect()
    assert sorted(map(repr, updated)) == sorted(map(repr, rebuilt)) and len(rebuilt) == 3
    assert {r.COMPARTMENTPATH for r in rebuilt} == {"R / new", None}


def test_failed_refresh_keeps_the_previous_dimension(spark):
    dims = compartments(spark, [{"compartment_ocid": "root", "name": "TENANCY_ROOT"}])
    store = adopt(Store.scratch(spark, "refresh-fail"), dimension=dims)

    def veto(_):
        raise ValueError("made-up veto for the test")

    with pytest.raises(ValueError):
        refresh.refresh_compartments(store, snapshot(spark, [{"id": "a", "compartment_id": "root"}]), "root", AS_OF,
                                     before_publish=veto)
    assert [r.compartment_ocid for r in store.dimension().collect()] == ["root"]
    ends = store.run_events().where(F.col("event_seq") == 2).collect()
    assert [(e.status, e.rows_loaded) for e in ends] == [("FAILED", 1)]
    refresh.refresh_compartments(store, snapshot(spark, [{"id": "a", "compartment_id": "root"}]), "root", AS_OF)
    assert sorted(r.compartment_ocid for r in store.dimension().collect()) == ["a", "root"]
