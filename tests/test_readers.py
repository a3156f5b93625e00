"""The page and listing readers, on small made-up files written here."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from costlake.sources import reports

UTC = timezone.utc


def test_pages_flatten_with_parent_and_positions(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # Made-up identity-API pages for the test.
    pages = {
        1: [
            {"id": "a", "compartmentId": "root", "name": "A", "description": None,
             "timeCreated": "2024-04-17T07:57:15.722955Z", "lifecycleState": "ACTIVE",
             "inactiveStatus": 0, "isAccessible": True},
            {"id": "b", "compartmentId": "a", "name": " B ", "description": "d",
             "timeCreated": "2024-01-01T00:00:00Z", "lifecycleState": "DELETED",
             "inactiveStatus": None, "isAccessible": False},
        ],
        2: [
            {"id": "a", "compartmentId": "b", "name": "A2", "description": "x",
             "timeCreated": None, "lifecycleState": "ACTIVE", "inactiveStatus": 3, "isAccessible": None},
        ],
    }
    for page, records in pages.items():
        with open(os.path.join(folder, f"page-{page:05d}.json"), "w", encoding="utf-8") as fh:
            json.dump(records, fh)
    rows = reports.read_compartment_pages(spark, folder, "ten", "eu-north-7")
    got = {(r.page_no, r.position): r for r in rows.collect()}
    assert sorted(got) == [(1, 0), (1, 1), (2, 0)]
    a1, b, a2 = got[(1, 0)], got[(1, 1)], got[(2, 0)]
    assert (a1.compartment_ocid, a1.parent_compartment_ocid, a1.is_accessible, a1.tenancy_ocid) == ("a", "root", 1, "ten")
    assert (b.name, b.is_accessible, b.inactive_status) == (" B ", 0, None)
    assert (a2.is_accessible, a2.time_created, a2.region_name) == (None, None, "eu-north-7")
    micros = rows.where(F.col("position") == 0).where(F.col("page_no") == 1).select(F.unix_micros("time_created")).first()[0]
    assert micros == int(datetime(2024, 4, 17, 7, 57, 15, 722955, tzinfo=UTC).timestamp() * 1_000_000)


def test_listing_reports_relative_names_and_times(spark):
    folder = tempfile.mkdtemp(prefix="objects-")
    when = datetime(2025, 3, 1, 12, 30, 15, 123000, tzinfo=UTC)
    names = {"billing exports/2025/a.csv.gz", "b.json", "deep/er/C.CSV.GZ", "_b.csv.gz", "deep/.c", "empty.csv.gz"}
    for name in names:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("" if name.startswith("empty") else "x")
        ns = int(when.timestamp()) * 1_000_000_000 + 123_000_000
        os.utime(path, ns=(ns, ns))
    for page_files in (2, 6, 100):
        rows = reports.list_report_files(spark, folder, page_files).select("object_name", F.unix_millis("last_modified").alias("ms"))
        assert sorted(map(tuple, rows.collect())) == [(name, int(when.timestamp() * 1000)) for name in sorted(names)]
    assert reports.list_report_files(spark, tempfile.mkdtemp(prefix="objects-")).collect() == []


@pytest.mark.parametrize(
    ("path", "root", "name"),
    [
        ("s3a://bucket/2025/a.csv.gz", "s3a://bucket", "2025/a.csv.gz"),
        ("s3a://bucket/2025/a.csv.gz", "s3a://bucket/", "2025/a.csv.gz"),
        ("s3a://bucket/it's/a.csv.gz", "s3a://bucket/it's", "a.csv.gz"),
        ("file:/data/x/data/x/a", "/data/x", "data/x/a"),
        ("file:///data/x/a", "file:/data/x/", "a"),
    ],
)
def test_names_are_relative_to_the_root(spark, path, root, name):
    row = spark.createDataFrame([(path,)], "path string").select(reports.relative_name("path", root)).first()
    assert row[0] == name


def test_reports_are_read_beside_other_files(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="reports-"), "owner's")
    os.makedirs(folder)
    # Made-up report files for the test: one field is enough, the others stay empty.
    for name in ("a.csv.gz", "b.data"):
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as fh:
            fh.write(f"header\n{name}\n")
    for name, text in (("manifest.json", "{}"), ("short", "x")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = reports.read_cost_reports(spark, folder)
    got = {tuple(r) for r in rows.select(rows.columns[0], "_source_file", "_line").collect()}
    assert got == {("a.csv.gz", "a.csv.gz", 1), ("b.data", "b.data", 1)}


def test_lines_of_a_whole_folder_stay_where_they_are_read(spark, capsys):
    """Lines are numbered per file over many batches, without a shuffle or a join of whole lines."""
    folder = tempfile.mkdtemp(prefix="reports-")
    counts = {"a.csv.gz": 25_000, "b.csv.gz": 1, "c/d.csv.gz": 12_000, "e.csv.gz": 0}
    os.makedirs(os.path.join(folder, "c"))
    for name, lines in counts.items():
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as fh:
            fh.write("header\n" + "".join(f"{i}\n" for i in range(1, lines + 1)))
    rows = reports.read_cost_reports(spark, folder)
    rows.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan
    found = rows.where(F.col(rows.columns[0]) == F.col("_line").cast("string")).groupBy("_source_file").count().collect()
    assert {r[0]: r[1] for r in found} == {name: lines for name, lines in counts.items() if lines}
    assert rows.count() == sum(counts.values())
