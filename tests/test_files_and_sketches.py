"""Positions, copy and repeat detection, and the approximate views, against brute force on the tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from costlake.operators import files as file_ops
from costlake.operators.lines import parsed_cost_lines
from costlake.operators.ordering import global_position
from costlake.schemas import COST_COLUMNS
from costlake.sources import tables
from tests.conftest import data_folder


def test_global_position_is_a_total_order(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 7).alias("k"), ((F.col("id") * 7919) % 1000).alias("v"), "id"
    )
    got = global_position(df, [F.col("k").asc(), F.col("v").desc(), F.col("id").asc()])
    rows = sorted(got.collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, 501))
    assert [(r.k, -r.v, r.id) for r in rows] == sorted((r.k, -r.v, r.id) for r in rows)


def test_one_day_of_rows_is_numbered_by_several_tasks(spark):
    """Rows with the same first key still spread over tasks, since the whole order decides the partition."""
    day = spark.range(0, 20_000, 1, 4).select(F.lit("2025-03-31").alias("day"), F.hash("id").alias("v"), "id")
    merge = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = global_position(day, [F.col("day").desc(), F.col("v").asc(), F.col("id").asc()])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    assert len(got.inputFiles()) > 4  # one file per task that had rows
    rows = got.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 20_001))
    assert [(r.v, r.id) for r in rows] == sorted((r.v, r.id) for r in rows)


def test_positions_of_an_empty_table(spark):
    assert global_position(spark.range(0), [F.col("id").asc()]).collect() == []


def test_failed_loads_order_puts_unknown_times_first(spark):
    folder = data_folder("odd")
    got = file_ops.failed_loads(tables.load_failures(spark, folder)).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(got) + 1))
    keys = [(r.error_time is not None, r.error_time) for r in got]
    assert all(not a[0] or (b[0] and a[1] >= b[1]) for a, b in zip(keys, keys[1:]))


def test_copies_and_repeats_match_brute_force(spark):
    folder = data_folder("odd")
    raw = tables.cost_report_lines(spark, folder)
    rows = raw.select("object_name", "line_no", *COST_COLUMNS).collect()
    content = defaultdict(Counter)
    where = defaultdict(list)
    for r in rows:
        key = tuple(r[c] for c in COST_COLUMNS)
        content[r.object_name][key] += 1
        where[key].append((r.object_name, r.line_no))
    groups = defaultdict(list)
    for name, c in content.items():
        groups[frozenset(c.items())].append(name)
    want_copies = {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}
    got_copies = {r.object_name: (r.first_object, r.group_size) for r in file_ops.copied_report_files(raw).collect()}
    assert got_copies == want_copies
    want_repeats = {min(v): (len(v), len({o for o, _ in v})) for v in where.values() if len(v) > 1}
    got_repeats = {(r.first_object, r.first_line): (r.occurrences, r.files)
                   for r in file_ops.repeated_cost_lines(raw).collect()}
    assert got_repeats == want_repeats
