"""Positions in a total order, computed without pulling every row into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlake.session import stage_table

# monotonically_increasing_id() keeps the partition above this bit and the row's place below it.
_ROW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position (bigint) of every row in the total order ``order``.

    Rows are range-partitioned on the whole order, so however many share their
    first keys they spread over many tasks.  Each partition numbers its own rows,
    and then adds the number of rows in the partitions before it: one small count
    per partition.  The ordered rows are written once, since their numbers must
    not change if a lost task runs again.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    held = stage_table(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered")
    held = held.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    counts = held.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_part = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One row per partition, so the offsets are always small enough to broadcast.
    return held.join(F.broadcast(offsets), "_part").withColumn(name, in_part + F.col("_before") + 1).drop(
        "_part", "_row", "_before"
    )


def top_n_positions(df: DataFrame, order: list[Column], n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows of the order with their 1-based position.

    The limit runs as a distributed top-n (each task keeps its best ``n``), so
    only ``n`` rows per task ever meet in the final step.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
