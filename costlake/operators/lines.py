"""Typing raw report lines, and finding the lines a load rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.functions import clean, parse_billing_timestamp, parse_decimal, utf8_bytes
from costlake.schemas import (
    COST_COLUMNS,
    FIELD_WIDTH,
    MEASURE_COLUMNS,
    TAGS_WIDTH,
    TIMESTAMP_COLUMNS,
)


def field_width(name: str) -> int:
    """Declared width of a report field in UTF-8 bytes."""
    return TAGS_WIDTH if name == "Tags" else FIELD_WIDTH


def typed_field(name: str, cleaned: Column) -> Column:
    """Typed value of one cleaned field: decimals, billing timestamps, or text."""
    if name in MEASURE_COLUMNS:
        return parse_decimal(cleaned)
    if name in TIMESTAMP_COLUMNS:
        return parse_billing_timestamp(cleaned)
    return cleaned


def parsed_cost_lines(raw: DataFrame, *extra: str) -> DataFrame:
    """Type raw report lines (``object_name``, ``line_no`` and the 49 text fields).

    Every field is trimmed of spaces and tabs and a blank becomes NULL; the eight
    measures become decimal(38,12) and the two billing period bounds wall-clock
    timestamps, and a value that does not parse becomes NULL while the line stays.
    Returns the 49 typed fields, ``_source_file``, ``_line`` and any ``extra`` columns as they are.
    """
    # Trimmed in a step of its own, as typing a field looks at its text many times.
    trimmed = raw.select(*[clean(c).alias(c) for c in COST_COLUMNS], "object_name", "line_no", *extra)
    return trimmed.select(
        *[typed_field(c, F.col(c)).alias(c) for c in COST_COLUMNS],
        F.col("object_name").alias("_source_file"),
        F.col("line_no").alias("_line"),
        *extra,
    )


def _trimmed_bytes_if_long(name: str) -> Column:
    """Trimmed UTF-8 length of a field whose raw text exceeds its width, else NULL.

    Trimming only shortens, so the common short field is settled by one length check.
    """
    raw = F.col(name)
    return F.when(utf8_bytes(raw) > field_width(name), utf8_bytes(F.btrim(raw, F.lit(" \t"))))


def reject_reason(fields: tuple[str, ...] = COST_COLUMNS) -> tuple[Column, Column]:
    """(first over-wide field name, its trimmed byte length), both NULL for a loadable line."""
    over = [(c, _trimmed_bytes_if_long(c)) for c in fields]
    name = F.coalesce(*[F.when(n > field_width(c), F.lit(c)) for c, n in over])
    size = F.coalesce(*[F.when(n > field_width(c), n) for c, n in over])
    return name, size.cast("int")


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Raw lines with ``first_long_field`` and ``field_bytes`` (NULL when the line loads)."""
    name, size = reject_reason()
    return raw.withColumn("first_long_field", name).withColumn("field_bytes", size)


def rejected_cost_lines(raw: DataFrame) -> DataFrame:
    """Lines with a field wider than its column, with the first such field and its size."""
    return (
        with_reject_reason(raw)
        .where(F.col("first_long_field").isNotNull())
        .select("object_name", "line_no", "first_long_field", "field_bytes")
    )


def reject_limit_failures(raw: DataFrame, reject_limit: int) -> DataFrame:
    """Per file with rejected lines: how many, and whether that is over the reject limit."""
    return (
        rejected_cost_lines(raw)
        .groupBy("object_name")
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
        .withColumn("fails", F.col("rejected_lines") > F.lit(reject_limit))
    )
