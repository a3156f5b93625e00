"""The daily cost rollup and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.functions import cap_utf8, charge_day, clean, utf8_bytes, zero_if_null
from costlake.operators.joins import bounded_broadcast
from costlake.schemas import (
    ROLLUP_COPIED_KEYS,
    ROLLUP_KEYS,
    ROLLUP_MEASURES,
    TAG_KEY_BYTES,
)


def charge_days(raw: DataFrame) -> DataFrame:
    """Start and end charge day of every raw line, from the first 10 characters of the period text."""
    return raw.select(
        "object_name",
        "line_no",
        charge_day("ChargePeriodStart").alias("COST_DAY"),
        charge_day("ChargePeriodEnd").alias("COST_END_DAY"),
    )


def capped_tags(raw: DataFrame, max_bytes: int = TAG_KEY_BYTES) -> DataFrame:
    """Tags of every line that has them, cut to whole characters within ``max_bytes`` UTF-8 bytes."""
    tags = clean("Tags")
    return (
        raw.select("object_name", "line_no", tags.alias("_tags"))
        .where(F.col("_tags").isNotNull())
        .select(
            "object_name",
            "line_no",
            cap_utf8("_tags", max_bytes).alias("TAGS"),
            utf8_bytes("_tags").cast("int").alias("tag_bytes"),
        )
    )


def compartment_paths(compartments: DataFrame) -> DataFrame:
    """One path per compartment key (the greatest non-NULL one), so joins cannot multiply rows."""
    return compartments.groupBy("compartment_ocid").agg(
        F.max("hierarchy_path").alias("hierarchy_path")
    )


def enrich_with_path(lines: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Left-join every typed line to its compartment's current path, one output row per line.

    ``dimension_rows`` bounds the dimension's size and decides whether it is broadcast.
    """
    paths = bounded_broadcast(compartment_paths(compartments), dimension_rows)
    return lines.join(
        paths, lines["oci_CompartmentId"] == paths["compartment_ocid"], "left"
    ).select(
        lines["_source_file"].alias("object_name"),
        lines["_line"].alias("line_no"),
        lines["oci_CompartmentId"],
        paths["hierarchy_path"].alias("COMPARTMENTPATH"),
    )


def rollup_keys(lines: DataFrame) -> DataFrame:
    """Typed lines projected to the rollup's keys (without the path) and its five measures."""
    return lines.select(
        charge_day("ChargePeriodStart").alias("COST_DAY"),
        charge_day("ChargePeriodEnd").alias("COST_END_DAY"),
        *[F.col(src).alias(key) for key, src in ROLLUP_COPIED_KEYS],
        cap_utf8("Tags", TAG_KEY_BYTES).alias("TAGS"),
        *[F.col(src).alias(name) for name, src in ROLLUP_MEASURES],
    )


def sum_measures(grouped_keys: list[str], rows: DataFrame) -> DataFrame:
    """Sum the five rollup measures per key, NULL counting as zero."""
    return rows.groupBy(*grouped_keys).agg(
        *[F.sum(zero_if_null(name)).alias(name) for name, _ in ROLLUP_MEASURES]
    )


KEYS_WITHOUT_PATH = [k for k in ROLLUP_KEYS if k != "COMPARTMENTPATH"]


def daily_cost(lines: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Daily cost rollup of typed lines: five sums per day over 18 keys, with the compartment path.

    The path is a function of the compartment id, so the lines are aggregated on
    the other 17 keys first and the (much smaller) aggregate is joined to the
    paths; the fact side is shuffled once, by the partial aggregation.
    """
    return with_paths(sum_measures(KEYS_WITHOUT_PATH, rollup_keys(lines)), compartments, dimension_rows)


def added_to(rollup: DataFrame, new_lines: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Rollup rows with the sums of new typed lines added, every row under its compartment's current path.

    Equals :func:`daily_cost` over all lines, old and new, without reading the old ones.
    """
    columns = [*KEYS_WITHOUT_PATH, *[name for name, _ in ROLLUP_MEASURES]]
    both = rollup.select(*columns).unionByName(sum_measures(KEYS_WITHOUT_PATH, rollup_keys(new_lines)).select(*columns))
    return with_paths(sum_measures(KEYS_WITHOUT_PATH, both), compartments, dimension_rows)


def with_paths(partial: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Sums per the 17 keys of the lines, completed by the compartment path to rollup rows."""
    paths = bounded_broadcast(compartment_paths(compartments), dimension_rows)
    joined = partial.join(
        paths, partial["OCI_COMPARTMENTID"] == paths["compartment_ocid"], "left"
    )
    return joined.select(
        *[
            (paths["hierarchy_path"] if k == "COMPARTMENTPATH" else partial[k]).alias(k)
            for k in ROLLUP_KEYS
        ],
        *[partial[name] for name, _ in ROLLUP_MEASURES],
    )
