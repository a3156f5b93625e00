"""Health checks of the stored fact, the dimension and the rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.functions import charge_day, clean, is_number_text, zero_if_null
from costlake.operators.joins import bounded_broadcast
from costlake.operators.ordering import global_position
from costlake.schemas import MEASURE_COLUMNS, ROLLUP_KEYS, ROLLUP_MEASURES, ROLLUP_SCHEMA


def hierarchy_health(compartments: DataFrame) -> DataFrame:
    """Dimension size, nodes without path or level, and the deepest level."""
    return compartments.agg(
        F.count(F.lit(1)).alias("total_compartments"),
        F.count_if(F.col("hierarchy_path").isNull()).alias("missing_path"),
        F.count_if(F.col("hierarchy_level").isNull()).alias("missing_level"),
        F.max("hierarchy_level").alias("max_depth"),
    )


def hierarchy_listing(compartments: DataFrame) -> DataFrame:
    """The tree as a listing by depth, then path, then name, numbered."""
    order = [
        F.col("hierarchy_level").asc_nulls_first(),
        F.col("hierarchy_path").asc_nulls_first(),
        F.col("name").asc_nulls_last(),
        F.col("compartment_ocid").asc(),
    ]
    return global_position(compartments, order).select(
        F.col("pos").cast("int").alias("pos"), "compartment_ocid", "parent_compartment_ocid", "tenancy_ocid", "name",
        "hierarchy_level", "hierarchy_path", "lifecycle_state",
    )


def _known_ids(compartments: DataFrame, dimension_rows: int) -> DataFrame:
    ids = compartments.select(F.col("compartment_ocid").alias("_known")).distinct()
    return bounded_broadcast(ids, dimension_rows)


def _without_known(per_id: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Rows of a per-compartment table whose id is not in the dimension."""
    known = _known_ids(compartments, dimension_rows)
    return per_id.join(known, per_id["oci_CompartmentId"] == known["_known"], "left_anti")


def unmatched_cost_rows(lines: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Number of lines naming a compartment the dimension does not know."""
    named = lines.where(F.col("oci_CompartmentId").isNotNull())
    counts = named.groupBy("oci_CompartmentId").agg(F.count(F.lit(1)).alias("_n"))
    total = F.coalesce(F.sum("_n"), F.lit(0).cast("long"))
    return _without_known(counts, compartments, dimension_rows).agg(
        total.alias("cost_rows_with_no_compartment_match")
    )


def unmatched_compartment_ids(lines: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Per unknown compartment id: lines, charge day range and the effective cost on it."""
    day = charge_day("ChargePeriodStart")
    per_id = lines.where(F.col("oci_CompartmentId").isNotNull()).groupBy("oci_CompartmentId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(day).alias("first_cost_day"),
        F.max(day).alias("last_cost_day"),
        F.sum(zero_if_null("EffectiveCost")).alias("effective_cost"),
    )
    return _without_known(per_id, compartments, dimension_rows)


def reconcile_totals(lines: DataFrame, daily: DataFrame) -> DataFrame:
    """Effective cost in the raw lines and in the rollup, rounded to cents, as two rows."""
    raw = lines.agg(F.round(F.sum("EffectiveCost"), 2).cast("decimal(38,2)").alias("total_effective_cost"))
    mv = daily.agg(F.round(F.sum("DAILY_EFFECTIVECOST"), 2).cast("decimal(38,2)").alias("total_effective_cost"))
    return raw.select(F.lit("RAW_TABLE").alias("source"), "total_effective_cost").unionByName(
        mv.select(F.lit("MV").alias("source"), "total_effective_cost")
    )


def rollup_missing_paths(daily: DataFrame) -> DataFrame:
    """Rollup rows, rows without a path, and the effective cost on those rows."""
    missing = F.col("COMPARTMENTPATH").isNull()
    return daily.agg(
        F.count(F.lit(1)).alias("rollup_rows"),
        F.count_if(missing).alias("rows_missing_path"),
        F.coalesce(
            F.sum(F.when(missing, F.col("DAILY_EFFECTIVECOST"))), F.lit(0).cast("decimal(38,12)")
        ).cast("decimal(38,12)").alias("missing_path_effective_cost"),
    )


def load_coverage(raw: DataFrame) -> DataFrame:
    """Row count, charge day range, lines without a day, and lines with an unparseable number."""
    day = charge_day("ChargePeriodStart")
    bad = None
    for c in MEASURE_COLUMNS:
        v = clean(c)
        term = v.isNotNull() & ~is_number_text(v)
        bad = term if bad is None else bad | term
    return raw.agg(
        F.count(F.lit(1)).alias("target_rows"),
        F.min(day).alias("first_cost_day"),
        F.max(day).alias("last_cost_day"),
        F.count_distinct(day).alias("distinct_cost_days"),
        F.count_if(clean("ChargePeriodStart").isNull()).alias("null_cost_day_rows"),
        F.count_if(bad).alias("bad_number_rows"),
    )


def stale_compartment_names(lines: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Compartment names on lines that differ from the dimension's current name."""
    pairs = lines.groupBy("oci_CompartmentId", "oci_CompartmentName").agg(F.count(F.lit(1)).alias("lines"))
    names = bounded_broadcast(
        compartments.select(F.col("compartment_ocid").alias("_id"), F.col("name").alias("current_name")),
        dimension_rows,
    )
    joined = pairs.join(names, pairs["oci_CompartmentId"] == names["_id"], "inner")
    return joined.where(~F.col("oci_CompartmentName").eqNullSafe(F.col("current_name"))).select(
        F.col("oci_CompartmentId").alias("compartment_ocid"),
        F.col("oci_CompartmentName").alias("line_name"),
        "current_name",
        "lines",
    )


def _digest_by_day(rollup: DataFrame, name: str) -> DataFrame:
    """Per day the number of rows and an order-free sum of their hashes."""
    columns = [F.col(c) for c in ROLLUP_SCHEMA.fieldNames()]
    # The hash passes over NULLs, so which columns are NULL is hashed with them.
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    total = F.sum(F.xxhash64(*columns, nulls).cast("decimal(38,0)"))
    return rollup.groupBy("COST_DAY").agg(F.struct(F.count(F.lit(1)), total).alias(name))


def rollup_differences(stored: DataFrame, due: DataFrame) -> DataFrame:
    """Days on which the stored rollup differs from the one that is due.

    Rows match when all 18 keys are equal, NULL equal to NULL.  One row per day with
    ``missing_rows`` (due, not stored), ``surplus_rows`` (stored, not due), ``changed_rows`` (matched,
    with another sum) and both totals of the effective cost.  Digests settle the days that agree,
    and only the rows of the others are matched.
    """
    digests = _digest_by_day(stored, "s").unionByName(_digest_by_day(due, "d"), allowMissingColumns=True)
    by_day = digests.groupBy("COST_DAY").agg(F.max("s").alias("s"), F.max("d").alias("d"))
    days = [r[0] for r in by_day.where(~F.col("s").eqNullSafe(F.col("d"))).select("COST_DAY").collect()]
    known = F.col("COST_DAY").isin([d for d in days if d is not None])
    wanted = F.coalesce(known, F.lit(None in days))

    measures = [name for name, _ in ROLLUP_MEASURES]
    side = lambda df, is_due: df.where(wanted).select(*ROLLUP_KEYS, *measures, F.lit(is_due).alias("due"))
    both = side(stored, False).unionByName(side(due, True))
    of = lambda name, is_due: F.sum(F.when(F.col("due") == is_due, F.col(name)))
    matched = both.groupBy(*ROLLUP_KEYS).agg(
        F.count_if(F.col("due")).alias("n_due"),
        F.count_if(~F.col("due")).alias("n_stored"),
        F.struct(*[of(m, True).alias(m) for m in measures]).alias("d"),
        F.struct(*[of(m, False).alias(m) for m in measures]).alias("s"),
    )
    changed = (F.col("n_due") > 0) & (F.col("n_stored") > 0) & (F.col("d") != F.col("s"))
    excess = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    money = lambda name: F.coalesce(F.sum(f"{name}.DAILY_EFFECTIVECOST"), F.lit(0)).cast("decimal(38,12)")
    return matched.groupBy("COST_DAY").agg(
        excess("n_due", "n_stored").alias("missing_rows"),
        excess("n_stored", "n_due").alias("surplus_rows"),
        F.count_if(changed).alias("changed_rows"),
        money("s").alias("stored_effective_cost"),
        money("d").alias("due_effective_cost"),
    ).where("missing_rows + surplus_rows + changed_rows > 0")


def store_growth(files: DataFrame) -> DataFrame:
    """Files, bytes and versions per store table; a NULL size counts as zero."""
    size = F.coalesce("size_bytes", F.lit(0))
    in_state = lambda state: F.coalesce(F.sum(F.when(F.col("state") == state, size)), F.lit(0))
    return files.groupBy("store_table").agg(
        F.count_distinct("version").alias("versions"),
        F.count_distinct(F.when(F.col("state") == "CURRENT", F.col("version"))).alias("current_versions"),
        F.count(F.lit(1)).alias("files"),
        F.sum(size).alias("bytes"),
        in_state("CURRENT").alias("current_bytes"),
        in_state("REPLACED").alias("replaced_bytes"),
        in_state("ABANDONED").alias("abandoned_bytes"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


def stored_counts(lines: DataFrame, ledger: DataFrame, failures: DataFrame, daily: DataFrame) -> DataFrame:
    """One row: stored lines, ledger rows, failure rows (attempts) and rollup rows."""
    def tagged(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.lit(tag).alias("_t"))

    every = (
        tagged(lines, "t").unionByName(tagged(ledger, "l"))
        .unionByName(tagged(failures, "f")).unionByName(tagged(daily, "m"))
    )
    return every.agg(
        F.count_if(F.col("_t") == "t").alias("target_rows"),
        F.count_if(F.col("_t") == "l").alias("logged_files"),
        F.count_if(F.col("_t") == "f").alias("failed_files"),
        F.count_if(F.col("_t") == "m").alias("mv_rows"),
    )
