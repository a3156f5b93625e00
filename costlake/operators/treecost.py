"""Cost views that follow the compartment tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlake.functions import charge_day, month_of, zero_if_null
from costlake.operators.hierarchy import Walk
from costlake.operators.joins import bounded_broadcast


def cost_by_subtree(lines: DataFrame, walked: Walk, node_rows: int) -> DataFrame:
    """Daily cost of every reached compartment including everything below it.

    Lines are first reduced to one row per (day, compartment); only that
    aggregate is fanned out to each compartment's ancestors, so the fan-out
    never touches individual lines.
    """
    per_node = (
        lines.groupBy(charge_day("ChargePeriodStart").alias("COST_DAY"), "oci_CompartmentId")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum(zero_if_null("EffectiveCost")).alias("_eff"),
            F.sum(zero_if_null("BilledCost")).alias("_billed"),
        )
    )
    chains = bounded_broadcast(
        walked.reached.select(F.col("compartment_ocid").alias("_id"), "chain"), node_rows
    )
    fanned = per_node.join(chains, per_node["oci_CompartmentId"] == chains["_id"], "inner").select(
        "COST_DAY", F.explode("chain").alias("compartment_ocid"), "_lines", "_eff", "_billed"
    )
    totals = fanned.groupBy("COST_DAY", "compartment_ocid").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_eff").alias("subtree_effective_cost"),
        F.sum("_billed").alias("subtree_billed_cost"),
    )
    paths = bounded_broadcast(walked.reached.select("compartment_ocid", "hierarchy_path"), node_rows)
    return totals.join(paths, "compartment_ocid", "inner").select(
        "COST_DAY", "compartment_ocid", "hierarchy_path", "lines",
        "subtree_effective_cost", "subtree_billed_cost",
    )


def top_level_compartment_cost(
    lines: DataFrame, walked: Walk, dimension: DataFrame, node_rows: int
) -> DataFrame:
    """Monthly cost per top-level compartment (a direct child of the root)."""
    per_node = (
        lines.withColumn("_day", charge_day("ChargePeriodStart"))
        .where(F.col("_day").isNotNull())
        .groupBy(month_of("_day").alias("month"), "oci_CompartmentId")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum(zero_if_null("EffectiveCost")).alias("_eff"),
            F.sum(zero_if_null("BilledCost")).alias("_billed"),
        )
    )
    tops = bounded_broadcast(
        walked.reached.where(F.col("hierarchy_level") >= 1).select(
            F.col("compartment_ocid").alias("_id"), F.col("chain")[1].alias("top_compartment_ocid")
        ),
        node_rows,
    )
    totals = (
        per_node.join(tops, per_node["oci_CompartmentId"] == tops["_id"], "inner")
        .groupBy("month", "top_compartment_ocid")
        .agg(
            F.sum("_lines").alias("lines"),
            F.sum("_eff").alias("effective_cost"),
            F.sum("_billed").alias("billed_cost"),
        )
    )
    names = bounded_broadcast(
        dimension.select(F.col("compartment_ocid").alias("_nid"), F.col("name").alias("top_name")), node_rows
    )
    return totals.join(names, totals["top_compartment_ocid"] == names["_nid"], "left").select(
        "month", "top_compartment_ocid", "top_name", "lines", "effective_cost", "billed_cost"
    )


def charge_back_shared_cost(
    lines: DataFrame, walked: Walk, dimension: DataFrame, node_rows: int, shared_name: str
) -> DataFrame:
    """Monthly bill of every business unit: its own cost and its part of what no unit owns.

    Business units are the top-level compartments not named ``shared_name``.  All other lines
    form a pool, which the units with a positive own cost share in proportion to it.
    Where no unit has one, the pool keeps a row without a unit, so that the bills
    of a month and currency always add up to the cost of its lines.
    """
    bill = ["month", "BillingCurrency"]
    per_node = lines.groupBy(
        month_of(charge_day("ChargePeriodStart")).alias("month"), "BillingCurrency", "oci_CompartmentId"
    ).agg(F.sum(zero_if_null("EffectiveCost")).alias("_cost"))
    names = dimension.select(F.col("compartment_ocid").alias("unit_ocid"), F.col("name").alias("unit_name"))
    below = walked.reached.where("hierarchy_level >= 1").select(
        F.col("compartment_ocid").alias("_id"), F.col("chain")[1].alias("unit_ocid")
    )
    owners = below.join(names, "unit_ocid").where(~F.col("unit_name").eqNullSafe(F.lit(shared_name)))
    owned = per_node.join(bounded_broadcast(owners, node_rows), F.col("oci_CompartmentId") == F.col("_id"), "left")
    own = owned.groupBy(*bill, "unit_ocid", "unit_name").agg(F.sum("_cost").alias("own_cost"))

    # One row per unit and bill is left, so a bill's rows fit any task.
    pays = F.col("unit_ocid").isNotNull() & (F.col("own_cost") > 0)
    whole_bill = Window.partitionBy(*bill)
    pool = F.coalesce(F.sum(F.when(F.col("unit_ocid").isNull(), F.col("own_cost"))).over(whole_bill), F.lit(0))
    own = own.withColumn("_pool", pool.cast("double")).withColumn(
        "_paying", F.sum(F.when(pays, F.col("own_cost"))).over(whole_bill).cast("double")
    )
    part = F.when(pays, F.col("_pool") * F.col("own_cost").cast("double") / F.col("_paying"))
    unowned = F.col("unit_ocid").isNull()
    return own.where(~unowned | F.col("_paying").isNull()).select(
        *bill, "unit_ocid", "unit_name",
        F.when(unowned, F.lit(0)).otherwise(F.col("own_cost")).cast("decimal(38,12)").alias("own_cost"),
        F.when(unowned, F.col("_pool")).otherwise(F.coalesce(part, F.lit(0.0))).alias("allocated_cost"),
    )


def restated_paths(lines: DataFrame, old_dim: DataFrame, new_dim: DataFrame, node_rows: int) -> DataFrame:
    """Compartments whose lines change path when ``new_dim`` replaces ``old_dim``."""
    per_id = (
        lines.where(F.col("oci_CompartmentId").isNotNull())
        .groupBy(F.col("oci_CompartmentId").alias("compartment_ocid"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(zero_if_null("EffectiveCost")).alias("effective_cost"))
    )
    old = bounded_broadcast(
        old_dim.select(F.col("compartment_ocid").alias("_o"), F.col("hierarchy_path").alias("old_path")), node_rows
    )
    new = bounded_broadcast(
        new_dim.select(F.col("compartment_ocid").alias("_n"), F.col("hierarchy_path").alias("new_path")), node_rows
    )
    joined = per_id.join(old, per_id["compartment_ocid"] == old["_o"], "left").join(
        new, per_id["compartment_ocid"] == new["_n"], "left"
    )
    return joined.where(~F.col("old_path").eqNullSafe(F.col("new_path"))).select(
        "compartment_ocid", "old_path", "new_path", "lines", "effective_cost"
    )
