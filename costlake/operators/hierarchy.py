"""Walking the compartment tree down from the tenancy root.

Each node points at one parent.  The walk gives every node reachable from the
root its depth, its path of names and its chain of ancestor ids; nodes it
cannot reach are classed as orphans (the chain ends at a NULL or unknown
parent) or as caught in a cycle.

Instead of one join per tree level, the walk uses pointer jumping: in every
round each unresolved node jumps to its current ancestor's ancestor, so a tree
of depth D resolves in about log2(D) rounds of one small self-join each.  The
state is checkpointed between rounds, which keeps the plan (and the lineage
to recompute after a lost executor) one round long.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.operators.joins import bounded_broadcast
from costlake.schemas import PATH_SEPARATOR

OPEN, REACHED, ORPHAN, CYCLE = "open", "reached", "orphan", "cycle"


@dataclass
class Walk:
    """Outcome of a walk: ``nodes`` has one row per node with its status.

    Columns: ``compartment_ocid``, ``status`` (reached, orphan or cycle),
    ``hierarchy_level``, ``hierarchy_path`` and ``chain`` (ancestor ids from
    the root down to the node itself), the last three NULL unless reached.
    """

    nodes: DataFrame

    @property
    def reached(self) -> DataFrame:
        return self.nodes.where(F.col("status") == REACHED).select(
            "compartment_ocid", "hierarchy_level", "hierarchy_path", "chain"
        )

    @property
    def unreached(self) -> DataFrame:
        return self.nodes.where(F.col("status") != REACHED).select("compartment_ocid", "status")


def _join_path(left: Column, right: Column) -> Column:
    """``left / right`` where a NULL side counts as empty text."""
    return F.concat(F.coalesce(left, F.lit("")), F.lit(PATH_SEPARATOR), F.coalesce(right, F.lit("")))


def _initial_state(nodes: DataFrame, root_id: str) -> DataFrame:
    is_root = F.col("compartment_ocid") == F.lit(root_id)
    parent = F.col("parent_compartment_ocid")
    return nodes.select(
        "compartment_ocid",
        F.when(is_root, F.lit(REACHED)).when(parent.isNull(), F.lit(ORPHAN)).otherwise(F.lit(OPEN)).alias("status"),
        F.when(~is_root, parent).alias("anc"),
        F.lit(1).alias("dist"),
        F.coalesce(F.col("name"), F.lit("")).alias("seg"),
        F.array(F.col("compartment_ocid")).alias("seg_chain"),
        F.when(is_root, F.lit(0)).alias("hierarchy_level"),
        F.when(is_root, F.col("name")).alias("hierarchy_path"),
        F.when(is_root, F.array(F.col("compartment_ocid"))).alias("chain"),
    )


def _jump(state: DataFrame, node_rows: int) -> DataFrame:
    """One round: every open node looks at its ancestor's state from the previous round."""
    t = bounded_broadcast(
        state.select(*[F.col(c).alias("t_" + c) for c in state.columns]), node_rows
    )
    s = state
    joined = s.join(t, (s["status"] == OPEN) & (s["anc"] == t["t_compartment_ocid"]), "left")
    is_open = F.col("status") == OPEN
    t_status = F.col("t_status")
    missing = is_open & F.col("t_compartment_ocid").isNull()
    via_reached = is_open & (t_status == REACHED)
    via_open = is_open & (t_status == OPEN)
    status = (
        F.when(missing, F.lit(ORPHAN))
        .when(is_open, t_status)
        .otherwise(F.col("status"))
    )
    return joined.select(
        "compartment_ocid",
        status.alias("status"),
        F.when(via_open, F.col("t_anc")).otherwise(F.col("anc")).alias("anc"),
        F.when(via_open, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
        F.when(via_open, F.concat(F.col("t_seg"), F.lit(PATH_SEPARATOR), F.col("seg")))
        .otherwise(F.col("seg")).alias("seg"),
        F.when(via_open, F.concat(F.col("t_seg_chain"), F.col("seg_chain")))
        .otherwise(F.col("seg_chain")).alias("seg_chain"),
        F.when(via_reached, F.col("t_hierarchy_level") + F.col("dist"))
        .otherwise(F.col("hierarchy_level")).alias("hierarchy_level"),
        F.when(via_reached, _join_path(F.col("t_hierarchy_path"), F.col("seg")))
        .otherwise(F.col("hierarchy_path")).alias("hierarchy_path"),
        F.when(via_reached, F.concat(F.col("t_chain"), F.col("seg_chain")))
        .otherwise(F.col("chain")).alias("chain"),
    )


def walk(nodes: DataFrame, root_id: str, node_rows: int) -> Walk:
    """Walk ``nodes`` (``compartment_ocid``, ``parent_compartment_ocid``, ``name``; unique ids) from ``root_id``.

    ``node_rows`` bounds the node count and decides whether the state is
    broadcast in each round.  Rounds stop when no node is open, or when a round
    resolves nothing: every chain that ends somewhere covers all distances up to
    its end, so such a round proves the open nodes lie in or below cycles.
    """
    state = _initial_state(nodes, root_id).checkpoint(eager=True)
    open_count = state.where(F.col("status") == OPEN).count()
    while open_count:
        nxt = _jump(state, node_rows).checkpoint(eager=True)
        still_open = nxt.where(F.col("status") == OPEN).count()
        state = nxt
        if still_open == open_count:
            break
        open_count = still_open
    final = state.select(
        "compartment_ocid",
        F.when(F.col("status") == OPEN, F.lit(CYCLE)).otherwise(F.col("status")).alias("status"),
        F.col("hierarchy_level").cast("int").alias("hierarchy_level"),
        "hierarchy_path",
        "chain",
    )
    return Walk(final)


def build_hierarchy(walked: Walk) -> DataFrame:
    """Reached nodes with their level and path."""
    return walked.reached.select("compartment_ocid", "hierarchy_level", "hierarchy_path")


def apply_hierarchy(dimension: DataFrame, walked: Walk, node_rows: int) -> DataFrame:
    """Dimension rows with walked level and path where reached; other rows keep theirs."""
    reached = bounded_broadcast(
        walked.reached.select(
            F.col("compartment_ocid").alias("_id"),
            F.col("hierarchy_level").alias("_level"),
            F.col("hierarchy_path").alias("_path"),
        ),
        node_rows,
    )
    joined = dimension.join(reached, dimension["compartment_ocid"] == reached["_id"], "left")
    hit = F.col("_id").isNotNull()
    cols = []
    for c in dimension.columns:
        if c == "hierarchy_level":
            cols.append(F.when(hit, F.col("_level")).otherwise(F.col(c)).alias(c))
        elif c == "hierarchy_path":
            cols.append(F.when(hit, F.col("_path")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(dimension[c])
    return joined.select(*cols)


def unreachable_compartments(dimension: DataFrame, walked: Walk) -> DataFrame:
    """Nodes the walk cannot reach, with their parent and why: orphan or cycle."""
    un = walked.unreached
    return dimension.join(un, "compartment_ocid", "inner").select(
        "compartment_ocid", "parent_compartment_ocid", F.col("status").alias("reason")
    )


def compartment_ancestors(walked: Walk) -> DataFrame:
    """Every reached node paired with each node on its chain from the root, itself included."""
    return walked.reached.select(
        "compartment_ocid", "hierarchy_level", F.posexplode("chain").alias("_i", "ancestor_ocid")
    ).select(
        "compartment_ocid",
        "ancestor_ocid",
        (F.col("hierarchy_level") - F.col("_i")).cast("int").alias("distance"),
    )


def subtree_sizes(walked: Walk) -> DataFrame:
    """Number of reached nodes below every reached node, at any depth."""
    below = (
        compartment_ancestors(walked)
        .where(F.col("distance") > 0)
        .groupBy(F.col("ancestor_ocid").alias("_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    reached = walked.reached
    return reached.join(below, reached["compartment_ocid"] == below["_id"], "left").select(
        "compartment_ocid", "hierarchy_level", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("descendants")
    )
