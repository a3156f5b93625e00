"""Compartment tree jobs over a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import dimension as dim_ops
from costlake.operators import hierarchy as tree_ops
from costlake.operators import treecost
from costlake.plans.common import DEFAULT_AS_OF, start, stored_tenancy, typed_lines
from costlake.plans.sqlparts import TYPED_LINES, climb_ctes, day_sql, refreshed_dimension_ctes
from costlake.schemas import DEFAULT_REGION
from costlake.sources import tables


def _walk_stored(spark: SparkSession, root: str, tenancy: str | None):
    comps = tables.compartments(spark, root)
    n = comps.count()
    tenancy = tenancy or stored_tenancy(comps)
    return comps, n, tree_ops.walk(comps, tenancy, n)


def build_hierarchy(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """Level and path of every compartment reachable from the tenancy root."""
    start(spark)
    _, _, walked = _walk_stored(spark, root, tenancy)
    return tree_ops.build_hierarchy(walked)


def apply_hierarchy(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """The dimension with freshly walked levels and paths; unreachable rows keep theirs."""
    start(spark)
    comps, n, walked = _walk_stored(spark, root, tenancy)
    return tree_ops.apply_hierarchy(comps, walked, n)


def unreachable_compartments(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """Compartments the walk cannot reach, and why."""
    start(spark)
    comps, _, walked = _walk_stored(spark, root, tenancy)
    return tree_ops.unreachable_compartments(comps, walked)


def subtree_sizes(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """Number of compartments below every reachable compartment."""
    start(spark)
    _, _, walked = _walk_stored(spark, root, tenancy)
    return tree_ops.subtree_sizes(walked)


def compartment_ancestors(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """Every reachable compartment with each of its ancestors and the distance."""
    start(spark)
    _, _, walked = _walk_stored(spark, root, tenancy)
    return tree_ops.compartment_ancestors(walked)


def cost_by_subtree(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """Daily cost of each compartment including everything below it."""
    start(spark)
    _, n, walked = _walk_stored(spark, root, tenancy)
    return treecost.cost_by_subtree(typed_lines(spark, root), walked, n)


def top_level_compartment_cost(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """Monthly cost per top-level compartment."""
    start(spark)
    comps, n, walked = _walk_stored(spark, root, tenancy)
    return treecost.top_level_compartment_cost(typed_lines(spark, root), walked, comps, n)


def charge_back_shared_cost(
    spark: SparkSession, root: str, shared_name: str = "shared-services", tenancy: str | None = None
) -> DataFrame:
    """Monthly chargeback that covers the whole invoice: each unit's own cost and its part of the shared cost."""
    start(spark)
    comps, n, walked = _walk_stored(spark, root, tenancy)
    return treecost.charge_back_shared_cost(typed_lines(spark, root), walked, comps, n, shared_name)


def upsert_compartments(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    tenancy: str | None = None,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """The dimension after merging the latest snapshot (levels and paths kept)."""
    start(spark)
    comps = tables.compartments(spark, root)
    tenancy = tenancy or stored_tenancy(comps)
    records = dim_ops.latest_records(tables.compartment_snapshot(spark, root))
    return dim_ops.upsert(comps, records, tenancy, region, as_of)


def compartments_to_delete(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """Stored compartments the snapshot no longer lists."""
    start(spark)
    comps = tables.compartments(spark, root)
    tenancy = tenancy or stored_tenancy(comps)
    snap = tables.compartment_snapshot(spark, root)
    return dim_ops.compartments_to_delete(comps, snap, tenancy, snap.count())


def compartment_changes(spark: SparkSession, root: str, tenancy: str | None = None) -> DataFrame:
    """New, gone, revived, moved and renamed compartments in the snapshot."""
    start(spark)
    comps = tables.compartments(spark, root)
    tenancy = tenancy or stored_tenancy(comps)
    return dim_ops.compartment_changes(comps, tables.compartment_snapshot(spark, root), tenancy)


def snapshot_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed more than once in the snapshot."""
    start(spark)
    return dim_ops.snapshot_duplicates(tables.compartment_snapshot(spark, root))


def refreshed(
    spark: SparkSession, root: str, as_of: datetime, tenancy: str | None, region: str
) -> tuple[DataFrame, DataFrame]:
    """(stored dimension, dimension after a refresh at ``as_of``), computed without writing."""
    comps = tables.compartments(spark, root)
    snap = tables.compartment_snapshot(spark, root)
    tenancy = tenancy or stored_tenancy(comps)
    bound = comps.count() + snap.count() + 1
    new, _ = dim_ops.refreshed_dimension(spark, comps, snap, tenancy, region, as_of, bound)
    return comps, new


def restated_paths(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    tenancy: str | None = None,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Compartments whose cost lines change path with the next refresh."""
    start(spark)
    old, new = refreshed(spark, root, as_of, tenancy, region)
    bound = old.count() + tables.compartment_snapshot(spark, root).count() + 1
    return treecost.restated_paths(typed_lines(spark, root), old, new, bound)


HIERARCHY_SQL = "WITH RECURSIVE " + climb_ctes("compartments", "(SELECT MAX(tenancy_ocid) FROM compartments)", "hier")

BUILD_HIERARCHY_SQL = (
    f"{HIERARCHY_SQL} SELECT compartment_ocid, CAST(lvl AS INTEGER) AS hierarchy_level, path AS hierarchy_path FROM hier"
)

APPLY_HIERARCHY_SQL = (
    f"{HIERARCHY_SQL} SELECT c.compartment_ocid, parent_compartment_ocid, tenancy_ocid, name, description, "
    "time_created, lifecycle_state, inactive_status, is_accessible, region_name, "
    "CASE WHEN h.compartment_ocid IS NOT NULL THEN CAST(h.lvl AS INTEGER) ELSE c.hierarchy_level END AS hierarchy_level, "
    "CASE WHEN h.compartment_ocid IS NOT NULL THEN h.path ELSE c.hierarchy_path END AS hierarchy_path, last_refresh_ts "
    "FROM compartments c LEFT JOIN hier h ON h.compartment_ocid = c.compartment_ocid"
)

SNAPSHOT_DUPLICATES_SQL = """
SELECT id, COUNT(*) AS records,
  COUNT(DISTINCT (compartment_id, name, description, time_created, lifecycle_state, inactive_status, is_accessible)) > 1
    AS differing,
  arg_max(page_no, (page_no, position)) AS last_page_no, arg_max(position, (page_no, position)) AS last_position
FROM compartment_snapshot GROUP BY id HAVING COUNT(*) >= 2
"""

_TENANCY = "(SELECT MAX(tenancy_ocid) FROM compartments)"

_ANCESTORS = f"""
anc(node, ancestor, distance) AS (
  SELECT compartment_ocid, compartment_ocid, 0 FROM hier
  UNION ALL
  SELECT a.node, c.parent_compartment_ocid, a.distance + 1
  FROM anc a JOIN compartments c ON c.compartment_ocid = a.ancestor
  WHERE a.ancestor <> {_TENANCY}
)"""

COMPARTMENT_ANCESTORS_SQL = (
    f"{HIERARCHY_SQL}, {_ANCESTORS} SELECT node AS compartment_ocid, ancestor AS ancestor_ocid, "
    "CAST(distance AS INTEGER) AS distance FROM anc"
)

SUBTREE_SIZES_SQL = (
    f"{HIERARCHY_SQL}, {_ANCESTORS} SELECT h.compartment_ocid, CAST(h.lvl AS INTEGER) AS hierarchy_level, "
    "(SELECT COUNT(*) FROM anc a WHERE a.ancestor = h.compartment_ocid AND a.distance > 0) AS descendants FROM hier h"
)

UNREACHABLE_COMPARTMENTS_SQL = f"""
{HIERARCHY_SQL},
un AS (SELECT compartment_ocid, parent_compartment_ocid FROM compartments
       WHERE compartment_ocid NOT IN (SELECT compartment_ocid FROM hier)),
up(start, cur, seen) AS (
  SELECT compartment_ocid, parent_compartment_ocid, [compartment_ocid] FROM un
  UNION ALL
  SELECT u.start, c.parent_compartment_ocid, list_append(u.seen, c.compartment_ocid)
  FROM up u JOIN compartments c ON c.compartment_ocid = u.cur
  WHERE NOT list_contains(u.seen, u.cur)
)
SELECT un.compartment_ocid, un.parent_compartment_ocid,
  CASE WHEN EXISTS (SELECT 1 FROM up WHERE up.start = un.compartment_ocid AND list_contains(up.seen, up.cur))
       THEN 'cycle' ELSE 'orphan' END AS reason
FROM un
"""

_DAY = day_sql("ChargePeriodStart")

COST_BY_SUBTREE_SQL = (
    f"{HIERARCHY_SQL}, {_ANCESTORS}, {TYPED_LINES} SELECT {_DAY} AS COST_DAY, a.ancestor AS compartment_ocid, "
    "h.path AS hierarchy_path, COUNT(*) AS lines, "
    "CAST(SUM(COALESCE(EffectiveCost, 0)) AS DECIMAL(38,12)) AS subtree_effective_cost, "
    "CAST(SUM(COALESCE(BilledCost, 0)) AS DECIMAL(38,12)) AS subtree_billed_cost "
    "FROM typed t JOIN anc a ON a.node = t.oci_CompartmentId JOIN hier h ON h.compartment_ocid = a.ancestor "
    "GROUP BY 1, 2, 3"
)

TOP_LEVEL_COMPARTMENT_COST_SQL = (
    f"{HIERARCHY_SQL}, {_ANCESTORS}, {TYPED_LINES} SELECT date_trunc('month', {_DAY})::DATE AS month, "
    "a.ancestor AS top_compartment_ocid, c.name AS top_name, COUNT(*) AS lines, "
    "CAST(SUM(COALESCE(EffectiveCost, 0)) AS DECIMAL(38,12)) AS effective_cost, "
    "CAST(SUM(COALESCE(BilledCost, 0)) AS DECIMAL(38,12)) AS billed_cost "
    "FROM typed t JOIN anc a ON a.node = t.oci_CompartmentId JOIN hier h ON h.compartment_ocid = a.ancestor "
    f"JOIN compartments c ON c.compartment_ocid = a.ancestor WHERE h.lvl = 1 AND {_DAY} IS NOT NULL GROUP BY 1, 2, 3"
)

CHARGE_BACK_SHARED_COST_SQL = f"""
{HIERARCHY_SQL}, {_ANCESTORS}, {TYPED_LINES},
owners AS (
  SELECT a.node, c.compartment_ocid AS unit_ocid, c.name AS unit_name
  FROM anc a JOIN hier h ON h.compartment_ocid = a.ancestor JOIN compartments c ON c.compartment_ocid = a.ancestor
  WHERE h.lvl = 1 AND c.name IS DISTINCT FROM 'shared-services'
),
costs AS (
  SELECT date_trunc('month', {_DAY})::DATE AS month, BillingCurrency, unit_ocid, unit_name, COALESCE(EffectiveCost, 0) AS cost
  FROM typed LEFT JOIN owners ON node = oci_CompartmentId
),
units AS (SELECT month, BillingCurrency, unit_ocid, unit_name, SUM(cost) AS own FROM costs WHERE unit_ocid IS NOT NULL GROUP BY ALL),
paying AS (SELECT month, BillingCurrency, SUM(own) AS own FROM units WHERE own > 0 GROUP BY ALL),
pools AS (SELECT month, BillingCurrency, SUM(cost) AS pool FROM costs WHERE unit_ocid IS NULL GROUP BY ALL)
SELECT u.month, u.BillingCurrency, unit_ocid, unit_name, CAST(u.own AS DECIMAL(38,12)) AS own_cost,
  CASE WHEN u.own > 0 THEN COALESCE(pool, 0)::DOUBLE * u.own::DOUBLE / p.own::DOUBLE ELSE 0 END AS allocated_cost
FROM units u
LEFT JOIN paying p ON p.month IS NOT DISTINCT FROM u.month AND p.BillingCurrency IS NOT DISTINCT FROM u.BillingCurrency
LEFT JOIN pools s ON s.month IS NOT DISTINCT FROM u.month AND s.BillingCurrency IS NOT DISTINCT FROM u.BillingCurrency
UNION ALL
SELECT month, BillingCurrency, NULL, NULL, 0, pool::DOUBLE FROM pools s WHERE NOT EXISTS (
  SELECT 1 FROM paying p WHERE p.month IS NOT DISTINCT FROM s.month AND p.BillingCurrency IS NOT DISTINCT FROM s.BillingCurrency)
"""

_KEPT_LATEST = """
kept AS (SELECT * FROM compartment_snapshot
         WHERE lifecycle_state = 'ACTIVE' AND (is_accessible IS NULL OR is_accessible <> 0)),
latest AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_no DESC, position DESC) = 1)"""

UPSERT_COMPARTMENTS_SQL = f"""
WITH {_KEPT_LATEST}
SELECT COALESCE(r.id, c.compartment_ocid) AS compartment_ocid,
  CASE WHEN r.id IS NOT NULL THEN r.compartment_id ELSE c.parent_compartment_ocid END AS parent_compartment_ocid,
  CASE WHEN r.id IS NOT NULL THEN {_TENANCY} ELSE c.tenancy_ocid END AS tenancy_ocid,
  CASE WHEN r.id IS NOT NULL THEN r.name ELSE c.name END AS name,
  CASE WHEN r.id IS NOT NULL THEN r.description ELSE c.description END AS description,
  CASE WHEN r.id IS NOT NULL THEN r.time_created ELSE c.time_created END AS time_created,
  CASE WHEN r.id IS NOT NULL THEN r.lifecycle_state ELSE c.lifecycle_state END AS lifecycle_state,
  CASE WHEN r.id IS NOT NULL THEN r.inactive_status ELSE c.inactive_status END AS inactive_status,
  CASE WHEN r.id IS NOT NULL THEN r.is_accessible ELSE c.is_accessible END AS is_accessible,
  CASE WHEN r.id IS NOT NULL THEN 'eu-north-7' ELSE c.region_name END AS region_name,
  c.hierarchy_level, c.hierarchy_path,
  CASE WHEN r.id IS NOT NULL THEN TIMESTAMPTZ '2025-04-01 00:00:00+00' ELSE c.last_refresh_ts END AS last_refresh_ts
FROM compartments c FULL OUTER JOIN latest r ON c.compartment_ocid = r.id
"""

COMPARTMENTS_TO_DELETE_SQL = f"""
WITH {_KEPT_LATEST}
SELECT compartment_ocid, name, lifecycle_state, hierarchy_path FROM compartments
WHERE compartment_ocid NOT IN (SELECT id FROM latest) AND compartment_ocid <> {_TENANCY}
  AND lifecycle_state IS NOT NULL AND lifecycle_state <> 'DELETED'
"""

COMPARTMENT_CHANGES_SQL = f"""
WITH {_KEPT_LATEST},
j AS (SELECT c.compartment_ocid AS cid, c.parent_compartment_ocid, c.name AS cname, c.lifecycle_state,
             r.id AS rid, r.compartment_id, r.name AS rname
      FROM compartments c FULL OUTER JOIN latest r ON c.compartment_ocid = r.id),
f AS (
  SELECT COALESCE(cid, rid) AS compartment_ocid,
    rid IS NOT NULL AND cid IS NULL AS is_new,
    cid IS NOT NULL AND rid IS NULL AND cid <> {_TENANCY} AND lifecycle_state IS NOT NULL
      AND lifecycle_state <> 'DELETED' AS is_gone,
    cid IS NOT NULL AND rid IS NOT NULL AND COALESCE(lifecycle_state = 'DELETED', FALSE) AS is_revived,
    cid IS NOT NULL AND rid IS NOT NULL AND parent_compartment_ocid IS DISTINCT FROM compartment_id AS moved,
    cid IS NOT NULL AND rid IS NOT NULL AND cname IS DISTINCT FROM rname AS renamed
  FROM j
)
SELECT * FROM f WHERE is_new OR is_gone OR is_revived OR moved OR renamed
"""

RESTATED_PATHS_SQL = (
    f"WITH RECURSIVE {refreshed_dimension_ctes()}, {TYPED_LINES} "
    "SELECT t.oci_CompartmentId AS compartment_ocid, o.hierarchy_path AS old_path, n.hierarchy_path AS new_path, "
    "COUNT(*) AS lines, CAST(SUM(COALESCE(EffectiveCost, 0)) AS DECIMAL(38,12)) AS effective_cost "
    "FROM typed t LEFT JOIN compartments o ON o.compartment_ocid = t.oci_CompartmentId "
    "LEFT JOIN refreshed n ON n.compartment_ocid = t.oci_CompartmentId "
    "WHERE t.oci_CompartmentId IS NOT NULL AND o.hierarchy_path IS DISTINCT FROM n.hierarchy_path GROUP BY 1, 2, 3"
)
