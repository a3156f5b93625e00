"""Keeping the compartment dimension in step with the identity API's listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.operators.hierarchy import Walk, apply_hierarchy, walk
from costlake.operators.joins import bounded_broadcast
from costlake.schemas import COMPARTMENT_COLUMNS, COMPARTMENT_SCHEMA, ROOT_DESCRIPTION, ROOT_NAME

# Snapshot record fields, in the order they overwrite dimension attributes.
RECORD_FIELDS = (
    ("parent_compartment_ocid", "compartment_id"),
    ("name", "name"),
    ("description", "description"),
    ("time_created", "time_created"),
    ("lifecycle_state", "lifecycle_state"),
    ("inactive_status", "inactive_status"),
    ("is_accessible", "is_accessible"),
)
_SNAPSHOT_VALUE_COLUMNS = ("id", "compartment_id", "name", "description", "time_created",
                           "lifecycle_state", "inactive_status", "is_accessible")


def kept_records(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows a refresh takes: ACTIVE and not explicitly inaccessible (NULL counts as accessible)."""
    accessible = F.col("is_accessible").isNull() | (F.col("is_accessible") != 0)
    return snapshot.where((F.col("lifecycle_state") == "ACTIVE") & accessible)


def latest_records(snapshot: DataFrame) -> DataFrame:
    """One kept record per id: the last by (page_no, position), as the API pages were merged in order."""
    last = F.max(F.struct("page_no", "position", *[c for c in _SNAPSHOT_VALUE_COLUMNS if c != "id"]))
    return (
        kept_records(snapshot)
        .groupBy("id")
        .agg(last.alias("_r"))
        .select("id", *[F.col("_r." + c).alias(c) for c in _SNAPSHOT_VALUE_COLUMNS if c != "id"])
    )


def root_record(spark: SparkSession, tenancy: str, as_of: datetime) -> DataFrame:
    """The synthetic tenancy root, shaped like a snapshot record."""
    return spark.createDataFrame(
        [(tenancy, None, ROOT_NAME, ROOT_DESCRIPTION, as_of, "ACTIVE", 0, 1)],
        "id string, compartment_id string, name string, description string, time_created timestamp, "
        "lifecycle_state string, inactive_status bigint, is_accessible int",
    )


def upsert(current: DataFrame, records: DataFrame, tenancy: str, region: str, as_of: datetime) -> DataFrame:
    """Merge one record per id into the dimension.

    A record overwrites the attributes of its key as given (a NULL overwrites
    too), stamps tenancy, region and ``as_of``, and keeps the stored level and
    path; an unknown key is inserted with NULL level and path; stored keys
    without a record are unchanged.
    """
    r = records.select(*[F.col(c).alias("r_" + c) for c in _SNAPSHOT_VALUE_COLUMNS])
    joined = current.join(r, current["compartment_ocid"] == r["r_id"], "full_outer")
    has = F.col("r_id").isNotNull()
    from_record = {
        "compartment_ocid": F.coalesce(F.col("r_id"), current["compartment_ocid"]),
        "tenancy_ocid": F.lit(tenancy),
        "region_name": F.lit(region),
        "last_refresh_ts": F.lit(as_of).cast("timestamp"),
        **{dim: F.col("r_" + src) for dim, src in RECORD_FIELDS},
    }
    cols = []
    for c in COMPARTMENT_COLUMNS:
        if c == "compartment_ocid":
            cols.append(from_record[c].alias(c))
        elif c in from_record:
            cols.append(F.when(has, from_record[c]).otherwise(current[c]).alias(c))
        else:
            cols.append(current[c].alias(c))
    return joined.select(*cols).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in COMPARTMENT_SCHEMA.fields]
    )


def soft_delete(dimension: DataFrame, as_of: datetime) -> DataFrame:
    """Mark rows this refresh did not touch as DELETED (rows already DELETED or without state stay)."""
    stale = (
        (F.col("last_refresh_ts") < F.lit(as_of))
        & F.col("lifecycle_state").isNotNull()
        & (F.col("lifecycle_state") != "DELETED")
    )
    cols = []
    for c in dimension.columns:
        if c == "lifecycle_state":
            cols.append(F.when(stale, F.lit("DELETED")).otherwise(F.col(c)).alias(c))
        elif c == "last_refresh_ts":
            cols.append(F.when(stale, F.lit(as_of).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return dimension.select(*cols)


def empty_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], COMPARTMENT_SCHEMA)


def refreshed_dimension(
    spark: SparkSession,
    current: DataFrame,
    snapshot: DataFrame,
    tenancy: str,
    region: str,
    as_of: datetime,
    node_bound: int,
    delete_missing: bool = True,
) -> tuple[DataFrame, Walk]:
    """The next dimension: upsert the snapshot, then the root, rebuild levels and paths, soft-delete.

    ``node_bound`` bounds the rows of the result (stored rows plus snapshot
    rows plus the root).  Returns the new dimension and the walk over it.
    """
    latest = latest_records(snapshot).where(F.col("id") != F.lit(tenancy))
    records = latest.unionByName(root_record(spark, tenancy, as_of))
    merged = upsert(current, records, tenancy, region, as_of).checkpoint(eager=True)
    walked = walk(merged, tenancy, node_bound)
    applied = apply_hierarchy(merged, walked, node_bound)
    result = soft_delete(applied, as_of) if delete_missing else applied
    return result, walked


def compartments_to_delete(current: DataFrame, snapshot: DataFrame, tenancy: str, node_bound: int) -> DataFrame:
    """Stored, live, non-root compartments that the snapshot no longer lists."""
    ids = bounded_broadcast(latest_records(snapshot).select(F.col("id").alias("_id")), node_bound)
    live = current.where(
        (F.col("compartment_ocid") != F.lit(tenancy))
        & F.col("lifecycle_state").isNotNull()
        & (F.col("lifecycle_state") != "DELETED")
    )
    return live.join(ids, live["compartment_ocid"] == ids["_id"], "left_anti").select(
        "compartment_ocid", "name", "lifecycle_state", "hierarchy_path"
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def compartment_changes(current: DataFrame, snapshot: DataFrame, tenancy: str) -> DataFrame:
    """Per key the snapshot changes: new, gone, revived, moved or renamed."""
    r = latest_records(snapshot).select(
        F.col("id").alias("_id"), F.col("compartment_id").alias("_parent"), F.col("name").alias("_name")
    )
    c = current.select("compartment_ocid", "parent_compartment_ocid", "name", "lifecycle_state")
    joined = c.join(r, c["compartment_ocid"] == r["_id"], "full_outer")
    stored = F.col("compartment_ocid").isNotNull()
    listed = F.col("_id").isNotNull()
    both = stored & listed
    state = F.col("lifecycle_state")
    flags = joined.select(
        F.coalesce(F.col("compartment_ocid"), F.col("_id")).alias("compartment_ocid"),
        (listed & ~stored).alias("is_new"),
        (
            stored & ~listed & (F.col("compartment_ocid") != F.lit(tenancy))
            & state.isNotNull() & (state != "DELETED")
        ).alias("is_gone"),
        (stored & listed & F.coalesce(state == "DELETED", F.lit(False))).alias("is_revived"),
        (both & _differs(F.col("parent_compartment_ocid"), F.col("_parent"))).alias("moved"),
        (both & _differs(F.col("name"), F.col("_name"))).alias("renamed"),
    )
    return flags.where(
        F.col("is_new") | F.col("is_gone") | F.col("is_revived") | F.col("moved") | F.col("renamed")
    )


def snapshot_duplicates(snapshot: DataFrame) -> DataFrame:
    """Ids listed more than once in a snapshot, whether the copies differ, and which one is last."""
    values = F.struct(*[F.col(c) for c in _SNAPSHOT_VALUE_COLUMNS if c != "id"])
    grouped = snapshot.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
        F.max(F.struct("page_no", "position")).alias("_last"),
    )
    return grouped.where(F.col("records") >= 2).select(
        "id",
        "records",
        _differs(F.col("_lo"), F.col("_hi")).alias("differing"),
        F.col("_last.page_no").alias("last_page_no"),
        F.col("_last.position").alias("last_position"),
    )
