"""Small inputs built inside tests: raw report lines, compartments and snapshot records.

Every row here is made up for the tests; none comes from a real tenancy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from costlake.schemas import COMPARTMENT_SCHEMA, COST_COLUMNS, RAW_LINE_SCHEMA

UTC = timezone.utc


def raw_lines(spark, rows: list[dict]):
    """Raw lines; each dict names some of the 49 fields (the rest NULL) plus object_name and line_no."""
    data = []
    for i, r in enumerate(rows):
        data.append(tuple([r.get("object_name", "f.csv.gz"), r.get("line_no", i + 1)] + [r.get(c) for c in COST_COLUMNS]))
    return spark.createDataFrame(data, RAW_LINE_SCHEMA)


def line(**fields) -> dict:
    base = {
        "ChargePeriodStart": "2025-01-05T10:00:00.000Z",
        "ChargePeriodEnd": "2025-01-05T11:00:00.000Z",
        "ServiceName": "COMPUTE",
        "EffectiveCost": "1.5",
        "BilledCost": "2",
        "ListCost": "3",
        "UsageQuantity": "4",
        "oci_AttributedCost": "5",
    }
    base.update(fields)
    return base


def compartments(spark, rows: list[dict]):
    """Dimension rows; each dict names some of the 13 columns."""
    defaults = {
        "tenancy_ocid": "ten",
        "lifecycle_state": "ACTIVE",
        "last_refresh_ts": datetime(2025, 3, 31, 22, tzinfo=UTC),
    }
    data = [tuple({**defaults, **r}.get(f.name) for f in COMPARTMENT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, COMPARTMENT_SCHEMA)


SNAPSHOT_DDL = (
    "page_no int, position int, id string, compartment_id string, name string, description string, "
    "time_created timestamp, lifecycle_state string, inactive_status bigint, is_accessible int"
)


def snapshot(spark, rows: list[dict]):
    defaults = {"page_no": 1, "lifecycle_state": "ACTIVE", "is_accessible": 1, "inactive_status": 0}
    cols = [c.split()[0] for c in SNAPSHOT_DDL.split(", ")]
    data = []
    for i, r in enumerate(rows):
        merged = {**defaults, "position": i, **r}
        data.append(tuple(merged.get(c) for c in cols))
    return spark.createDataFrame(data, SNAPSHOT_DDL)
