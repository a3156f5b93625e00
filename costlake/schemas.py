"""Column lists and types shared by every job.

The cost report layout is the open FinOps cost-and-usage export: 49 fields that
bind by position, so the order below is the file order and must not change.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 report fields, in file order.
COST_COLUMNS: tuple[str, ...] = (
    "AvailabilityZone", "BilledCost", "BillingAccountId", "BillingAccountName",
    "BillingCurrency", "BillingPeriodEnd", "BillingPeriodStart", "ChargeCategory",
    "ChargeDescription", "ChargeFrequency", "ChargePeriodEnd", "ChargePeriodStart",
    "ChargeSubcategory", "CommitmentDiscountCategory", "CommitmentDiscountId",
    "CommitmentDiscountName", "CommitmentDiscountType", "EffectiveCost", "InvoiceIssuer",
    "ListCost", "ListUnitPrice", "PricingCategory", "PricingQuantity", "PricingUnit",
    "Provider", "Publisher", "Region", "ResourceId", "ResourceName", "ResourceType",
    "ServiceCategory", "ServiceName", "SkuId", "SkuPriceId", "SubAccountId",
    "SubAccountName", "Tags", "UsageQuantity", "UsageUnit", "oci_ReferenceNumber",
    "oci_CompartmentId", "oci_CompartmentName", "oci_OverageFlag", "oci_UnitPriceOverage",
    "oci_BilledQuantityOverage", "oci_CostOverage", "oci_AttributedUsage",
    "oci_AttributedCost", "oci_BackReferenceNumber",
)

# Numeric fields, typed as exact decimals (never double: these are money).
MEASURE_COLUMNS: tuple[str, ...] = (
    "BilledCost", "EffectiveCost", "ListCost", "ListUnitPrice", "PricingQuantity",
    "UsageQuantity", "oci_AttributedUsage", "oci_AttributedCost",
)

# Billing period bounds, typed as wall-clock timestamps.
TIMESTAMP_COLUMNS: tuple[str, ...] = ("BillingPeriodEnd", "BillingPeriodStart")

# Stored column widths in UTF-8 bytes; a wider field makes the line a reject.
TAGS_WIDTH = 32767
FIELD_WIDTH = 4000

# The rollup keys tags on their first 4000 bytes.
TAG_KEY_BYTES = 4000

DECIMAL = T.DecimalType(38, 12)

# Daily rollup: 18 keys, then five sums (output name, source measure).
ROLLUP_KEYS: tuple[str, ...] = (
    "COST_DAY", "COST_END_DAY", "SERVICENAME", "SERVICECATEGORY", "REGION",
    "AVAILABILITYZONE", "RESOURCEID", "RESOURCENAME", "RESOURCETYPE", "OCI_COMPARTMENTID",
    "OCI_COMPARTMENTNAME", "COMPARTMENTPATH", "SUBACCOUNTID", "SUBACCOUNTNAME",
    "CHARGECATEGORY", "CHARGESUBCATEGORY", "BILLINGCURRENCY", "TAGS",
)
ROLLUP_MEASURES: tuple[tuple[str, str], ...] = (
    ("DAILY_EFFECTIVECOST", "EffectiveCost"),
    ("DAILY_BILLEDCOST", "BilledCost"),
    ("DAILY_LISTCOST", "ListCost"),
    ("DAILY_USAGE", "UsageQuantity"),
    ("DAILY_ATTRIBUTEDCOST", "oci_AttributedCost"),
)

# Rollup keys copied straight from a cost line field of the same meaning.
ROLLUP_COPIED_KEYS: tuple[tuple[str, str], ...] = (
    ("SERVICENAME", "ServiceName"),
    ("SERVICECATEGORY", "ServiceCategory"),
    ("REGION", "Region"),
    ("AVAILABILITYZONE", "AvailabilityZone"),
    ("RESOURCEID", "ResourceId"),
    ("RESOURCENAME", "ResourceName"),
    ("RESOURCETYPE", "ResourceType"),
    ("OCI_COMPARTMENTID", "oci_CompartmentId"),
    ("OCI_COMPARTMENTNAME", "oci_CompartmentName"),
    ("SUBACCOUNTID", "SubAccountId"),
    ("SUBACCOUNTNAME", "SubAccountName"),
    ("CHARGECATEGORY", "ChargeCategory"),
    ("CHARGESUBCATEGORY", "ChargeSubcategory"),
    ("BILLINGCURRENCY", "BillingCurrency"),
)

# The compartment dimension, 13 columns in stored order.
COMPARTMENT_COLUMNS: tuple[str, ...] = (
    "compartment_ocid", "parent_compartment_ocid", "tenancy_ocid", "name", "description",
    "time_created", "lifecycle_state", "inactive_status", "is_accessible", "region_name",
    "hierarchy_level", "hierarchy_path", "last_refresh_ts",
)

COMPARTMENT_SCHEMA = T.StructType([
    T.StructField("compartment_ocid", T.StringType()),
    T.StructField("parent_compartment_ocid", T.StringType()),
    T.StructField("tenancy_ocid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("time_created", T.TimestampType()),
    T.StructField("lifecycle_state", T.StringType()),
    T.StructField("inactive_status", T.LongType()),
    T.StructField("is_accessible", T.IntegerType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("hierarchy_level", T.IntegerType()),
    T.StructField("hierarchy_path", T.StringType()),
    T.StructField("last_refresh_ts", T.TimestampType()),
])

# Fixed attributes of the synthetic tenancy root node.
ROOT_NAME = "TENANCY_ROOT"
ROOT_DESCRIPTION = "Root tenancy node"

# Joins names in a hierarchy path.
PATH_SEPARATOR = " / "

DEFAULT_REGION = "eu-north-7"
DEFAULT_REJECT_LIMIT = 100000

# Jobs that write to the run log.
JOB_LOAD = "load_cost_files"
JOB_REFRESH = "refresh_compartments"
JOB_ROLLUP = "refresh_daily_cost"
SCHEDULED_JOBS: tuple[str, ...] = (JOB_LOAD, JOB_REFRESH, JOB_ROLLUP)

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("object_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in COST_COLUMNS]
)

RUN_EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("event_seq", T.IntegerType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("error_message", T.StringType()),
])


# Why a load sets a line aside; both are NULL for a loadable line.
REJECT_COLUMNS = (
    T.StructField("first_long_field", T.StringType()),
    T.StructField("field_bytes", T.IntegerType()),
)


def typed_line_schema(with_partitions: bool = False) -> T.StructType:
    """Schema of typed cost lines: the 49 fields, ``_source_file``, ``_line`` (and storage partitions)."""
    fields = []
    for c in COST_COLUMNS:
        if c in MEASURE_COLUMNS:
            fields.append(T.StructField(c, DECIMAL))
        elif c in TIMESTAMP_COLUMNS:
            fields.append(T.StructField(c, T.TimestampNTZType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    fields += [T.StructField("_source_file", T.StringType()), T.StructField("_line", T.LongType())]
    if with_partitions:
        fields += [T.StructField("batch_id", T.IntegerType()), T.StructField("charge_day", T.DateType())]
    return T.StructType(fields)


ROLLUP_SCHEMA = T.StructType(
    [T.StructField("COST_DAY", T.DateType()), T.StructField("COST_END_DAY", T.DateType())]
    + [T.StructField(k, T.StringType()) for k in ROLLUP_KEYS[2:]]
    + [T.StructField(m, DECIMAL) for m, _ in ROLLUP_MEASURES]
)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("first_long_field", T.StringType()),
    T.StructField("field_bytes", T.IntegerType()),
])
