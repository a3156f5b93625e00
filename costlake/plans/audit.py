"""Health and reconciliation checks over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import audit as ops
from costlake.operators import rollup as rollup_ops
from costlake.plans.common import dimension, start, typed_lines
from costlake.plans.sqlparts import DAILY_COST_BODY, TYPED_LINES, clean_sql, day_sql
from costlake.sources import tables


def _daily(spark: SparkSession, root: str) -> DataFrame:
    comps, n = dimension(spark, root)
    return rollup_ops.daily_cost(typed_lines(spark, root), comps, n)


def hierarchy_health(spark: SparkSession, root: str) -> DataFrame:
    """Dimension size, nodes without path or level, and depth."""
    start(spark)
    return ops.hierarchy_health(tables.compartments(spark, root))


def hierarchy_listing(spark: SparkSession, root: str) -> DataFrame:
    """The tree as a listing ordered by depth and path."""
    start(spark)
    return ops.hierarchy_listing(tables.compartments(spark, root))


def store_growth(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and versions per store table, to size the retention of old versions."""
    start(spark)
    return ops.store_growth(tables.store_files(spark, root))


def unmatched_cost_rows(spark: SparkSession, root: str) -> DataFrame:
    """How many lines name a compartment the dimension does not know."""
    start(spark)
    comps, n = dimension(spark, root)
    return ops.unmatched_cost_rows(typed_lines(spark, root), comps, n)


def unmatched_compartment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Unknown compartment ids on lines, with the money on them."""
    start(spark)
    comps, n = dimension(spark, root)
    return ops.unmatched_compartment_ids(typed_lines(spark, root), comps, n)


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Effective cost of the raw lines against the rollup, in cents."""
    start(spark)
    return ops.reconcile_totals(typed_lines(spark, root), _daily(spark, root))


def rollup_missing_paths(spark: SparkSession, root: str) -> DataFrame:
    """Rollup rows and money without a compartment path."""
    start(spark)
    return ops.rollup_missing_paths(_daily(spark, root))


def load_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Row count, charge day range and parse failures of the stored lines."""
    start(spark)
    return ops.load_coverage(tables.cost_report_lines(spark, root))


def stale_compartment_names(spark: SparkSession, root: str) -> DataFrame:
    """Line compartment names that differ from the dimension's current name."""
    start(spark)
    comps, n = dimension(spark, root)
    return ops.stale_compartment_names(typed_lines(spark, root), comps, n)


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines, ledger rows, failure attempts and rollup rows."""
    start(spark)
    return ops.stored_counts(
        tables.cost_report_lines(spark, root),
        tables.file_ledger(spark, root),
        tables.load_failures(spark, root),
        _daily(spark, root),
    )


HIERARCHY_HEALTH_SQL = (
    "SELECT COUNT(*) AS total_compartments, COUNT(*) FILTER (WHERE hierarchy_path IS NULL) AS missing_path, "
    "COUNT(*) FILTER (WHERE hierarchy_level IS NULL) AS missing_level, MAX(hierarchy_level) AS max_depth "
    "FROM compartments"
)

HIERARCHY_LISTING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY hierarchy_level ASC NULLS FIRST, hierarchy_path COLLATE C ASC NULLS FIRST, "
    "name COLLATE C ASC NULLS LAST, compartment_ocid COLLATE C) AS INTEGER) AS pos, compartment_ocid, "
    "parent_compartment_ocid, tenancy_ocid, name, hierarchy_level, hierarchy_path, lifecycle_state FROM compartments"
)

UNMATCHED_COST_ROWS_SQL = (
    f"WITH {TYPED_LINES} SELECT COUNT(*) AS cost_rows_with_no_compartment_match FROM typed t "
    "WHERE oci_CompartmentId IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM compartments c WHERE c.compartment_ocid = t.oci_CompartmentId)"
)

UNMATCHED_COMPARTMENT_IDS_SQL = (
    f"WITH {TYPED_LINES} SELECT oci_CompartmentId, COUNT(*) AS lines, "
    f"MIN({day_sql('ChargePeriodStart')}) AS first_cost_day, MAX({day_sql('ChargePeriodStart')}) AS last_cost_day, "
    "CAST(SUM(COALESCE(EffectiveCost, 0)) AS DECIMAL(38,12)) AS effective_cost FROM typed t "
    "WHERE oci_CompartmentId IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM compartments c WHERE c.compartment_ocid = t.oci_CompartmentId) GROUP BY oci_CompartmentId"
)

RECONCILE_TOTALS_SQL = (
    f"WITH {TYPED_LINES}, {DAILY_COST_BODY} "
    "SELECT 'RAW_TABLE' AS source, CAST(ROUND(SUM(EffectiveCost), 2) AS DECIMAL(38,2)) AS total_effective_cost FROM typed "
    "UNION ALL SELECT 'MV', CAST(ROUND(SUM(DAILY_EFFECTIVECOST), 2) AS DECIMAL(38,2)) FROM daily"
)

ROLLUP_MISSING_PATHS_SQL = (
    f"WITH {TYPED_LINES}, {DAILY_COST_BODY} SELECT COUNT(*) AS rollup_rows, "
    "COUNT(*) FILTER (WHERE COMPARTMENTPATH IS NULL) AS rows_missing_path, "
    "CAST(COALESCE(SUM(DAILY_EFFECTIVECOST) FILTER (WHERE COMPARTMENTPATH IS NULL), 0) AS DECIMAL(38,12)) "
    "AS missing_path_effective_cost FROM daily"
)

_CPS = clean_sql("ChargePeriodStart")
LOAD_COVERAGE_SQL = (
    f"SELECT COUNT(*) AS target_rows, MIN({day_sql(_CPS)}) AS first_cost_day, MAX({day_sql(_CPS)}) AS last_cost_day, "
    f"COUNT(DISTINCT {day_sql(_CPS)}) AS distinct_cost_days, COUNT(*) FILTER (WHERE {_CPS} IS NULL) AS null_cost_day_rows, "
    "COUNT(*) FILTER (WHERE "
    + " OR ".join(
        f"({clean_sql(c)} IS NOT NULL AND NOT regexp_full_match({clean_sql(c)}, "
        "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"
        for c in ("BilledCost", "EffectiveCost", "ListCost", "ListUnitPrice", "PricingQuantity",
                  "UsageQuantity", "oci_AttributedUsage", "oci_AttributedCost")
    )
    + ") AS bad_number_rows FROM cost_report_lines"
)

STORED_COUNTS_SQL = (
    f"WITH {TYPED_LINES}, {DAILY_COST_BODY} SELECT (SELECT COUNT(*) FROM cost_report_lines) AS target_rows, "
    "(SELECT COUNT(*) FROM file_ledger) AS logged_files, (SELECT COUNT(*) FROM load_failures) AS failed_files, "
    "(SELECT COUNT(*) FROM daily) AS mv_rows"
)

STALE_COMPARTMENT_NAMES_SQL = (
    f"WITH {TYPED_LINES} SELECT t.oci_CompartmentId AS compartment_ocid, t.oci_CompartmentName AS line_name, "
    "c.name AS current_name, COUNT(*) AS lines FROM typed t JOIN compartments c "
    "ON c.compartment_ocid = t.oci_CompartmentId WHERE t.oci_CompartmentName IS DISTINCT FROM c.name "
    "GROUP BY ALL"
)

_STATE_BYTES = ", ".join(
    f"COALESCE(SUM(size_bytes) FILTER (WHERE state = '{s.upper()}'), 0) AS {s}_bytes" for s in ("current", "replaced", "abandoned")
)
STORE_GROWTH_SQL = (
    "SELECT store_table, COUNT(DISTINCT version) AS versions, "
    "COUNT(DISTINCT version) FILTER (WHERE state = 'CURRENT') AS current_versions, COUNT(*) AS files, "
    f"COALESCE(SUM(size_bytes), 0) AS bytes, {_STATE_BYTES}, "
    "MIN(written_at) AS first_written, MAX(written_at) AS last_written FROM store_files GROUP BY store_table"
)
