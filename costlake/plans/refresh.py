"""Stateful jobs over a store: dimension refresh, rollup rebuilds, the hourly cycle and first deployment."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.functions import charge_day, zero_if_null
from costlake.operators import dimension as dim_ops
from costlake.operators.audit import rollup_differences
from costlake.operators.joins import bounded_broadcast
from costlake.operators.rollup import added_to, daily_cost
from costlake.plans.loading import LineSource, load_cost_files
from costlake.plans.runlog import logged_run
from costlake.plans.store import REMOVED_BROADCAST_LIMIT, Store, collect_days, days_filter
from costlake.schemas import DEFAULT_REGION, DEFAULT_REJECT_LIMIT, JOB_REFRESH, JOB_ROLLUP
from costlake.session import stage_table
from costlake.sources.reports import as_snapshot, read_compartment_pages


def refresh_compartments(
    store: Store,
    snapshot: DataFrame | Callable[[], DataFrame],
    tenancy: str,
    as_of: datetime,
    region: str = DEFAULT_REGION,
    before_publish: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """All-or-nothing refresh of the dimension from an API snapshot, bracketed by run-log events.

    The next dimension is computed from the current one and the snapshot and
    written as a new version; until that write finishes the previous version
    stays current, so a failure at any step leaves it intact.  The failure is
    logged as FAILED and raised again.  ``before_publish`` sees the new
    dimension just before it is written (for checks that veto a refresh).  A
    ``snapshot`` given as a function is read within the run, so that its failure is logged too.
    """
    with logged_run(store, JOB_REFRESH, as_of) as run:
        if callable(snapshot):
            snapshot = snapshot()
        current = store.dimension()
        run.rows_loaded = dim_ops.kept_records(snapshot).count()
        bound = current.count() + snapshot.count() + 1
        new, _ = dim_ops.refreshed_dimension(store.spark, current, snapshot, tenancy, region, as_of, bound)
        new = new.checkpoint(eager=True)
        if before_publish is not None:
            before_publish(new)
        store.publish_dimension(new)
    return store.dimension()


def refresh_from_api_pages(
    store: Store, pages: str, tenancy: str, as_of: datetime, region: str = DEFAULT_REGION
) -> DataFrame:
    """Refresh the dimension from the identity-API pages landed in the folder ``pages``.

    Every page is read in full before anything is compared with the dimension.  If one is
    damaged the run fails and the dimension stays as it was, since the compartments of a lost
    page would otherwise count as gone and be marked deleted.
    """

    def read_all() -> DataFrame:
        return stage_table(as_snapshot(read_compartment_pages(store.spark, pages, tenancy, region, strict=True)), "pages")

    return refresh_compartments(store, read_all, tenancy, as_of, region)


def _dimension_bound(store: Store) -> tuple[DataFrame, int]:
    dim = store.dimension()
    return dim, dim.count()


def refresh_daily_cost(store: Store, as_of: datetime) -> DataFrame:
    """Rebuild the whole rollup from all stored lines and the current dimension, as a new version."""
    with logged_run(store, JOB_ROLLUP, as_of) as run:
        dim, n = _dimension_bound(store)
        batches = store.committed_batches()
        v = store.publish_rollup(daily_cost(store.cost_lines(), dim, n), None, full=True, batches=batches)
        run.rows_loaded = store.rollup_version_rows(v)
    return store.daily_cost()


def update_daily_cost(store: Store, batches: list[int], as_of: datetime) -> DataFrame:
    """Add the lines of ``batches`` to the stored rollup's days that they touch.

    Only the new lines and the rollup rows of those days are read.  The touched
    days (at most one per calendar day) become a partition filter on the stored
    rollup.  Batches that the rollup already counts are passed over, so a repeated
    update, for example after a crash, changes nothing.
    """
    with logged_run(store, JOB_ROLLUP, as_of) as run:
        stored = store.daily_cost()
        if stored is None:
            raise RuntimeError("no full rollup to update; run refresh_daily_cost first")
        batches = sorted(set(batches) - store.counted_batches())
        if not batches:
            run.rows_loaded = 0
            return stored
        new_lines = store.cost_lines(batches)
        touched = new_lines.select(charge_day("ChargePeriodStart").alias("COST_DAY")).distinct()
        days = collect_days(touched)
        dim, n = _dimension_bound(store)
        touched_days = store.spark.createDataFrame([(d,) for d in days], "COST_DAY date")
        rows = added_to(stored.where(days_filter("COST_DAY", days)), new_lines, dim, n)
        v = store.publish_rollup(rows, touched_days, full=False, batches=batches)
        run.rows_loaded = store.rollup_version_rows(v)
    return store.daily_cost()


def audit_stored_rollup(store: Store) -> DataFrame:
    """Compare the rollup as stored with what the stored lines and current paths now call for.

    One row per day with any difference; see :func:`costlake.operators.audit.rollup_differences`.
    Nothing in the store changes.
    """
    stored = store.daily_cost()
    if stored is None:
        raise RuntimeError("no stored rollup to audit; run refresh_daily_cost first")
    dim, n = _dimension_bound(store)
    due = stage_table(daily_cost(store.cost_lines(), dim, n), "due-rollup")
    return rollup_differences(stored, due)


def remove_files(store: Store, files: DataFrame, as_of: datetime) -> DataFrame:
    """Take the lines of ``files`` (``filename``) out of the stored fact and rebuild the days they touch.

    The files stay in the ledger, so no load brings them back.  Readers see the fact and the
    rollup change at the same moment, when the new rollup version is complete.  Returns, per day
    that loses lines, ``COST_DAY, lines_removed, effective_before, effective_after``; files
    without stored lines change nothing.
    """
    with logged_run(store, JOB_ROLLUP, as_of) as run:
        files = stage_table(files.select("filename").distinct(), "files-to-remove")
        names = bounded_broadcast(files, files.count(), REMOVED_BROADCAST_LIMIT)
        lines, batches = store.cost_lines(), store.committed_batches()
        marked = lines.join(names, lines["_source_file"] == names["filename"], "left")
        gone = F.col("filename").isNotNull()
        money = lambda rows: F.coalesce(F.sum(F.when(rows, zero_if_null("EffectiveCost"))), F.lit(0)).cast("decimal(38,12)")
        per_day = marked.groupBy(charge_day("ChargePeriodStart").alias("COST_DAY")).agg(
            F.count_if(gone).alias("lines_removed"), money(F.lit(True)).alias("effective_before"), money(~gone).alias("effective_after")
        )
        report = stage_table(per_day.where("lines_removed > 0"), "removed-by-day")
        days = collect_days(report)
        run.rows_loaded = 0
        if days:
            full = store.daily_cost() is None
            left = lines.join(names, lines["_source_file"] == names["filename"], "left_anti")
            if not full:
                left = left.where(days_filter("charge_day", days))
            dim, n = _dimension_bound(store)
            touched = None if full else report.select("COST_DAY")
            v = store.publish_rollup(daily_cost(left, dim, n), touched, full, batches if full else None, removed=files)
            run.rows_loaded = store.rollup_version_rows(v)
    return report


def scheduled_cycle(
    store: Store,
    objects: DataFrame,
    source: LineSource,
    snapshot: DataFrame,
    tenancy: str,
    as_of: datetime,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """The hourly entry point: incremental load, dimension refresh, full rollup rebuild.

    A file that fails to load is logged and retried next hour; it does not
    stop the cycle.
    """
    load_cost_files(store, objects, source, as_of, days_back=1)
    refresh_compartments(store, snapshot, tenancy, as_of, region)
    return refresh_daily_cost(store, as_of)


def first_deployment(
    store: Store,
    objects: DataFrame,
    source: LineSource,
    snapshot: DataFrame,
    tenancy: str,
    as_of: datetime,
    region: str = DEFAULT_REGION,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
) -> DataFrame:
    """Start from an empty store: build the tree, a one-day trial load, the 90-day backfill, then the rollup."""
    refresh_compartments(store, snapshot, tenancy, as_of, region)
    load_cost_files(store, objects, source, as_of, days_back=1, reject_limit=reject_limit)
    load_cost_files(store, objects, source, as_of, days_back=90, reject_limit=reject_limit)
    return refresh_daily_cost(store, as_of)

