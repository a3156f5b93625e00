"""Adopting existing state into a new store.

A team moving onto this store brings what it already has: the ledger of
loaded files, the failure log, the compartment dimension, the lines already
loaded and the run log.  Adoption writes them as the store's first batch and
versions, so later loads, refreshes and rebuilds continue from that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.operators.lines import parsed_cost_lines, with_reject_reason
from costlake.plans.loading import storable
from costlake.plans.store import LEDGER_SCHEMA, Store

ADOPTED_BATCH = 0


def adopt(
    store: Store,
    *,
    ledger: DataFrame | None = None,
    failures: DataFrame | None = None,
    dimension: DataFrame | None = None,
    typed_lines: DataFrame | None = None,
    lines_in_place: DataFrame | None = None,
    run_events: DataFrame | None = None,
) -> Store:
    """Write existing state as the store's starting point (batch 0 and version 1).

    ``typed_lines`` are copied into the store, ``lines_in_place`` are read where they lie.
    """
    if lines_in_place is not None:
        store.lines_in_place = storable(lines_in_place)
    if typed_lines is not None:
        store.write_fact(ADOPTED_BATCH, storable(typed_lines))
    if failures is not None:
        store.write_failures(ADOPTED_BATCH, failures)
    if dimension is not None:
        store.publish_dimension(dimension)
    if run_events is not None:
        store.append_run_event(run_events)
    if ledger is None:
        ledger = store.spark.createDataFrame([], LEDGER_SCHEMA)
    store.commit_ledger(ADOPTED_BATCH, ledger)
    return store


def lines_of_ledger_files(raw: DataFrame, ledger: DataFrame, drop_rejected: bool) -> DataFrame:
    """Typed lines of the files the ledger names, optionally without the lines a load rejects."""
    files = ledger.select(F.col("filename").alias("object_name"))
    lines = raw.join(files, "object_name", "left_semi")
    if drop_rejected:
        lines = with_reject_reason(lines).where(F.col("first_long_field").isNull()).drop(
            "first_long_field", "field_bytes"
        )
    return parsed_cost_lines(lines)
