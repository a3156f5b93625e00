"""Shared inputs of the table jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from costlake.operators.lines import parsed_cost_lines
from costlake.session import checkpoint_root, pin_utc
from costlake.sources import tables

# Default clock of the billing folder: loads and refreshes run "now" at this instant.
DEFAULT_AS_OF = datetime(2025, 4, 1, 0, 0, 0, tzinfo=timezone.utc)


def start(spark: SparkSession) -> None:
    """Per-job session set-up: UTC, and the shared folder for checkpoints and stores."""
    pin_utc(spark)
    checkpoint_root(spark)


def typed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw report line of the folder, typed."""
    return parsed_cost_lines(tables.cost_report_lines(spark, root))


def dimension(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The stored compartment dimension and its row count (which bounds any broadcast of it)."""
    comps = tables.compartments(spark, root)
    return comps, comps.count()


def stored_tenancy(compartments: DataFrame) -> str:
    """The tenancy id recorded in the dimension (a single value per tenancy)."""
    row = compartments.where("tenancy_ocid IS NOT NULL").agg({"tenancy_ocid": "max"}).first()
    if row is None or row[0] is None:
        raise ValueError("the compartment dimension names no tenancy")
    return row[0]
