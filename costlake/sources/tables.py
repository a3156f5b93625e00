"""Read the named Parquet tables of a billing data folder.

A folder holds one ``<name>.parquet`` per table: the raw report lines, the
object listing, the load ledger and failure log, the compartment dimension and
its latest API snapshot, and the job run events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "cost_report_lines", "report_objects", "file_ledger", "load_failures",
    "compartments", "compartment_snapshot", "job_runs", "store_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def cost_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw report lines."""
    return read_table(spark, root, "cost_report_lines")


def report_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_objects")


def file_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_ledger")


def load_failures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_failures")


def compartments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "compartments")


def compartment_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "compartment_snapshot")


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")


def store_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_files")
