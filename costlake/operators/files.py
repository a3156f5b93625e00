"""Report files, the load ledger and the failure log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.functions import charge_day, ntz_as_utc, utc_date
from costlake.operators.ordering import global_position
from costlake.schemas import COST_COLUMNS

REPORT_SUFFIX = ".csv.gz"


def window_start(as_of: datetime, days_back: float) -> datetime:
    """Earliest modification time a load with this look-back still picks up."""
    return as_of - timedelta(days=days_back)


def is_report(name_col: str = "object_name"):
    """Compressed CSV report names; the suffix test is case-sensitive."""
    return F.col(name_col).endswith(REPORT_SUFFIX)


def files_in_window(objects: DataFrame, as_of: datetime, days_back: float) -> DataFrame:
    """Report objects modified at or after ``as_of - days_back``; no upper bound."""
    cutoff = F.lit(window_start(as_of, days_back))
    return objects.where(is_report() & (F.col("last_modified") >= cutoff)).select(
        "object_name", "last_modified"
    )


def pending_files(objects: DataFrame, ledger: DataFrame, as_of: datetime, days_back: float) -> DataFrame:
    """Files in the window with no ledger row, with their position in load order (oldest first)."""
    eligible = files_in_window(objects, as_of, days_back)
    pending = eligible.join(ledger, eligible["object_name"] == ledger["filename"], "left_anti")
    ranked = global_position(pending, [F.col("last_modified").asc(), F.col("object_name").asc()], "load_rank")
    return ranked.select("object_name", "last_modified", F.col("load_rank").cast("int").alias("load_rank"))


def file_backlog(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Number of report files of any age that were never loaded."""
    reports = objects.where(is_report())
    missing = reports.join(ledger, reports["object_name"] == ledger["filename"], "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("files_not_loaded"))


def ledger_without_object(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Ledger rows whose file is no longer listed."""
    return ledger.join(objects, ledger["filename"] == objects["object_name"], "left_anti").select(
        "filename", "load_date"
    )


def failed_loads(failures: DataFrame) -> DataFrame:
    """The failure log, newest first (unknown times first), numbered."""
    order = [
        F.col("error_time").desc_nulls_first(),
        F.col("filename").asc_nulls_last(),
        F.col("error_message").asc_nulls_last(),
    ]
    return global_position(failures, order).select(F.col("pos").cast("int").alias("pos"), "filename", "error_message", "error_time")


def failing_files(failures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per failed file: attempts, first and last failure, the last error, and whether it loaded since."""
    per_file = failures.groupBy("filename").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("error_time").alias("first_error_time"),
        F.max("error_time").alias("last_error_time"),
        F.max(F.struct("error_time", "error_message")).getField("error_message").alias("last_error_message"),
    )
    loaded = ledger.select(F.col("filename").alias("_loaded")).distinct()
    return per_file.join(loaded, per_file["filename"] == loaded["_loaded"], "left").select(
        "filename", "attempts", "first_error_time", "last_error_time", "last_error_message",
        F.col("_loaded").isNotNull().alias("loaded"),
    )


def load_latency(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Seconds between landing and loading of loaded files, per UTC landing day."""
    joined = ledger.join(objects, ledger["filename"] == objects["object_name"], "inner")
    latency = F.unix_micros(ntz_as_utc("load_date")) - F.unix_micros("last_modified")
    return (
        joined.select(utc_date("last_modified").alias("landing_day"), latency.alias("_micros"))
        .groupBy("landing_day")
        .agg(
            F.count(F.lit(1)).alias("loaded_files"),
            (F.avg("_micros") / F.lit(1_000_000.0)).alias("mean_latency_seconds"),
            (F.max("_micros") / F.lit(1_000_000)).cast("bigint").alias("max_latency_seconds"),
        )
    )


def late_charge_files(raw: DataFrame, objects: DataFrame, lag_days: int) -> DataFrame:
    """Files whose earliest charge day is more than ``lag_days`` before their UTC landing day."""
    per_file = raw.groupBy("object_name").agg(
        F.min(charge_day("ChargePeriodStart")).alias("earliest_cost_day"),
        F.max(charge_day("ChargePeriodStart")).alias("latest_cost_day"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = per_file.join(objects.select("object_name", "last_modified"), "object_name")
    return joined.where(
        F.date_diff(utc_date("last_modified"), F.col("earliest_cost_day")) > F.lit(lag_days)
    ).select("object_name", "last_modified", "earliest_cost_day", "latest_cost_day", "lines")


def line_digest(fields: tuple[str, ...] = COST_COLUMNS):
    """SHA-256 of a line's raw fields, exact on NULLs.

    The fields are encoded as JSON with their names, where a NULL field is left
    out, so two lines share a digest only when every field is equal.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in fields])), 256)


def repeated_cost_lines(raw: DataFrame) -> DataFrame:
    """Line contents that occur more than once, within a file or across files.

    Lines are grouped on their digest, so only 64 characters per line cross
    the shuffle instead of all 49 fields.
    """
    return (
        raw.select("object_name", "line_no", line_digest().alias("_digest"))
        .groupBy("_digest")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("object_name").alias("files"),
            F.min(F.struct("object_name", "line_no")).alias("_first"),
        )
        .where(F.col("occurrences") >= 2)
        .select(
            F.col("_first.object_name").alias("first_object"),
            F.col("_first.line_no").alias("first_line"),
            "occurrences",
            "files",
        )
    )


def _digest_part(hexdigest, start: int):
    """A 60-bit slice of a hex digest as an exact decimal, for order-free sums."""
    return F.conv(F.substring(hexdigest, start, 15), 16, 10).cast("decimal(38,0)")


def copied_report_files(raw: DataFrame) -> DataFrame:
    """Files whose multiset of lines equals another file's, grouped, with the group's first name.

    A file's content signature is its line count and two sums of independent
    60-bit slices of its line digests: order-free, so line order and line
    numbers do not matter, and computed by partial aggregation without ever
    holding a whole file in one row.
    """
    digest = line_digest()
    signatures = (
        raw.select("object_name", digest.alias("_d"))
        .groupBy("object_name")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum(_digest_part(F.col("_d"), 1)).alias("_s1"),
            F.sum(_digest_part(F.col("_d"), 16)).alias("_s2"),
            F.sum(_digest_part(F.col("_d"), 31)).alias("_s3"),
        )
    )
    sig = ["_lines", "_s1", "_s2", "_s3"]
    groups = signatures.groupBy(*sig).agg(
        F.count(F.lit(1)).alias("group_size"), F.min("object_name").alias("first_object")
    ).where(F.col("group_size") >= 2)
    return signatures.join(groups, sig, "inner").select("object_name", "first_object", "group_size")
