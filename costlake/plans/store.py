"""A persistent store of cost lines, ledgers, the dimension, the rollup and the run log.

Every write creates a new directory and nothing is ever overwritten or
deleted, so a crashed or failed job leaves the previous state readable:

* ``cost_lines/batch_id=N/rejected=R/charge_day=D/``  typed lines read by batch N, rejected ones apart
* ``quarantine/batch_id=N/``               rejected lines with file, line number and reason
* ``file_ledger/batch_id=N/``              files loaded by batch N; its success marker commits batch N
* ``load_failures/batch_id=N/``            failed load attempts of batch N
* ``compartments/v=N/``                    full versions of the dimension
* ``daily_cost/rows/v=N/COST_DAY=D/``      rollup rows of the days version N computed
* ``daily_cost/days/v=N/``                 the days version N covers (all days for a full rebuild)
* ``daily_cost/kind/v=N/``                 whether version N is a full rebuild
* ``removed_files/v=N/``                   files whose lines left the fact with rollup version N
* ``run_log/``                             append-only run events

Lines of a batch are visible only once the batch's ledger is committed, so
a crash between the two writes can never expose lines without their ledger
rows, and a retry takes a fresh batch id.  Lines of removed files leave the fact
at the moment the rollup version without them becomes visible.  The current dimension is its
highest committed version; the current rollup takes, for every day, the
newest committed version covering it since the last full rebuild.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.schemas import (
    COMPARTMENT_SCHEMA,
    QUARANTINE_SCHEMA,
    REJECT_COLUMNS,
    ROLLUP_SCHEMA,
    RUN_EVENT_SCHEMA,
    typed_line_schema,
)
from costlake.operators.joins import bounded_broadcast
from costlake.session import checkpoint_root, wide_rows
from costlake.sources import fs

FACT = "cost_lines"
QUARANTINE = "quarantine"
LEDGER = "file_ledger"
FAILURES = "load_failures"
DIMENSION = "compartments"
ROLLUP = "daily_cost"
RUN_LOG = "run_log"
REMOVED = "removed_files"

# Names of removed files that a read of the fact still broadcasts.
REMOVED_BROADCAST_LIMIT = 100_000

LEDGER_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("load_date", T.TimestampNTZType()),
])
FAILURE_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("error_time", T.TimestampNTZType()),
])


def _numbered(names: list[str], key: str) -> list[int]:
    out = []
    for n in names:
        if n.startswith(key + "="):
            try:
                out.append(int(n.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


class Store:
    """Tables of one billing store under ``root``; one writer at a time.

    ``lines_in_place`` are typed lines kept elsewhere that belong to the fact.  They are read where
    they lie, column by column as a job needs them, and never copied; ``charge_day`` comes with them.
    """

    def __init__(self, spark: SparkSession, root: str, lines_in_place: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines_in_place = lines_in_place
        self.step_ends: dict[datetime, datetime] = {}  # when the last step of each cycle ended, by its clock

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Store":
        """A new, empty store under the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/stores/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # Batches of the append-only tables.

    def _batches(self, table: str, committed_only: bool) -> list[int]:
        ids = _numbered(fs.child_dirs(self.spark, self.path(table)), "batch_id")
        if committed_only:
            ids = [i for i in ids if fs.committed(self.spark, self.path(table, f"batch_id={i}"))]
        return ids

    def committed_batches(self) -> list[int]:
        """Batches whose ledger write finished: their lines are part of the fact."""
        return self._batches(LEDGER, committed_only=True)

    def next_batch_id(self) -> int:
        """A batch id no table has used, committed or not."""
        used = [b for t in (FACT, QUARANTINE, LEDGER, FAILURES) for b in self._batches(t, False)]
        return max(used, default=-1) + 1

    def _read_batches(self, table: str, schema: T.StructType, batches: list[int]) -> DataFrame:
        paths = [self.path(table, f"batch_id={b}") for b in batches]
        paths = [p for p in paths if fs.exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _chosen(self, table: str, batches: list[int] | None) -> list[int]:
        done = self._batches(table, committed_only=True)
        return done if batches is None else [b for b in done if b in set(batches)]

    def ledger(self, batches: list[int] | None = None) -> DataFrame:
        """Loaded files (``filename``, ``load_date``) of committed batches (all of them, or the given ones)."""
        return self._read_batches(LEDGER, LEDGER_SCHEMA, self._chosen(LEDGER, batches))

    def failures(self, batches: list[int] | None = None) -> DataFrame:
        """Failed load attempts logged so far, or by the given batches."""
        return self._read_batches(FAILURES, FAILURE_SCHEMA, self._chosen(FAILURES, batches))

    def cost_lines(self, batches: list[int] | None = None) -> DataFrame:
        """Typed stored lines of committed batches (all of them, or the given ones).

        Columns: the 49 typed fields, ``_source_file``, ``_line``, ``batch_id``
        and ``charge_day`` (the last two are the storage partitions).
        """
        visible = set(self.committed_batches())
        wanted = sorted(visible if batches is None else visible.intersection(batches))
        columns = typed_line_schema(with_partitions=True).fieldNames()
        lines = self.written_lines(wanted).where(~F.col("rejected")).select(*columns)
        if batches is None and self.lines_in_place is not None:
            lines = lines.unionByName(self.lines_in_place.withColumn("batch_id", F.lit(0)).select(*columns))
        removed = self.removed_files()
        if removed is not None:
            gone = bounded_broadcast(removed, removed.count(), REMOVED_BROADCAST_LIMIT)
            lines = lines.join(gone, lines["_source_file"] == gone["filename"], "left_anti")
        return lines

    def written_lines(self, batches: list[int]) -> DataFrame:
        """Every line the given batches wrote, committed or not, with why it was rejected if it was."""
        paths = [self.path(FACT, f"batch_id={b}") for b in batches]
        paths = [p for p in paths if fs.exists(self.spark, p)]
        schema = T.StructType(typed_line_schema().fields + [
            *REJECT_COLUMNS, T.StructField("batch_id", T.IntegerType()), T.StructField("rejected", T.BooleanType()),
            T.StructField("charge_day", T.DateType()),
        ])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(FACT)).parquet(*paths)

    def removed_files(self) -> DataFrame | None:
        """Names of the files whose lines were taken out of the fact, or None."""
        paths = [self.path(REMOVED, f"v={v}") for v in self._rollup_versions()]
        paths = [p for p in paths if fs.committed(self.spark, p)]
        return self.spark.read.schema("filename string").parquet(*paths).distinct() if paths else None

    def quarantine(self) -> DataFrame | None:
        """Rejected lines of every batch with a finished quarantine write, or None."""
        paths = [self.path(QUARANTINE, f"batch_id={b}") for b in self._batches(QUARANTINE, True)]
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths) if paths else None

    def batch_report(self) -> DataFrame:
        """Per committed batch: files loaded, lines stored, lines quarantined, files failed.

        Each count is one partial aggregation over its own table; the four
        per-batch results are combined by a union and a final aggregation.
        """
        committed = self.committed_batches()
        parts = [
            self._read_batches(LEDGER, LEDGER_SCHEMA, committed).select(
                F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("int").alias("batch_id"),
                F.lit("files_loaded").alias("_what"),
            ),
            self.cost_lines().select("batch_id", F.lit("lines_stored").alias("_what")),
            self._read_batches(FAILURES, FAILURE_SCHEMA, self._batches(FAILURES, True)).select(
                F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("int").alias("batch_id"),
                F.lit("files_failed").alias("_what"),
            ),
        ]
        quarantine = self.quarantine()
        if quarantine is not None:
            parts.append(quarantine.select(
                F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("int").alias("batch_id"),
                F.lit("lines_quarantined").alias("_what"),
            ))
        every = parts[0]
        for p in parts[1:]:
            every = every.unionByName(p)
        return every.where(F.col("batch_id").isin(committed)).groupBy("batch_id").agg(
            *[F.count_if(F.col("_what") == w).alias(w)
              for w in ("files_loaded", "lines_stored", "lines_quarantined", "files_failed")]
        )

    # Writes of load batches, in commit order.

    def write_fact(self, batch: int, lines: DataFrame) -> None:
        """Write a batch's lines by charge day, those with a reject reason apart from the others.

        Rebalancing on the day clusters each day into few well-sized files
        (adaptive execution splits a hot day), so the rollups that read a day
        open a handful of files rather than one per task and day.
        """
        for field in REJECT_COLUMNS:
            if field.name not in lines.columns:
                lines = lines.withColumn(field.name, F.lit(None).cast(field.dataType))
        lines = lines.withColumn("rejected", F.col("first_long_field").isNotNull())
        with wide_rows(self.spark):
            lines.hint("rebalance", "rejected", "charge_day").write.partitionBy("rejected", "charge_day").mode(
                "errorifexists"
            ).parquet(self.path(FACT, f"batch_id={batch}"))

    def write_fact_batches(self, lines: DataFrame) -> None:
        """Write the lines of several new batches in one job, each to its ``batch_id``, laid out as by :meth:`write_fact`."""
        parts = ["batch_id", "rejected", "charge_day"]
        lines = lines.withColumn("rejected", F.col("first_long_field").isNotNull())
        with wide_rows(self.spark):
            lines.hint("rebalance", *parts).write.partitionBy(*parts).mode("append").parquet(self.path(FACT))

    def write_quarantine(self, batch: int, rejected: DataFrame) -> None:
        rejected.write.mode("errorifexists").parquet(self.path(QUARANTINE, f"batch_id={batch}"))

    def write_failures(self, batch: int, failures: DataFrame) -> None:
        failures.select(*[F.col(f.name).cast(f.dataType) for f in FAILURE_SCHEMA.fields]).write.mode(
            "errorifexists"
        ).parquet(self.path(FAILURES, f"batch_id={batch}"))

    def commit_ledger(self, batch: int, files: DataFrame) -> None:
        """Write the batch's ledger rows; the finished write makes the batch's lines visible."""
        files.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]).write.mode(
            "errorifexists"
        ).parquet(self.path(LEDGER, f"batch_id={batch}"))

    def write_batches(self, table: str, rows: DataFrame, batches: list[int]) -> None:
        """Write the quarantine, failure or ledger rows of several new batches in one job, then finish batch after batch.

        ``rows`` have a ``batch_id``.  As each batch gets its own success marker, a crash on the way
        leaves whole batches only.
        """
        rows.hint("rebalance", "batch_id").write.partitionBy("batch_id").mode("append").parquet(self.path(table))
        for batch in batches:
            fs.mark_committed(self.spark, self.path(table, f"batch_id={batch}"))

    # The versioned dimension.

    def dimension_versions(self) -> list[int]:
        return [
            v for v in _numbered(fs.child_dirs(self.spark, self.path(DIMENSION)), "v")
            if fs.committed(self.spark, self.path(DIMENSION, f"v={v}"))
        ]

    def dimension(self) -> DataFrame:
        """The current compartment dimension (empty before the first refresh)."""
        versions = self.dimension_versions()
        if not versions:
            return self.spark.createDataFrame([], COMPARTMENT_SCHEMA)
        return self.spark.read.schema(COMPARTMENT_SCHEMA).parquet(self.path(DIMENSION, f"v={versions[-1]}"))

    def publish_dimension(self, dimension: DataFrame) -> int:
        """Write a new dimension version; it becomes current when the write finishes."""
        used = _numbered(fs.child_dirs(self.spark, self.path(DIMENSION)), "v")
        v = max(used, default=0) + 1
        dimension.select(*[F.col(f.name).cast(f.dataType) for f in COMPARTMENT_SCHEMA.fields]).write.mode(
            "errorifexists"
        ).parquet(self.path(DIMENSION, f"v={v}"))
        return v

    # The versioned daily rollup.

    def _rollup_versions(self) -> list[int]:
        rows = _numbered(fs.child_dirs(self.spark, self.path(ROLLUP, "rows")), "v")
        return [
            v for v in rows
            if all(fs.committed(self.spark, self.path(ROLLUP, part, f"v={v}")) for part in ("kind", "days", "rows"))
        ]

    def _rollup_days(self, versions: list[int]) -> DataFrame:
        schema = T.StructType([T.StructField("COST_DAY", T.DateType()), T.StructField("v", T.IntegerType())])
        return self.spark.read.schema(schema).option("basePath", self.path(ROLLUP, "days")).parquet(
            *[self.path(ROLLUP, "days", f"v={v}") for v in versions]
        )

    def _rollup_kinds(self, versions: list[int]) -> DataFrame:
        schema = "full boolean, batches array<int>, v int"
        return self.spark.read.schema(schema).option("basePath", self.path(ROLLUP, "kind")).parquet(
            *[self.path(ROLLUP, "kind", f"v={v}") for v in versions]
        )

    def counted_batches(self) -> set[int]:
        """Load batches whose lines the current rollup counts."""
        versions = self._rollup_versions()
        if not versions:
            return set()
        kinds = self._rollup_kinds(versions)
        full = kinds.where(F.col("full")).agg(F.max("v")).first()[0]
        since = kinds.where(F.col("v") >= full) if full is not None else kinds
        return {r[0] for r in since.select(F.explode("batches")).distinct().collect()}

    def daily_cost(self) -> DataFrame | None:
        """The current rollup, or None before the first rebuild."""
        versions = self._rollup_versions()
        if not versions:
            return None
        full = self._rollup_kinds(versions).where(F.col("full")).agg(F.max("v")).first()[0]
        if full is None:
            return None
        days = self._rollup_days([v for v in versions if v >= full])
        live = [v for v in versions if v >= full]
        newest = (
            days.where(F.col("v") >= full)
            .groupBy("COST_DAY")
            .agg(F.max("v").alias("_v"))
        )
        row_schema = T.StructType(
            [f for f in ROLLUP_SCHEMA.fields if f.name != "COST_DAY"]
            + [T.StructField("v", T.IntegerType()), T.StructField("COST_DAY", T.DateType())]
        )
        rows = self.spark.read.schema(row_schema).option("basePath", self.path(ROLLUP, "rows")).parquet(
            *[self.path(ROLLUP, "rows", f"v={v}") for v in live]
        )
        cond = rows["COST_DAY"].eqNullSafe(newest["COST_DAY"]) & (rows["v"] == newest["_v"])
        return rows.join(newest, cond, "left_semi").select(*ROLLUP_SCHEMA.fieldNames())

    def publish_rollup(
        self,
        rows: DataFrame,
        days: DataFrame | None,
        full: bool,
        batches: list[int] | None = None,
        removed: DataFrame | None = None,
    ) -> int:
        """Write rollup rows for ``days`` (one ``COST_DAY`` column) as a new version; return it.

        A full rebuild covers every day; an update replaces exactly the listed
        days, including days that now have no rows.  Without ``days`` the
        version covers the days of its rows, read back from what was written,
        so the rows are computed once.  A version is visible only when its
        rows, days and kind are all written.  ``batches`` are the load batches
        whose lines it counts for the first time.  The lines of ``removed`` files
        (``filename``) leave the fact at that same moment.
        """
        used: set[int] = set()
        for part in ("kind", "days", "rows"):
            used |= set(_numbered(fs.child_dirs(self.spark, self.path(ROLLUP, part)), "v"))
        v = max(used, default=0) + 1
        rows_path = self.path(ROLLUP, "rows", f"v={v}")
        # Rebalancing on the partition column lets adaptive execution cluster each day
        # into few files, split a hot day over several tasks and merge tiny ones.
        rows.select(*ROLLUP_SCHEMA.fieldNames()).hint("rebalance", "COST_DAY").write.partitionBy(
            "COST_DAY"
        ).mode("errorifexists").parquet(rows_path)
        if days is None:
            days = self.spark.read.schema(ROLLUP_SCHEMA).parquet(rows_path).select("COST_DAY")
        days.select("COST_DAY").distinct().coalesce(1).write.mode("errorifexists").parquet(
            self.path(ROLLUP, "days", f"v={v}")
        )
        if removed is not None:
            removed.select("filename").write.mode("errorifexists").parquet(self.path(REMOVED, f"v={v}"))
        kind = self.spark.createDataFrame([(full, batches or [])], "full boolean, batches array<int>")
        kind.coalesce(1).write.mode("errorifexists").parquet(
            self.path(ROLLUP, "kind", f"v={v}")
        )
        return v

    def rollup_version_rows(self, v: int) -> int:
        """Rows written by rollup version ``v``."""
        return self.spark.read.schema(ROLLUP_SCHEMA).parquet(self.path(ROLLUP, "rows", f"v={v}")).count()

    # The run log.

    def run_events(self) -> DataFrame:
        p = self.path(RUN_LOG)
        if not fs.exists(self.spark, p):
            return self.spark.createDataFrame([], RUN_EVENT_SCHEMA)
        return self.spark.read.schema(RUN_EVENT_SCHEMA).parquet(p)

    def append_run_event(self, event: DataFrame) -> None:
        event.select(*[F.col(f.name).cast(f.dataType) for f in RUN_EVENT_SCHEMA.fields]).coalesce(1).write.mode(
            "append"
        ).parquet(self.path(RUN_LOG))


def as_of_ntz(as_of: datetime) -> Column:
    """``as_of`` as a UTC wall-clock time, for the ledger and failure log.

    Passed as text, since a time without a zone would be read in the driver's own.
    """
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def days_filter(column: str, days: list) -> Column:
    """Partition filter for a list of days that may include NULL; prunes statically on ``column``."""
    known = [d for d in days if d is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(column).isNull()
    return cond


def collect_days(days: DataFrame, column: str = "COST_DAY") -> list:
    """The distinct days of a small day list (bounded by the calendar span of the data)."""
    return [r[0] for r in days.select(column).distinct().collect()]
