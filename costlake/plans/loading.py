"""Loading cost report files exactly once, with per-file failure isolation.

A load takes the report files in the look-back window that the ledger does
not hold yet and reads each of them once: every line is checked against the
column widths, typed and written, rejected ones apart from the others.  A file
with more rejected lines than the reject limit fails as a whole.  If a file
cannot be read, the damaged files of its batch are found and the others load
without them.  A batch's lines become visible only when its ledger
rows are written, so a rerun or a restart after a crash never stores a file
twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.functions import clean
from costlake.operators.files import pending_files
from costlake.operators.lines import parsed_cost_lines, with_reject_reason
from costlake.plans.runlog import logged_run
from costlake.plans.store import FAILURES, LEDGER, QUARANTINE, Store, as_of_ntz
from costlake.operators.joins import bounded_broadcast
from costlake.schemas import COST_COLUMNS, DEFAULT_REJECT_LIMIT, JOB_LOAD, QUARANTINE_SCHEMA, REJECT_COLUMNS
from costlake.sources.reports import damaged_reports, list_report_files, read_cost_reports


# File names broadcast to filter a lines table: names of a few hundred bytes each stay
# around ten megabytes.
BATCH_BROADCAST_LIMIT = 100_000

ERROR_CHARS = 4000
UNREADABLE = "cannot be read as a gzip report: "


class LineSource(Protocol):
    """Where raw lines come from: ``object_name``, ``line_no`` and the 49 text fields."""

    #: True if a single file can make a read fail, so that the others are worth another try.
    reads_files: bool

    def lines_of(self, files: DataFrame, files_bound: int | None = None) -> DataFrame:
        """Raw lines of the files listed in ``files`` (an ``object_name`` column).

        ``files_bound``, when given, is an upper bound of the listed files.
        """

    def damaged(self, names: list[str]) -> dict[str, str]:
        """The named files that certainly cannot be read, each with what is wrong; only asked if ``reads_files``."""


class LandedLines:
    """Raw lines already landed as a table, one row per file line.

    The file list of a load is bounded: with that bound it is broadcast, and the
    lines table is only filtered, never shuffled.  As every read goes over the whole
    table, a load takes as many batches at once as the broadcast allows.
    """

    reads_files = False

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def lines_of(self, files: DataFrame, files_bound: int | None = None) -> DataFrame:
        names = files.select("object_name")
        if files_bound is not None:
            names = bounded_broadcast(names, files_bound, BATCH_BROADCAST_LIMIT)
        return self.lines.join(names, "object_name", "left_semi")


class ReportFiles:
    """Gzipped CSV report files below a folder (the object store prefix).

    Only the names of one batch reach the Spark driver; the executors read the files
    in parallel, each as a stream, so their size does not matter.
    """

    reads_files = True

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root

    def lines_of(self, files: DataFrame, files_bound: int | None = None) -> DataFrame:
        names = [r[0] for r in files.select("object_name").toLocalIterator()]
        raw = read_cost_reports(self.spark, self.root, names)
        return raw.select(
            F.col("_source_file").alias("object_name"), F.col("_line").alias("line_no"), *COST_COLUMNS
        )

    def damaged(self, names: list[str]) -> dict[str, str]:
        return damaged_reports(self.spark, self.root, names)


def storable(typed: DataFrame) -> DataFrame:
    """Typed lines with the ``charge_day`` storage partition (lenient: a bad prefix goes to NULL)."""
    day = F.try_to_date(F.substring(clean("ChargePeriodStart"), 1, 10), "yyyy-MM-dd")
    return typed.withColumn("charge_day", day)


def loadable_lines(files: DataFrame, source: LineSource, reject_limit: int, files_bound: int) -> DataFrame:
    """The typed lines a load of ``files`` would store, without writing anything."""
    raw = with_reject_reason(source.lines_of(files, files_bound))
    rejected = F.col("first_long_field").isNotNull()
    over = raw.where(rejected).groupBy("object_name").count().where(F.col("count") > reject_limit)
    failing = bounded_broadcast(over.select("object_name"), files_bound, BATCH_BROADCAST_LIMIT)
    return storable(parsed_cost_lines(raw.where(~rejected).join(failing, "object_name", "left_anti")))


def _stored_columns(df: DataFrame) -> DataFrame:
    return df.select(*COST_COLUMNS, "_source_file")


@dataclass
class Loaded:
    """What loading a list of files did."""

    batches: list[int]
    lines: int
    failures: list[tuple[str, str]]  # file name and error


def _problem(error: Exception) -> str:
    """The error and its causes, without stack traces."""
    lines = [line.strip() for line in str(error).splitlines()]
    told = [line for line in lines if line and not line.startswith(("at ", "... ", "JVM stacktrace"))]
    return UNREADABLE + " ".join(dict.fromkeys(told))


def _read_once(
    store: Store, files: DataFrame, source: LineSource, reject_limit: int, as_of: datetime, files_bound: int
) -> Loaded:
    """Read every listed file once and commit those that can be loaded.

    The lines are written in one pass, and all that follows reads back a few of
    their columns.  If the read fails, all files are checked at once and those that are not damaged are
    read again.  Only if the check finds none are the files split in half and each half tried on its own.
    """
    batch = store.next_batch_id()
    try:
        lines = with_reject_reason(source.lines_of(files, files_bound))
        store.write_fact(batch, storable(parsed_cost_lines(lines, *[f.name for f in REJECT_COLUMNS])))
    except (PySparkException, Py4JError) as error:
        if not source.reads_files:
            raise
        names = sorted(r[0] for r in files.select("object_name").toLocalIterator())
        if len(names) == 1:
            return Loaded([], 0, [(names[0], _problem(error))])
        damaged = source.damaged(names)
        sound, middle = [n for n in names if n not in damaged], len(names) // 2
        parts = [sound] if damaged else [names[:middle], names[middle:]]
        tries = [
            _read_once(
                store, store.spark.createDataFrame([(n,) for n in part], "object_name string"),
                source, reject_limit, as_of, len(part),
            )
            for part in parts if part
        ]
        failures = [(name, UNREADABLE + what) for name, what in damaged.items()]
        return Loaded(
            [b for t in tries for b in t.batches], sum(t.lines for t in tries), failures + [f for t in tries for f in t.failures]
        )

    written = store.written_lines([batch])
    per_file = written.groupBy("_source_file").agg(F.count_if("rejected").alias("bad"), F.count_if(~F.col("rejected")).alias("good"))
    over = F.col("bad") > reject_limit
    bad, good = per_file.agg(F.sum("bad"), F.sum(F.when(~over, F.col("good")))).first()
    failed = {r["_source_file"]: r["bad"] for r in per_file.where(over).toLocalIterator()} if bad else {}
    if failed:  # leave the first write uncommitted, and commit a copy without the failed files
        names = store.spark.createDataFrame([(n,) for n in failed], "object_name string")
        names = bounded_broadcast(names, len(failed), BATCH_BROADCAST_LIMIT)
        batch = store.next_batch_id()
        kept = written.drop("batch_id", "rejected")
        store.write_fact(batch, kept.join(names, kept["_source_file"] == names["object_name"], "left_anti"))
        files = files.join(names, "object_name", "left_anti")
        written = store.written_lines([batch])
    rejected = written.where("rejected").withColumnsRenamed({"_source_file": "object_name", "_line": "line_no"})
    if bad:
        store.write_quarantine(batch, rejected.select(*QUARANTINE_SCHEMA.fieldNames()))
    store.commit_ledger(batch, files.select(F.col("object_name").alias("filename"), as_of_ntz(as_of).alias("load_date")))
    return Loaded([batch], int(good or 0), [(name, _over_limit(n, reject_limit)) for name, n in failed.items()])


def _over_limit(rejected: int, reject_limit: int) -> str:
    return f"reject limit exceeded: {rejected} rejected lines, limit {reject_limit}"


def load_landed_batches(
    store: Store, files: DataFrame, source: LineSource, as_of: datetime, reject_limit: int, files_bound: int
) -> Loaded:
    """Load several batches of landed lines in one pass over them.

    ``files`` have an ``object_name`` and the place of their batch, from 0 (``batch``).  The writes run in
    the order of :func:`load_files`, and every batch ends up as if it had been loaded alone.
    """
    places = files.agg(F.max("batch")).first()[0] + 1
    first = store.next_batch_id()
    batches = list(range(first, first + places))
    files = files.select("object_name", (F.col("batch") + first).cast("int").alias("batch_id"))
    dealt = bounded_broadcast(
        files.groupBy("object_name").agg(F.min("batch_id").alias("batch_id")), files_bound, BATCH_BROADCAST_LIMIT
    )
    lines = with_reject_reason(source.lines_of(files, files_bound)).join(dealt, "object_name")
    store.write_fact_batches(storable(parsed_cost_lines(lines, *[f.name for f in REJECT_COLUMNS], "batch_id")))

    written = store.written_lines(batches)
    per_file = written.groupBy("batch_id", "_source_file").agg(
        F.count_if("rejected").alias("bad"), F.count_if(~F.col("rejected")).alias("good")
    )
    over = F.col("bad") > reject_limit
    counts = per_file.groupBy("batch_id").agg(
        F.sum(F.when(over, 0).otherwise(F.col("bad"))).alias("bad"),
        F.sum(F.when(over, 0).otherwise(F.col("good"))).alias("good"),
        F.count_if(over).alias("failed"),
    ).collect()
    failed, moved = [], sorted(r["batch_id"] for r in counts if r["failed"])
    shift = 0
    if moved:  # leave these batches uncommitted, and commit copies without the failed files
        failed = [(r["_source_file"], r["bad"], r["batch_id"]) for r in per_file.where(over).toLocalIterator()]
        names = store.spark.createDataFrame([(name,) for name, _, _ in failed], "object_name string")
        names = bounded_broadcast(names, len(failed), BATCH_BROADCAST_LIMIT)
        shift = store.next_batch_id() - moved[0]
        kept = written.where(F.col("batch_id").isin(moved)).withColumn("batch_id", F.col("batch_id") + shift)
        store.write_fact_batches(kept.join(names, kept["_source_file"] == names["object_name"], "left_anti"))
        files = files.join(names, "object_name", "left_anti")
        number = F.col("batch_id") + F.when(F.col("batch_id").isin(moved), shift).otherwise(0)
        files = files.withColumn("batch_id", number)
    final = {b: b + shift if b in set(moved) else b for b in batches}
    with_rejects = [final[r["batch_id"]] for r in counts if r["bad"]]
    if with_rejects:
        rejected = store.written_lines(with_rejects).where("rejected")
        rejected = rejected.withColumnsRenamed({"_source_file": "object_name", "_line": "line_no"})
        store.write_batches(QUARANTINE, rejected.select(*QUARANTINE_SCHEMA.fieldNames(), "batch_id"), sorted(with_rejects))
    ledger = files.select(F.col("object_name").alias("filename"), as_of_ntz(as_of).alias("load_date"), "batch_id")
    store.write_batches(LEDGER, ledger, sorted(final.values()))
    told = [(name, _over_limit(n, reject_limit), final[b]) for name, n, b in failed]
    if told:
        rows = store.spark.createDataFrame(told, "filename string, error_message string, batch_id int")
        rows = rows.select("filename", "error_message", as_of_ntz(as_of).alias("error_time"), "batch_id")
        store.write_batches(FAILURES, rows, sorted({b for _, _, b in told}))
    return Loaded(sorted(final.values()), sum(r["good"] for r in counts), [(name, error) for name, error, _ in told])


def load_files(
    store: Store,
    files: DataFrame,
    source: LineSource,
    as_of: datetime,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
    files_bound: int = BATCH_BROADCAST_LIMIT,
) -> Loaded:
    """Load the listed files (``object_name``), at most ``files_bound``, as one batch if all can be read.

    The writes run in commit order: lines, quarantine, ledger (the commit), then
    one failure row per failed file, which stays pending and is retried by the next run.
    """
    loaded = _read_once(store, files, source, reject_limit, as_of, files_bound)
    if loaded.failures:
        if not loaded.batches:  # failures are logged under a batch of their own
            loaded.batches.append(store.next_batch_id())
            store.commit_ledger(loaded.batches[0], store.ledger().limit(0))
        failures = store.spark.createDataFrame(
            [(name, error[:ERROR_CHARS]) for name, error in loaded.failures], "filename string, error_message string"
        )
        store.write_failures(loaded.batches[-1], failures.withColumn("error_time", as_of_ntz(as_of)))
    return loaded


def _failed_apart(store: Store, files: DataFrame) -> list[DataFrame]:
    """The files without a failed attempt so far, and those with one; empty lists are left out."""
    failed = store.failures().select(F.col("filename").alias("object_name")).distinct()
    parts = [files.join(failed, "object_name", kind) for kind in ("left_anti", "left_semi")]
    return [p for p in (part.checkpoint(eager=True) for part in parts) if not p.isEmpty()]


def _loads(
    store: Store, pending: DataFrame, total: int, step: int, source: LineSource, as_of: datetime, reject_limit: int
) -> Iterator[Loaded]:
    """Load the ``total`` pending files in batches of ``step``, in the order of their ``load_rank``."""
    if source.reads_files or total <= step:
        for first in range(1, total + 1, step):
            chunk = pending.where(F.col("load_rank").between(first, first + step - 1))
            for files in _failed_apart(store, chunk) if source.reads_files else [chunk]:
                yield load_files(store, files, source, as_of, reject_limit, files_bound=min(step, total))
        return
    together = step * max(BATCH_BROADCAST_LIMIT // step, 1)
    for first in range(1, total + 1, together):
        chunk = pending.where(F.col("load_rank").between(first, first + together - 1))
        chunk = chunk.select("object_name", F.floor((F.col("load_rank") - first) / step).alias("batch"))
        yield load_landed_batches(store, chunk, source, as_of, reject_limit, files_bound=min(together, total))


def load_cost_files(
    store: Store,
    objects: DataFrame,
    source: LineSource,
    as_of: datetime,
    days_back: float = 1,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
    max_files_per_batch: int | None = 5000,
) -> list[int]:
    """Load every pending report file once; return the ids of the batches written.

    Files are taken oldest first, at most ``max_files_per_batch`` per batch
    when set, so a long backfill commits in bounded steps and a restart
    resumes after the last committed one.  Lines that lie in a table are read for
    many batches at once.  Files that failed before are read
    apart from the others, so that a lasting damage does not hold up every run.
    """
    batches: list[int] = []
    with logged_run(store, JOB_LOAD, as_of) as run:
        pending = pending_files(objects, store.ledger(), as_of, days_back).checkpoint(eager=True)
        total = pending.count()
        step = max_files_per_batch or max(total, 1)
        stored_rows = 0
        for loaded in _loads(store, pending, total, step, source, as_of, reject_limit):
            batches += loaded.batches
            stored_rows += loaded.lines
        run.rows_loaded = stored_rows
    return batches


def load_report_files(
    store: Store,
    root: str,
    as_of: datetime,
    days_back: float = 1,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
    max_files_per_batch: int | None = 5000,
) -> DataFrame:
    """List the report files below ``root``, load the pending ones, and say what became of each.

    One row per pending file: ``object_name, loaded, lines_stored, lines_rejected, effective_cost,
    attributed_cost``.  A failed file has NULL in the columns after ``loaded``.
    """
    objects = list_report_files(store.spark, root)
    source = ReportFiles(store.spark, root)
    batches = load_cost_files(store, objects, source, as_of, days_back, reject_limit, max_files_per_batch)
    kept = ~F.col("rejected")
    money = lambda name: F.coalesce(F.sum(F.when(kept, F.col(name))), F.lit(0)).cast("decimal(38,12)")
    per_file = store.written_lines(batches).groupBy("_source_file").agg(
        F.count_if(kept).alias("stored"),
        F.count_if("rejected").alias("set_aside"),
        money("EffectiveCost").alias("effective"),
        money("oci_AttributedCost").alias("attributed"),
    )
    ledger, failures = store.ledger(batches), store.failures(batches)
    tried = ledger.select("filename", F.lit(True).alias("loaded")).unionByName(
        failures.select("filename", F.lit(False).alias("loaded"))
    )
    zero = F.lit(0).cast("decimal(38,12)")
    told = lambda name, none: F.when(F.col("loaded"), F.coalesce(F.col(name), none))
    return tried.join(per_file, F.col("filename") == F.col("_source_file"), "left").select(
        F.col("filename").alias("object_name"),
        "loaded",
        told("stored", F.lit(0)).alias("lines_stored"),
        told("set_aside", F.lit(0)).alias("lines_rejected"),
        told("effective", zero).alias("effective_cost"),
        told("attributed", zero).alias("attributed_cost"),
    )


def loaded_lines(store: Store, batches: list[int]) -> DataFrame:
    """The lines stored by the given batches: 49 typed fields and ``_source_file``."""
    return _stored_columns(store.cost_lines(batches))
