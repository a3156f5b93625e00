"""Continuous ingestion of cost report files as they land.

The stream carries file arrivals (``object_name``, ``last_modified``): the
object store's listing or its event notifications.  Every micro-batch runs
the batch load's own per-file logic on the newly arrived report files, at most
a bounded number of them per commit, so typing, rejects, the reject limit, the ledger and the failure log behave
exactly as in the hourly load.

Exactly once across restarts: the stream's checkpoint records which arrivals
were handed to a micro-batch, and the store's ledger records which files
were stored.  A micro-batch replayed after a crash skips files its first
attempt already committed, even if it had committed only some of its parts, and a batch whose ledger write never finished
stays invisible, so no file is stored twice or lost.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlake.operators.files import is_report
from costlake.operators.ordering import global_position
from costlake.plans.loading import LineSource, load_files
from costlake.plans.store import Store
from costlake.schemas import DEFAULT_REJECT_LIMIT
from costlake.sources.reports import relative_name


def ingest_arrivals(
    store: Store,
    arrivals: DataFrame,
    source: LineSource,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
    max_files_per_commit: int = 5000,
) -> list[int]:
    """Load the report files among ``arrivals`` that the ledger does not hold; return the new batch ids.

    However many files arrived at once, each commit takes at most ``max_files_per_commit``.
    """
    ledger = store.ledger()
    fresh = (
        arrivals.where(is_report())
        .select("object_name")
        .distinct()
        .join(ledger, F.col("object_name") == ledger["filename"], "left_anti")
    )
    fresh = global_position(fresh, [F.asc("object_name")], "place")
    batches: list[int] = []
    for first in range(1, fresh.count() + 1, max_files_per_commit):
        part = fresh.where(F.col("place").between(first, first + max_files_per_commit - 1))
        now = datetime.now(timezone.utc)
        batches += load_files(store, part, source, now, reject_limit, files_bound=max_files_per_commit).batches
    return batches


def start_cost_file_stream(
    store: Store,
    arrivals: DataFrame,
    source: LineSource,
    checkpoint: str,
    reject_limit: int = DEFAULT_REJECT_LIMIT,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_commit: int = 5000,
) -> StreamingQuery:
    """Start the ingestion stream over the streaming DataFrame ``arrivals``.

    With ``available_now`` the query drains what has arrived and stops
    (a scheduled run); with ``processing_time`` it keeps polling.
    """
    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest_arrivals(store, batch, source, reject_limit, max_files_per_commit)

    writer = arrivals.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def report_arrivals(spark, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming arrivals of report files landing below ``root`` (names relative to it).

    Only the listing is read, never file contents.  The file source by default
    ignores files older than a week once the stream has started; the age limit
    is lifted because late report files must still load.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv.gz")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    listing = reader.load(root).select("path", "modificationTime")
    return listing.select(relative_name("path", root).alias("object_name"), F.col("modificationTime").alias("last_modified"))
