"""The daily cost rollup kept current by a streaming aggregation.

Lines stream in, are typed exactly as in the batch rollup and enriched with
the compartment path from a static dimension (a broadcast stream-static
join), and are summed per the 18 keys in Spark's checkpointed state store.
There is no watermark: a late line updates its old day, which is what billing
restatements need.  Each micro-batch emits the groups it changed (update
mode); the sink folds them into the stored rollup day by day, replacing each
touched day with a new version, so readers never see a partly updated day.
Sums come from the state store, not from deltas, so replaying a micro-batch
after a restart writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costlake.operators.joins import bounded_broadcast, null_safe_on
from costlake.operators.lines import parsed_cost_lines
from costlake.operators.rollup import compartment_paths, rollup_keys, sum_measures
from costlake.plans.store import Store, collect_days, days_filter
from costlake.schemas import ROLLUP_KEYS, ROLLUP_MEASURES


def streaming_daily_cost(raw_lines: DataFrame, compartments: DataFrame, dimension_rows: int) -> DataFrame:
    """Streaming aggregation of raw lines into the daily rollup's 18 keys and five sums."""
    lines = parsed_cost_lines(raw_lines)
    keyed = rollup_keys(lines)
    paths = bounded_broadcast(compartment_paths(compartments), dimension_rows)
    enriched = keyed.join(paths, keyed["OCI_COMPARTMENTID"] == paths["compartment_ocid"], "left").select(
        *[(paths["hierarchy_path"] if k == "COMPARTMENTPATH" else keyed[k]).alias(k) for k in ROLLUP_KEYS],
        *[keyed[m] for m, _ in ROLLUP_MEASURES],
    )
    return sum_measures(list(ROLLUP_KEYS), enriched)


def fold_into_rollup(store: Store, updated: DataFrame) -> None:
    """Replace every day touched by ``updated`` groups with its stored rows plus the new sums."""
    updated = updated.checkpoint(eager=True)
    if updated.isEmpty():
        return
    current = store.daily_cost()
    days = collect_days(updated)
    touched = store.spark.createDataFrame([(d,) for d in days], "COST_DAY date")
    if current is None:
        day_rows = updated
    else:
        of_days = current.where(days_filter("COST_DAY", days))
        kept = of_days.join(updated, null_safe_on(of_days, updated, ROLLUP_KEYS), "left_anti")
        day_rows = kept.unionByName(updated)
    store.publish_rollup(day_rows.select(*ROLLUP_KEYS, *[m for m, _ in ROLLUP_MEASURES]), touched, full=False)


def start_rollup_stream(
    store: Store,
    raw_lines: DataFrame,
    compartments: DataFrame,
    dimension_rows: int,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the streaming rollup into ``store``; an empty full version is published first if none exists.

    ``state_partitions`` sets how many partitions the aggregation state is
    spread over.  A checkpoint keeps the number it was created with, so size
    it for the largest state expected (one entry per rollup row).
    """
    if store.daily_cost() is None:
        empty = streaming_daily_cost(raw_lines, compartments, dimension_rows).schema
        blank = store.spark.createDataFrame([], empty)
        store.publish_rollup(blank, blank.select("COST_DAY"), full=True)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        fold_into_rollup(store, batch)

    agg = streaming_daily_cost(raw_lines, compartments, dimension_rows)
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    conf = store.spark.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)
