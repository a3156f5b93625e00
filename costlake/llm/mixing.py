"""Mixing of document sources to target weights by Pfair scheduling.

Each source is cut into blocks of about equal size.  With a share ``w`` of the mix, a source's
block ``k`` (from 0) may not come before slot ``floor(k / w)``, its release, and must come before
slot ``ceil((k + 1) / w)``, its deadline.  Giving every slot to the released block with the
earliest deadline meets all of them, so at any point of the mix a source is less than one
block away from its weight, however long the mix and however many its sources.

The order of released blocks changes only when others are released.  The schedule
therefore goes from one release to the next and serves as many blocks as there are slots between.
A source that runs out leaves its slots to the others, which keep their
proportions; no document is dropped or repeated.

All of this runs in built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlake.session import stage_table

SHARE_UNITS = 1 << 40  # shares are whole numbers of these, so that releases and deadlines are exact
UNNAMED_SHARE = 0.001
RELEASES_PER_RUN = 500
ROWS_PER_GROUP = 2_000
PLACE_COLUMNS = ("mix_source", "mix_block", "mix_release", "mix_deadline", "mix_slot", "mix_offset")


def _blocks(docs: DataFrame, block_characters: int) -> DataFrame:
    """Number each source's documents into blocks, in an order that depends on ids alone.

    Sizes are summed up in groups of a source's documents first, so that even a source
    that holds most of the corpus is numbered by many tasks.
    """
    groups = max(1, docs.count() // ROWS_PER_GROUP)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("source", F.lit("")).alias("mix_source"),
        (F.coalesce(F.length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("place"),
    ).withColumn("part", F.pmod("place", F.lit(groups)))
    sums = rows.groupBy("mix_source", "part").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("mix_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("mix_source", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("mix_source", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("up_to", F.sum("size").over(within)).join(sums, ["mix_source", "part"])
    start = F.col("ahead") + F.col("up_to") - F.col("size")
    return rows.select("row", "mix_source", start.alias("mix_offset")).select(
        "row", "mix_source", "mix_offset", F.floor(F.col("mix_offset") / block_characters).alias("mix_block")
    )


def target_weights(
    docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7, lift: str | None = None
) -> DataFrame:
    """``mix_source, size, weight``: characters and target weight of every source; the weights add up to 1.

    ``weights`` names the weight of each source.  Without it a source weighs its number of
    characters to the power ``flatten``, which lifts small sources.  With ``lift``, say the language, the
    power is taken for each value of that column and summed up, which also lifts the sources of
    small languages.  Sources that ``weights`` does not name share a thousandth of the mix.
    """
    name = F.coalesce("source", F.lit("")).alias("mix_source")
    characters = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    everything = Window.partitionBy()
    weight: Column = F.pow("size", F.lit(flatten))
    if lift is None:
        sizes = docs.groupBy(name).agg(characters)
    else:  # summed as decimals, so that the order of the values does not matter
        lifted = F.sum(weight.cast("decimal(28,6)")).cast("double").alias("lifted")
        sizes = docs.groupBy(name, F.col(lift)).agg(characters).groupBy("mix_source").agg(F.sum("size").alias("size"), lifted)
        weight = F.col("lifted")
    if weights is not None:
        known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        named = F.coalesce(F.try_element_at(known, F.col("mix_source")).cast("double"), F.lit(0.0))
        sizes = sizes.withColumn("named", named).withColumn("all_named", F.sum("named").over(everything))
        unnamed = F.sum(F.when(F.col("named") == 0, 1)).over(everything)
        left = F.when(F.col("all_named") > 0, F.col("all_named") * UNNAMED_SHARE / (1 - UNNAMED_SHARE)).otherwise(1.0)
        weight = F.when(F.col("named") > 0, F.col("named")).otherwise(left / unnamed)
    sizes = sizes.select("mix_source", "size", weight.alias("weight"))
    return sizes.withColumn("weight", F.col("weight") / F.sum("weight").over(everything))


def schedule(targets: DataFrame, block_characters: int) -> DataFrame:
    """Slot of every block: ``mix_source, mix_block, mix_release, mix_deadline, mix_slot``."""
    units = F.greatest(F.lit(1), F.round(F.col("weight") * SHARE_UNITS)).cast("decimal(18,0)")
    blocks = targets.withColumn("units", units).withColumn("whole", F.sum("units").over(Window.partitionBy()).cast("decimal(18,0)"))
    last = F.floor((F.col("size") - 1) / block_characters)
    blocks = blocks.select("mix_source", "units", "whole", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("mix_block"))
    blocks = blocks.select(
        "mix_source",
        "mix_block",
        F.expr("cast(mix_block AS decimal(18,0)) * whole div units").alias("mix_release"),
        F.expr("(cast(mix_block + 1 AS decimal(18,0)) * whole + units - 1) div units").alias("mix_deadline"),
    )
    block = F.struct("mix_deadline", "mix_source", "mix_block", "mix_release")
    releases = blocks.groupBy("mix_release").agg(F.collect_list(block).alias("blocks"))
    one = releases.agg(F.array_sort(F.collect_list(F.struct("mix_release", "blocks"))).alias("releases"))
    kind = "array<struct<mix_deadline: bigint, mix_source: string, mix_block: bigint, mix_release: bigint>>"
    served = F.expr(f"""
        aggregate(
          transform(sequence(0, size(releases) div {RELEASES_PER_RUN}), n -> int(n * {RELEASES_PER_RUN})),
          named_struct('open', cast(array() AS {kind}), 'runs', cast(array() AS array<array<struct<slot: bigint, blocks: {kind}>>>)),
          (state, first) -> aggregate(
            transform(slice(releases, first + 1, {RELEASES_PER_RUN}), (r, i) -> named_struct(
              'slot', r.mix_release,
              'room', coalesce(try_element_at(releases, first + i + 2).mix_release - r.mix_release, {2**31 - 1}L),
              'blocks', r.blocks)),
            named_struct('open', state.open, 'served', cast(array() AS array<struct<slot: bigint, blocks: {kind}>>)),
            (now, r) -> transform(
              array(sort_array(concat(now.open, r.blocks))),
              queue -> named_struct(
                'open', slice(queue, int(least(size(queue), r.room)) + 1, size(queue)),
                'served', concat(now.served, array(named_struct(
                  'slot', r.slot, 'blocks', slice(queue, 1, int(least(size(queue), r.room))))))))[0],
            now -> named_struct('open', now.open, 'runs', concat(state.runs, array(now.served)))),
          state -> flatten(state.runs))
    """)
    runs = one.select(F.explode(served).alias("run")).select("run.slot", F.posexplode("run.blocks").alias("nth", "block"))
    return runs.select(
        "block.mix_source", "block.mix_block", "block.mix_release", "block.mix_deadline", (F.col("slot") + F.col("nth")).alias("mix_slot")
    )


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7, block_characters: int = 100_000,
    lift: str | None = None,
) -> DataFrame:
    """Every document with its place in the mix; sorting by ``mix_slot, mix_offset`` gives the mix.

    ``weights``, ``flatten`` and ``lift`` set the sources' shares as in :func:`target_weights`.  Null sources
    count as one source with an empty name, null texts as empty.  Input columns named like
    the added ones are replaced.
    """
    slots = stage_table(schedule(target_weights(docs, weights, flatten, lift), block_characters), "mix-schedule")
    placed = _blocks(docs, block_characters).join(slots, ["mix_source", "mix_block"])
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in PLACE_COLUMNS]
    return placed.select(*kept, *PLACE_COLUMNS)


def in_mixed_order(
    docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7, lift: str | None = None
) -> DataFrame:
    """All documents, columns unchanged, laid out so that reading them in order reads the mix."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = mix_sources(docs, weights, flatten, lift=lift).repartitionByRange(n, "mix_slot", "mix_offset")
    return mixed.sortWithinPartitions("mix_slot", "mix_offset").select(docs.columns)
