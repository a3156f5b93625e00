"""Near copies among embedding vectors, by the order of their nearest reference points.

A bounded sample gives the pivots, reference vectors that keep apart from each other.  Every
vector is described by its nearest pivots in order of nearness, and posted in the inverted
lists of some of them.  Two vectors meet in the list of the first pivot they share; those that
share enough pivots are candidates, and only a cosine in double precision links them.

Copies cost no pairs: equal vectors are one class from the start, and vectors within half the
linking angle of the same pivot form its core, whose members are linked with each other for
certain.  A list with more members than one task should hold is compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.llm.components import connected_components
from costlake.session import ship_package, stage_table

NEAREST = 6  # pivots that describe a vector
SHARED = 2  # pivots that two vectors must share to be compared
APART = 0.8  # no two pivots have a greater cosine
MIN_PIVOTS, MAX_PIVOTS = 256, 16_384
BLOCK_MEMBERS = 8192
PAIRS_AT_ONCE = 1 << 21
NO_CORE = -1


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones are padded with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    ends = vectors.offsets.to_numpy()
    out = np.zeros((len(vectors), size))
    length = np.diff(ends)
    row = np.repeat(np.arange(len(vectors)), length)
    out[row, np.arange(len(row)) - np.repeat(ends[:-1] - ends[0], length)] = vectors.flatten().to_numpy()
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), np.finfo(float).tiny)


def _usable(name: str) -> Column:
    """True for vectors with a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(name, lambda x: x != 0), F.lit(False))


def choose_pivots(classes: DataFrame, wanted: int, size: int) -> np.ndarray:
    """At most ``wanted`` vectors from a sample of four times as many, none close to another.

    The sample depends on the vectors alone.  Keeping pivots apart stops a large group of copies
    from taking most of them, which would scatter its members over many descriptions.
    """
    sample = classes.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(4 * wanted).toArrow()
    rows = unit_rows(sample["embedding"], size).astype(np.float32)
    chosen = rows[:0]
    for at in range(0, len(rows), 512):
        block = rows[at : at + 512]
        block = block[(block @ chosen.T).max(axis=1, initial=-1) <= APART]
        close = block @ block.T > APART
        kept = np.zeros(len(block), dtype=bool)
        for i in range(len(block)):
            kept[i] = not close[i, :i][kept[:i]].any()
        chosen = np.concatenate([chosen, block[kept]])
        if len(chosen) >= wanted:
            break
    return chosen[:wanted]


def describe(classes: DataFrame, pivots: np.ndarray, size: int, similarity: float) -> DataFrame:
    """Add ``pivots``, the nearest pivots of every class nearest first, and its ``core`` or -1."""
    spark = classes.sparkSession
    shared = spark.sparkContext.broadcast(pivots)
    nearest = min(NEAREST, len(pivots))
    # The margin covers the single precision of the products below.
    inner = math.cos(math.acos(similarity) / 2) + 1e-5

    def nearest_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                near = unit_rows(batch.column("embedding"), size).astype(np.float32) @ marks.T
                best = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
                closeness = np.take_along_axis(near, best, axis=1)
                order = np.argsort(-closeness, axis=1, kind="stable")
                best = np.take_along_axis(best, order, axis=1)
                core = np.where(closeness.max(axis=1) >= inner, best[:, 0], NO_CORE)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(best.ravel(), pa.int32()), nearest).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists, pa.array(core, pa.int32())], names=[*batch.schema.names, "pivots", "core"]
                )

    kind = classes.schema["embedding"].dataType.simpleString()
    return classes.select("id", "copies", "embedding").mapInArrow(
        nearest_pivots, f"id long, copies long, embedding {kind}, pivots array<int>, core int"
    )


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``root`` names every member's group by its least member."""
    while (differ := root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b])[differ], np.maximum(root[a], root[b])[differ]
        np.minimum.at(root, high, low)
        while ((shorter := root[root]) != root).any():
            root[:] = shorter


def compare_members(members: pa.Table, pivot: int, across: bool, size: int, similarity: float) -> pa.Table:
    """Links among the members of one pivot's list: ``id, links, leader``.

    ``links`` counts the vectors a member is linked with, ``leader`` is the least member of its
    linked group.  Each pair counts in the list of the first pivot it shares, and pairs
    within a core not at all.  With ``across`` only pairs between the two blocks count.
    """
    table = members.combine_chunks().sort_by([("block", "ascending"), ("core", "ascending"), ("id", "ascending")])
    n = len(table)
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    core, block = table["core"].to_numpy(), table["block"].to_numpy()
    nearest = len(table["pivots"][0])
    seen = table["pivots"].combine_chunks().flatten().to_numpy()
    member = np.repeat(np.arange(n), nearest)
    links, root = np.zeros(n, dtype=np.int64), np.arange(n)

    # Members are grouped so that one needs no pair with others of its group; groups are runs of the order above.
    if across:
        group = block
    else:
        group = np.where(core == NO_CORE, -1 - np.arange(n), core)
    last = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, n)
    group_end = last[np.searchsorted(last, np.arange(n), side="right")]

    by_pivot = np.lexsort((member, seen))
    listed = seen[by_pivot].astype(np.int64) * n + member[by_pivot]
    first = np.searchsorted(listed, seen.astype(np.int64) * n + group_end[member])
    stop = np.searchsorted(listed, (seen.astype(np.int64) + 1) * n)
    partners = stop - first
    work = np.cumsum(np.add.reduceat(partners, np.arange(0, n * nearest, nearest)))
    vectors = unit_rows(table["embedding"], size)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(work, (work[start - 1] if start else 0) + PAIRS_AT_ONCE, side="right")))
        part = slice(start * nearest, end * nearest)
        start = end
        many = partners[part]
        if not many.sum():
            continue
        offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        other = member[by_pivot][np.repeat(first[part], many) + offset]
        pair = np.repeat(member[part], many) * n + other
        earlier = np.repeat(seen[part] < pivot, many)
        order = np.argsort(pair, kind="stable")
        pair, at, shared = np.unique(pair[order], return_index=True, return_counts=True)
        good = (shared >= min(SHARED, nearest)) & ~np.logical_or.reduceat(earlier[order], at)
        a, b = pair[good] // n, pair[good] % n
        apart = (core[a] != core[b]) | (core[a] == NO_CORE)
        a, b = a[apart], b[apart]
        for low in range(0, len(a), 1 << 16):
            x, y = a[low : low + (1 << 16)], b[low : low + (1 << 16)]
            near = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= similarity
            x, y = x[near], y[near]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            _merge(root, x, y)
    some = np.flatnonzero(links)
    # Members are not in the order of their ids, so the group's least id is looked up.
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return pa.table({"id": ids[some], "links": links[some], "leader": least[root[some]]})


def _members(described: DataFrame, block_members: int) -> DataFrame:
    """Members of every list, once for each pair of blocks they are compared in.

    A short list is a single block compared with itself.  In a long one, the rest of the members
    and every core with more than a block's members are dealt into blocks of their own, and
    blocks of the same core are never compared.
    """
    first = F.size("pivots") - F.least(F.size("pivots"), F.lit(SHARED)) + 1
    # Two vectors with enough pivots in common share one of these, since all are in the same order.
    posted = described.withColumn("pivot", F.explode(F.slice(F.array_sort("pivots"), F.lit(1), first)))
    counts = posted.groupBy("pivot", "core").count()
    own = F.when((F.col("core") != NO_CORE) & (F.col("count") > block_members), F.col("core")).otherwise(NO_CORE)
    blocks = counts.select("pivot", "core", own.alias("own"), "count")
    sizes = blocks.groupBy("pivot", "own").agg(F.ceil(F.sum("count") / block_members).cast("int").alias("parts"))
    part = sizes.select("pivot", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    numbered = part.groupBy("pivot").agg(F.array_sort(F.collect_list(F.struct("own", "part"))).alias("all"))
    # For every block, the pairs it takes part in; lists of one block have only the pair (0, 0).
    left = numbered.select("pivot", "all", F.posexplode("all").alias("i", "left"))
    pairs = left.select("pivot", "i", "left", F.posexplode("all").alias("j", "right")).where(
        (F.col("i") <= F.col("j")) & ((F.col("left.own") != F.col("right.own")) | (F.col("left.own") == NO_CORE))
    )
    places = pairs.select("pivot", "i", "j", F.col("i").alias("block"), "left.own", "left.part").union(
        pairs.where("i < j").select("pivot", "i", "j", F.col("j").alias("block"), "right.own", "right.part")
    )
    cores = blocks.join(sizes, ["pivot", "own"]).select("pivot", "core", "own", "parts")
    dealt = places.join(cores, ["pivot", "own"])
    member_part = F.pmod(F.xxhash64("id"), F.col("parts").cast("long"))
    return posted.join(dealt, ["pivot", "core"]).where(member_part == F.col("part")).select(
        "pivot", "i", "j", "block", "id", "copies", "embedding", "pivots", "core"
    )


def near_vectors(vectors: DataFrame, similarity: float = 0.95, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """Links and groups of the vectors (``vec_id, embedding``) whose cosine is at least ``similarity``.

    Returns for every row ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (least id reachable by links, its own included) and ``kept`` (whether it is that one).  No pair
    below the similarity is linked; of those above it, a few in a hundred near the limit may share
    too few pivots to be found.  Null vectors, and those that are all zero or hold null or
    non-finite components, link with nothing.  Vectors of different lengths compare as if the
    shorter ended in zeros.  Repeated rows are vectors of their own and link with each other;
    rows without an id link with nothing.  Different vectors under one id share their links and group.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", "embedding")
    usable = rows.where(_usable("embedding") & F.col("vec_id").isNotNull())
    classes = stage_table(
        usable.groupBy("embedding").agg(F.min("vec_id").cast("long").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    n, size = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    if not n:
        return rows.select("vec_id", *alone)
    pivots = choose_pivots(classes, min(MAX_PIVOTS, max(MIN_PIVOTS, 4 * math.isqrt(n))), size)
    described = stage_table(describe(classes, pivots, size, similarity), "described-vectors")

    def compare(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        pivot, i, j = (k.as_py() for k in key)
        return compare_members(members, pivot, i != j, size, similarity)

    grouped = _members(described, block_members).groupBy("pivot", "i", "j")
    found = stage_table(grouped.applyInArrow(compare, "id long, links long, leader long"), "vector-links")
    cores = described.where(F.col("core") != NO_CORE).groupBy("core").agg(
        F.sum("copies").alias("all_copies"), F.min("id").alias("leader")
    )
    # At most one row per pivot, and their number is bounded.
    in_core = described.join(F.broadcast(cores), "core").select("id", (F.col("all_copies") - F.col("copies")).alias("links"), "leader")
    links = found.union(in_core)
    groups = connected_components(links.select(F.col("id").alias("u"), F.col("leader").alias("v")))
    per_class = (
        classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "id", "embedding", "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = per_class.where("n_links > 0")
    # Classes of a single vector are found by id, only real copies by their vector.
    lone = linked.where("copies = 1").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    several = linked.where("copies > 1").select("embedding", F.col("n_links").alias("n"), F.col("component_id").alias("c"))
    told = rows.join(lone, F.col("vec_id") == F.col("id"), "left").join(several, "embedding", "left")
    component = F.coalesce("c", "component_id", "vec_id")
    return told.select(
        "vec_id", F.coalesce("n", "n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
