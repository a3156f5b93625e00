"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

Every document's shingle set is hashed into registers that keep only the leading
zeros and a few mantissa bits of each register's minimum.  Bands of registers
propose candidate pairs, the registers' collision-corrected Jaccard estimate
discards hopeless ones, and the full shingle sets confirm the rest.  Linked
documents form groups, named by their smallest id.

Large groups never expand into all pairs.  Identical sets collapse first.  In a
crowded band bucket all members are compared with one hub, the member that meets
most others across all its buckets and, among equals, has most exact copies.  A member that is too far from the hub can still
be linked with another one, but only if the two differ from the hub in mostly the same
shingles; a prefix index over these differences finds every such pair, see
:func:`_beside_hubs`.

Null and empty texts, and texts without words, have no shingles and are linked with
nothing.  Rows that repeat a ``doc_id`` count as one document with either text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.llm import texts
from costlake.llm.components import connected_components
from costlake.session import ship_package, stage_table

MANTISSA_BITS = 10
BAND_ROWS = 5
MISSED_SHARE = 1e-6  # of pairs exactly at the threshold, the share that no band may propose
ESTIMATE_DEVIATIONS = 5  # how far below the threshold an estimate may lie before a pair is dropped
CROWDED = 8  # members from which a bucket is resolved through a hub
FILL_TRIES = 64
SAMPLED_MEMBERS = 256  # members of a hub in which common differences are looked for
COMMON_MEMBERS = 3  # of these, how many make a difference common
HUB_PARTS = 32  # parts over which the members of a hub are spread, each with a copy of the hub's text
ID_BITS = 16  # bits of a bitmap per document id that it marks; about one in so many other ids passes too
MOST_BITS = 1 << 26  # of a bitmap, so that it can always be broadcast


def band_count(similarity: int) -> int:
    """Bands needed so that a pair exactly at ``similarity`` percent is missed with ``MISSED_SHARE`` at most."""
    return math.ceil(math.log(MISSED_SHARE) / math.log1p(-((similarity / 100) ** BAND_ROWS)))


def registers(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """HyperMinHash registers, one row per text: leading zeros and mantissa of each register's minimum.

    A register without a value borrows that of another one, in an order that is the
    same for all texts, so that short texts match as often as their sets overlap.
    """
    rows = len(bounds) - 1
    least = np.full(rows * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    row = np.repeat(np.arange(rows), np.diff(bounds))
    slot = ((hashes >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
    np.minimum.at(least, row * size + slot, texts.mix(hashes + np.uint64(1)))
    fraction, exponent = np.frexp(least.astype(np.float64))
    zeros = (64 - exponent).clip(0, 63).astype(np.uint16)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    out = (zeros << np.uint16(MANTISSA_BITS) | mantissa).reshape(rows, size)
    filled = (least != np.iinfo(np.uint64).max).reshape(rows, size)
    order = np.random.default_rng(size).integers(0, size, (FILL_TRIES, size))
    todo = np.flatnonzero(filled.any(axis=1) & ~filled.all(axis=1))
    own, has = out[todo].copy(), filled[todo]
    got, result = has.copy(), own.copy()
    for tries in range(FILL_TRIES + size):
        if got.all():
            break
        source = order[tries] if tries < FILL_TRIES else (np.arange(size) + tries - FILL_TRIES) % size
        take = ~got & has[:, source]
        result[take] = own[:, source][take]
        got |= take
    out[todo] = result
    return out


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of ``BAND_ROWS`` registers."""
    groups = rows.astype(np.uint64).reshape(len(rows), bands, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), groups.shape[:2])
    for k in range(BAND_ROWS):
        keys = texts.mix(keys * np.uint64(0x9E3779B97F4A7C15) + groups[:, :, k])
    return keys


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimate from equal registers, less the matches that compression makes by chance."""
    size = a.shape[1]
    levels = 2.0 ** -np.arange(0, 64)

    def spread(n: np.ndarray) -> np.ndarray:
        load = np.maximum(n / size, 1)[:, None]
        return np.exp(-load * levels / 2) - np.exp(-load * levels)

    chance = (spread(n_a) * spread(n_b)).sum(axis=1) / (1 << MANTISSA_BITS)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def sketches(docs: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Per document: set size, a 128-bit signature of the set, its registers and its band keys."""
    bands = band_count(similarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch.column("text")):
                hashes, bounds = texts.shingles(texts.words(chunk), shingle_words)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                rows = registers(hashes, bounds, bands * BAND_ROWS)
                keys = band_keys(rows, bands).view(np.int64)
                full = np.flatnonzero(sizes)
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(chunk.first, len(chunk)),
                        pa.array(sizes),
                        pa.array([int(s.sum()) for s in sets], pa.uint64()).view(pa.int64()),
                        pa.array([int(texts.mix(s).sum()) for s in sets], pa.uint64()).view(pa.int64()),
                        pa.array([r.tobytes() for r in rows], pa.binary()),
                        pa.ListArray.from_arrays(offsets, pa.array(keys[full].ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"],
                )

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        sketch,
        "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>",
    )


def _needed(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` of the documents in ``pairs`` (``u, v``), and of a few others.

    Most documents are in no pair.  A bitmap of hashed ids drops them where they are read,
    so that a join with the pairs moves the texts and sketches of the others only.
    """
    ids = pairs.select(F.col("u").alias("doc_id")).distinct().union(pairs.select("v").distinct()).distinct()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(min(ID_BITS * max(ids.count(), 1), MOST_BITS)))
    word, bit = F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit")
    marks = ids.select(word, bit).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    found = rows.select("*", word, bit).join(F.broadcast(marks), "word").where("getbit(marks, bit) = 1")
    return found.select(rows.columns)


def _promising(pairs: DataFrame, known: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``(u, v)`` whose estimated similarity does not rule the threshold out."""
    size = band_count(similarity) * BAND_ROWS
    share = similarity / 100
    least = share - ESTIMATE_DEVIATIONS * math.sqrt(share * (1 - share) / size)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, size)
                for c in ("regs_u", "regs_v")
            )
            n_u, n_v = (batch.column(c).to_numpy() for c in ("n_u", "n_v"))
            good = estimated_similarity(a, b, n_u, n_v) >= least
            yield batch.select(["u", "v"]).filter(pa.array(good))

    pairs = stage_table(pairs, "likely-pairs")
    side = _needed(known.select("doc_id", "registers", "n_shingles"), pairs)
    left = side.toDF("u", "regs_u", "n_u")
    right = side.toDF("v", "regs_v", "n_v")
    near_sizes = F.expr(f"100 * least(n_u, n_v) >= {similarity} * greatest(n_u, n_v)")
    return pairs.join(left, "u").join(right, "v").where(near_sizes).mapInArrow(keep, "u long, v long")


def _sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    out: list[np.ndarray] = []
    for chunk in texts.chunks(column):
        hashes, bounds = texts.shingles(texts.words(chunk), shingle_words)
        out += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def _compared(pairs: DataFrame, docs: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Compare full shingle sets of pairs ``(u, v, via_hub)``.

    Adds ``linked``, the ``size`` of both sets, and for pairs with a hub ``v`` the
    ``differences``: shingles that only one of the two has, those new in u first.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = 256
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                linked, sizes, hub_sizes, apart = [], [], [], []
                sides = (_sets(part.column(name), shingle_words) for name in ("text_u", "text_v"))
                for a, b, via_hub in zip(*sides, part.column("via_hub").to_pylist(), strict=True):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * common >= similarity * (len(a) + len(b) - common))
                    sizes.append(len(a))
                    hub_sizes.append(len(b))
                    new_and_gone = (np.setdiff1d(a, b, assume_unique=True), np.setdiff1d(b, a, assume_unique=True))
                    apart.append(np.concatenate(new_and_gone).view(np.int64) if via_hub else None)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("u"), part.column("v"), pa.array(linked), pa.array(sizes, pa.int64()),
                        pa.array(hub_sizes, pa.int64()), pa.array(apart, pa.list_(pa.int64())),
                    ],
                    names=["u", "v", "linked", "size", "hub_size", "differences"],
                )

    part = F.when(F.col("via_hub"), F.pmod(F.xxhash64("u"), F.lit(HUB_PARTS))).otherwise(F.lit(0))
    pairs = stage_table(pairs.withColumn("part", part), "pairs-to-compare")
    side = _needed(docs.select("doc_id", "text"), pairs)
    partners = pairs.select("v", "part").distinct().join(side.toDF("v", "text_v"), "v")
    rows = pairs.join(side.toDF("u", "text_u"), "u").join(partners, ["v", "part"])
    return rows.select("u", "v", "via_hub", "text_u", "text_v").mapInArrow(
        check, "u long, v long, linked boolean, size long, hub_size long, differences array<long>"
    )


def _common_differences(hubs: DataFrame) -> DataFrame:
    """Per hub, the differences that a share of its members have in common, rarest first.

    They only decide an order of comparison, so counting them in a sample of the members is enough.
    """
    members = hubs.groupBy("v").agg(F.ceil(F.count(F.lit(1)) / SAMPLED_MEMBERS).alias("every"))
    some = hubs.join(members, "v").where("pmod(xxhash64(u), every) = 0")
    counts = some.select("v", F.explode("differences").alias("key")).groupBy("v", "key").count()
    frequent = counts.where(f"count >= {COMMON_MEMBERS}")
    ranked = F.array_sort(F.collect_list(F.struct("count", "key")))
    return frequent.groupBy("v").agg(ranked["key"].alias("common"))


def _rarest_first(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    """``keys`` with those in ``common`` last, in the order of ``common``; the others keep their order."""
    by_value = np.argsort(common)
    place = by_value[np.searchsorted(common, keys, sorter=by_value).clip(max=len(common) - 1)]
    return keys[np.argsort(np.where(common[place] == keys, place + 1, 0), kind="stable")]


def _beside_hubs(compared: DataFrame, similarity: int) -> DataFrame:
    """Pairs that may be linked although one of them is not linked with their common hub.

    Write D(x) for the shingles in which x differs from the hub.  x and y differ from
    each other in the elements that only one of D(x) and D(y) holds, and a link allows
    at most ``T = (100 - s) / (100 + s) * (|x| + |y|)`` of them.  So D(x) and D(y) share at
    least ``(|D(x)| + |D(y)| - T) / 2`` elements, which is more than none when x is too far from
    the hub, and the first shared one, in any fixed order, stands near the front of both.
    The order goes from rare differences to those that most members have, so that few pairs meet.
    """
    spread = (100 - similarity) / (100 + similarity)

    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, far = [], []
            columns = (batch.column(c).to_pylist() for c in ("size", "hub_size", "linked"))
            keys, common = batch.column("differences"), batch.column("common")
            for row, (size, hub_size, linked) in enumerate(zip(*columns, strict=True)):
                apart = keys[row].values.to_numpy()
                if common[row].is_valid:
                    apart = _rarest_first(apart, common[row].values.to_numpy())
                reach = spread * size * (1 + 100 / similarity)
                room = (len(apart) + spread * max(0, size - hub_size)) / 2 if linked else reach / 2
                near.append(apart[: int(room) + 2])
                far.append(apart[: 0 if linked else int(reach) + 2])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("v", "u", "size")), pa.compute.list_value_length(keys).cast("int64"),
                    pa.array(near, pa.list_(pa.int64())), pa.array(far, pa.list_(pa.int64())),
                ],
                names=["v", "u", "size", "apart", "near", "far"],
            )

    hubs = compared.where("size(differences) > 0")
    ordered = hubs.join(_common_differences(hubs), "v", "left").mapInArrow(
        fronts, "v long, u long, size long, apart long, near array<long>, far array<long>"
    )
    ordered = stage_table(ordered, "hub-differences")
    near = ordered.select("v", "u", "size", "apart", F.posexplode("near").alias("at", "key"))
    far = ordered.select("v", "u", "size", "apart", F.posexplode("far").alias("at", "key"))
    far = far.toDF("v", "x", "x_size", "x_apart", "x_at", "key")
    room = f"{spread} * (size + x_size) + 0.001"
    close = F.expr(
        f"u != x AND 2 * at <= apart - x_apart + {room} AND 2 * x_at <= x_apart - apart + {room}"
    )
    found = near.join(far, ["v", "key"]).where(close)
    return found.select(F.least("u", "x").alias("u"), F.greatest("u", "x").alias("v")).distinct()


def near_copy_groups(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``similarity`` percent.  ``component_id`` is the
    smallest ``doc_id`` reachable over links, and ``kept`` marks that document.
    """
    known = stage_table(sketches(docs, shingle_words, similarity), "sketches")
    classes = known.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    )
    same = known.where("n_shingles > 0").join(classes, ["set_a", "set_b", "n_shingles"])
    same = stage_table(same.select("doc_id", "first_id", "copies"), "same-sets")
    firsts = same.where("doc_id = first_id").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    distinct = known.join(firsts, "doc_id")

    members = distinct.select(F.col("doc_id").alias("u"), "copies", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stage_table(members.join(shared, "key"), "band-members")

    other = members.select("key", F.col("u").alias("v"))
    few = members.where(f"n <= {CROWDED}").join(other, "key").where("u < v").select("u", "v")
    crowded = members.where(f"n > {CROWDED}")
    met = crowded.groupBy("u").agg(F.sum("n").alias("met"))
    hubs = crowded.join(met, "u").groupBy("key").agg(F.max_by("u", F.struct("met", "copies", -F.col("u"))).alias("v"))
    through_hub = crowded.join(hubs, "key").where("u != v").select("u", "v").distinct()

    pairs = _promising(few.distinct(), known, similarity).withColumn("via_hub", F.lit(False))
    pairs = pairs.union(through_hub.withColumn("via_hub", F.lit(True)))
    compared = stage_table(_compared(pairs, docs, shingle_words, similarity), "near-pairs")
    links = compared.where("linked").select("u", "v")
    beside = stage_table(_promising(_beside_hubs(compared, similarity), known, similarity), "beside-hubs")
    if not beside.isEmpty():
        more = _compared(beside.withColumn("via_hub", F.lit(False)), docs, shingle_words, similarity)
        links = links.union(more.where("linked").select("u", "v"))
    groups = connected_components(links)

    member = same.join(groups, same["first_id"] == groups["node"], "left")
    member = member.select("doc_id", F.coalesce("component", "first_id").alias("component_id")).distinct()
    out = known.select("doc_id", "n_shingles").join(member, "doc_id", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.withColumn("kept", F.expr("doc_id = component_id"))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """The documents less all but one of each near-copy group, columns unchanged."""
    groups = near_copy_groups(docs, shingle_words, similarity)
    return docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
