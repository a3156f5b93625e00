"""Reversible removal of lines that many documents share.

A :class:`LineIndex` remembers which documents hold which lines, as an exact reference
table of (line key, document) rows in shards of the key space.  Inserting a batch of
documents or deleting some only appends rows to it, so every step can be undone and
the counts are always those of the documents now in the index.

Most lines of a corpus are unique.  Cuckoo filters, one per shard, hold a fingerprint
of every line that is common now; they are small enough to sit in every task's memory
and spare all other lines the exact lookup.  A filter may let a rare line pass but never
stops a common one, and the exact table has the last word.  Filters have a fixed
memory allowance; shards beyond it are looked up exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm import texts
from costlake.session import scratch_path, ship_package

BLANKS = b" \t\n\v\f\r"
SHARD_BITS = 8
SLOTS = 4
MAX_KICKS = 500
FILTER_MEMORY = 64 << 20


def line_key(line: bytes, min_characters: int) -> bytes | None:
    """Digest of a stripped, lower-cased (A-Z) UTF-8 line, or None for a shorter one."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_characters:
        return None
    if not line.isascii() and len(line.decode("utf-8", "replace")) < min_characters:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


@dataclass
class CuckooFilter:
    """Set membership by 16-bit fingerprints, each in one of two buckets; supports deletion."""

    table: np.ndarray

    @classmethod
    def for_items(cls, items: int) -> CuckooFilter:
        buckets = 1 << max(4, int(items / SLOTS / 0.8)).bit_length()
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        print_ = np.maximum(hashes >> np.uint64(48), np.uint64(1))
        first = texts.mix(hashes) & mask
        return print_.astype(np.uint16), first.astype(np.int64), (first ^ (texts.mix(print_) & mask)).astype(np.int64)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        print_, first, second = self._places(hashes)
        return ((self.table[first] == print_[:, None]) | (self.table[second] == print_[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Add items; False if the filter is too full and must be rebuilt larger."""
        mask = len(self.table) - 1
        for print_, first, second in zip(*(x.tolist() for x in self._places(hashes)), strict=True):
            at = first if (self.table[first] == 0).any() else second
            for kick in range(MAX_KICKS):
                free = np.flatnonzero(self.table[at] == 0)
                if len(free):
                    self.table[at, free[0]] = print_
                    break
                slot = kick % SLOTS
                print_, self.table[at, slot] = int(self.table[at, slot]), print_
                at ^= int(texts.mix(np.array([print_], dtype=np.uint64))[0]) & mask
            else:
                return False
        return True

    def delete(self, hashes: np.ndarray) -> None:
        """Take out items that were inserted before."""
        for print_, first, second in zip(*(x.tolist() for x in self._places(hashes)), strict=True):
            for at in (first, second):
                held = np.flatnonzero(self.table[at] == print_)
                if len(held):
                    self.table[at, held[0]] = 0
                    break


def build_filter(hashes: np.ndarray) -> CuckooFilter:
    """A filter that holds every item, doubled in size until all fit."""
    size = len(hashes)
    while not (made := CuckooFilter.for_items(size)).insert(hashes):
        size *= 2
    return made


def _hashes(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), dtype=np.uint64)[::2]


class LineIndex:
    """Reference table of document lines below a shared folder.

    Lines shorter than ``min_characters`` code points are not indexed.  A line is common
    when at least ``min_documents`` documents of the index hold it.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, min_characters: int = 40, min_documents: int = 5
    ) -> None:
        self.spark = spark
        self.path = path or scratch_path(spark, "line-index")
        self.min_characters = min_characters
        self.min_documents = min_documents
        ship_package(spark)

    def _keys(self, docs: DataFrame, chosen: Callable[[pa.RecordBatch], pa.Array] | None = None) -> DataFrame:
        """Distinct line keys of every document: ``doc_id, shard, key``.

        ``chosen`` marks the rows of a batch to return, by default all.  It runs where the keys are made:
        a second function over them would take a second Python worker for every task.
        """
        least = self.min_characters

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    found, row = [], []
                    for i, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                        own = {line_key(line, least) for line in (text or b"").split(b"\n")} - {None}
                        found += own
                        row += [i] * len(own)
                    rows = pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(pa.array(row, pa.int32())),
                            pa.array([k[8] for k in found], pa.int32()),
                            pa.array(found, pa.binary()),
                        ],
                        names=["doc_id", "shard", "key"],
                    )
                    yield rows.filter(chosen(rows)) if chosen else rows

        return docs.select("doc_id", "text").mapInArrow(keys, "doc_id long, shard int, key binary")

    def insert(self, docs: DataFrame) -> None:
        """Add documents.  One that is repeated, or in the index already, still counts once for each of its lines."""
        rows = self._keys(docs).withColumn("change", F.lit(1))
        rows.write.mode("append").parquet(self.path)

    def delete(self, doc_ids: DataFrame) -> None:
        """Take documents (``doc_id``) out again, as if they had never been inserted."""
        gone = self._rows().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        back = gone.groupBy("doc_id", "shard", "key").agg((-F.sum("change")).cast("int").alias("change"))
        back.where("change != 0").write.mode("append").parquet(self.path)

    def _rows(self) -> DataFrame:
        return self.spark.read.schema("doc_id long, shard int, key binary, change int").parquet(self.path)

    def common_lines(self) -> DataFrame:
        """Exact table of the lines that are common now: ``shard, key, documents, last_doc``."""
        rows = self._rows().groupBy("doc_id", "shard", "key").agg(F.sum("change").alias("held")).where("held > 0")
        counts = rows.groupBy("shard", "key").agg(
            F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_doc")
        )
        return counts.where(F.col("documents") >= self.min_documents)

    def filters(self, common: DataFrame, memory: int = FILTER_MEMORY) -> dict[int, CuckooFilter]:
        """Filters of as many shards as fit into ``memory`` bytes, built one shard per group."""

        def build(keys: pa.Table) -> pa.Table:
            made = build_filter(_hashes(keys.column("key")))
            return pa.table({"shard": keys.column("shard").slice(0, 1), "table": [made.table.tobytes()]})

        sizes = {r["shard"]: r["count"] for r in common.groupBy("shard").count().collect()}
        chosen, room = [], memory
        for shard, count in sorted(sizes.items()):
            room -= CuckooFilter.for_items(count).table.nbytes
            if room >= 0:
                chosen.append(shard)
        tables = common.where(F.col("shard").isin(chosen)).select("shard", "key")
        made = tables.groupBy("shard").applyInArrow(build, "shard int, table binary").collect()
        held = {r["shard"]: np.frombuffer(r["table"], dtype=np.uint16).reshape(-1, SLOTS) for r in made}
        empty = CuckooFilter(np.zeros((1, SLOTS), dtype=np.uint16))
        out = {shard: empty for shard in range(1 << SHARD_BITS) if shard not in sizes}
        return out | {shard: CuckooFilter(table) for shard, table in held.items()}

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop common lines from documents, except from the largest ``doc_id`` that holds each.

        Returns every column of ``docs`` with the new ``text``, and ``n_lines`` (before)
        and ``n_dropped``.  A null or empty text is one empty line.
        """
        common = self.common_lines()
        common.write.parquet(table := scratch_path(self.spark, "common-lines"))
        common = self.spark.read.schema(common.schema).parquet(table)
        held = self.spark.sparkContext.broadcast({k: v.table for k, v in self.filters(common).items()})

        def maybe_common(batch: pa.RecordBatch) -> pa.Array:
            shards, hashes = batch.column("shard").to_numpy(), _hashes(batch.column("key"))
            keep = np.ones(len(batch), dtype=bool)
            order = np.argsort(shards, kind="stable")
            cuts = np.flatnonzero(np.diff(shards[order])) + 1
            for rows in np.split(order, cuts) if len(order) else []:
                table = held.value.get(int(shards[rows[0]]))
                if table is not None:
                    keep[rows] = CuckooFilter(table).contains(hashes[rows])
            return pa.array(keep)

        drops = self._keys(docs, maybe_common).join(common, ["shard", "key"]).where("doc_id != last_doc")
        drops = drops.groupBy("doc_id").agg(F.collect_set("key").alias("drop_keys"))
        rows = docs.join(drops.withColumnRenamed("doc_id", "drop_id"), F.col("doc_id") == F.col("drop_id"), "left")
        rows = rows.select(*(docs[c] for c in docs.columns), "drop_keys")
        names, at, least = docs.columns, docs.columns.index("text"), self.min_characters

        def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    column, kept, lines_before, dropped = part.column(at), [], [], []
                    raw = column.cast(pa.binary()).to_pylist()
                    for text, drop in zip(raw, part.column(part.num_columns - 1).to_pylist(), strict=True):
                        lines = (text or b"").split(b"\n")
                        stay = lines
                        if drop:
                            keys = set(drop)
                            stay = [line for line in lines if line_key(line, least) not in keys]
                        kept.append(b"\n".join(stay) if drop else text)
                        lines_before.append(len(lines))
                        dropped.append(len(lines) - len(stay))
                    columns = part.columns[:-1]
                    columns[at] = pa.array(kept, pa.binary()).cast(column.type)
                    columns += [pa.array(lines_before, pa.int64()), pa.array(dropped, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_lines", "n_dropped"])

        schema = docs.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
        return rows.mapInArrow(strip, schema.schema)


def without_repeated_lines(docs: DataFrame, min_characters: int = 40, min_documents: int = 5) -> DataFrame:
    """The documents without the lines they share, columns unchanged; ``n_chars`` follows the text."""
    index = LineIndex(docs.sparkSession, min_characters=min_characters, min_documents=min_documents)
    index.insert(docs)
    out = index.clean(docs).drop("n_lines", "n_dropped")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.coalesce(length, F.lit(0).cast(docs.schema["n_chars"].dataType)))
    return out.select(docs.columns)
