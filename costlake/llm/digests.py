"""Locality-sensitive digests of documents, and how alike two of them are.

A text's byte triplets are hashed into buckets and counted.  The digest keeps, per
bucket, only the quartile its count falls into, and the text's length on a logarithmic
scale.  A small edit moves few counts across a quartile, so digests of edited copies
stay close, while unrelated texts differ in most buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.llm import texts
from costlake.session import ship_package

BUCKETS = 256
LENGTH_STEPS = 4  # per doubling of the length
CHANCE = 1.25  # mean quartile difference of two unrelated buckets


def fingerprints(column: pa.Array) -> np.ndarray:
    """Digest rows: the byte length's step, then every bucket's quartile (0 to 3)."""
    out = []
    for chunk in texts.chunks(column, rows=4096):
        data, rows = chunk.data.astype(np.uint32), len(chunk)
        row = np.repeat(np.arange(rows), np.diff(chunk.bounds))
        triplet = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else data[:0]
        slot = (triplet * np.uint32(0x9E3779B1)) >> np.uint32(24)
        whole = row[: len(triplet)] == row[2:][: len(triplet)]
        counts = np.bincount((row[: len(triplet)] * BUCKETS + slot)[whole], minlength=rows * BUCKETS)
        counts = counts.reshape(rows, BUCKETS)
        quarters = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
        quartile = (counts[:, :, None] > quarters[:, None, :]).sum(axis=2)
        length = np.rint(LENGTH_STEPS * np.log2(1 + np.diff(chunk.bounds))).clip(0, 255)
        out.append(np.concatenate([length[:, None], quartile], axis=1).astype(np.uint8))
    return np.concatenate(out) if out else np.zeros((0, BUCKETS + 1), dtype=np.uint8)


def as_text(digests: np.ndarray) -> list[str]:
    """Hexadecimal form: two digits of length, then two bits per bucket."""
    fours = digests[:, 1:].reshape(len(digests), -1, 4)
    packed = fours[:, :, 0] << 6 | fours[:, :, 1] << 4 | fours[:, :, 2] << 2 | fours[:, :, 3]
    return [row.tobytes().hex() for row in np.concatenate([digests[:, :1], packed], axis=1)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, around 0 for unrelated ones, never outside 0 to 1."""
    apart = np.abs(a.astype(np.int16) - b.astype(np.int16))
    length = np.maximum(apart[:, 0] - 1, 0) / LENGTH_STEPS
    return np.clip(1 - apart[:, 1:].sum(axis=1) / (CHANCE * BUCKETS) - 0.05 * length, 0, 1)


def fingerprint(text: Column) -> Column:
    """Digest of a text column; null counts as empty."""

    @F.pandas_udf("string")
    def digest(values: pd.Series) -> pd.Series:
        return pd.Series(as_text(fingerprints(pa.array(values, pa.string(), from_pandas=True))))

    return digest(text)


def _neighbours_together(docs: DataFrame) -> DataFrame:
    """Documents in runs of descending id, each run followed by the first document of the next.

    Runs follow the quantiles of the ids, so they are of about equal size.  Only the ids
    at their borders reach the driver, two per partition.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("place")
    shares = [i / n for i in range(1, n)] or [0.5]
    found = docs.select(key).agg(F.percentile_approx("place", shares, 100 * n)).first()[0]
    borders = np.array(sorted({-b for b in found or []}), dtype=np.float64)

    @F.pandas_udf("int")
    def run_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, -place.to_numpy().astype(np.float64), side="right"))

    rows = docs.select(key, "doc_id", "text")
    heads = rows.select("place", run_of("place").alias("run")).groupBy("run").agg(F.max("place").alias("head"))
    heads = sorted((r["run"], r["head"]) for r in heads.collect())
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}

    @F.pandas_udf("int")
    def run_before(place: pd.Series) -> pd.Series:
        return place.map(before).astype("Int32")

    visits = F.array(
        F.struct(run_of("place").alias("run"), F.lit(False).alias("guest")),
        F.struct(run_before("place").alias("run"), F.lit(True).alias("guest")),
    )
    rows = rows.select("place", "doc_id", "text", F.explode(visits).alias("visit"))
    rows = rows.select("place", "doc_id", "text", "visit.*").where("run IS NOT NULL").repartition(n, "run")
    return rows.sortWithinPartitions("run", "guest", F.desc("place"), "text").select("run", "guest", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Digests of every text and of an edited copy, and how near the digest stays.

    The edited copy has its second half overwritten with the start of the next text in
    descending order of ids (the last takes the first): the last ``floor(n / 2)`` code points
    give way to as many from there, or to all it has.  ``near_edited`` compares a text's digest with its edited copy's,
    ``near_next`` with the next text's.  Null texts count as empty; rows with equal ids
    follow each other in the order of their texts, and rows without an id come last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = pa.Table.from_batches([batch.slice(start, 512)])
                rows = part if waiting is None else pa.concat_tables([waiting, part])
                waiting = rows.slice(len(rows) - 1).combine_chunks()
                runs = rows.column("run").to_numpy()
                own = ~rows.column("guest").to_numpy(zero_copy_only=False)[:-1] & (runs[:-1] == runs[1:])
                if not own.any():
                    continue
                whole = [t or "" for t in rows.column("text").to_pylist()]
                prints = fingerprints(pa.array(whole, pa.string()))
                at = np.flatnonzero(own)
                edited = [whole[i][: len(whole[i]) - len(whole[i]) // 2] + whole[i + 1][: len(whole[i]) // 2] for i in at]
                changed = fingerprints(pa.array(edited, pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").combine_chunks().take(pa.array(at)),
                        pa.array([len(whole[i]) for i in at], pa.int64()),
                        pa.array(edited, pa.string()),
                        pa.array(as_text(prints[at])),
                        pa.array(as_text(changed)),
                        pa.array(likeness(prints[at], changed)),
                        pa.array(likeness(prints[at], prints[at + 1])),
                    ],
                    names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    ship_package(docs.sparkSession)
    return _neighbours_together(docs).mapInArrow(
        run,
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
