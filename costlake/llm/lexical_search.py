"""Ranked lexical search of many queries over all documents at once.

A document scores the sum, over a query's distinct terms, of an impact that grows with the
term's rarity and its frequency in the document.  Each document folds the impacts of its
terms into a hashed sketch: every coordinate keeps the greatest impact hashed to it.  Adding
up a query's coordinates therefore never gives less than the true score.  Every task looks
up all queries in the sketches of a batch, takes the documents by descending bound, and
scores them exactly until no bound reaches the lowest score that still ranks.

Terms are runs of letters and digits, A-Z in lower case; every character beyond ASCII counts
as a letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm import texts
from costlake.session import ship_package, stage_table

SKETCH_WIDTH = 2048
BATCH_DOCUMENTS = 1024
RESCORED_AT_ONCE = 128
MERGE_SALTS = 64


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and the hashes of its distinct terms, one row per query row."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch.column("text")):
                found = texts.words(chunk, texts.NO_LETTER)
                each = [np.unique(found.hashes[a:b]).view(np.int64) for a, b in zip(found.bounds, found.bounds[1:])]
                ids = batch.column("item_id").slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays([ids, pa.array(each, pa.list_(pa.int64()))], names=["item_id", "terms"])

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").mapInArrow(terms, f"item_id {kind}, terms array<long>")


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which terms of the sorted vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in texts.chunks(batch.column("text")):
                found = texts.words(chunk, texts.NO_LETTER)
                length = np.diff(found.bounds)
                at = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
                known = vocabulary[at] == found.hashes
                pair = np.repeat(np.arange(len(chunk)) * len(vocabulary), length)[known] + at[known]
                pair, times = np.unique(pair, return_counts=True)
                ends = np.searchsorted(pair, np.arange(len(chunk) + 1) * len(vocabulary)).astype(np.int32)
                lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(chunk.first, len(chunk)).cast(pa.int64()),
                        pa.array(length, pa.int64()),
                        lists(pair % len(vocabulary), pa.int32()),
                        lists(times, pa.int64()),
                    ],
                    names=["doc_id", "n_terms", "terms", "times"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<long>"
    )


class _Ranking:
    """The best documents found so far for each query of a task."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.ids = [np.empty(0, dtype=np.int64)] * queries
        self.scores = [np.empty(0, dtype=np.int64)] * queries

    def least(self, query: int) -> int:
        """The lowest score that can still rank."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.k else 1

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[query], ids]), np.concatenate([self.scores[query], scores])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[best], scores[best]


def _best_of_task(
    counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int, width: int
) -> DataFrame:
    """``query, doc_id, score`` of the best ``k`` documents of every task for each query."""
    places = [q % width for q in queries]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Ranking(len(queries), k)
        size = len(weights)
        for whole in batches:
            for at in range(0, len(whole), BATCH_DOCUMENTS):
                batch = whole.slice(at, BATCH_DOCUMENTS)
                ids = batch.column("doc_id").to_numpy()
                damping = 50 + 50 * batch.column("n_terms").to_numpy() * n_docs // n_terms
                doc = np.repeat(np.arange(len(batch)), np.diff(batch.column("terms").offsets.to_numpy()))
                term = batch.column("terms").flatten().to_numpy().astype(np.int64)
                times = batch.column("times").flatten().to_numpy()
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * damping[doc]))
                sketch = np.zeros((width, len(batch)), dtype=np.int64)
                np.maximum.at(sketch, (term % width, doc), impact)
                held = np.append(doc * size + term, np.int64(len(batch) * size))
                impact = np.append(impact, 0)
                for query, terms in enumerate(queries):
                    if not len(terms):
                        continue
                    bound = sketch[places[query]].sum(axis=0)
                    open_docs = np.flatnonzero(bound >= best.least(query))
                    open_docs = open_docs[np.argsort(-bound[open_docs], kind="stable")]
                    for start in range(0, len(open_docs), RESCORED_AT_ONCE):
                        some = open_docs[start : start + RESCORED_AT_ONCE]
                        if bound[some[0]] < best.least(query):
                            break
                        wanted = some[:, None] * size + terms[None, :]
                        place = np.searchsorted(held, wanted)
                        score = np.where(held[place] == wanted, impact[place], 0).sum(axis=1)
                        good = score >= best.least(query)
                        best.add(query, ids[some][good], score[good])
        rows = np.repeat(np.arange(len(queries), dtype=np.int32), [len(i) for i in best.ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            names=["query", "doc_id", "score"],
        )

    return counted.mapInArrow(rank, "query int, doc_id long, score long")


def _top(rows: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, width: int = SKETCH_WIDTH, queries_per_pass: int = 1000
) -> DataFrame:
    """The ``k`` best documents (``doc_id, text``) for every row of ``queries`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ascending ``doc_id``, and a
    document without any term of the query is never listed.  Queries are taken in blocks of
    ``queries_per_pass``, the documents once per block.  Null and empty texts have no terms: such
    a document is never found and such a query finds nothing.  Repeated rows are documents, or
    queries, of their own.  Documents without an id count in the statistics but are not listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    asked = _query_terms(queries).toLocalIterator()
    while block := list(islice(asked, queries_per_pass)):
        found = found.union(_search_block(spark, docs, block, kind, k, width))
    return found


def _search_block(spark: SparkSession, docs: DataFrame, block: list, kind: str, k: int, width: int) -> DataFrame:
    hashes = [np.array(row["terms"], dtype=np.int64).view(np.uint64) for row in block]
    vocabulary = np.unique(np.concatenate(hashes))
    none = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    if not len(vocabulary):
        return none
    counted = stage_table(_term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    if not n_docs:
        return none
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for row in holding.toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
    terms = [np.searchsorted(vocabulary, h) for h in hashes]
    usable = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    rows = _best_of_task(usable, terms, weights, n_docs, n_terms, k, width)
    # Every task names up to k documents a query, so a query's rows are first merged in parts.
    rows = _top(rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_SALTS))), k, "query", "part")
    items = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"query int, item_id {kind}")
    return _top(rows.drop("rank"), k, "query").join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")
