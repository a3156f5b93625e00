"""Language identification with a string kernel.

Two texts are as similar as the n-grams they share: the blended-spectrum presence
kernel counts the distinct byte n-grams of several lengths found in both, divided by
the geometric mean of their own counts.  Kernel ridge regression learns one score per
language (one against the rest) on Nyström landmarks, a few texts of each language.
The kernel is a product of presence rows, so landmarks and regression weights fold
into one matrix and a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlake.llm import texts
from costlake.llm.sampling import labelled_texts
from costlake.session import ship_package

GRAM_LENGTHS = (2, 3, 4)
BUCKET_BITS = 15
BATCH_TEXTS = 256
UNDETERMINED = "und"


def presence(chunk: texts.Chunk) -> np.ndarray:
    """One row per text with a 1 for every hashed n-gram it contains (A-Z lower-cased)."""
    rows = len(chunk)
    out = np.zeros(rows << BUCKET_BITS, dtype=np.float32)
    data = texts.LOWER[chunk.data].astype(np.uint32)
    row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(chunk.bounds))
    gram = data
    for n in range(2, max(GRAM_LENGTHS) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + data[n - 1 :] if len(gram) > 1 else gram[:0]
        if n in GRAM_LENGTHS:
            inside = row[: len(gram)] == row[n - 1 :][: len(gram)]
            slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            out[((row[: len(gram)] << BUCKET_BITS) + slot)[inside]] = 1
    return out.reshape(rows, 1 << BUCKET_BITS)


@dataclass
class LanguageModel:
    """Languages and the matrix that turns a presence row into one score for each."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, chunk: texts.Chunk) -> np.ndarray:
        seen = presence(chunk)
        return seen @ self.weights / np.sqrt(np.maximum(seen.sum(axis=1), 1))[:, None]


def fit(sample: pd.DataFrame, landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on a sample of ``text`` and ``label``."""
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), dtype=np.float32))
    rank = sample.groupby("label").cumcount()
    marks = np.flatnonzero(rank < max(1, landmarks // len(languages)))
    column = pa.array(sample["text"], pa.string())
    marked = np.concatenate([presence(c) for c in texts.chunks(column.take(pa.array(marks)), rows=BATCH_TEXTS)])
    marked /= np.sqrt(np.maximum(marked.sum(axis=1), 1))[:, None]
    kernel = []
    for chunk in texts.chunks(column, rows=BATCH_TEXTS):
        seen = presence(chunk)
        kernel.append(seen @ marked.T / np.sqrt(np.maximum(seen.sum(axis=1), 1))[:, None])
    k = np.concatenate(kernel).astype(np.float64)
    one_hot = np.array(languages)[None, :] == sample["label"].to_numpy()[:, None]
    balance = 1 / one_hot.sum(axis=0)[one_hot.argmax(axis=1)]
    weighted = k * balance[:, None]
    between = marked.astype(np.float64) @ marked.T.astype(np.float64)
    system = weighted.T @ k + ridge * between + 1e-8 * np.eye(len(marks))
    solved = np.linalg.solve(system, weighted.T @ np.where(one_hot, 1.0, -1.0))
    return LanguageModel(languages, (marked.T @ solved).astype(np.float32))


def train(docs: DataFrame, usable: Column, per_language: int = 500, characters: int = 20_000_000) -> LanguageModel:
    """Learn from the ``lang`` column of the rows that ``usable`` selects.

    The sample holds around ``per_language`` whole texts of every language, at most
    ``characters`` characters in all.
    """
    labels = docs.where(usable).select("doc_id", F.col("lang").alias("label"))
    return fit(labelled_texts(docs, labels, per_language, characters))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to every row's ``doc_id``, from the whole text alone.

    Null texts, texts without a letter, and all texts when nothing was learned get
    ``und`` with score 0.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for chunk in texts.chunks(batch.column("text"), rows=BATCH_TEXTS):
                part = batch.slice(chunk.first, len(chunk))
                lettered = part.column("has_letter").to_numpy(zero_copy_only=False)
                if model.languages:
                    scores = model.scores(chunk)
                    best = np.where(lettered, scores.argmax(axis=1), len(model.languages))
                    score = np.where(lettered, (scores.max(axis=1) + 1) / 2, 0).clip(0, 1)
                else:
                    best, score = np.zeros(len(chunk), dtype=int), np.zeros(len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text", _has_letter()).mapInArrow(label, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, per_language: int = 500) -> DataFrame:
    """The documents whose language is known or can be told, with their columns.

    Texts without a letter go, null and empty ones included.  A document without a ``lang``
    gets the predicted one; if no document has any, all stay without.
    """
    model = train(docs, F.lit(True), per_language)
    at, lang = docs.columns.index("text"), docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages, pa.string())
        for batch in batches:
            batch = batch.filter(batch.column(batch.num_columns - 1)).select(range(batch.num_columns - 1))
            open_rows = np.flatnonzero(batch.column(lang).is_null().to_numpy(zero_copy_only=False))
            if len(open_rows) and model.languages:
                best = np.zeros(len(batch), dtype=np.int64)
                for chunk in texts.chunks(batch.column(at).take(pa.array(open_rows)), rows=BATCH_TEXTS):
                    best[open_rows[chunk.first : chunk.first + len(chunk)]] = model.scores(chunk).argmax(axis=1)
                told = pa.compute.coalesce(batch.column(lang), names.take(pa.array(best)))
                batch = pa.RecordBatch.from_arrays(
                    [told if i == lang else column for i, column in enumerate(batch.columns)], names=batch.schema.names
                )
            yield batch

    ship_package(docs.sparkSession)
    return docs.select("*", _has_letter()).mapInArrow(keep, docs.schema)
