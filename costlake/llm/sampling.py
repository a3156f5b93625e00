"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, characters: int) -> pd.DataFrame:
    """Around ``per_label`` whole texts of every label: ``doc_id, text, label, weight``.

    ``labels`` has ``doc_id`` and ``label``; rows without a label or text are left out.
    The choice depends on ids and lengths alone, so it is the same on every run.  What reaches
    the driver is bounded by rows and by ``characters`` in all: texts are taken whole, and one
    that no longer fits is passed over.  ``weight`` is the number of labelled rows that a
    sampled row stands for.
    """
    labels = labels.where("label IS NOT NULL").select("doc_id", "label")
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    chosen = None
    for label, count in counts.items():
        every = max(1, count // per_label)
        rows = labels.where((F.col("label") == label) & (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))
        rows = rows.limit(2 * per_label).withColumn("weight", F.lit(float(every)))
        chosen = rows if chosen is None else chosen.union(rows)
    if chosen is None:
        return pd.DataFrame({"doc_id": [], "text": [], "label": [], "weight": []})
    text = docs.where("text IS NOT NULL").select("doc_id", "text")
    sample = text.join(F.broadcast(chosen), "doc_id").withColumn("size", F.length("text"))
    sizes = sample.select("doc_id", "size", F.xxhash64("doc_id", F.lit(1)).alias("turn")).toPandas()
    fitting, left = [], characters
    for doc_id, size in sizes.sort_values(["turn", "size"])[["doc_id", "size"]].itertuples(index=False):
        if size <= left:
            fitting.append(doc_id)
            left -= size
    if len(fitting) < len(sizes):
        ids = docs.sparkSession.createDataFrame([(int(i),) for i in set(fitting)], "doc_id long")
        sample = sample.where(F.col("size") <= characters).join(F.broadcast(ids), "doc_id", "left_semi")
    sample = sample.select("doc_id", "text", "label", "weight")
    return sample.toPandas().sort_values(["doc_id", "text"]).reset_index(drop=True)
