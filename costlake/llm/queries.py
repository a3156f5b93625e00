"""Table jobs over a folder with ``documents``, ``labels`` and ``pages``.

Each takes the session and the folder, runs one operator over the whole table, and
returns one row per document, page or piece.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm import (
    digests, language, lexical_search, line_dedup, manifest, mixing, near_copies, packing, quality, toxicity, url_filter,
    vector_copies, warc,
)
from costlake.session import scratch_path

TOXIC_SCORE = 0.7
SITE_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int, held_out: int) -> Column:
    """True for the rows that a classifier must not learn from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    model = toxicity.train(docs, read(spark, folder, "labels"), ~_fold(3, 1))
    scores = toxicity.score(docs, model)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scores.select("doc_id", _fold(3, 1).alias("held_out"), "score", predicted.alias("predicted"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_copies.near_copy_groups(read(spark, folder, "documents"), shingle_words=3, similarity=85)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    return mixing.mix_sources(read(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long lines that five or more documents share."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark, min_characters=40, min_documents=5)
    index.insert(docs)
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, index them, and list the captures."""
    path = scratch_path(spark, "web-archive")
    warc.write_archives(read(spark, folder, "pages"), f"{path}/archives", min_revisit_bytes=0)
    index = warc.CaptureIndex(spark, f"{path}/index")
    index.build(warc.read_archives(spark, f"{path}/archives"))
    return index.captures().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "offset", "length"
    )


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = read(spark, folder, "documents")
    found = language.predict(docs, language.train(docs, ~_fold(4, 2)))
    return found.select("doc_id", _fold(4, 2).alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it survives line-first cleaning."""
    judged = quality.judge_lines(read(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_percent",
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site rules and learned path templates."""
    return url_filter.judge_urls(read(spark, folder, "pages"), SITE_RULES)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_file(), window=2048, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents and of edited copies, and how near they stay."""
    compared = digests.compare_with_edits(read(spark, folder, "documents"))
    edited = F.sha2(F.encode("edited", "UTF-8"), 256)
    return compared.select(
        "doc_id", "n_chars", edited.alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark passage best."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vector_copies.near_vectors(read(spark, folder, "embeddings"), similarity=0.95)


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which a fifth lost their capital letters."""
    docs = read(spark, folder, "documents")
    recorded = manifest.DatasetManifest(spark, scratch_path(spark, "manifest"))
    recorded.append(docs)
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copy = docs.withColumn("text", F.when(_fold(5, 0), lower).otherwise(F.col("text")))
    siblings = F.array_join(F.transform("witness", lambda step: F.concat(step["left"], step["right"])), "")
    return recorded.verify(copy).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified"
    )
