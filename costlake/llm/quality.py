"""Line-first cleaning of documents, in built-in DataFrame functions.

Every line is judged on its own: menus and tables, lines of symbols, shouting, the same word
over and over, and legal or cookie boilerplate go.  A document that loses too much of its
text this way, is too short, or repeats itself is rejected; others keep their good lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = r"[|•»›]"
PUNCTUATION = r"[.,;:!?…。，！？]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
# Phrases of licences, notices and consent banners.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under", "terms of use", "terms of service", "privacy policy",
    "accept cookies", "uses cookies", "enable javascript", "subscribe to our newsletter",
)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")


def window_hashes(words: Column) -> Column:
    """Hashes of all runs of three words, without their lowest bit."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(
        starts, lambda w, i: F.shiftright(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), 1)
    )


def sorted_windows(hashes: Column, n: Column) -> Column:
    """The hashes in ascending order, each with its position (below ``n``) in place of its remainder."""
    return F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, n) + i))


def repeated_words(windows: Column, n: Column) -> Column:
    """Number of words inside three-word windows that occur more than once.

    Equal windows stand side by side in the result of :func:`sorted_windows`.
    """

    def same(a: Column, b: Column) -> Column:
        return (a - F.pmod(a, n)) == (b - F.pmod(b, n))

    def cover(state: Column, place: Column) -> Column:
        shared = F.greatest(F.lit(0).cast("long"), state["last"] + 3 - place)
        return F.struct(place.alias("last"), (state["total"] + 3 - shared).alias("total"))

    found = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
    places = F.sort_array(F.transform(found, lambda x: F.pmod(x, n)))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(places, start, cover, lambda state: state["total"])


def _bad_line(line: Column) -> Column:
    """True for lines that are no running text: menus, symbols, shouting, monotony, boilerplate."""
    words = F.split(line, " ")
    long = F.size(words) >= 3
    return (
        (long & ~line.rlike(PUNCTUATION))
        | (long & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}"))
        | (F.regexp_count(line, F.lit(SYMBOLS)) * 20 > F.length(line))
        | (F.regexp_count(line, F.lit(SEPARATORS)) * 8 > F.size(words))
        | ((F.size(words) >= 6) & (F.size(F.array_distinct(words)) * 4 < F.size(words)))
        | line.rlike(r"(?i)\b(?:" + "|".join(BOILERPLATE) + ")")
    )


def judge_lines(docs: DataFrame) -> DataFrame:
    """Quality counts, verdict and cleaned text of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, lost_percent, clean_text``.  ``kept`` is false for a document with fewer than 50 words, with more than
    half of its words in repeated three-word windows, or that loses more than half of its characters to the
    line rules.  Null texts are empty and rejected.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", _words(F.col("text"))).withColumn("lines", F.split("text", "\n", -1))
    rows = rows.withColumn("n_words", F.size("words").cast("long")).withColumn("hashes", window_hashes(F.col("words")))
    unique = F.size(F.array_distinct("hashes")) == F.size("hashes")
    n = F.col("n_words")
    rows = rows.withColumn("windows", F.when(~unique, sorted_windows(F.col("hashes"), n)))
    full_lines = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = rows.select(
        "doc_id",
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        full_lines.alias("full_lines"),
        F.coalesce(repeated_words(F.col("windows"), n), F.lit(0).cast("long")).alias("n_repeat_words"),
        F.length("text").alias("n_chars"),
        F.array_join(F.filter("lines", lambda line: ~_bad_line(line)), "\n").alias("clean_text"),
    )
    dup_lines = (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    lost = 100 * (1 - F.length("clean_text") / F.greatest("n_chars", F.lit(1)))
    out = counted.withColumn("base_failed", failed).withColumn("lost_percent", lost)
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", dup_lines.alias("n_dup_lines"), "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("lost_percent") <= MAX_LOST_PERCENT)).alias("kept"),
        "lost_percent", "clean_text",
    )
