"""Readers for the raw inputs: report files, the object listing and identity-API pages."""

from __future__ import annotations

import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.operators.joins import bounded_broadcast
from costlake.schemas import COST_COLUMNS
from costlake.session import scratch_path
from costlake.sources import fs

REPORT_SUFFIX = ".csv.gz"
LISTING_PAGE = 20_000

# Larger report files are not checked for damage, as each is held in memory for that.
CHECKED_BYTES = 64 << 20

_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COST_COLUMNS])

_PAGE_RECORD = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("compartmentId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("timeCreated", T.StringType()),
    T.StructField("lifecycleState", T.StringType()),
    T.StructField("inactiveStatus", T.LongType()),
    T.StructField("isAccessible", T.BooleanType()),
]))


_SCHEME_AND_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
_GZIP_MAGIC = b"\x1f\x8b"


def relative_name(path: str, root: str) -> Column:
    """The part of the column ``path`` below the folder ``root``; both may be URIs, and ``root`` a whole bucket."""
    below = F.lit(re.sub(_SCHEME_AND_HOST, "", root).rstrip("/") + "/")
    plain = F.regexp_replace(path, _SCHEME_AND_HOST, "")
    return F.substr(plain, F.position(below, plain) + F.length(below))


def list_report_files(spark: SparkSession, root: str, page_files: int = LISTING_PAGE) -> DataFrame:
    """Every file below ``root``: its relative name and modification time; contents are never read.

    The storage's own listing is used, since Spark's file sources leave out empty files and
    names that start with an underscore or a dot.  It is taken page by page, so the driver
    holds at most ``page_files`` names however many files there are.
    """
    schema = "object_name string, _millis long"
    found, path = fs.files_below(spark, root), None
    while page := list(islice(found, page_files)):
        listing = spark.createDataFrame(page, schema)
        if path is None and len(page) < page_files:
            break
        path = path or scratch_path(spark, "listing")
        listing.write.mode("append").parquet(path)
    else:
        listing = spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)
    return listing.select("object_name", F.timestamp_millis("_millis").alias("last_modified"))


def _number_lines(rows: DataFrame, files: int) -> DataFrame:
    """Add ``_line``, the 1-based position of each row within its file.

    A gzip file is not splittable, so each file is read whole by one task in
    file order; row ids increase along a task, and a row's line number is its
    id minus the first id of its file.  The first-id table has one row per
    file: it is broadcast when the files are few.
    """
    with_id = rows.withColumn("_rid", F.monotonically_increasing_id())
    first = with_id.groupBy("_source_file").agg(F.min("_rid").alias("_first"))
    return (
        with_id.join(bounded_broadcast(first, files), "_source_file")
        .withColumn("_line", (F.col("_rid") - F.col("_first") + 1).cast("bigint"))
        .drop("_rid", "_first")
    )


def _number_lines_in_place(rows: DataFrame) -> DataFrame:
    """Add ``_line`` as :func:`_number_lines` does, for any number of files: rows are counted as they are read.

    No line leaves the task that read it, so a task never holds more than the files it was given.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, seen = None, 0
        for batch in batches:
            if not len(batch):
                continue
            files = batch.column("_source_file")
            codes = files.dictionary_encode().indices.to_numpy()
            begins = np.flatnonzero(np.diff(codes, prepend=-1))
            at = np.arange(len(batch))
            line = at - np.repeat(begins, np.diff(begins, append=len(batch))) + 1
            if files[0].as_py() == last:
                line[: begins[1] if len(begins) > 1 else len(batch)] += seen
            last, seen = files[-1].as_py(), int(line[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(line, pa.int64())], names=[*batch.schema.names, "_line"])

    return rows.mapInArrow(count, T.StructType(rows.schema.fields + [T.StructField("_line", T.LongType())]))


def _spark_csv(spark: SparkSession, root: str, paths: list[str] | None) -> DataFrame:
    reader = (
        spark.read.schema(_RAW_SCHEMA)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreCorruptFiles", "false")  # half a file must never pass for a whole one
    )
    if paths is None:
        raw = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*" + REPORT_SUFFIX).csv(root)
    else:
        raw = reader.csv(paths)
    # _metadata.file_path is URI-encoded; decode it (keeping literal '+') before cutting the root off.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return raw.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in COST_COLUMNS], decoded.alias("_fp")
    ).select(*COST_COLUMNS, relative_name("_fp", root).alias("_source_file"))


def _parse_gzip_csv(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decompress and parse whole report files (one per row) into their data lines."""
    for batch in batches:
        for name, content in zip(batch["_source_file"], batch["content"]):
            text = gzip.decompress(bytes(content)).decode("utf-8")
            rows = list(csv.reader(io.StringIO(text, newline="")))[1:]
            fields = [(r + [""] * len(COST_COLUMNS))[: len(COST_COLUMNS)] for r in rows]
            out = pd.DataFrame(fields, columns=list(COST_COLUMNS), dtype=object)
            out = out.where(out != "", None)
            out["_source_file"] = name
            out["_line"] = range(1, len(out) + 1)
            yield out


def _python_csv(spark: SparkSession, root: str, paths: list[str] | None) -> DataFrame:
    if paths is None:
        files = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .where(~F.col("path").endswith(REPORT_SUFFIX))
        )
    else:
        files = spark.read.format("binaryFile").load(paths)
    files = files.where(F.substring("content", 1, 2) == F.lit(_GZIP_MAGIC))
    files = files.select(relative_name("path", root).alias("_source_file"), "content")
    schema = T.StructType(_RAW_SCHEMA.fields + [
        T.StructField("_source_file", T.StringType()), T.StructField("_line", T.LongType())
    ])
    return files.mapInPandas(_parse_gzip_csv, schema)


def read_cost_reports(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Read gzipped CSV cost reports below ``root``: 49 text fields bound by position.

    The header line of every file is skipped whatever its names; fields keep
    their white space and an empty field is NULL.  Adds ``_source_file`` (the
    name relative to ``root``) and ``_line`` (1-based data line number).
    ``names`` limits the read to those relative names (a load's batch);
    without it every file below ``root`` is read, and no name list is built.

    ``.csv.gz`` files go through Spark's CSV reader.  Spark picks the codec
    from the file extension, so gzip content under any other name is read by
    a per-file Arrow-batched fallback.  Other files, such as a manifest beside
    the reports, have no lines.
    """
    if names is None:
        parts = [_number_lines_in_place(_spark_csv(spark, root, None)), _python_csv(spark, root, None)]
    else:
        base = root.rstrip("/")
        native = [f"{base}/{n}" for n in names if n.endswith(REPORT_SUFFIX)]
        other = [f"{base}/{n}" for n in names if not n.endswith(REPORT_SUFFIX)]
        parts = []
        if native:
            parts.append(_number_lines(_spark_csv(spark, root, native), len(native)))
        if other:
            parts.append(_python_csv(spark, root, other))
    if not parts:
        return spark.createDataFrame([], T.StructType(_RAW_SCHEMA.fields + [
            T.StructField("_source_file", T.StringType()), T.StructField("_line", T.LongType())
        ]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*COST_COLUMNS, "_source_file", "_line")


def damaged_reports(spark: SparkSession, root: str, names: list[str]) -> dict[str, str]:
    """What is wrong with those of the named files below ``root`` that are missing or no whole gzip stream.

    All files are checked in one job, so the time does not depend on how many are damaged.
    Empty files count as sound, and files above ``CHECKED_BYTES`` are passed over.
    """
    base = root.rstrip("/")
    there = [n for n in names if fs.exists(spark, f"{base}/{n}")]
    found = dict.fromkeys(set(names).difference(there), "the file does not exist")
    if not there:
        return found

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrong = []
            for content in batch.column("content"):
                data, at, stream, problem = memoryview(content.as_buffer()), 0, None, None
                while at < len(data) and problem is None:
                    stream = stream or zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)
                    piece = data[at : at + (1 << 16)]
                    try:
                        stream.decompress(piece)
                    except zlib.error as error:
                        problem = str(error)
                    at += len(piece) - len(stream.unused_data)
                    if stream.eof:  # another stream may follow in the same file
                        stream = None
                wrong.append(problem or ("the gzip stream ends too early" if stream else None))
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(wrong, pa.string())], names=["name", "problem"])

    files = spark.read.format("binaryFile").load([f"{base}/{n}" for n in there])
    files = files.where(F.col("length").between(1, CHECKED_BYTES)).select(relative_name("path", root).alias("name"), "content")
    broken = files.mapInArrow(check, "name string, problem string").where("problem IS NOT NULL")
    asked = set(there)
    return found | {r["name"]: r["problem"] for r in broken.toLocalIterator() if r["name"] in asked}


def whole_pages(spark: SparkSession, pages: str) -> DataFrame:
    """The landed pages with their ``records``; reading them fails if any is not a complete JSON array.

    Empty files, which Spark's sources leave out, fail at once.
    """
    docs = spark.read.text(pages, wholetext=True)
    listed = sum(1 for name, _ in fs.files_below(spark, pages) if not name.startswith(("_", ".")) and "/" not in name)
    filled = docs.select(F.col("_metadata.file_path")).distinct().count()
    if filled != listed:
        raise ValueError(f"{pages} holds {listed} pages, of which {filled} have content")
    # Inside one more pair of brackets, text after the array is an error too.
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit("]"))
    kind = T.ArrayType(_PAGE_RECORD)
    parsed = F.from_json(wrapped, kind, {"mode": "FAILFAST", "allowSingleQuotes": "false"})
    whole = F.btrim("value", F.lit(" \t\r\n")).startswith("[") & (F.size(parsed) == 1)
    broken = F.raise_error(F.concat(F.lit("not a complete page: "), F.col("_metadata.file_path")))
    return docs.select(_page_number(), F.when(whole, parsed[0]).otherwise(broken).alias("records"))


def _page_number() -> Column:
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return F.regexp_extract(name, r"(\d+)\D*$", 1).cast("int").alias("page_no")


def read_compartment_pages(
    spark: SparkSession, pages: str, tenancy: str, region: str, strict: bool = False
) -> DataFrame:
    """Flatten landed identity-API pages (one JSON array of records per file) into compartment rows.

    The page number is the last number in the file name; the position is the
    record's index in the page.  ``compartmentId`` is the parent; tenancy and
    region are stamped on every row.  With ``strict``, a page that is not complete
    makes the read fail instead of leaving its records out.
    """
    if strict:
        docs = whole_pages(spark, pages)
    else:
        docs = spark.read.text(pages, wholetext=True).select(
            _page_number(), F.from_json("value", _PAGE_RECORD).alias("records")
        )
    recs = docs.select("page_no", F.posexplode("records").alias("position", "r"))
    return recs.select(
        "page_no",
        F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("compartment_ocid"),
        F.col("r.compartmentId").alias("parent_compartment_ocid"),
        F.lit(tenancy).alias("tenancy_ocid"),
        F.col("r.name").alias("name"),
        F.col("r.description").alias("description"),
        F.col("r.timeCreated").cast("timestamp").alias("time_created"),
        F.col("r.lifecycleState").alias("lifecycle_state"),
        F.col("r.inactiveStatus").alias("inactive_status"),
        F.col("r.isAccessible").cast("int").alias("is_accessible"),
        F.lit(region).alias("region_name"),
    )


def as_snapshot(pages: DataFrame) -> DataFrame:
    """Compartment rows from pages, shaped as the snapshot table a refresh takes."""
    return pages.select(
        "page_no", "position", F.col("compartment_ocid").alias("id"),
        F.col("parent_compartment_ocid").alias("compartment_id"), "name", "description", "time_created",
        "lifecycle_state", "inactive_status", "is_accessible",
    )

