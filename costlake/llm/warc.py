"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, so that a record can be read
alone by offset and length.  A page whose payload equals that of an earlier page becomes a
revisit record that refers to it.

The index lists every capture under its reversed host and path.  Its sorted lines are
compressed in blocks, and a sparse directory holds the first key and the place of
every block.  A lookup finds the block in the directory, reads just that block, searches it
by bisection, and then reads just the record.

Spark's text writer stores the members: a gzip member of less than 16 MiB ends in a zero
byte, which is left to the writer as its line separator, so files are plain
concatenations of members.  A larger one is followed by an empty member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.url_filter import host_and_path
from costlake.session import ship_package, stage_table

BLOCK_LINES = 3000
LEVEL = 4
PIECE_BYTES = 1 << 14
ROW_BYTES = 8 << 20  # records are handed to the writer in rows of about this size,
ROWS_PER_FILE = 64  # which keeps an archive well below what a task can read as one value
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CAPTURE_FIELDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def url_key(url: Column) -> Column:
    """Reversed host, then the path, so that pages of a domain sort together."""
    host, path = host_and_path(url)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(content: bytes) -> bytes:
    """A gzip member, without its last byte, which is always zero."""
    packed = gzip.compress(content, LEVEL, mtime=0)
    return (packed if packed[-1] == 0 else packed + EMPTY_MEMBER)[:-1]


def members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of every non-empty gzip member."""
    at = 0
    while at < len(data):
        unpack, parts, end = zlib.decompressobj(wbits=31), [], at
        while not unpack.eof:  # in pieces, since what follows the member is copied
            if end == len(data):
                raise ValueError(f"archive ends inside the record at byte {at}")
            piece = memoryview(data)[end : end + PIECE_BYTES]
            parts.append(unpack.decompress(piece))
            end += len(piece)
        end -= len(unpack.unused_data)
        content = b"".join(parts)
        if content:
            yield at, end - at, content
        at = end


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the headers of the response but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(content: bytes) -> dict:
    """Fields of a record; the payload's size and digest are worked out anew where it is stored."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if fields[name] != "<urn:page:>" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To") if revisit else None, "payload_digest": digest, "payload_bytes": size,
        "payload": None if revisit else payload,
    }


def _write_members(rows: DataFrame, path: str, rows_per_file: int = 0) -> None:
    rows = rows.select(F.col("member").cast("string"))
    rows.write.option("lineSep", "\0").option("maxRecordsPerFile", rows_per_file).text(path)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per page (``page_id, url, html``) below ``path``.

    Among equal payloads of at least ``min_revisit_bytes`` bytes the page with the smallest id is
    the response and the others revisit it.  Null html is an empty payload, a null url an
    empty one; line breaks in a url are dropped, since they would end the header.  Rows that
    repeat a page id are records of their own, and so are those without one, which never revisit.
    No file grows much beyond half a gigabyte.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    digest = F.sha1(F.encode("html", "UTF-8"))
    known = rows.select("page_id", digest.alias("digest"), F.octet_length("html").alias("size"))
    known = known.where(F.col("size") >= min_revisit_bytes)
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    again = known.join(first.where("first < last").drop("last"), "digest").where("page_id > first")
    again = again.select("page_id", "digest", "first").distinct()
    rows = rows.withColumn("digest", digest).join(again, ["page_id", "digest"], "left")

    def joined(parts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([b"\0".join(parts)], pa.binary())], names=["member"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                out, size = [], 0
                for row in batch.slice(at, 256).to_pylist():
                    url = row["url"].replace("\r", "").replace("\n", "")
                    payload = row["html"].encode()
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    out.append(member(record(row["page_id"], url, payload, digest, row["first"])))
                    size += len(out[-1])
                    if size >= ROW_BYTES:
                        yield joined(out)
                        out, size = [], 0
                if out:
                    yield joined(out)

    ship_package(pages.sparkSession)
    _write_members(rows.select("page_id", "url", "html", "digest", "first").mapInArrow(pack, "member binary"), path, ROWS_PER_FILE)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Every record below ``path`` with its file, offset and length; on demand with the payload."""
    names = [f.split()[0] for f in CAPTURE_FIELDS.split(", ")] + ["payload"] * payloads
    schema = CAPTURE_FIELDS + ", payload binary" * payloads + ", file string, offset long, length long"

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([
            *((n, {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names),
            ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
        ])
        for batch in batches:
            for i in range(len(batch)):
                file, rows = batch.column("path")[i].as_py(), []
                for offset, length, content in members(batch.column("content")[i].as_py()):
                    found = parse_record(content)
                    rows.append({n: found[n] for n in names} | {"file": file, "offset": offset, "length": length})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    ship_package(spark)
    return _files(spark, path).mapInArrow(unpack, schema)


class CaptureIndex:
    """Sorted, block-compressed list of captures with a sparse directory, below a folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def build(self, captures: DataFrame) -> None:
        """Write blocks and directory for captures as :func:`read_archives` returns them."""
        lines = captures.select(url_key(F.col("url")).alias("key"), "page_id", F.to_json(F.struct("*")).alias("line"))

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[str] = []
            for batch in batches:
                held += [json.dumps([k, v]) for k, v in zip(*(batch.column(c).to_pylist() for c in ("key", "line")), strict=True)]
                while len(held) >= BLOCK_LINES:
                    yield pa.RecordBatch.from_arrays([pa.array([member("\n".join(held[:BLOCK_LINES]).encode())])], names=["member"])
                    held = held[BLOCK_LINES:]
            if held:
                yield pa.RecordBatch.from_arrays([pa.array([member("\n".join(held).encode())])], names=["member"])

        def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file, content in zip(*(batch.column(c).to_pylist() for c in ("path", "content")), strict=True):
                    rows = [
                        {"key": json.loads(lines.split(b"\n", 1)[0])[0], "file": file, "offset": offset, "length": length}
                        for offset, length, lines in members(content)
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                        [("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
                    ))

        ship_package(self.spark)
        lines = stage_table(lines, "captures")  # sorting by ranges reads its input twice
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        in_order = lines.repartitionByRange(n, "key", "page_id").sortWithinPartitions("key", "page_id")
        _write_members(in_order.mapInArrow(blocks, "member binary"), f"{self.path}/blocks")
        directory = _files(self.spark, f"{self.path}/blocks").mapInArrow(
            entries, "key string, file string, offset long, length long"
        )
        directory.sort("key", "file", "offset").write.parquet(f"{self.path}/directory")

    def captures(self) -> DataFrame:
        """All captures, read from the index blocks."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for content in batch.column("content").to_pylist():
                    for _, _, lines in members(content):
                        found = [json.loads(line)[1] for line in lines.decode().split("\n")]
                        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["line"])

        fields = CAPTURE_FIELDS + ", file string, offset long, length long"
        lines = _files(self.spark, f"{self.path}/blocks").mapInArrow(unpack, "line string")
        return lines.select(F.from_json("line", fields).alias("c")).select("c.*")

    def _range(self, file: str, offset: int, length: int) -> bytes:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            stream.seek(offset)
            return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
        finally:
            stream.close()

    def lookup(self, url: str) -> list[dict]:
        """The records captured under an address's host and path, each read alone from its archive."""
        one = self.spark.range(1).select(url_key(F.lit(url)).alias("key"))
        key = one.first()["key"]
        directory = self.spark.read.parquet(f"{self.path}/directory")
        before = directory.where(F.col("key") < key).orderBy(F.desc("key"), F.desc("file"), F.desc("offset")).limit(1)
        found = []
        for block in before.union(directory.where(F.col("key") == key)).collect():
            _, _, text = next(members(self._range(block["file"], block["offset"], block["length"])))
            lines = [json.loads(line) for line in text.decode().split("\n")]
            at = bisect_left(lines, key, key=lambda line: line[0])
            while at < len(lines) and lines[at][0] == key:
                place = json.loads(lines[at][1])
                _, _, content = next(members(self._range(place["file"], place["offset"], place["length"])))
                found.append(parse_record(content))
                at += 1
        return found
