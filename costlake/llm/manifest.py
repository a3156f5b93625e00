"""A Merkle manifest of a document set: one root digest, and a witness for every document.

Every document is a leaf.  The leaves of a source, ascending by ``doc_id``, form a tree in which
each run of 16 consecutive nodes becomes the digest of their digests, and the sources' roots
form one more tree in the same way.  A document's witness holds its siblings on the way up, so
that the root can be worked out again from the document alone.

Trees grow by appends.  A node joins the open subtree of its level with the witness it has so
far; when a later sibling completes the run, the witnesses below it gain the siblings and the
run's digest is appended one level up.  Tasks build aligned blocks of 4096 leaves this way, and
the block roots are appended to the next tier of blocks like leaves before them, until every
source has one node.  New documents reopen only the last block of their source.

Below the manifest's folder, every append writes a part of each tier; a part counts when its
root is written.  Nothing is overwritten.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.operators.ordering import global_position
from costlake.session import ship_package, stage_table
from costlake.sources import fs

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SOURCES = "sources"  # the tree above the sources' trees

NODE = "tree string, position long, digest string"
WITNESS = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: str) -> Column:
    """SHA-256 over the fields, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    parts = []
    for name in fields:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _join(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class GrowingTree:
    """A tree that takes nodes one by one and keeps a partial witness for each.

    ``witnesses[i]`` lists, level by level, the digests left and right of the path from node ``i``
    through all runs completed so far.
    """

    def __init__(self) -> None:
        self.open: list[list[tuple[str, range]]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        at = len(self.witnesses) - 1
        self._push(0, digest, range(at, at + 1))

    def _push(self, level: int, digest: str, below: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, below))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for leaf in below:
                self.witnesses[leaf].append(step)
        self._push(level + 1, _join(digests), range(run[0][1].start, run[-1][1].stop))

    def close(self, whole: bool) -> str:
        """Complete the runs left open and return the root.

        A ``whole`` tree ends when one node remains; one block of a larger tree always rises
        by the levels of a block, so that its root stands level with those of its siblings.
        """
        level = 0
        while True:
            higher = any(self.open[level + 1 :])
            if self.open[level] and not higher and (level == BLOCK_LEVELS or whole and len(self.open[level]) == 1):
                return self.open[level][0][0]
            if self.open[level]:
                self._complete(level)
            level += 1


def _grow(nodes: pa.Table) -> tuple[GrowingTree, str, pa.Table]:
    nodes = nodes.combine_chunks().sort_by("position")
    tree = GrowingTree()
    for digest in nodes["digest"].to_pylist():
        tree.append(digest)
    return tree, tree.close(nodes["whole"][0].as_py()), nodes


def _block_root(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
    _, root, _ = _grow(nodes)
    return pa.table({"tree": [key[0].as_py()], "position": [key[1].as_py()], "digest": [root]})


def _extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The block's nodes with their witnesses: the siblings in the block, then those of the block's root."""
    tree, _, nodes = _grow(nodes)
    rest = above["witness"][0].as_py() or []
    rest = [(step["left"], step["right"]) for step in rest]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    witness = pa.array([[{"left": a, "right": b} for a, b in own + rest] for own in tree.witnesses], kind)
    return nodes.drop_columns(["whole", "block"]).append_column("witness", witness)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Add a node's block and whether that block is its whole tree.

    The join is on tree and block, so the blocks of a large tree stay spread over tasks.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
    blocks = nodes.select("tree", "block").distinct()
    sizes = blocks.groupBy("tree").agg((F.max("block") == 0).alias("whole"))
    return nodes.join(blocks.join(sizes, "tree"), ["tree", "block"])


def _several(nodes: DataFrame) -> bool:
    return bool(nodes.where("position > 0").head(1))


class DatasetManifest:
    """The manifest of a growing document set, below a folder."""

    def __init__(self, spark: SparkSession, path: str, fields: tuple[str, ...] = FIELDS) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.fields = fields

    def _parts(self) -> tuple[list[int], int]:
        """The appends that count, and the next free number."""
        used = sorted(int(name.split("=")[1]) for name in fs.child_dirs(self.spark, f"{self.path}/root") if "=" in name)
        started = [int(name.split("=")[1]) for name in fs.child_dirs(self.spark, f"{self.path}/tier=0") if "=" in name]
        done = [n for n in used if fs.committed(self.spark, f"{self.path}/root/part={n}")]
        return done, max([*used, *started], default=-1) + 1

    def _tier(self, tier: int | str, parts: list[int], schema: str = NODE) -> DataFrame | None:
        """All nodes of a tier, each as the latest append left it; None where the tier has none yet."""
        paths = [f"{self.path}/tier={tier}/part={n}" for n in parts]
        paths = [p for p in paths if fs.committed(self.spark, p)]
        if not paths:
            return None
        rows = self.spark.read.schema(schema + ", part int").option("basePath", f"{self.path}/tier={tier}").parquet(*paths)
        if tier == 0 or len(paths) == 1:  # leaves never change
            return rows.drop("part")
        return rows.groupBy("tree", "position").agg(F.max_by("digest", "part").alias("digest"))

    def _height(self, trees: str, parts: list[int]) -> int:
        """The highest tier of the sources' trees, or of the tree above them."""
        tier = 0
        while self._tier(f"{trees}{tier + 1}", parts) is not None:
            tier += 1
        return tier

    def _write(self, nodes: DataFrame, tier: int | str, part: int) -> None:
        nodes.write.parquet(f"{self.path}/tier={tier}/part={part}")

    def _leaves(self, docs: DataFrame) -> DataFrame:
        # A null source comes first, and the prefix keeps the bytewise order of the others.
        tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
        return docs.select(tree, F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(*self.fields).alias("digest"))

    def append(self, docs: DataFrame) -> str:
        """Add documents and return the new root, or that of an empty set for a manifest without any.

        Within a source, new documents must have greater ids than those before.  Rows that
        repeat an id are leaves of their own, ordered by digest; a null id comes first.
        """
        ship_package(self.spark)
        parts, part = self._parts()
        leaves = stage_table(self._leaves(docs), "leaves")
        ordered = global_position(leaves, [F.asc("tree"), F.asc_nulls_first("doc_id"), F.asc("digest")], "place")
        start = ordered.groupBy("tree").agg(F.min("place").alias("start"), F.min("doc_id").alias("least"))
        known = self._tier(0, parts, NODE + ", doc_id long")
        if known is not None:
            held = known.groupBy("tree").agg((F.max("position") + 1).alias("held"), F.max("doc_id").alias("last"))
            start = start.join(held, "tree", "left")
            if start.where("least <= last").head(1):
                raise ValueError("appended documents must have greater ids than those of their source so far")
        else:
            start = start.withColumn("held", F.lit(0))
        position = F.col("place") - F.col("start") + F.coalesce("held", F.lit(0))
        new = ordered.join(start.drop("least", "last"), "tree").select("tree", position.alias("position"), "digest", "doc_id")
        self._write(new, 0, part)
        changed, tier = self._tier(0, [part], NODE + ", doc_id long").drop("doc_id"), 0
        while _several(everything := self._tier(tier, [*parts, part], NODE)):
            if self._tier(tier + 1, parts) is None:
                touched = _blocks(everything)
            else:
                reopened = changed.select("tree", F.floor(F.col("position") / BLOCK).alias("block")).distinct()
                touched = _blocks(everything).join(reopened, ["tree", "block"], "left_semi")
            roots = touched.groupBy("tree", "block").applyInArrow(_block_root, NODE)
            tier += 1
            self._write(roots, tier, part)
            changed = self._tier(tier, [part])
        self._write(self._source_roots([*parts, part]), f"{SOURCES}0", part)
        tier = 0
        while _several(roots := self._tier(f"{SOURCES}{tier}", [part])):
            tier += 1
            self._write(_blocks(roots).groupBy("tree", "block").applyInArrow(_block_root, NODE), f"{SOURCES}{tier}", part)
        top = roots.head(1)
        root = top[0]["digest"] if top else _join([])
        self.spark.createDataFrame([(root,)], "root string").write.parquet(f"{self.path}/root/part={part}")
        return root

    def _source_roots(self, parts: list[int]) -> DataFrame:
        """One node per source, in the order of the sources."""
        tops = self._tier(self._height("", parts), parts).select("tree", "digest")
        ordered = global_position(tops, [F.asc("tree")], "place")
        return ordered.select(F.lit(SOURCES).alias("tree"), (F.col("place") - 1).alias("position"), "digest", F.col("tree").alias("name"))

    def _down(self, nodes: DataFrame, above: DataFrame) -> DataFrame:
        """The nodes with witnesses, from those of their blocks (``tree, position, witness``)."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + f", witness {WITNESS}"
        blocks = above.select("tree", F.col("position").alias("block"), "witness")
        return _blocks(nodes).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(_extend, schema)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Check documents as they are now against the manifest, each by its own witness.

        One row per document of the manifest: ``doc_id, leaf, witness, subroot, root``, the leaf
        ``found`` among ``docs``, the ``folded_root`` worked out from it, and ``verified``.  A
        document that is gone has nulls there and is not verified.  Of rows that repeat an id,
        the first by digest is checked against the first, and so on.
        """
        ship_package(self.spark)
        parts, _ = self._parts()
        nth = Window.partitionBy("doc_id").orderBy("digest")
        leaves = self._tier(0, parts, NODE + ", doc_id long")
        if leaves is None or not leaves.head(1):
            return self.spark.createDataFrame([], f"doc_id long, leaf string, witness {WITNESS}, subroot string, root string, found string, folded_root string, verified boolean")
        now = self._leaves(docs).withColumn("nth", F.row_number().over(nth))
        now = now.select(F.col("doc_id").alias("id"), "nth", F.col("digest").alias("found"))
        leaves = leaves.withColumn("n", F.row_number().over(nth))
        leaves = leaves.join(now, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("n") == F.col("nth")), "left")
        leaves = leaves.select("tree", "position", "digest", "doc_id", "found")

        tier = self._height(SOURCES, parts[-1:])
        above = self._tier(f"{SOURCES}{tier}", parts[-1:])
        root = above.head()["digest"]
        above = above.select("tree", "position", F.array().cast(WITNESS).alias("witness"))
        for lower in range(tier - 1, -1, -1):
            above = self._down(self._tier(f"{SOURCES}{lower}", parts[-1:]), above)
        names = self._tier(f"{SOURCES}0", parts[-1:], NODE + ", name string")
        subroots = stage_table(
            names.join(above.select("position", "witness"), "position").select(
                F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "witness", F.col("digest").alias("subroot")
            ),
            "subroots",
        )
        tier = self._height("", parts)
        above = subroots
        for lower in range(tier - 1, 0, -1):
            above = self._down(self._tier(lower, parts), above)
        if tier:
            leaves = self._down(leaves, above)
        else:
            leaves = leaves.join(above.select("tree", "witness"), "tree")
        fold = F.aggregate("witness", F.col("found"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
        checked = leaves.join(subroots.select("tree", "subroot"), "tree").withColumn("root", F.lit(root)).withColumn("folded_root", fold)
        return checked.select(
            "doc_id", F.col("digest").alias("leaf"), "witness", "subroot", "root", "found", "folded_root",
            F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
        )
