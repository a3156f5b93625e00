"""Session set-up and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
METHOD_BYTES_CONF = "spark.sql.codegen.hugeMethodLimit"
METHOD_BYTES = 8000


def build_session(app_name: str = "costlake", master: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, adaptive execution."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Run the job in UTC: report timestamps are UTC instants and days are UTC days."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Read from ``spark.checkpoint.dir``, else the folder the context was given with
    ``setCheckpointDir``.  Only a local session may leave both unset; it gets a
    fresh local folder.  On a cluster a local folder would scatter the files over
    the machines, so the job stops with an error instead.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and not context.getCheckpointDir() and not context.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="costlake-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared folder, for one intermediate table of one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage at a table that survives lost executors, and keeps an
    expensive step from running once per use of its result.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Run jobs over the reports' wide lines as compiled code.

    Java only interprets a method of more than 8000 bytes, and an expression for each of 49 fields
    takes more than that in one method.  With this limit Spark deals them out to several.
    """
    previous = spark.conf.get(METHOD_BYTES_CONF)
    spark.conf.set(METHOD_BYTES_CONF, str(METHOD_BYTES))
    try:
        yield
    finally:
        spark.conf.set(METHOD_BYTES_CONF, previous)


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to the Python workers in batches of a few megabytes, unless the session sets another size.

    By default a batch of long texts takes 64 MB, several times over: in the executor that
    fills it and in the worker that reads it, for every task that runs at the time.
    """
    if not spark.conf.get(BATCH_BYTES_CONF, None):
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, and bound the batches they get.

    Functions that run inside tasks live in modules of this package, which the
    executors can only import if the code travels with the job.
    """
    bound_batches(spark)
    context = spark.sparkContext
    name = f"costlake-{context.applicationId}.zip"
    if name in context._python_includes:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="costlake-code-")) / name
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, str(module.relative_to(package.parent)))
    context.addPyFile(str(archive))
