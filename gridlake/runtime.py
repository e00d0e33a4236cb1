"""Utilities for scratch storage, materializing intermediate results and concurrent jobs."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# One load overflows Spark's default codegen cache, so a stream would recompile all generated
# classes for each micro-batch. Capturing the call site of each column slows plan construction.
# A megabyte of compressed bronze data takes about a second to parse, which justifies its own task.
RECOMMENDED_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.files.openCostInBytes": "1m",
}

# With two numeric columns, this many rows produce a broadcast of a few dozen megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_snapshot_folder: ContextVar[str | None] = ContextVar("snapshot_folder", default=None)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when input size is a poor estimate of processing cost."""
    return spark.sparkContext.defaultParallelism


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which all executors share and outlive.

    Without that setting, a session on one machine gets a temporary folder that goes at exit.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.conf.get("spark.master").startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = f"file:{_local_scratch_dir().name}"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, location: str):
    """Return a location's Hadoop ``FileSystem`` and ``Path``, using the session's configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute path with its URI scheme."""
    return hadoop_path(spark, location)[1].toString()


def set_default_jvm_property(spark: SparkSession, name: str, value: str) -> None:
    """Set a system property on the driver JVM unless it is already set."""
    spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to scratch storage and read them back.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size.
    Unlike ``checkpoint()``, it still allows column pruning and predicate pushdown downstream.
    """
    return _materialize_to_parquet(_new_snapshot_folder(rows.sparkSession), rows)


def snapshot_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return a :func:`snapshot` of the result of ``compute``, deleting intermediate snapshots."""
    folder = _new_snapshot_folder(spark)
    with temporary_snapshots(spark):
        return _materialize_to_parquet(folder, compute())


@contextmanager
def temporary_snapshots(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every :func:`snapshot` created inside the block."""
    folder = new_scratch_path(spark, "snapshots")
    token = _snapshot_folder.set(folder)
    try:
        yield
    finally:
        _snapshot_folder.reset(token)
        filesystem, path = hadoop_path(spark, folder)
        filesystem.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized, narrow numeric DataFrame is small enough to broadcast."""
    return df.count() * max(len(df.columns) / 2, 1) <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`is_broadcastable`, else joins shuffle and split skewed keys."""
    return df.hint("broadcast") if is_broadcastable(df) else df


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow numeric lookup table for a join with potentially skewed data.

    A small table is broadcast. A large one is reshuffled, which lets Spark split a hot key on the
    other side of the join; it can't when the join reuses the partitioning of an aggregation.
    """
    return broadcast_if_small(snapshot(rows))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(job)) for job in jobs
        ]
        return [future.result() for future in futures]


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with ``settings`` as overrides, leaving the original unchanged."""
    clone = spark.newSession()
    for name, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        # The session builder may have left static configs, which can't be set at runtime.
        with suppress(AnalysisException):
            clone.conf.set(name, value)
    for name, value in settings.items():
        clone.conf.set(name, value)
    return clone


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _new_snapshot_folder(spark: SparkSession) -> str:
    parent = _snapshot_folder.get()
    return (
        f"{parent}/{uuid.uuid4().hex[:12]}"
        if parent
        else new_scratch_path(spark, "snapshot")
    )


def _materialize_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="gridlake-", ignore_cleanup_errors=True)
