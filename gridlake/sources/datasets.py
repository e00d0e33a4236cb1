"""Readers for Parquet datasets, each a file or folder named ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# By default, Spark's file source stops tracking and skips files older than a week.
UNLIMITED_FILE_AGE = "36500d"
BYTES_PER_CORE_AND_BATCH = 512 * 1024**2


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full dataset as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a file stream, with micro-batches sized to the cluster."""
    batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(read_dataset(spark, data_dir, name).schema).options(
            maxFileAge=UNLIMITED_FILE_AGE, maxBytesPerTrigger=batch_bytes
        )
        # The braces make the path a glob, which unlike a plain path may match a single file.
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze dataset: unparsed readings with their arrival order and load metadata."""
    return read_dataset(spark, data_dir, "raw_readings")


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver dataset: typed readings, one per grid and timestamp."""
    return read_dataset(spark, data_dir, "reading_history")
