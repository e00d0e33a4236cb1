"""Streaming queries that process all available data in a dataset and return the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.notices import with_decoded_notice
from gridlake.schema import SILVER_COLUMNS
from gridlake.sources.datasets import stream_dataset
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.topics import FolderTopic
from gridlake.streaming import layers, monitors, notices


def stream_publish_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a notice for each CSV file that the file watcher reports as arriving in the inbox."""
    lake = Lakehouse.scratch(spark)
    events = stream_dataset(spark, data_dir, "file_events")
    topic = FolderTopic(spark, f"{lake.root}/notices")
    notices.publish_notices(lake, notices.extract_arrival_paths(events), topic)
    return with_decoded_notice(topic.read()).select("filename", "filepath")


def stream_file_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notices by file name, so that redeliveries add no extra rows."""
    lake = Lakehouse.scratch(spark)
    messages = stream_dataset(spark, data_dir, "file_notices")
    notices.track_file_names(lake, messages)
    return lake.file_names.read().drop("merged_by")


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of bronze rows into the silver table."""
    lake = Lakehouse.scratch(spark)
    bronze = stream_dataset(spark, data_dir, "raw_readings")
    layers.follow_bronze(lake, bronze)
    return lake.readings.read().select(*SILVER_COLUMNS)


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest reading for each grid."""
    lake = Lakehouse.scratch(spark)
    bronze = stream_dataset(spark, data_dir, "raw_readings")
    monitors.track_latest_readings(lake, bronze)
    return lake.latest_readings.read()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly demand summary, updating past months for late-arriving readings."""
    lake = Lakehouse.scratch(spark)
    readings = stream_dataset(spark, data_dir, "reading_history")
    layers.track_monthly_summary(lake, readings)
    return lake.monthly.read()


def stream_shedding_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed load-shedding readings into incidents, merging across short gaps."""
    lake = Lakehouse.scratch(spark)
    readings = stream_dataset(spark, data_dir, "reading_history")
    monitors.track_incidents(lake, readings)
    return lake.incidents.read().drop("merged_by")


def stream_supply_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an alert for each hour in which generation was significantly below demand."""
    lake = Lakehouse.scratch(spark)
    readings = stream_dataset(spark, data_dir, "reading_history")
    monitors.track_supply_gaps(lake, readings)
    return lake.alerts.read()
