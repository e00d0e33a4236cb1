"""Topics for file notices, backed by Kafka or by a shared directory if no broker is available."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, localtimestamp

from gridlake.operators.prefix import assign_ordered_ids
from gridlake.runtime import hadoop_path
from gridlake.sources.datasets import UNLIMITED_FILE_AGE
from gridlake.sources.files import make_folder
from gridlake.sources.marks import HighWaterMarks

MESSAGE_SCHEMA = "notice_id bigint, published_at timestamp_ntz, payload binary"
MAX_KAFKA_PARTITIONS = 2**16


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one subdirectory per batch. Assumes a single producer."""

    spark: SparkSession
    folder: str

    def publish(self, messages_df: DataFrame, order_by: str, batch_id: str) -> None:
        """Publish each ``payload`` ordered by ``order_by``, unless ``batch_id`` already exists.

        The batch is staged in a hidden directory and renamed, so it becomes visible atomically.
        A high-water mark tracks the last assigned ID to avoid scanning earlier batches.
        """
        filesystem, batch_path = hadoop_path(self.spark, f"{self.folder}/{batch_id}")
        if filesystem.exists(batch_path):
            return
        marks = HighWaterMarks(self.spark, f"{self.folder}/_marks")
        last_id = marks.read().get("notice_id") or _max_notice_id(self.read())
        numbered_df = assign_ordered_ids(messages_df, [order_by], "notice_id", last_id)
        marks.raise_to({"notice_id": max(last_id, _max_notice_id(numbered_df))})
        staging_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        batch_df = numbered_df.select(
            "notice_id", localtimestamp().alias("published_at"), "payload"
        )
        batch_df.write.parquet(staging_path)
        if not filesystem.rename(hadoop_path(self.spark, staging_path)[1], batch_path):
            raise OSError(f"Could not publish {staging_path} as {batch_id}.")

    def subscribe(self) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest."""
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        return self._messages(reader)

    def read(self) -> DataFrame:
        """Return a batch DataFrame of the messages published so far."""
        return self._messages(self.spark.read)

    def _messages(self, reader) -> DataFrame:
        make_folder(self.spark, self.folder)
        return reader.schema(MESSAGE_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    notices_per_batch: int = 100_000

    def publish(self, messages_df: DataFrame, order_by: str, batch_id: str) -> None:
        """Publish each ``payload`` without a key. Not idempotent: a retried batch is sent again."""
        values_df = messages_df.orderBy(order_by).select(col("payload").alias("value"))
        values_df.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def subscribe(self) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest offsets."""
        reader = self.spark.readStream.format("kafka").options(
            **self._connection(),
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.notices_per_batch,
        )
        return parse_kafka_records(reader.load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with a unique ``notice_id``, increasing per partition."""
    return records_df.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("notice_id"),
        col("timestamp").cast("timestamp_ntz").alias("published_at"),
        col("value").alias("payload"),
    )


def _max_notice_id(messages_df: DataFrame) -> int:
    return messages_df.agg(F.max("notice_id")).first()[0] or 0


Topic = FolderTopic | KafkaTopic
