"""Streaming updates to the silver layer and the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlake.operators.summaries import summarize_by_month, reading_totals
from gridlake.plans.silver import ConflictPolicy, merge_bronze
from gridlake.schema import GRID
from gridlake.sources.lakehouse import Lakehouse
from gridlake.streaming.batches import run_stream


def follow_bronze(
    lake: Lakehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of bronze rows into silver, keeping the lowest ``seq`` on conflict.

    Delivery order doesn't matter. Rows are deduplicated against silver, so the stream is stateless.
    """

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        merge_bronze(lake, batch_df, ConflictPolicy.FIRST_ARRIVAL, load_id)

    return run_stream(bronze, lake, "silver", merge_batch, every)


def track_monthly_summary(
    lake: Lakehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the monthly gold table from a stream of typed readings.

    The state store holds unrounded sums per grid and month, and each micro-batch upserts the
    months that it changed.
    """

    def upsert_batch(updates_df: DataFrame, load_id: str) -> None:
        lake.monthly.upsert(updates_df, [GRID, "month"])

    summary = summarize_by_month(reading_totals(readings))
    return run_stream(
        summary, lake, "monthly_summary", upsert_batch, every, stateful=True
    )
