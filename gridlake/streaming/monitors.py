"""Monitoring tables for grid operators: latest readings, supply gap alerts and shedding incidents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, lit, struct, when, year
from pyspark.sql.streaming import StreamingQuery

from gridlake.functions.numeric import finite, percent
from gridlake.functions.parsing import parse_number, parse_time
from gridlake.functions.wallclock import epoch_hour, hour_start, span
from gridlake.operators.cleaning import rejection_reason
from gridlake.operators.resample import filter_finite
from gridlake.operators.runs import as_spans, merge_spans
from gridlake.runtime import snapshot
from gridlake.schema import GRID, TIME, TOTALS
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.layouts import Days
from gridlake.sources.marks import HighWaterMarks
from gridlake.streaming.batches import run_stream

ALERT_BELOW_PCT = 95
INCIDENT_SESSION_GAP = timedelta(hours=3)

_INCIDENT_AGGREGATIONS = {
    "reading_count": F.sum,
    "peak_shedding_mw": F.max,
    "total_shedding_mwh": F.sum,
}
_SPAN_TO_INCIDENT_COLUMNS = {"start": "incident_start", "end": "incident_end"}
_INCIDENT_TO_SPAN_COLUMNS = {
    incident_col: span_col
    for span_col, incident_col in _SPAN_TO_INCIDENT_COLUMNS.items()
}


def track_latest_readings(
    lake: Lakehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_readings``: each grid's latest valid reading and when it last sent any row."""

    def upsert_batch(updates_df: DataFrame, load_id: str) -> None:
        lake.latest_readings.upsert(updates_df, [GRID])

    # The max of this struct is the reading with the latest timestamp, with ties broken by lowest seq.
    reading = struct(
        parse_time(TIME).alias("latest_datetime"),
        bitwise_not("seq").alias("earliness"),
        *(parse_number(name).alias(name) for name in TOTALS),
    )
    latest_readings = (
        bronze.select(
            GRID,
            "received_at",
            when(rejection_reason(bronze).isNull(), reading).alias("reading"),
        )
        .groupBy(GRID)
        .agg(
            F.max("reading").alias("newest"),
            F.max("received_at").alias("last_received_at"),
        )
        .select(GRID, "newest.*", "last_received_at")
        .drop("earliness")
    )
    return run_stream(
        latest_readings, lake, "latest_readings", upsert_batch, every, stateful=True
    )


def track_supply_gaps(
    lake: Lakehouse,
    readings: DataFrame,
    every: str | None = None,
    *,
    below_pct: float = ALERT_BELOW_PCT,
) -> StreamingQuery:
    """Maintain ``supply_gap_alerts``: the hours in which generation is under ``below_pct`` of demand.

    There are about as many (grid, hour) keys as readings, too many for the state store. Instead,
    each micro-batch writes hourly partial sums and recomputes the alerts for the affected days.
    """
    demand = col("demand_mw")
    generation = col("generation_mw")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("reading_count", "demand_mw", "generation_mw")
    ]

    def update_alerts(batch_df: DataFrame, load_id: str) -> None:
        lake.hourly_supply.write_load(
            batch_df.groupBy(GRID, "hour_start").agg(*sum_exprs), load_id
        )
        affected_days = Days.around(lake.hourly_supply.read_load(load_id), "hour_start")
        alerts = (
            lake.hourly_supply.read_days(affected_days)
            .groupBy(GRID, "hour_start")
            .agg(*sum_exprs)
            .filter((demand > 0) & (generation * 100 < demand * below_pct))
            .select(
                GRID,
                "hour_start",
                "reading_count",
                ((demand - generation) / col("reading_count")).alias("avg_gap_mw"),
                percent(demand - generation, demand).alias("gap_pct"),
            )
        )
        lake.alerts.recover()
        lake.alerts.prepare_for(alerts)
        unaffected_alerts = lake.alerts.read_partitions(affected_days.months).filter(
            ~affected_days.include("date(hour_start)")
        )
        lake.alerts.rewrite_partitions(
            alerts.unionByName(unaffected_alerts), affected_days.months
        )

    supply = filter_finite(readings, "demand_mw", "generation_mw").select(
        GRID,
        hour_start(epoch_hour()).alias("hour_start"),
        lit(1).alias("reading_count"),
        demand,
        generation,
    )
    return run_stream(supply, lake, "supply_gaps", update_alerts, every)


def track_incidents(
    lake: Lakehouse,
    readings: DataFrame,
    every: str | None = None,
    *,
    lull: timedelta = INCIDENT_SESSION_GAP,
) -> StreamingQuery:
    """Maintain ``shedding_incidents``: per-grid sessions of shedding readings at most ``lull`` apart.

    Incidents can be merged without their readings, so the table is the only state: each micro-batch
    is sessionized and then merged with the stored incidents within the session gap. A high-water
    mark per month partition records the month its last incident ends in, for partition pruning.
    """
    end_month_marks = HighWaterMarks(lake.spark, lake.checkpoint("incident_ends"))

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        def to_incident_rows(spans: DataFrame) -> DataFrame:
            return spans.withColumnsRenamed(_SPAN_TO_INCIDENT_COLUMNS).withColumn(
                "merged_by", lit(load_id)
            )

        new_spans = snapshot(merge_spans(batch_df, lull, _INCIDENT_AGGREGATIONS))
        lake.incidents.recover()
        lake.incidents.prepare_for(to_incident_rows(new_spans))
        affected_incidents = to_incident_rows(new_spans).unionByName(
            _read_candidate_incidents(lake, new_spans, lull, end_month_marks)
        )
        months = lake.incidents.partitions_of(affected_incidents)
        existing_df = lake.incidents.read_partitions(months)
        # A rewrite sets merged_by on all rows in its partitions, so one match means this batch was applied.
        if not existing_df.filter(col("merged_by") == load_id).isEmpty():
            return
        spans = (
            existing_df.drop("merged_by")
            .withColumnsRenamed(_INCIDENT_TO_SPAN_COLUMNS)
            .unionByName(new_spans)
        )
        merged_spans = snapshot(merge_spans(spans, lull, _INCIDENT_AGGREGATIONS))
        end_month_marks.raise_to(
            {str(start): end for start, end in _month_ranges(merged_spans).items()}
        )
        lake.incidents.rewrite_partitions(to_incident_rows(merged_spans), months)

    shedding_spans = as_spans(readings.filter(finite("load_shedding") > 0)).select(
        GRID,
        "start",
        "end",
        lit(1).cast("long").alias("reading_count"),
        col("load_shedding").alias("peak_shedding_mw"),
        col("load_shedding").alias("total_shedding_mwh"),
    )
    return run_stream(shedding_spans, lake, "incidents", merge_batch, every)


def _month_ranges(spans: DataFrame, margin: timedelta = timedelta()) -> dict[int, int]:
    """Map each start month to its latest end month, after padding the spans by ``margin``."""
    start_month, end_month = (
        year(timestamp) * 100 + F.month(timestamp)
        for timestamp in (col("start") - span(margin), col("end") + span(margin))
    )
    return dict(spans.groupBy(start_month).agg(F.max(end_month)).collect())


def _read_candidate_incidents(
    lake: Lakehouse, spans: DataFrame, lull: timedelta, end_month_marks: HighWaterMarks
) -> DataFrame:
    """Read the stored incidents that may merge with ``spans``, based on their per-grid time range."""
    month_ranges = _month_ranges(spans, lull).items()
    end_months = end_month_marks.read()
    months = [
        month
        for month in lake.incidents.partitions()
        if any(
            month <= end and end_months.get(str(month), start) >= start
            for start, end in month_ranges
        )
    ]
    grid_ranges = spans.groupBy(GRID).agg(
        (F.min("start") - span(lull)).alias("earliest"),
        (F.max("end") + span(lull)).alias("latest"),
    )
    overlaps_range = expr("incident_end >= earliest AND incident_start <= latest")
    existing_df = lake.incidents.read_partitions(months)
    return (
        existing_df.join(grid_ranges, GRID)
        .filter(overlaps_range)
        .drop("earliest", "latest")
    )
