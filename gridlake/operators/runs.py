"""Find runs of consecutive readings (gaps and islands) and merge overlapping time spans.

The table may be heavily skewed towards one grid, so no window partition holds all readings of a
grid. Rows are aggregated per day first, leaving only a few per day for the grid-level window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

from gridlake.functions.wallclock import day_of, span
from gridlake.schema import GRID, TIME

# Maps each column to an aggregate function, which must also be valid on its own partial results.
Aggregations = Mapping[str, Callable[[str], Column]]


def find_runs(
    readings: DataFrame,
    label: Column,
    max_step: timedelta,
    aggs: Aggregations,
    min_duration: timedelta = timedelta(0),
) -> DataFrame:
    """Find each grid's maximal runs of consecutive readings with the same ``label``.

    A null label or a gap longer than ``max_step`` ends a run. Returns ``grid_id``, ``label``,
    ``start``, ``end`` and the ``aggs`` columns for each run lasting at least ``min_duration``.
    """
    if max_step > timedelta(days=1):
        raise ValueError("max_step must not exceed a day.")
    meets_min_duration = col("end") - col("start") >= span(min_duration)

    def continues_run(window: WindowSpec) -> Column:
        gap = col("start") - lag("end").over(window)
        return (col("label") == lag("label").over(window)) & (gap <= span(max_step))

    day_window = Window.partitionBy(GRID, "day").orderBy("start")
    daily_runs = (
        as_spans(readings)
        .select(
            GRID, day_of().alias("day"), "start", "end", label.alias("label"), *aggs
        )
        .withColumns(
            {
                "opens_day": lag("start").over(day_window).isNull(),
                "closes_day": lead("start").over(day_window).isNull(),
                "continues": continues_run(day_window),
            }
        )
        .filter("label IS NOT NULL")
        .withColumn("start", _merged_span_start(day_window))
        .groupBy(GRID, "day", "label", "start")
        .agg(*_build_span_aggregates({"opens_day": F.max, "closes_day": F.max, **aggs}))
    )

    # Only the first and last run of a day can cross midnight. Setting their day to null puts them
    # in one window partition per grid, while all other runs stay partitioned by day.
    at_day_boundary = col("opens_day") | col("closes_day")
    crosses_midnight = (
        col("opens_day")
        & lag("closes_day").over(day_window)
        & continues_run(day_window)
    )
    return (
        daily_runs.filter(at_day_boundary | meets_min_duration)
        .withColumn("day", when(~at_day_boundary, col("day")))
        .withColumn("continues", crosses_midnight)
        .withColumn("start", _merged_span_start(day_window))
        .groupBy(GRID, "day", "label", "start")
        .agg(*_build_span_aggregates(aggs))
        .filter(meets_min_duration)
        .drop("day")
    )


def as_spans(readings: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` columns, both set to the reading's timestamp."""
    return readings.withColumns({"start": col(TIME), "end": col(TIME)})


def merge_spans(spans: DataFrame, max_gap: timedelta, aggs: Aggregations) -> DataFrame:
    """Merge each grid's ``start`` to ``end`` spans that overlap or are at most ``max_gap`` apart.

    The merge is associative and commutative, so more spans can be merged in later, in any order.
    """
    spans = spans.withColumn("day", day_of("start"))
    for partition_cols in ((GRID, "day"), (GRID,)):
        window = Window.partitionBy(*partition_cols).orderBy("start")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = (
            spans.withColumn("continues", col("start") - prev_max_end <= span(max_gap))
            .withColumn("start", _merged_span_start(window))
            .groupBy(*partition_cols, "start")
            .agg(*_build_span_aggregates(aggs))
        )
    return spans


def _merged_span_start(window: WindowSpec) -> Column:
    return F.max(expr("IF(continues, NULL, start)")).over(window)


def _build_span_aggregates(aggs: Aggregations) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in {"end": F.max, **aggs}.items()]
