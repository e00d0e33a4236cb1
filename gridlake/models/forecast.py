"""Day-ahead forecasting of hourly demand.

The baseline is the same hour on the previous day. It is adjusted for weekday seasonality and then
reverted towards that hour's median over the preceding week. Reversion weights are fitted separately
for small deviations (mostly drift) and large ones (mostly outlier days and data entry errors).
All parameters are medians of ratios, so they are robust to such errors and generalize to new grids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    hour,
    isnotnull,
    lag,
    lit,
    log,
    max_by,
    percentile_approx,
    pmod,
    size,
    sort_array,
    try_divide,
    when,
)

from gridlake.functions.wallclock import (
    HOURS_PER_DAY,
    hour_start,
    timestamp_ntz_literal,
)
from gridlake.operators.resample import hourly_demand
from gridlake.runtime import snapshot
from gridlake.schema import GRID

DAYS_PER_WEEK = 7
LOOKBACK_DAYS = 1 + DAYS_PER_WEEK

# Bucket boundaries for the absolute log ratio of the previous day to the weekly median, and for the
# number of days with data in that week.
DEVIATION_BOUNDS = (0.2, 1.0)
HISTORY_BOUNDS = (1, 2, 4)
# Pseudo-count of zero-effect examples used to shrink each median towards zero.
PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class DemandModel:
    """Weekday seasonal factors (Monday first) and per-bucket reversion weights in [0, 1]."""

    weekday_levels: tuple[float, ...]
    pulls: dict[int, float]

    @classmethod
    def fit(cls, hourly_df: DataFrame) -> DemandModel:
        """Fit the model on the output of :func:`build_demand_series` in two aggregations."""
        log_ratio = log("actual_mw") - log("baseline_mw")
        medians = _compute_shrunk_medians(
            _with_baseline(hourly_df), col("weekday"), log_ratio
        )
        deltas = [medians.get(weekday, 0.0) for weekday in range(DAYS_PER_WEEK)]
        drift = sum(deltas) / DAYS_PER_WEEK
        levels = tuple(map(math.exp, accumulate(delta - drift for delta in deltas)))

        target_weight = try_divide(log("actual_mw") - log("start_mw"), "departure")
        weights = _compute_shrunk_medians(
            _build_examples(hourly_df, levels), col("situation"), target_weight
        )
        return cls(
            levels, {key: min(max(weight, 0.0), 1.0) for key, weight in weights.items()}
        )

    def predict(self, hourly_df: DataFrame) -> DataFrame:
        """Forecast each row from :func:`build_demand_series` using only earlier days.

        Rows without a baseline fall back to the hour's weekly median, or null if there is none.
        """
        weights = lit(
            [self.pulls.get(key, 0.0) for key in range(max(self.pulls, default=0) + 1)]
        )
        correction = coalesce(get(weights, "situation") * col("departure"), lit(0.0))
        predicted = coalesce(col("start_mw") * exp(correction), "usual_mw")
        return _build_examples(hourly_df, self.weekday_levels).withColumn(
            "predicted_mw", when(predicted < 0, 0.0).otherwise(predicted)
        )


def build_demand_series(readings: DataFrame) -> DataFrame:
    """Return the mean demand per grid and clock hour, with calendar features."""
    return _with_calendar(
        hourly_demand(readings).withColumnRenamed("demand_mw", "actual_mw")
    )


def backtest_forecast(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the hours before ``cutoff`` and forecast the remaining hours that have a baseline."""
    hourly_df = snapshot(build_demand_series(readings))
    start = col("hour_start")
    model = DemandModel.fit(hourly_df.filter(start < timestamp_ntz_literal(cutoff)))
    recent_df = hourly_df.filter(
        start >= timestamp_ntz_literal(cutoff - timedelta(days=LOOKBACK_DAYS))
    )
    forecasts = model.predict(recent_df).filter(
        (start >= timestamp_ntz_literal(cutoff)) & isnotnull("baseline_mw")
    )
    return forecasts.select(
        GRID, "hour_start", "actual_mw", "baseline_mw", "predicted_mw"
    )


def forecast_next_day(readings: DataFrame) -> DataFrame:
    """Train on all readings and forecast the 24 hours after each grid's last finite demand.

    ``basis`` records each forecast's source, in fallback order: the same hour of the
    ``day_before``, that hour's median over the ``week_before``, or the grid's ``last_level``.
    """
    hourly_df = snapshot(build_demand_series(readings))
    latest_df = hourly_df.groupBy(GRID).agg(
        F.max("hour").alias("latest"), max_by("actual_mw", "hour").alias("last_mw")
    )
    recent_df = hourly_df.join(latest_df, GRID).filter(
        f"hour > latest - {LOOKBACK_DAYS * HOURS_PER_DAY}"
    )
    next_hours = explode(expr(f"sequence(latest + 1, latest + {HOURS_PER_DAY})"))
    future_df = _with_calendar(latest_df.withColumn("hour", next_hours))
    forecasts = DemandModel.fit(hourly_df).predict(
        recent_df.unionByName(future_df, allowMissingColumns=True)
    )
    basis = (
        when(isnotnull("baseline_mw"), "day_before")
        .when(isnotnull("predicted_mw"), "week_before")
        .otherwise("last_level")
    )
    predicted = coalesce("predicted_mw", greatest("last_mw", lit(0.0)))
    return forecasts.filter("hour > latest").select(
        GRID,
        "hour_start",
        "baseline_mw",
        predicted.alias("predicted_mw"),
        basis.alias("basis"),
    )


def _with_calendar(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn("hour_start", hour_start("hour")).withColumns(
        {"hour_of_day": hour("hour_start"), "weekday": F.weekday("hour_start")}
    )


def _same_hour_window() -> WindowSpec:
    return Window.partitionBy(GRID, "hour_of_day").orderBy("hour")


def _with_baseline(hourly_df: DataFrame) -> DataFrame:
    has_previous_day = (
        col("hour") - lag("hour").over(_same_hour_window()) == HOURS_PER_DAY
    )
    baseline = when(has_previous_day, lag("actual_mw").over(_same_hour_window()))
    return hourly_df.withColumn("baseline_mw", baseline)


def _build_examples(
    hourly_df: DataFrame, weekday_levels: tuple[float, ...]
) -> DataFrame:
    """Add the weekday-adjusted baseline and weekly median, their log ratio, and the bucket id."""
    levels = lit(list(weekday_levels))
    weekday = col("weekday")
    current_level = get(levels, weekday)
    previous_level = get(levels, pmod(weekday - 1, DAYS_PER_WEEK))

    def bucketize(value: Column, bounds: tuple[float, ...]) -> Column:
        return sum((value > bound).cast("int") for bound in bounds)

    prior_week_window = _same_hour_window().rangeBetween(
        -LOOKBACK_DAYS * HOURS_PER_DAY, -2 * HOURS_PER_DAY
    )
    deseasonalized = when(col("actual_mw") > 0, col("actual_mw") / current_level)
    median = expr(
        "(get(week, (size(week) - 1) DIV 2) + get(week, size(week) DIV 2)) / 2"
    )
    history_bucket = bucketize(size("week"), HISTORY_BOUNDS)
    deviation_bucket = bucketize(F.abs("departure"), DEVIATION_BOUNDS)
    return (
        _with_baseline(hourly_df)
        .withColumn(
            "week", sort_array(collect_list(deseasonalized).over(prior_week_window))
        )
        .withColumn("usual_mw", median * current_level)
        .withColumn("start_mw", col("baseline_mw") / previous_level * current_level)
        .withColumn("departure", log("usual_mw") - log("start_mw"))
        .withColumn(
            "situation", history_bucket * (len(DEVIATION_BOUNDS) + 1) + deviation_bucket
        )
    )


def _compute_shrunk_medians(
    examples: DataFrame, key: Column, value: Column
) -> dict[int, float]:
    stats_df = examples.groupBy(key).agg(
        percentile_approx(value, 0.5, 1000), count(value)
    )
    return {
        key: median * n / (n + PRIOR_EXAMPLES)
        for key, median, n in stats_df.collect()
        if n
    }
