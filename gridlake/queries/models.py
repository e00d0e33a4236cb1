"""Train and apply models on the reading history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlake.models.decomposition import decompose_demand
from gridlake.models.forecast import backtest_forecast, forecast_next_day
from gridlake.models.risk import backtest_risk
from gridlake.models.shapes import cluster_shapes
from gridlake.models.unusual_days import rank_unusual_days
from gridlake.sources.datasets import reading_history
from gridlake.sources.lakehouse import Lakehouse

TRAINING_CUTOFF = datetime(2024, 1, 1)


def demand_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected hourly demand from its daily level and hour-of-day seasonality."""
    return decompose_demand(reading_history(spark, data_dir))


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five daily demand profile clusters, store their centroids and label each complete day."""
    clusters = cluster_shapes(reading_history(spark, data_dir))
    Lakehouse.scratch(spark).daily_shapes.overwrite(clusters.centres)
    return clusters.days


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Backtest day-ahead hourly demand forecasts from ``cutoff``, with a previous-day baseline."""
    return backtest_forecast(reading_history(spark, data_dir), cutoff)


def next_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand for the 24 hours after each grid's last reading."""
    return forecast_next_day(reading_history(spark, data_dir))


def shedding_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return daily load-shedding probabilities and actual outcomes from ``cutoff`` onward."""
    return backtest_risk(reading_history(spark, data_dir), cutoff)


def unusual_day_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days as multivariate anomalies: unusual for their grid with no single extreme value."""
    return rank_unusual_days(reading_history(spark, data_dir))
