"""Predict each grid's probability of next-day load shedding with logistic regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    lag,
    lit,
    log,
    unix_date,
)

from gridlake.functions.wallclock import day_of
from gridlake.operators.resample import filter_finite
from gridlake.runtime import snapshot
from gridlake.schema import GRID

LOOKBACK_DAYS = (7, 90)


def build_risk_examples(readings: DataFrame) -> DataFrame:
    """Build one example per grid and day, where both that day and the previous day have data.

    ``features`` uses readings from earlier days only. Recent shedding history replaces the grid id
    as a feature, so the model generalizes to new grids.
    """
    date_window = Window.partitionBy(GRID).orderBy("date_number")
    label = col("had_shedding").cast("double")

    def rolling_log_odds(num_days: int) -> Column:
        lookback = date_window.rangeBetween(-num_days, -1)
        return log(F.sum(label).over(lookback) + 0.5) - log(
            F.sum(1 - label).over(lookback) + 0.5
        )

    features = [
        lag(label).over(date_window),
        lag("shed_share").over(date_window),
        *map(rolling_log_odds, LOOKBACK_DAYS),
        *(expr(f"double(weekday(day) = {weekday})") for weekday in range(7)),
    ]
    return (
        filter_finite(readings, "load_shedding")
        .groupBy(GRID, day_of().alias("day"))
        .agg(expr("avg(double(load_shedding > 0)) AS shed_share"))
        .withColumns(
            {"had_shedding": col("shed_share") > 0, "date_number": unix_date("day")}
        )
        .select(
            GRID,
            "day",
            "had_shedding",
            F.max("had_shedding")
            .over(date_window.rangeBetween(-1, -1))
            .alias("shed_day_before"),
            array(*features).alias("features"),
        )
        .filter("shed_day_before IS NOT NULL")
    )


def with_risk(train_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``risk`` to ``examples``, using a smoothed base rate if ``train_df`` lacks a class."""
    num_days, num_shedding_days = train_df.agg(
        count("*"), count_if("had_shedding")
    ).first()
    if num_shedding_days in (0, num_days):
        return examples.withColumn(
            "risk", lit((num_shedding_days + 1) / (num_days + 2))
        )
    features = col("features")
    inputs = {
        "features": array_to_vector(features),
        "label": expr("double(had_shedding)"),
    }
    # Regularization decreases with training set size, like a fixed prior on the weights.
    model = LogisticRegression(regParam=4 / num_days, tol=1e-4).fit(
        train_df.withColumns(inputs)
    )
    weights = model.coefficients.toArray().tolist()
    terms = (features[index] * weight for index, weight in enumerate(weights))
    return examples.withColumn("risk", 1 / (1 + exp(-sum(terms, lit(model.intercept)))))


def backtest_risk(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the days before ``cutoff`` and predict the risk for days on or after it."""
    examples = snapshot(build_risk_examples(readings))
    is_train = col("day") < lit(cutoff.date())
    return with_risk(examples.filter(is_train), examples.filter(~is_train)).drop(
        "features"
    )
