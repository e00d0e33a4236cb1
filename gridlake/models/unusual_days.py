"""Detect multivariate anomalies in a grid's daily generation mix, demand and load shedding.

High demand and a low share of peaking fuel are each normal, but anomalous on the same day.
Univariate checks miss such days, so they are detected by Mahalanobis distance.

Shedding is 0 on most days, so any nonzero raw value would look like an outlier. It is encoded as
two features instead: a binary indicator, and the magnitude relative to other days with shedding.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    log,
    row_number,
    signum,
    try_divide,
    when,
)

from gridlake.functions.numeric import finite, finite_or_zero
from gridlake.functions.wallclock import day_of
from gridlake.runtime import register_pickle_by_value
from gridlake.schema import (
    FOSSIL_SOURCES,
    GRID,
    IMPORT_LINKS,
    RENEWABLE_SOURCES,
    SOURCES,
    TIME,
)

register_pickle_by_value(__name__)

SHARE_FEATURE_SOURCES = {
    **{f"{name}_share": (name,) for name in FOSSIL_SOURCES},
    "renewable_share": RENEWABLE_SOURCES,
    "import_share": IMPORT_LINKS,
}
FEATURES = (
    "has_shedding",
    "shedding_depth",
    "generation_mw",
    "demand_mw",
    *SHARE_FEATURE_SOURCES,
)
HAS_SHEDDING_INDEX = 0

MIN_COVERAGE_HOURS = 18
EXTREME_Z = 3.0
WINSORIZED_SHARE = 0.025
MIN_SHRINKAGE = 0.02
# The 99th percentile of the standard normal distribution.
UNUSUAL_Z = 2.326

_SCORED_SCHEMA = f"""
    {GRID} long, day date, score double, is_unusual boolean, is_extreme boolean, is_thin boolean,
    max_abs_z double, leading_feature string
"""


def daily_features(readings: DataFrame) -> DataFrame:
    """Compute features and ``hours`` of coverage per grid and day. Missing features are null."""

    def sum_sources(sources: tuple[str, ...]) -> Column:
        return F.sum(sum(map(finite_or_zero, sources)))

    total = sum_sources(SOURCES)
    shedding = finite("load_shedding")
    mean_shedding = avg(when(shedding < 0, 0.0).otherwise(shedding))
    return readings.groupBy(GRID, day_of().alias("day")).agg(
        expr(f"bit_count(bit_or(shiftleft(1, hour({TIME})))) AS hours"),
        signum(mean_shedding).alias("has_shedding"),
        log(mean_shedding).alias("shedding_depth"),
        *(avg(finite(name)).alias(name) for name in ("generation_mw", "demand_mw")),
        *(
            try_divide(sum_sources(sources), total).alias(name)
            for name, sources in SHARE_FEATURE_SOURCES.items()
        ),
    )


def rank_unusual_days(readings: DataFrame) -> DataFrame:
    """Score and rank each grid's days, with the strongest multivariate anomalies first.

    ``score`` is the Mahalanobis distance over the day's non-missing features, and
    ``leading_feature`` is its largest contributor. Univariate outliers (``is_extreme``) and
    low-coverage days (``is_thin``) are not flagged as anomalies and rank last. ``is_unusual`` flags
    a distance that fewer than 1% of normal days would reach.
    """
    scored = (
        daily_features(readings)
        .groupBy(GRID)
        .applyInPandas(_score_grid, _SCORED_SCHEMA)
    )
    rank_window = Window.partitionBy(GRID).orderBy(
        col("is_extreme") | col("is_thin"), desc("is_unusual"), desc("score"), "day"
    )
    rank = row_number().over(rank_window).alias("day_rank")
    return scored.select(GRID, "day", rank, *scored.columns[2:])


def _score_grid(days: pd.DataFrame) -> pd.DataFrame:
    """Score all days of one grid, estimating correlations without extreme or low-coverage days."""
    days = days.sort_values("day")
    z = np.column_stack([_standardize(days[name].to_numpy(float)) for name in FEATURES])
    is_observed, z = ~np.isnan(z), np.nan_to_num(z)
    max_abs_z = np.abs(np.delete(z, HAS_SHEDDING_INDEX, axis=1)).max(axis=1)
    is_extreme = max_abs_z > EXTREME_Z
    is_low_coverage = days["hours"].to_numpy() < MIN_COVERAGE_HOURS
    is_eligible = ~is_extreme & ~is_low_coverage
    correlation = _estimate_correlation(z[is_eligible])

    contributions = np.zeros_like(z)
    for mask in np.unique(is_observed, axis=0):
        indices = np.ix_((is_observed == mask).all(axis=1), mask)
        contributions[indices] = z[indices] * (
            z[indices] @ np.linalg.inv(correlation[np.ix_(mask, mask)])
        )
    top_feature = np.array(FEATURES)[contributions.argmax(axis=1)]
    sq_distance = np.maximum(contributions.sum(axis=1), 0)
    # Condition on the shedding indicator: shedding may be rare, but is not an anomaly by itself.
    conditional_sq_distance = sq_distance - z[:, HAS_SHEDDING_INDEX] ** 2
    threshold = _chi_squared_threshold(
        np.delete(is_observed, HAS_SHEDDING_INDEX, axis=1).sum(axis=1)
    )
    return days[[GRID, "day"]].assign(
        score=np.sqrt(sq_distance),
        is_unusual=is_eligible & (conditional_sq_distance > threshold),
        is_extreme=is_extreme,
        is_thin=is_low_coverage,
        max_abs_z=max_abs_z,
        leading_feature=np.where(sq_distance > 0, top_feature, None),
    )


def _standardize(values: np.ndarray) -> np.ndarray:
    """Return z-scores using the winsorized mean and std, or NaN for missing or constant values."""
    values = np.where(np.isfinite(values), values, np.nan)
    if len(observed := values[~np.isnan(values)]) > 1:
        bounds = np.quantile(
            observed, [WINSORIZED_SHARE, 1 - WINSORIZED_SHARE], method="nearest"
        )
        for sample in (np.clip(observed, *bounds), observed):
            if (std := sample.std(ddof=1)) > 1e-9 * np.abs(sample).max():
                return (values - sample.mean()) / std
    return np.full(len(values), np.nan)


def _estimate_correlation(z: np.ndarray) -> np.ndarray:
    """Estimate the correlation matrix, shrinking it more towards the identity for small samples."""
    gram_matrix = z.T @ z
    scale = np.sqrt(np.maximum(np.diag(gram_matrix), 1e-12))
    dimensions = max(np.count_nonzero(np.diag(gram_matrix)), 1)
    shrinkage = max(MIN_SHRINKAGE, dimensions / (4 * len(z) + dimensions))
    correlation = (1 - shrinkage) * gram_matrix / np.outer(scale, scale)
    np.fill_diagonal(correlation, 1)
    return correlation


def _chi_squared_threshold(dof: np.ndarray) -> np.ndarray:
    """Return the Wilson-Hilferty approximation of the chi-squared quantile at ``UNUSUAL_Z``."""
    dof = np.maximum(dof, 1)
    variance = 2 / (9 * dof)
    return dof * (1 - variance + UNUSUAL_Z * np.sqrt(variance)) ** 3
