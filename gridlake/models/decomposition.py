"""Decompose hourly demand into a daily level and an hour-of-day effect."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, make_dt_interval, posexplode

from gridlake.operators.resample import demand_profiles
from gridlake.runtime import register_pickle_by_value
from gridlake.schema import GRID

register_pickle_by_value(__name__)


def decompose_demand(readings: DataFrame) -> DataFrame:
    """Return hourly mean positive demand and its least-squares fit (daily level + hourly effect).

    Spark aggregates the readings to one row of 24 values per day, so each grid is fitted on at most
    366 rows per year regardless of its reporting frequency.
    """
    profiles = demand_profiles(readings)
    fitted = profiles.groupBy(GRID).applyInPandas(
        _fit_grid, f"{profiles.schema.toDDL()}, fitted array<double>"
    )
    hour_start = col("day").cast("timestamp_ntz") + make_dt_interval(hours="hour")
    return (
        fitted.select(
            GRID, "day", "fitted", posexplode("profile").alias("hour", "demand_mw")
        )
        .where("NOT isnan(demand_mw) AND demand_mw IS NOT NULL")
        .select(
            GRID,
            hour_start.alias("hour_start"),
            "demand_mw",
            get("fitted", "hour").alias("fitted_mw"),
        )
    )


def _fit_grid(days: pd.DataFrame) -> pd.DataFrame:
    """Fit one grid. Each daily level is a mean residual, leaving only 24 normal equations."""
    demand = np.stack(days["profile"].to_numpy()).astype(float)
    observed = np.isfinite(demand).astype(float)
    weights = observed / observed.sum(axis=1, keepdims=True)
    normal_matrix = np.diag(observed.sum(axis=0)) - observed.T @ weights
    centred_sums = np.nansum(demand - np.nanmean(demand, axis=1, keepdims=True), axis=0)
    hourly_effects = np.linalg.lstsq(normal_matrix, centred_sums, rcond=1e-11)[0]
    daily_levels = np.nanmean(demand - hourly_effects, axis=1, keepdims=True)
    return days.assign(fitted=list(daily_levels + hourly_effects))
