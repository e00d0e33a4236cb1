"""Reports on energy, demand, generation and load shedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.analytics import (
    anomalies,
    causes,
    demand,
    energy,
    generation,
    shedding,
    trends,
)
from gridlake.sources.datasets import reading_history


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to one row per grid and hour, so sums do not double-count half-hourly readings."""
    return energy.hourly_means(reading_history(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand with short gaps filled."""
    return energy.fill_demand_gaps(reading_history(spark, data_dir))


def interval_weighted_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare interval-weighted daily energy with the unweighted sum reported in gold."""
    return energy.weighted_energy(reading_history(spark, data_dir))


def monthly_generation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly generation share and rank of all ten sources."""
    return generation.source_shares(reading_history(spark, data_dir))


def generation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fossil, renewable and imported energy at every grid and time granularity."""
    return generation.energy_rollup(reading_history(spark, data_dir))


def generation_mix_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day of each source's strongest level shift."""
    return generation.level_shifts(reading_history(spark, data_dir))


def load_following_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify load-following and baseload sources from hour-to-hour changes in generation."""
    return generation.load_following(reading_history(spark, data_dir))


def demand_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily gap between generation and demand."""
    return demand.supply_gaps(reading_history(spark, data_dir))


def daily_peak_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak demand, load factors and record highs."""
    return demand.daily_peaks(reading_history(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's typical load profile by hour of the week."""
    return demand.weekly_profile(reading_history(spark, data_dir))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's exact yearly load duration curve."""
    return demand.duration_curve(reading_history(spark, data_dir))


def approx_demand_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly demand percentiles."""
    return demand.estimate_percentiles(reading_history(spark, data_dir))


def demand_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's steepest hourly ramp-up and ramp-down in demand."""
    return demand.monthly_ramps(reading_history(spark, data_dir))


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's system-wide peak hour and each grid's contribution to it."""
    return demand.system_peaks(reading_history(spark, data_dir))


def shedding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load-shedding episodes with their start, end, severity and size."""
    return shedding.episodes(reading_history(spark, data_dir))


def shedding_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each episode's demand and per-source output with recent hours without shedding."""
    return causes.against_calm_hours(reading_history(spark, data_dir))


def shedding_frequency_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly frequency, duration and severity of load shedding."""
    return shedding.monthly_severity(reading_history(spark, data_dir))


def worst_shedding_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid's ten worst load-shedding days."""
    return shedding.worst_days(reading_history(spark, data_dir))


def daily_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each day's generation deviates from the other days in its month."""
    return anomalies.score_days(reading_history(spark, data_dir))


def clipped_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's baseline generation, excluding anomalous days."""
    return anomalies.clip_days(reading_history(spark, data_dir))


def rolling_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling demand over trailing weekly and monthly windows."""
    return trends.rolling_demand(reading_history(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month of the previous year."""
    return trends.against_last_year(reading_history(spark, data_dir))


def growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit long-term linear trends to compare supply growth with demand growth."""
    return trends.linear_trends(reading_history(spark, data_dir))
