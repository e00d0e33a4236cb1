"""Registry of named reports that run on the lakehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.analytics import (
    anomalies,
    causes,
    demand,
    energy,
    generation,
    shedding,
    trends,
)
from gridlake.models.decomposition import decompose_demand
from gridlake.models.forecast import forecast_next_day
from gridlake.models.unusual_days import rank_unusual_days
from gridlake.operators.dedup import with_seq
from gridlake.plans.gold import gold_drift, gold_overview
from gridlake.quality import loads, series, values
from gridlake.schema import SILVER_COLUMNS
from gridlake.sources.lakehouse import Lakehouse
from gridlake.streaming.inbox import file_outcomes
from gridlake.streaming.notices import notice_outcomes

SILVER_REPORTS = {
    "approx_demand_percentiles": demand.estimate_percentiles,
    "cadence_audit": series.cadence,
    "clipped_daily_baseline": anomalies.clip_days,
    "coincident_peak": demand.system_peaks,
    "coverage_gaps": series.uncovered_hours,
    "daily_anomaly_scores": anomalies.score_days,
    "daily_peak_load_factor": demand.daily_peaks,
    "demand_decomposition": decompose_demand,
    "demand_ramps": demand.monthly_ramps,
    "demand_supply_gap": demand.supply_gaps,
    "frozen_feed_runs": series.frozen_runs,
    "generation_mix_shifts": generation.level_shifts,
    "generation_rollup": generation.energy_rollup,
    "growth_trend": trends.linear_trends,
    "hourly_gap_fill": energy.fill_demand_gaps,
    "hourly_load_profile": demand.weekly_profile,
    "hourly_resample": energy.hourly_means,
    "interval_weighted_energy": energy.weighted_energy,
    "load_duration_curve": demand.duration_curve,
    "load_following_sources": generation.load_following,
    "monthly_generation_shares": generation.source_shares,
    "next_day_demand": forecast_next_day,
    "reading_outliers": series.outliers,
    "rolling_demand_trend": trends.rolling_demand,
    "shedding_drivers": causes.against_calm_hours,
    "shedding_episodes": shedding.episodes,
    "shedding_frequency_severity": shedding.monthly_severity,
    "source_balance_check": series.unbalanced_readings,
    "unusual_day_detection": rank_unusual_days,
    "worst_shedding_days": shedding.worst_days,
    "year_over_year": trends.against_last_year,
}
BRONZE_REPORTS = {
    "approx_distinct_readings": loads.estimate_distinct_readings,
    "frequent_remarks": values.common_remarks,
    "missing_value_profile": values.missing_values,
    "monthly_restatements": loads.restatements,
    "profile_reconciliation": loads.lenient_against_strict,
    "remarks_validation": values.labelled_remarks,
}
NUMBERED_BRONZE_REPORTS = {
    "batch_load_audit": loads.batch_accounts,
    "duplicate_conflict_report": loads.conflicting_readings,
    "late_arrival_report": loads.arrival_delays,
    "strict_violation_report": loads.strict_violations,
}
LAKEHOUSE_REPORTS = {
    "file_outcomes": file_outcomes,
    "gold_drift_audit": gold_drift,
    "gold_overview": gold_overview,
    "notice_outcomes": notice_outcomes,
}
REPORT_NAMES = sorted(
    {*SILVER_REPORTS, *BRONZE_REPORTS, *NUMBERED_BRONZE_REPORTS, *LAKEHOUSE_REPORTS}
)


def run_report(lake: Lakehouse, name: str) -> DataFrame:
    """Run a report from :data:`REPORT_NAMES` with its default parameters."""
    if name in SILVER_REPORTS:
        return SILVER_REPORTS[name](lake.readings.read().select(*SILVER_COLUMNS))
    if name in BRONZE_REPORTS:
        return BRONZE_REPORTS[name](lake.raw_readings.read())
    if name in NUMBERED_BRONZE_REPORTS:
        return NUMBERED_BRONZE_REPORTS[name](with_seq(lake.raw_readings.read()))
    return LAKEHOUSE_REPORTS[name](lake)
