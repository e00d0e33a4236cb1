"""Validate models and approximate aggregations against brute-force results and held-out data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gridlake.analytics.anomalies import clip_days
from gridlake.analytics.demand import PERCENTILES, estimate_percentiles
from gridlake.models.decomposition import decompose_demand
from gridlake.models.forecast import backtest_forecast, forecast_next_day
from gridlake.models.risk import backtest_risk
from gridlake.models.shapes import cluster_shapes
from gridlake.models.unusual_days import EXTREME_Z, rank_unusual_days
from gridlake.quality.loads import estimate_distinct_readings
from gridlake.quality.values import common_remarks
from gridlake.sources.datasets import reading_history
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    edge_case_bronze,
    edge_case_history,
    make_df,
    make_bronze_row,
    make_reading,
)

CUTOFF = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def usual(spark, data_root):
    return reading_history(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module", params=["usual", "awkward", "empty"])
def history(spark, usual, request):
    rows = edge_case_history(seed=4) if request.param == "awkward" else []
    return (
        usual if request.param == "usual" else make_df(spark, "reading_history", rows)
    )


def group_finite_values(
    readings_df, measure: str, key_fn, above: float = -math.inf
) -> dict[tuple, list[float]]:
    """Group the finite values of ``measure`` by grid ID and ``key_fn(timestamp)``."""
    groups = defaultdict(list)
    for grid_id, timestamp, value in collect_rows(
        readings_df.select("grid_id", "datetime", measure)
    ):
        if value is not None and above < value < math.inf:
            groups[grid_id, key_fn(timestamp)].append(value)
    return groups


def hourly_demand(readings_df, above: float = -math.inf) -> dict[tuple, float]:
    groups = group_finite_values(
        readings_df, "demand_mw", lambda ts: datetime(*ts.timetuple()[:4]), above
    )
    return {key: statistics.mean(values) for key, values in groups.items()}


def expected_clipped_rows(readings_df) -> list[tuple]:
    means_by_month, rows = defaultdict(dict), []
    for (grid_id, day), values in group_finite_values(
        readings_df, "generation_mw", datetime.date
    ).items():
        means_by_month[grid_id, day.year, day.month][day] = statistics.mean(values)
    for (grid_id, *_), daily_means in means_by_month.items():
        inliers, removal_rounds = dict(daily_means), {}
        for round_no in range(1, len(daily_means)):
            mean, threshold = statistics.mean(inliers.values()), 2.5 * statistics.stdev(
                inliers.values()
            )
            removal_rounds |= {
                day: round_no
                for day, value in inliers.items()
                if abs(value - mean) > threshold
            }
            inliers = {
                day: value
                for day, value in inliers.items()
                if day not in removal_rounds
            }
        baseline = statistics.mean(inliers.values())
        rows += [
            (grid_id, day, value, removal_rounds.get(day), baseline)
            for day, value in daily_means.items()
        ]
    return rows


def test_sigma_clipping_matches_reference_implementation(history):
    assert_same_rows(clip_days(history), expected_clipped_rows(history))


def test_sigma_clipping_iterates_until_convergence(spark):
    values = [0.1] * 11 + [10.0**power for power in range(20)]
    rows = [
        make_reading(date(2024, 1, day), generation_mw=value)
        for day, value in enumerate(values, 1)
    ]
    readings_df = make_df(spark, "reading_history", rows)
    assert_same_rows(clip_days(readings_df), expected_clipped_rows(readings_df))
    assert clip_days(readings_df).agg(F.max("removed_in_round")).first()[0] == 20


def test_decomposition_matches_full_least_squares_fit(history):
    demand = hourly_demand(history, above=0)
    expected = []
    for grid_id in {grid_id for grid_id, _ in demand}:
        hours = [hour for row_grid_id, hour in demand if row_grid_id == grid_id]
        factors = pd.DataFrame([(str(hour.date()), str(hour.hour)) for hour in hours])
        design_matrix = pd.get_dummies(factors).to_numpy(float)
        values = [demand[grid_id, hour] for hour in hours]
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, values, rcond=None)[0]
        expected += [(grid_id, *row) for row in zip(hours, values, fitted.tolist())]
    assert_same_rows(decompose_demand(history), expected)


def assert_valid_clustering(readings_df) -> None:
    profiles = defaultdict(lambda: np.full(24, np.nan))
    for (grid_id, hour), value in hourly_demand(readings_df, above=0).items():
        profiles[grid_id, hour.date()][hour.hour] = value
    shapes = {
        key: profile / profile.max()
        for key, profile in profiles.items()
        if np.isfinite(profile).all()
    }
    clusters = cluster_shapes(readings_df)
    assignments = {(row.grid_id, row.day): row for row in clusters.days.collect()}
    centroids = dict(collect_rows(clusters.centres))
    assert assignments.keys() == shapes.keys()
    assert set(centroids) == set(
        range(min(5, len({tuple(shape) for shape in shapes.values()})))
    )
    for cluster_id, centroid in centroids.items():
        members = [
            shapes[key]
            for key, row in assignments.items()
            if row.cluster_id == cluster_id
        ]
        assert np.allclose(centroid, np.mean(members, axis=0))
    for key, row in assignments.items():
        distances = {
            cluster_id: math.dist(shapes[key], centroid)
            for cluster_id, centroid in centroids.items()
        }
        assert row.peak_hour == shapes[key].argmax()
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-9)
        assert row.distance <= min(distances.values()) + 0.01


def test_each_day_is_assigned_to_nearest_centroid(history):
    assert_valid_clustering(history)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_no_empty_clusters_when_most_days_are_identical(spark, distinct):
    rows = [
        make_reading(CUTOFF + timedelta(days=day, hours=hour))
        | {"demand_mw": 1000.0 + (0 < hour == day < distinct)}
        for day in range(60)
        for hour in range(24)
    ]
    assert_valid_clustering(make_df(spark, "reading_history", rows))


def test_forecast_backtest_scores_every_example(history):
    demand = hourly_demand(history)
    one_day = timedelta(days=1)
    examples = [
        (grid_id, hour, value, demand[grid_id, hour - one_day])
        for (grid_id, hour), value in demand.items()
        if hour >= CUTOFF and (grid_id, hour - one_day) in demand
    ]
    forecasts = collect_rows(backtest_forecast(history, CUTOFF))
    assert_same_rows([row[:-1] for row in forecasts], examples)
    assert all(0 <= row[-1] < math.inf for row in forecasts)


def test_forecast_beats_previous_day_baseline_on_holdout(usual):
    relative_mae_df = backtest_forecast(usual, CUTOFF).selectExpr(
        "avg(abs(predicted_mw - actual_mw)) / avg(abs(baseline_mw - actual_mw))"
    )
    assert relative_mae_df.first()[0] < 0.8


def test_next_day_forecast_covers_24_hours_per_grid(history):
    demand = hourly_demand(history)
    one_day = timedelta(days=1)
    expected = [
        (
            grid_id,
            hour := latest_hour + timedelta(hours=horizon),
            demand.get((grid_id, hour - one_day)),
        )
        for grid_id, latest_hour in dict(sorted(demand)).items()
        for horizon in range(1, 25)
    ]
    forecasts = collect_rows(forecast_next_day(history))
    assert_same_rows([row[:3] for row in forecasts], expected)
    assert all(0 <= predicted < math.inf for *_, predicted, _ in forecasts)


def test_missing_previous_day_falls_back_to_previous_week_then_last_level(spark):
    observed = {
        "2024-01-01 10:00": 70.0,
        "2024-01-03 10:00": 90.0,
        "2024-01-06 08:00": 50.0,
    }
    rows = [
        make_reading(timestamp, demand_mw=value)
        for timestamp, value in observed.items()
    ]
    forecast_df = forecast_next_day(make_df(spark, "reading_history", rows)).orderBy(
        "hour_start"
    )
    forecasts = collect_rows(forecast_df.select("predicted_mw", "basis"))
    assert forecasts[:2] == [(50, "last_level"), (80, "week_before")]
    assert forecasts[-1] == (50, "day_before")


def test_forecast_learns_from_small_training_set(spark):
    rows = [
        make_reading(f"2024-01-0{day}", demand_mw=100.0 + 100 * (day == 2))
        for day in range(1, 9)
    ]
    forecast_df = forecast_next_day(make_df(spark, "reading_history", rows))
    assert 100 < forecast_df.where("basis = 'day_before'").first().predicted_mw < 200


def test_next_day_forecast_matches_backtest_predictions(usual):
    forecast_df = forecast_next_day(usual.where(f"datetime < TIMESTAMP_NTZ '{CUTOFF}'"))
    backtest_df = backtest_forecast(usual, CUTOFF).drop("actual_mw")
    join_keys = ["grid_id", "hour_start"]
    assert (
        expected := collect_rows(backtest_df.join(forecast_df, join_keys, "left_semi"))
    )
    assert_same_rows(
        forecast_df.join(backtest_df, join_keys, "left_semi").drop("basis"), expected
    )


def test_risk_backtest_scores_every_example(history):
    daily_shedding = group_finite_values(history, "load_shedding", datetime.date)
    had_shedding = {key: max(values) > 0 for key, values in daily_shedding.items()}
    examples = [
        (grid_id, day, label, had_shedding[grid_id, day - timedelta(days=1)])
        for (grid_id, day), label in had_shedding.items()
        if day >= CUTOFF.date() and (grid_id, day - timedelta(days=1)) in had_shedding
    ]
    risks = collect_rows(backtest_risk(history, CUTOFF))
    assert_same_rows([row[:-1] for row in risks], examples)
    assert all(0 <= row[-1] <= 1 for row in risks)


def test_risk_beats_constant_baseline_on_holdout(usual):
    relative_brier_df = backtest_risk(usual, CUTOFF).selectExpr(
        "avg(pow(risk - int(had_shedding), 2)) / var_pop(int(had_shedding))"
    )
    assert relative_brier_df.first()[0] < 0.8


def test_predictions_have_no_target_leakage(usual):
    is_future = expr("datetime >= TIMESTAMP_NTZ '2024-01-04 00:00:00'")
    perturbed_df = usual.withColumns(
        {
            col_name: when(is_future, 7.0).otherwise(col(col_name)) + 0 * col(col_name)
            for col_name in ("demand_mw", "load_shedding")
        }
    )

    def predict_demand(readings_df):
        forecast_df = backtest_forecast(readings_df, CUTOFF).where(
            "to_date(hour_start) <= '2024-01-04'"
        )
        return collect_rows(forecast_df.drop("actual_mw"))

    def predict_risk(readings_df):
        risk_df = backtest_risk(readings_df, CUTOFF).where("day <= '2024-01-04'")
        return collect_rows(risk_df.drop("had_shedding"))

    for predict in (predict_demand, predict_risk):
        assert (expected := predict(usual))
        assert_same_rows(predict(perturbed_df), expected)


def test_multivariate_outlier_ranks_first(spark):
    rng, rows = random.Random(5), []
    for day in range(80):
        load = rng.uniform(-1, 1)
        load, peaking = {40: (0.8, -0.8), 60: (9, 9)}.get(
            day, (load, load + rng.gauss(0, 0.03))
        )
        generation = 990 + 100 * load + rng.gauss(0, 3)
        values = {"demand_mw": 1000 + 100 * load, "generation_mw": generation}
        values |= {
            "load_shedding": 0.0,
            "gas": 800.0,
            "liquid_fuel": 190 + 100 * peaking,
        }
        rows += [
            make_reading(CUTOFF + timedelta(days=day, hours=hour), **values)
            for hour in range(24)
        ]
    ranked = (
        rank_unusual_days(make_df(spark, "reading_history", rows))
        .orderBy("day_rank")
        .collect()
    )
    outlier_day, extreme_day = (
        (CUTOFF + timedelta(days=day)).date() for day in (40, 60)
    )
    assert (
        [row.day for row in ranked if row.is_unusual]
        == [ranked[0].day]
        == [outlier_day]
    )
    assert (
        [row.day for row in ranked if row.is_extreme]
        == [ranked[-1].day]
        == [extreme_day]
    )


@pytest.mark.parametrize("shedding_above", [0.7, 0.93])
def test_typical_shedding_at_low_demand_ranks_first_when_shedding_is_rare(
    spark, shedding_above
):
    rng, rows = random.Random(7), []
    for day in range(150):
        load = -0.8 if day == 90 else rng.uniform(-1, 1)
        shedding_mw = (
            40.0 if day == 90 else rng.uniform(20, 60) * (load > shedding_above)
        )
        values = {"demand_mw": 1000 + 100 * load, "load_shedding": shedding_mw}
        values |= {"generation_mw": 990 + 100 * load + rng.gauss(0, 5)}
        values |= {
            "gas": rng.gauss(700, 9),
            "coal": rng.gauss(200, 9),
            "hydro": rng.gauss(90, 9),
        }
        rows += [
            make_reading(CUTOFF + timedelta(days=day, hours=hour), **values)
            for hour in range(24)
        ]
    ranked = (
        rank_unusual_days(make_df(spark, "reading_history", rows))
        .orderBy("day_rank")
        .collect()
    )
    assert len(ranked) == 150
    assert (ranked[0].day, ranked[0].leading_feature) == (
        date(2024, 3, 31),
        "has_shedding",
    )


def test_all_days_are_ranked_with_extreme_or_sparse_days_last(history):
    days = {
        (grid_id, ts.date())
        for grid_id, ts in collect_rows(history.select("grid_id", "datetime"))
    }
    ranked = rank_unusual_days(history).orderBy("grid_id", "day_rank").collect()
    assert_same_rows([row[:2] for row in ranked], days)
    assert all(math.isfinite(row.score) for row in ranked)
    assert all(row.is_extreme == (row.max_abs_z > EXTREME_Z) for row in ranked)
    assert len({(row.grid_id, row.day_rank) for row in ranked}) == len(ranked)
    sort_keys = [(row.grid_id, row.is_extreme or row.is_thin) for row in ranked]
    assert sort_keys == sorted(sort_keys)


def test_approximate_percentiles_are_within_rank_error_bound(history):
    demand_by_month = group_finite_values(
        history, "demand_mw", lambda ts: ts.date().replace(day=1)
    )
    estimates = estimate_percentiles(history).collect()
    assert {(row.grid_id, row.month) for row in estimates} == demand_by_month.keys()
    for row in estimates:
        values = np.array(demand_by_month[row.grid_id, row.month])
        assert row.reading_count == len(values)
        for col_name, quantile in PERCENTILES.items():
            assert row[col_name] in values
            assert (values < row[col_name]).sum() <= (quantile + 0.005) * len(
                values
            ) + 1
            assert (values <= row[col_name]).sum() >= (quantile - 0.005) * len(
                values
            ) - 1


@pytest.fixture(scope="module", params=[60_000, 0], ids=["many texts", "empty"])
def bronze_rows(request) -> list[dict]:
    rng = random.Random(6)
    rows = [
        make_bronze_row(
            seq,
            str(rng.randrange(50_000)),
            grid_id=77,
            remarks=str(int(rng.paretovariate(0.15))),
        )
        for seq in range(request.param)
    ]
    missing_timestamp_rows = [
        make_bronze_row(0, None, grid_id=78),
        make_bronze_row(0, "", grid_id=79),
    ]
    return rows and rows + edge_case_bronze(seed=6) + missing_timestamp_rows


def test_distinct_readings_are_estimated_within_five_percent(spark, bronze_rows):
    reading_keys = {
        (str(r["grid_id"]), r["datetime"])
        for r in bronze_rows
        if r["datetime"] is not None
    }
    distinct_counts = Counter(scope for scope, _ in reading_keys) + Counter(
        all=len(reading_keys)
    )
    estimates = collect_rows(
        estimate_distinct_readings(make_df(spark, "raw_readings", bronze_rows))
    )
    row_counts = {
        **Counter(str(row["grid_id"]) for row in bronze_rows),
        "all": len(bronze_rows),
    }
    assert {scope: row_count for scope, row_count, _ in estimates} == row_counts
    for scope, _, estimate in estimates:
        assert abs(estimate - distinct_counts[scope]) <= 0.05 * distinct_counts[scope]


def test_common_remarks_finds_heavy_hitters_in_long_tailed_data(spark, bronze_rows):
    excluded_remarks = {None, "", "nan", "NULL", "Evening_Peak", "Day_Peak"}
    remarks = (row.get("remarks") for row in bronze_rows)
    counts = Counter(text for text in remarks if text not in excluded_remarks)
    estimates = dict(
        collect_rows(common_remarks(make_df(spark, "raw_readings", bronze_rows)))
    )
    assert {
        text for text, n in counts.items() if n >= 0.02 * counts.total()
    } <= estimates.keys()
    for text, estimate in estimates.items():
        assert counts[text] >= 0.01 * counts.total()
        assert abs(estimate - counts[text]) <= 0.005 * counts.total()
