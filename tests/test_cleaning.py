"""Tests for lenient and strict cleaning rules, using inputs small enough to verify by hand."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from gridlake.functions.parsing import require_not_null
from gridlake.operators.cleaning import clean_readings
from gridlake.operators.summaries import daily_mix, day_totals, summarize_by_month
from gridlake.plans import silver
from gridlake.quality.loads import strict_violations
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_df, make_bronze_row, make_reading

TIMESTAMP_CASES = {
    "2024": datetime(2024, 1, 1),
    "2024-3": datetime(2024, 3, 1),
    " 2024-3-9 ": datetime(2024, 3, 9),
    "2024-03-10 2:30": datetime(2024, 3, 10, 2, 30),
    "2024-03-10T02:30-05:00": datetime(2024, 3, 10, 2, 30),
    "2024-11-03 01:30:15.1234569Z": datetime(2024, 11, 3, 1, 30, 15, 123456),
    **dict.fromkeys(
        ["2023-02-29", "2024-01-01 24:00", "2024-01-01 1:60", "2024-01-01 1:00:60"]
    ),
    **dict.fromkeys(
        ["2024-01-01 1", "2024-01-01Z", "2024-01-01t1:00", "\t2024", "0000", "12:00"]
    ),
    "": None,
}
NUMBER_CASES = {
    **dict.fromkeys(["12", " +12 ", "0012", "12.", "12.0", "1.2E1"], 12.0),
    **dict.fromkeys([None, "", "nan", "NULL"]),
    **{"NaN": math.nan, " -Infinity": -math.inf, "-.5": -0.5},
}
INVALID_NUMBERS = [
    "null",
    "NAN",
    " nan",
    "inf",
    "+Infinity",
    "1d",
    "1f",
    "0x1p3",
    "1,250",
    "1|",
    " ",
    ".",
]
INVALID_NUMBERS += ["1\n"]


def test_parses_wall_clock_timestamps_and_drops_invalid_rows(spark):
    rows = [
        make_bronze_row(index, text, grid_id=index, remarks=text)
        for index, text in enumerate(TIMESTAMP_CASES)
    ]
    cleaned_df = clean_readings(make_df(spark, "raw_readings", rows)).select(
        "remarks", "datetime"
    )
    assert dict(collect_rows(cleaned_df)) == {
        text: time for text, time in TIMESTAMP_CASES.items() if time
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_numeric_and_null_measures_and_drops_invalid_rows(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    raw_values = [*NUMBER_CASES, *INVALID_NUMBERS]
    rows = [
        make_bronze_row(n, "2024", grid_id=n, nepal=text, remarks=text)
        for n, text in enumerate(raw_values)
    ]
    cleaned_df = clean_readings(make_df(spark, "raw_readings", rows))
    assert_same_rows(cleaned_df.select("remarks", "nepal"), NUMBER_CASES.items())


def test_rebuild_keeps_first_valid_row_and_quarantines_invalid_rows(spark, lake):
    rows = [
        make_bronze_row(1, "2024-01-01 00:00", gas="offline"),
        make_bronze_row(3, "2024", gas="3"),
        make_bronze_row(2, "2024-01-01T00:00:00", gas="2", remarks="NULL"),
        make_bronze_row(4, "soon", gas="offline"),
    ]
    bronze_df = (
        make_df(spark, "raw_readings", rows)
        .drop("nepal")
        .withColumn("frequency", lit("50"))
    )
    for _ in range(2):
        assert silver.rebuild_silver(lake, bronze_df) == (1, 1)
    silver_df = lake.readings.read()
    quarantine_df = lake.quarantine.read().select("seq", "fault")
    assert collect_rows(silver_df.select("gas", "remarks", "frequency")) == [
        (2, "NULL", "50")
    ]
    assert "nepal" not in silver_df.columns
    assert_same_rows(quarantine_df, [(1, "junk_measure"), (4, "no_time")])

    for seq, reason in [(1, "junk_rows=1"), (4, "no_time_rows=1")]:
        with pytest.raises(ValueError, match=reason):
            silver.rebuild_silver(
                lake, bronze_df.filter(f"seq = {seq}"), fail_on_faults=True
            )
    assert lake.readings.read().count() == 1
    assert silver.rebuild_silver(lake, bronze_df.filter("seq = 2")) == (0, 0)


def test_strict_load_rejects_entire_batch_on_any_violation(spark, lake):
    timestamp = "2024-01-01 00:00"
    violations = {
        ("datetime", "2024-1-1"): "loose_time",
        ("datetime", "2024-02-30"): "unreadable_time",
        ("demand_mw", "nan"): "missing",
        ("gas", "12.0"): "not_integer",
        ("coal", "2147483648"): "not_integer",
        ("hydro", "NaN"): "not_integer",
        ("wind", "calm"): "junk_number",
    }
    rows = [
        make_bronze_row(
            0, timestamp, batch_id=0, gas=" +12 ", solar="1.5", remarks="nan"
        )
    ] * 2
    for batch_id, (name, text) in enumerate(violations, 1):
        rows += [make_bronze_row(batch_id, timestamp, batch_id=batch_id) | {name: text}]
        rows += [make_bronze_row(100 + batch_id, timestamp, batch_id=batch_id)]
    bronze_df = make_df(spark, "raw_readings", rows)

    rejected_df = silver.validate_batches(lake, bronze_df)
    silver.recreate_strict_silver(lake, bronze_df, rejected_df)
    silver_df = lake.readings.read()
    assert rejected_df.count() == len(violations)
    assert (
        collect_rows(silver_df.select("gas", "solar", "remarks"))
        == [(12.0, 1.5, None)] * 2
    )
    assert silver_df.agg(count_distinct("loaded_at")).first()[0] == 1
    violations_df = strict_violations(bronze_df).select(
        "column_name", "raw_value", "rule"
    )
    assert_same_rows(
        violations_df, [(*value, rule) for value, rule in violations.items()]
    )


def test_required_column_raises_on_null(spark):
    bronze_df = make_df(spark, "raw_readings", [make_bronze_row(1, "2024")])
    with pytest.raises(Exception, match="required column gas is null"):
        bronze_df.select(require_not_null(col("gas"), "gas")).collect()


def test_gold_treats_missing_measure_columns_as_null(spark):
    readings_df = make_df(spark, "reading_history", [make_reading("2024-01-01")]).drop(
        "gas", "solar"
    )
    daily_row = daily_mix(day_totals(readings_df)).first()
    assert (daily_row.total_gas_mwh, daily_row.total_solar_mwh) == (None, 0)


def test_monthly_summary_rounds_half_away_from_zero(spark):
    rows = [make_reading("2024-01-01", demand_mw=1.005, load_shedding=-2.675)]
    summary = summarize_by_month(
        day_totals(make_df(spark, "reading_history", rows))
    ).first()
    assert (summary.avg_demand_mw, summary.total_load_shedding_mwh) == (1.01, -2.68)
