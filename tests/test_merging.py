"""Tests for silver merges and gold refreshes, including partial failures."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import collect_set, raise_error
from gridlake.operators.summaries import (
    compare_daily_to_monthly,
    daily_mix,
    day_totals,
    summarize_by_month,
)
from gridlake.plans import silver
from gridlake.plans.silver import (
    ConflictPolicy,
    merge_bronze,
    merge_repairs,
    rebuild_silver,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import make_df, make_bronze_row, make_reading

HISTORY = [
    make_reading(f"2024-0{month}-{day}", gas=1.0)
    for month in (1, 2, 3)
    for day in (10, 11)
]
NEW_ROWS = [
    make_bronze_row(1, "2024-01-10", gas="2"),
    make_bronze_row(2, "2024-01-10", gas="3"),
    make_bronze_row(3, "2024-02-20", gas="4"),
    make_bronze_row(4, "2024-03-10", gas="offline"),
]


def gas_in_time_order(lake) -> list[float]:
    return [
        gas
        for (gas,) in collect_rows(
            lake.readings.read().orderBy("datetime").select("gas")
        )
    ]


def files_by_month(table) -> dict[int, set[str]]:
    files_df = table.spark.table(table.name).select("yyyymm", "_metadata.file_name")
    monthly_files_df = files_df.groupBy("yyyymm").agg(collect_set("file_name"))
    return {month: set(filenames) for month, filenames in monthly_files_df.collect()}


def assert_gold_is_current(lake) -> None:
    totals_df = day_totals(lake.readings.read())
    daily_df = daily_mix(totals_df)
    monthly_df = summarize_by_month(totals_df)
    assert_same_rows(lake.daily.read(), daily_df)
    assert_same_rows(lake.monthly.read(), monthly_df)
    assert_same_rows(
        lake.comparison.read(), compare_daily_to_monthly(daily_df, monthly_df)
    )


def test_deduplication_breaks_ties_by_earliest_received_at(spark):
    rows = [
        make_bronze_row(1, "2024", received_at=datetime(2024, month, 1))
        for month in (5, 3, 4)
    ]
    deduplicated_df = silver.build_silver_rows(
        make_df(spark, "raw_readings", rows).coalesce(1)
    )
    assert collect_rows(deduplicated_df.select("received_at")) == [
        (datetime(2024, 3, 1),)
    ]


@pytest.mark.parametrize("job", [rebuild_silver, merge_bronze])
def test_failed_quarantine_write_leaves_silver_and_quarantine_unchanged(
    spark, lake, monkeypatch, job
):
    rebuild_silver(lake, make_df(spark, "raw_readings", NEW_ROWS))
    rows_before = [
        collect_rows(table.read()) for table in (lake.readings, lake.quarantine)
    ]
    error_expr = raise_error("stopped on purpose").cast("string")
    monkeypatch.setattr(
        silver, "unusable_rows", lambda df: df.withColumn("fault", error_expr)
    )
    with pytest.raises(Exception, match="on purpose"):
        job(
            lake,
            make_df(
                spark,
                "raw_readings",
                [make_bronze_row(9, "2025", gas="x"), make_bronze_row(10, "2026")],
            ),
        )
    for table, rows in zip((lake.readings, lake.quarantine), rows_before):
        assert_same_rows(table.read(), rows)
