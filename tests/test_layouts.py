"""Tests for Days, using explicit lists of dates as a reference."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.sources.layouts import MAX_GAPS, Days
from tests.comparing import collect_rows


def expand_date_ranges(*ranges: tuple[date, date]) -> list[date]:
    return [
        start + timedelta(n)
        for start, end in ranges
        for n in range((end - start).days + 1)
    ]


@settings(database=None, deadline=None)
@given(st.dates(max_value=date(9990, 1, 1)), st.integers(0, 800))
def test_range_is_split_at_month_boundaries(start, length):
    end = start + timedelta(length)
    ranges = Days.between(start, end)
    expected = expand_date_ranges((start, end))
    assert expand_date_ranges(*ranges.stretches) == expected
    assert ranges.months == sorted({day.year * 100 + day.month for day in expected})


def test_ranges_from_dataframe_can_expand_to_whole_months(spark):
    dates = [date(2024, 2, 12), date(2023, 12, 31), date(2024, 2, 10), None]
    ranges = Days.around(spark.createDataFrame([(day,) for day in dates], "day date"))
    calendar_df = spark.range(120).selectExpr("date_add('2023-12-01', int(id)) AS day")

    def get_included_dates(ranges: Days) -> list[date]:
        return [
            day for (day,) in collect_rows(calendar_df.filter(ranges.include("day")))
        ]

    assert get_included_dates(ranges) == [
        dates[1],
        *expand_date_ranges((dates[2], dates[0])),
    ]
    february = expand_date_ranges((date(2024, 2, 1), date(2024, 2, 29)))
    assert get_included_dates(ranges.with_whole_months(but=[202312])) == [
        dates[1],
        *february,
    ]
    assert get_included_dates(Days(())) == []


def test_filter_on_many_ranges_covers_all_dates_and_preserves_largest_gaps(spark):
    dates = [
        date(year, month, 15) for year in (2020, 2021, 2024) for month in range(1, 13)
    ]
    ranges = Days(tuple((day, day) for day in dates))
    calendar_df = spark.range(2000).selectExpr("date_add('2020-01-01', int(id)) AS day")
    included_dates = [
        day for (day,) in collect_rows(calendar_df.filter(ranges.include("day")))
    ]
    assert set(dates) <= set(included_dates)
    assert {day.year for day in included_dates} == {2020, 2021, 2024}
    assert (
        sum((next_day - day).days > 1 for day, next_day in pairwise(included_dates))
        == MAX_GAPS
    )
