"""Table partitioning and sort orders that enable partition pruning and data skipping."""

from __future__ import annotations

import calendar
import heapq
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date, trunc

LOAD_ID = "load_id"
# Rows in compacted loads record their original load ID and their previous partition.
FIRST_LOAD = "first_load_id"
MERGED_FROM = "merged_from"
MONTH_PARTITION = "yyyymm"
DAY_INDEX = "calendar_day"
MAX_GAPS = 12


def new_load_id(kind: str = "batch") -> str:
    """Generate a unique load ID."""
    return f"{kind}-{uuid.uuid4().hex[:12]}"


def numbered_load_id(series: str, sequence_number: int) -> str:
    """Build the ID of a load in a series, such as a stream. The ID is stable across retries."""
    return f"{series}-{sequence_number:010d}"


def parse_numbered_load_id(load_id: str) -> tuple[str, int] | None:
    """Return the series and sequence number of a :func:`numbered_load_id`, otherwise None."""
    match = re.fullmatch(r"(.+)-(\d{10})", load_id)
    return match and (match[1], int(match[2]))


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and the sort order within its files.

    ``partition`` names a hidden partition column derived from the SQL ``expression``.
    ``by_load`` partitions by ``load_id``, so a retried load overwrites its own rows.
    ``indexed_time`` names a timestamp column whose date is stored in a second hidden column.
    ``spread_by`` names a column whose equal values are co-located in multi-file partitions.
    """

    partition: str | None = None
    expression: str | None = None
    by_load: bool = False
    sort_by: tuple[str, ...] = ()
    indexed_time: str | None = None
    spread_by: str | None = None

    @classmethod
    def by_month(cls, time_col: str, *sort_by: str) -> TableLayout:
        """Partition by the calendar month of ``time_col``."""
        return cls(
            MONTH_PARTITION,
            f"year({time_col}) * 100 + month({time_col})",
            sort_by=sort_by,
        )

    @classmethod
    def by_month_and_day(
        cls, time_col: str, *sort_by: str, by_load: bool = False
    ) -> TableLayout:
        """Partition by month and sort by a hidden date column for day-level data skipping.

        The extra column is needed because Spark skips Parquet pages by DATE but not TIMESTAMP_NTZ.
        """
        monthly = cls.by_month(time_col, DAY_INDEX, *sort_by)
        spread_by = sort_by[0] if sort_by else None
        return replace(
            monthly, by_load=by_load, indexed_time=time_col, spread_by=spread_by
        )

    @classmethod
    def by_hash(cls, key: str, num_buckets: int) -> TableLayout:
        """Hash-partition into a fixed number of buckets, for keyed tables with no time column."""
        return cls("bucket", f"pmod(hash({key}), {num_buckets})", sort_by=(key,))

    @property
    def partition_columns(self) -> list[str]:
        return [name for name in (self.partition, self.by_load and LOAD_ID) if name]

    @property
    def hidden_columns(self) -> dict[str, str]:
        """The columns added on write and dropped on read, mapped to their SQL expressions."""
        hidden = (
            {DAY_INDEX: f"to_date({self.indexed_time})"} if self.indexed_time else {}
        )
        return hidden | ({self.partition: self.expression} if self.partition else {})


BY_LOAD = TableLayout(by_load=True)
UNPARTITIONED = TableLayout()


@dataclass(frozen=True)
class Days:
    """Inclusive date ranges, at most one per calendar month."""

    stretches: tuple[tuple[date, date], ...]

    @classmethod
    def between(cls, start: date, end: date) -> Days:
        """Split the dates from ``start`` to ``end``, inclusive, into one range per month."""
        ranges = []
        while _month_end(start) < end:
            ranges.append((start, _month_end(start)))
            start = _month_end(start) + timedelta(days=1)
        return cls((*ranges, (start, end)))

    @classmethod
    def around(cls, df: DataFrame, time_col: str = "day") -> Days:
        """Return the range from the earliest to the latest date for each month in ``df``."""
        day = to_date(time_col)
        by_month = df.filter(day.isNotNull()).groupBy(trunc(day, "month"))
        bounds = by_month.agg(F.min(day), F.max(day)).collect()
        return cls(tuple((start, end) for _, start, end in sorted(bounds)))

    def __bool__(self) -> bool:
        return bool(self.stretches)

    @property
    def months(self) -> list[int]:
        """The ``yyyymm`` partition values that the ranges cover."""
        return [start.year * 100 + start.month for start, _ in self.stretches]

    def with_whole_months(self, but: Collection[int]) -> Days:
        """Expand each range to its full month, except for the months listed in ``but``."""
        return Days(
            tuple(
                (
                    (start, end)
                    if month in but
                    else (start.replace(day=1), _month_end(end))
                )
                for month, (start, end) in zip(self.months, self.stretches)
            )
        )

    def include(self, date_expr: str) -> Column:
        """Build a predicate that checks whether a date column or SQL expression is in the ranges.

        Only the ``MAX_GAPS`` longest gaps between ranges are excluded; dates in the other gaps
        still match. With many more ranges, the generated scan is too large for the JVM to compile.
        """
        if not self.stretches:
            return lit(False)
        min_date, *inner_bounds, max_date = chain.from_iterable(self.stretches)
        gaps = [
            (end, start)
            for end, start in batched(inner_bounds, 2)
            if (start - end).days > 1
        ]
        longest_gaps = heapq.nlargest(MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
        ranges = batched(
            [min_date, *chain.from_iterable(sorted(longest_gaps)), max_date], 2
        )
        predicates = (
            f"{date_expr} >= DATE '{start}' AND {date_expr} <= DATE '{end}'"
            for start, end in ranges
        )
        return expr(" OR ".join(predicates))


def _month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
