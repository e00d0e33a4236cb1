"""Lenient bronze-to-silver cleaning: keep parseable rows and deduplicate by grid and timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, when

from gridlake.functions.parsing import has_invalid_measure, parse_number, parse_time
from gridlake.operators.dedup import arrival_columns, deduplicate_by_key
from gridlake.schema import GRID, MEASURES, TIME

NO_TIME = "no_time"
INVALID_MEASURE = "junk_measure"


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the measure columns present in ``df``."""
    columns = set(df.columns)
    return [name for name in MEASURES if name in columns]


def rejection_reason(bronze: DataFrame) -> Column:
    """Return a row's first rejection reason (``no_time``, then ``junk_measure``), or null."""
    return when(parse_time(TIME).isNull(), NO_TIME).when(
        has_invalid_measure(get_measure_columns(bronze)), INVALID_MEASURE
    )


def parse_readings(bronze: DataFrame) -> DataFrame:
    """Parse the timestamp and any measure columns present. Other columns pass through."""
    measures = {name: parse_number(name) for name in get_measure_columns(bronze)}
    return bronze.withColumns({TIME: parse_time(TIME), **measures})


def unusable_rows(bronze: DataFrame) -> DataFrame:
    """Return the rejected rows, unparsed, with their :func:`rejection_reason` in ``fault``."""
    return bronze.withColumn("fault", rejection_reason(bronze)).filter(
        "fault IS NOT NULL"
    )


def get_valid_readings(bronze: DataFrame) -> DataFrame:
    """Return typed rows with a valid timestamp and no invalid measures, including duplicates."""
    return parse_readings(
        bronze.filter(~has_invalid_measure(get_measure_columns(bronze)))
    ).filter(col(TIME).isNotNull())


def clean_readings(bronze: DataFrame, *, latest_wins: bool = False) -> DataFrame:
    """Parse and keep the first valid arrival per grid and timestamp (last if ``latest_wins``)."""
    direction = desc if latest_wins else asc
    order_by = [direction(name) for name in arrival_columns(bronze)]
    if "received_at" in bronze.columns:
        # Break ties on received_at, the only column where a replayed row differs from the original.
        order_by.append(asc("received_at"))
    # Put the timestamp first: Spark sorts fastest when the leading key has high cardinality.
    return deduplicate_by_key(get_valid_readings(bronze), [TIME, GRID], order_by)
