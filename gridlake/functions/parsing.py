"""Parse bronze string columns into timestamps and numbers.

Spark's casts accept more than the source format allows (``1d`` as a double, ``12:00`` as a
timestamp), so regexes validate the input and ``try_cast`` only converts it. Parsing never raises
and does not depend on the session's ANSI mode or time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, raise_error, regexp_extract, when

from gridlake.schema import NULL_STRINGS

INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

_DATETIME_PATTERN = r"\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?"
_PARTIAL_DATE_PATTERN = r"\d{4}(?:-\d\d?){0,2}"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_NTZ_PATTERN = rf"\A *+(?!0000)({_DATETIME_PATTERN}(?={_UTC_OFFSET_PATTERN}? *+\z)|{_PARTIAL_DATE_PATTERN}(?= *+\z))"

# Fast path: try simple timestamps and plain digits first, since they cover nearly every value.
_SIMPLE_TIMESTAMP_PATTERN = r"\A[12]\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_MEASURE_PATTERN = "|".join(
    [r"\d++\.?+\d*+", *NULL_STRINGS, rf" *+(?:{DECIMAL_PATTERN}|NaN|-?Infinity) *+"]
)


def sql_list(values: Sequence[str]) -> str:
    """Format strings as a SQL list like ``('', 'nan')``. Quotes and backslashes are not allowed."""
    literals = (f"'{value}'" for value in values)
    return f"({', '.join(literals)})"


def is_missing(col_name: str) -> Column:
    """Check whether the value is null or a missing-value token. Never returns null."""
    return expr(f"`{col_name}` IS NULL OR `{col_name}` IN {sql_list(NULL_STRINGS)}")


def null_if_missing(
    col_name: str, null_strings: Sequence[str] = NULL_STRINGS
) -> Column:
    """Replace values that exactly match one of ``null_strings`` with null."""
    return expr(f"IF(`{col_name}` IN {sql_list(null_strings)}, NULL, `{col_name}`)")


def parse_time(col_name: str) -> Column:
    """Parse a string column as ``timestamp_ntz``, or null if invalid. UTC offsets are ignored."""
    raw = col(col_name)
    ntz_string = when(raw.rlike(_SIMPLE_TIMESTAMP_PATTERN), raw).otherwise(
        regexp_extract(raw, _TIMESTAMP_NTZ_PATTERN, 1)
    )
    return ntz_string.try_cast("timestamp_ntz")


def has_padded_date(col_name: str) -> Column:
    """Check whether the value starts with a full ``yyyy-MM-dd``, as the strict schema requires."""
    return col(col_name).rlike(r"\A\d{4}-\d{2}-\d{2}")


def parse_number(col_name: str, data_type: str = "double") -> Column:
    """Cast a string column to ``data_type``, or null if the value is missing or the cast fails."""
    # A failed cast throws internally, which is slow, so skip the common missing-value tokens.
    cast_expr = f"try_cast(`{col_name}` AS {data_type})"
    return expr(f"IF(`{col_name}` IN {sql_list(NULL_STRINGS)}, NULL, {cast_expr})")


def has_invalid_measure(col_names: Sequence[str]) -> Column:
    """Check whether any measure is neither missing nor numeric. Never returns null.

    One regex match on the concatenated values costs less than half as much as matching each value.
    A value that contains the delimiter changes the field count, so it is also detected.
    """
    concat_args = "".join(f"coalesce(`{col_name}`, ''), " for col_name in col_names)
    concatenated = expr(f"concat_ws('|', {concat_args}'')")
    return ~concatenated.rlike(
        rf"\A(?:(?:{_MEASURE_PATTERN})\|){{{len(col_names)}}}+\z"
    )


def require_not_null(column: Column, col_name: str) -> Column:
    """Return ``column``, failing the job on any null. Parquet tables can't enforce NOT NULL."""
    return coalesce(column, raise_error(f"required column {col_name} is null"))
