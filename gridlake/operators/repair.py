"""Repair unambiguous formatting errors in bronze. Other errors are left for the sender to fix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from gridlake.operators.cleaning import get_measure_columns
from gridlake.schema import TIME

# Null markers used by spreadsheets and operators, in addition to those that silver recognizes.
EXTRA_MISSING_TEXTS = ("null", "Null", "None", "NA", "N/A", "n/a", "-", "--")

# A number with thousands separators or a unit suffix, such as "1,250" or "412 MW".
_FORMATTED_NUMBER_PATTERN = (
    r"\A([+-]?(?:[1-9]\d{0,2}(?:,\d{3})+|\d+)(?:\.\d+)?)(?: ?MW)?\z"
)

# A day-first date such as 17/03/2025, unambiguous because the day is greater than 12.
_DAY_FIRST_DATE_PATTERN = r"\A(1[3-9]|2\d|3[01])/(\d\d?)/(\d{4})"


def repair_rows(invalid_df: DataFrame) -> DataFrame:
    """Repair the raw strings and add ``repaired_columns``. Some rows may still be invalid."""
    repairs = {
        TIME: regexp_replace(TIME, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
        **{name: _repair_number(name) for name in get_measure_columns(invalid_df)},
    }
    changed_cols = (
        when(~expr.eqNullSafe(col(name)), name) for name, expr in repairs.items()
    )
    return invalid_df.withColumns(
        {**repairs, "repaired_columns": concat_ws(",", *changed_cols)}
    )


def _repair_number(col_name: str) -> Column:
    raw_value = col(col_name)
    normalized = replace(
        regexp_extract(raw_value, _FORMATTED_NUMBER_PATTERN, 1), lit(",")
    )
    return (
        when(raw_value.isin(*EXTRA_MISSING_TEXTS), None)
        .when(raw_value.rlike(_FORMATTED_NUMBER_PATTERN), normalized)
        .otherwise(raw_value)
    )
