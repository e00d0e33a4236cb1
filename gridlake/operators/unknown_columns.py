"""Handle CSV columns outside the schema: a JSON string in bronze, separate columns in silver."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    size,
    try_element_at,
)

from gridlake.schema import (
    ARRIVAL_COLUMNS,
    DELIVERY,
    EXTRA_FIELDS,
    GRID,
    SILVER_COLUMNS,
    TIME,
)
from gridlake.sources.layouts import (
    DAY_INDEX,
    FIRST_LOAD,
    LOAD_ID,
    MERGED_FROM,
    MONTH_PARTITION,
)

FIELDS_TYPE = "array<struct<column_no: int, name: string, value: string>>"

# Names that Parquet, the Hive metastore and SQL all accept unchanged.
_VALID_COLUMN_NAME_PATTERN = re.compile(r"(?![_ ])[^\x00-\x1f,`$\\]{1,120}(?<! )")
# Names used by silver or by the jobs that build it.
_RESERVED_COLUMNS = {
    *SILVER_COLUMNS,
    *ARRIVAL_COLUMNS,
    *(
        EXTRA_FIELDS,
        LOAD_ID,
        FIRST_LOAD,
        MERGED_FROM,
        DAY_INDEX,
        MONTH_PARTITION,
        "day",
        "stored",
    ),
    *(
        "batch_id",
        "received_at",
        "loaded_at",
        "merged_by",
        "last_action",
        "repaired_columns",
    ),
}


class UnknownColumn(NamedTuple):
    """A header field: its exact name and the number of earlier occurrences in the same header."""

    name: str
    repeat: int


def explode_unknown_fields(bronze: DataFrame) -> DataFrame:
    """Return one row per unknown field, with ``column_no``, ``name``, ``value`` and ``repeat``."""

    def is_earlier_duplicate(field: Column) -> Column:
        return (field["name"] == col("name")) & (field.column_no < col("column_no"))

    return (
        bronze.filter(isnotnull(EXTRA_FIELDS))
        .withColumn(EXTRA_FIELDS, from_json(EXTRA_FIELDS, FIELDS_TYPE))
        .select("*", inline(EXTRA_FIELDS))
        .withColumn("repeat", size(F.filter(EXTRA_FIELDS, is_earlier_duplicate)))
        .drop(EXTRA_FIELDS)
    )


def resolve_silver_column_names(
    bronze: DataFrame, existing_cols: Collection[str]
) -> dict[UnknownColumn, str]:
    """Map each unknown column of ``bronze`` to its name in a silver table with ``existing_cols``.

    The header name is used unless it is empty, duplicated, reserved, invalid for storage, or
    differs only in case from a name in use. The fallback is ``extra_`` followed by the name's
    alphanumeric characters and a hash.
    """
    unknown_df = (
        explode_unknown_fields(bronze.select(EXTRA_FIELDS))
        .select("name", "repeat")
        .distinct()
    )
    used_names = {
        _normalize_case(name): name for name in [*existing_cols, *_RESERVED_COLUMNS]
    }
    column_mapping = {}
    for column in sorted(UnknownColumn(*row) for row in unknown_df.collect()):
        is_valid = (
            _VALID_COLUMN_NAME_PATTERN.fullmatch(column.name)
            and column.name not in _RESERVED_COLUMNS
        )
        if is_valid and not column.repeat:
            is_valid = (
                used_names.setdefault(_normalize_case(column.name), column.name)
                == column.name
            )
        column_mapping[column] = (
            column.name
            if is_valid and not column.repeat
            else _fallback_column_name(column)
        )
    return column_mapping


def with_unknown_columns(
    df: DataFrame, column_mapping: dict[UnknownColumn, str]
) -> DataFrame:
    """Replace ``extra_fields`` with one string column per entry in ``column_mapping``."""

    def extract_value(column: UnknownColumn) -> Column:
        matching_fields = F.filter(
            EXTRA_FIELDS, lambda field: field["name"] == column.name
        )
        return get(matching_fields, column.repeat)["value"]

    parsed = df.withColumn(EXTRA_FIELDS, from_json(EXTRA_FIELDS, FIELDS_TYPE))
    columns = (
        extract_value(column).alias(name) for column, name in column_mapping.items()
    )
    return parsed.select("*", *columns).drop(EXTRA_FIELDS)


def trace_unknown_fields(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each unknown ``bronze`` field with its timestamp and value in ``silver``, if any."""
    join_keys = [DELIVERY, "file_id", "record_no"]
    map_args = [
        expr
        for column, name in resolve_silver_column_names(bronze, silver.columns).items()
        if name in silver.columns
        for expr in (lit(f"{column.repeat}:{column.name}"), col(f"`{name}`"))
    ]
    value_map = create_map(*map_args).cast("map<string, string>")
    silver_values = silver.select(
        *join_keys, col(TIME).alias("silver_datetime"), value_map.alias("values")
    )
    fields = explode_unknown_fields(bronze.select(*join_keys, GRID, EXTRA_FIELDS))
    return fields.join(silver_values, join_keys, "left").select(
        *join_keys,
        "column_no",
        GRID,
        col("name").alias("column_name"),
        col("value").alias("raw_value"),
        "silver_datetime",
        try_element_at("values", concat_ws(":", "repeat", "name")).alias(
            "silver_value"
        ),
    )


def _normalize_case(name: str) -> str:
    """Case-fold ``name`` so that names Spark treats as the same column compare equal."""
    return name.upper().lower().replace("i\N{COMBINING DOT ABOVE}", "i")


def _fallback_column_name(column: UnknownColumn) -> str:
    slug = re.sub("[^a-z0-9]", "", column.name.lower())[:24]
    digest = hashlib.sha256(f"{column.repeat}:{column.name}".encode()).hexdigest()[:12]
    return "_".join(filter(None, ["extra", slug, digest]))
