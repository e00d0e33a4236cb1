"""Encode and decode file notifications: UTF-8 JSON objects with ``filepath`` and ``filename``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    encode,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from gridlake.functions.paths import file_name

_FIELDS = ("filepath", "filename")
_ENVELOPE_SCHEMA = "array<struct<filepath: variant, filename: variant, seal: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_notice(filepath: Column) -> Column:
    """Encode the notification payload for ``filepath``."""
    notice = struct(filepath.alias("filepath"), file_name(filepath).alias("filename"))
    return encode(to_json(notice), "UTF-8")


def with_decoded_notice(messages: DataFrame) -> DataFrame:
    """Add ``filepath`` and ``filename`` parsed from ``payload``. Both are null if it is invalid.

    ``from_json`` alone would coerce numbers to strings and ignore trailing content. To catch both,
    the fields are parsed as variants, and the payload is wrapped in an array followed by a sentinel
    it can't forge: its own MD5 hash. The sentinel is the second element only if the payload is
    exactly one JSON value.
    """
    text = try_validate_utf8(col("payload").cast("string"))
    checksum = md5("payload")
    envelope_json = concat(lit("["), text, lit(',{"seal":"'), checksum, lit('"}]'))
    notice = get("_envelope", 0)
    is_valid = get("_envelope", 1)["seal"] == checksum
    for name in _FIELDS:
        is_valid &= schema_of_variant(notice[name]) == "STRING"
    fields = {name: when(is_valid, notice[name].cast("string")) for name in _FIELDS}
    return (
        messages.withColumn(
            "_envelope",
            from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumns(fields)
        .drop("_envelope")
    )
