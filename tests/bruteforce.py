"""Pure Python reference implementations of the file rules, for results that SQL can't express."""

from __future__ import annotations

import csv
import io
import re

from gridlake.schema import MEASURES, READING_COLUMNS

NA_VALUES = {"", "nan", "NaN", "NULL", "null", "NA", "N/A", "n/a"}


def is_delivery(filepath: str) -> bool:
    folder, _, name = filepath.rpartition("/")
    return folder == "data/incoming" and name.endswith(".csv") and name != ".csv"


def split(text: str) -> tuple[list[str], list[list[str]]]:
    """Split CSV text into its header and data records."""
    lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, records


def parse_by_header(text: str) -> list[list[str | None]]:
    header, records = split(text)
    record_dicts = (
        dict(reversed(list(zip(header, record + [""] * len(header)))))
        for record in records
    )
    return [
        [fields.get(name) or None for name in READING_COLUMNS]
        for fields in record_dicts
    ]


def parse_by_position(text: str) -> list[list]:
    """Return each record with its row number, or an empty list if any has the wrong field count."""
    _, records = split(text)
    if any(len(record) != len(READING_COLUMNS) for record in records):
        return []
    return [
        [row_number, *(None if field in ("", "NULL") else field for field in record)]
        for row_number, record in enumerate(records, 1)
    ]


def deduplicate_records(text: str) -> list[list]:
    """Return the first record for each raw timestamp string, with its row number."""
    first_by_timestamp = {}
    for row_number, record in enumerate(parse_by_header(text), 1):
        first_by_timestamp.setdefault(record[0], [row_number, *record])
    return list(first_by_timestamp.values()) if "datetime" in split(text)[0] else []


def expected_file_status(text: str) -> str:
    if "datetime" not in split(text)[0]:
        return "no_time_column"
    values = (
        value
        for record in deduplicate_records(text)
        for value in record[2 : 2 + len(MEASURES)]
    )
    return "junk_measure" if any(map(is_junk, values)) else "loaded"


def is_junk(text: str | None) -> bool:
    if text in (None, "", "nan", "NULL") or text.strip(" ") in (
        "NaN",
        "Infinity",
        "-Infinity",
    ):
        return False
    return parse_decimal(text) is None


def parse_decimal(text: str) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-.eE ") else None
    except ValueError:
        return None


def infer_columns(text: str) -> list[tuple]:
    header, records = split(text)
    columns = []
    for index, name in enumerate(header):
        values = [
            r[index] for r in records if index < len(r) and r[index] not in NA_VALUES
        ]
        numbers = [parse_decimal(value) for value in values]
        if not records or None in numbers:
            inferred_type = "text"
        elif len(values) == len(records) and all(
            re.fullmatch(" *[+-]?[0-9]+ *", v) for v in values
        ):
            inferred_type = "integer"
        else:
            inferred_type = "double"
        total = sum(numbers) if numbers and inferred_type != "text" else None
        columns.append(
            (index + 1, name, inferred_type, len(records) - len(values), total)
        )
    return columns


def header_drift(text: str) -> tuple:
    header, _ = split(text)
    known_columns = [name for name in dict.fromkeys(header) if name in READING_COLUMNS]
    return (
        ",".join(name for name in READING_COLUMNS if name not in header),
        ",".join(name for name in header if name not in READING_COLUMNS),
        known_columns != sorted(known_columns, key=READING_COLUMNS.index),
        header == list(READING_COLUMNS),
    )
