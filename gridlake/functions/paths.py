"""Column expressions for parsing and validating slash-separated paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, substring_index

MAX_NAME_BYTES = 255

_PATH_SEGMENT_PATTERN = r"(?!\.\.?(?:/|\z))[^/\x00]++"


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def is_csv_in(path: Column, folder: str) -> Column:
    """Check whether the path is ``folder/NAME.csv``, with a non-empty NAME and no subfolder."""
    return path.rlike(rf"\A{re.escape(folder)}/[^/]+\.csv\z")


def is_safe_file_name(name: Column) -> Column:
    """Check whether the name is a single valid path segment that allows no path traversal."""
    return name.rlike(rf"\A{_PATH_SEGMENT_PATTERN}\z") & (
        octet_length(name) <= MAX_NAME_BYTES
    )


def is_within_folder(path: Column, folder: str) -> Column:
    """Check whether the path is under ``folder`` and contains no path traversal."""
    return path.rlike(rf"\A{re.escape(folder)}(?:/{_PATH_SEGMENT_PATTERN})++\z")
