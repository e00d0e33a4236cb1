"""Words and shingles as column expressions, made of built-in functions only."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def unused_name(purpose: str) -> str:
    """A name for a working column that can't clash with a caller's columns."""
    return f"{purpose}_{uuid.uuid4().int}"


def sanitize_text(text: Column | str = "text") -> Column:
    """The text, empty for null, with U+FFFD for bytes that are not UTF-8."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def word_count(text: Column | str = "text") -> Column:
    """How many runs of characters lie between ASCII white space; 0 for null."""
    return regexp_count(sanitize_text(text), lit(NON_WHITESPACE_PATTERN)).cast("long")


def lower_words(text: Column | str, word: str) -> Column:
    """All matches of the pattern ``word`` in the lower-cased text."""
    return regexp_extract_all(lower(sanitize_text(text)), lit(word), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, though ``body`` may use it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def shingle_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words. Fewer words make one run, and none no run."""
    return _build_shingles(words, width, xxhash64)


def shingle_texts(words: Column, width: int) -> Column:
    """The runs that :func:`shingle_hashes` hashes, in the same order, joined by spaces."""
    return _build_shingles(words, width, lambda *run: concat_ws(" ", *run))


def _build_shingles(
    words: Column, width: int, combine: Callable[..., Column]
) -> Column:
    def all_runs(bound: Column) -> Column:
        count = least(size(bound), greatest(size(bound) - (width - 1), lit(1)))
        return transform(
            F.slice(bound, 1, count),
            lambda first, at: combine(
                first, *(get(bound, at + k) for k in range(1, width))
            ),
        )

    return let(words, all_runs)
