"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# The operators' output and intermediate column names, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    size rate copies weight target score predicted toxic spans start end n_tokens n_shingles count
    component_id kept label bucket hash shingle item_id words fingerprint tokens path origin a.b `
""".split()


def random_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def mutate_text(text: str, seed, num_changes: int) -> str:
    """Replace ``num_changes`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


LONG_TEXT = random_text("long", 450_000)
EDGE_CASE_TEXTS = (
    *(None, "", " \t\r\n\x0b\x0c", "one", "One  two\nthree", "\x00", "a b   c\u0085 d"),
    *("İSTANBUL ΟΔΟΣ Straße é 計器 🌫", "it's  they'll\n\n'd 1234 ...", "z" * 200_000),
    *("a <|endoftext|>b  <|startoftext|> <|ENDOFTEXT|>\n", LONG_TEXT),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (ID, text[, source]) rows, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMN_NAMES}
    )


def edge_case_rows() -> list[tuple]:
    """Return the edge case texts, a duplicate row, a duplicate ID with different text, and two null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (3, "other"),
        (None, "one"),
        (None, None),
    ]


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
