"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridlake.llm.columns import sanitize_text
from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Arrays with an entry per word or byte are many times the size of the text that they describe.
TARGET_BATCH_BYTES = 1024**2

Batches = Iterator[pa.RecordBatch]


def map_texts(
    docs: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``work`` once per task, on small batches of ``doc_id`` and a ``text`` without nulls."""
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(lambda batches: work(split_batches(batches)), schema)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Cut batches between rows, into parts of ``SLICE_BYTES`` of ``text`` plus at most one row."""
    for batch in filter(len, batches):
        part = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // TARGET_BATCH_BYTES
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)
        release_unused_memory()


def release_unused_memory() -> None:
    """Return freed memory to the system. Workers outlive their tasks, and would keep their peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def flatten_words(split_texts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The non-empty strings of all lists in order, and the row that each came from."""
    words = split_texts.flatten()
    rows = np.repeat(
        np.arange(len(split_texts)), split_texts.value_lengths().to_numpy()
    )
    present = pc.binary_length(words).to_numpy() > 0
    return words.filter(present), rows[present]


def to_list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """One or more NumPy arrays as an Arrow array of lists."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Batches:
    """One batch per run of rows with equal integer ``keys``, holding one run at a time."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *changes, len(batch)]):
            key = values[start].tolist()
            if pending and key != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            pending_key = key
    if pending:
        yield pa.concat_batches(pending)
