"""Sharded token id storage that supports reads, counts and searches without a separate index.

A shard is one zstd-compressed Parquet file with a single row: the ids and lengths of its documents,
and the bit planes of a :mod:`wavelet matrix <gridlake.llm.wavelet>` of their tokens. Spark's writer
commits the files, so a lost executor leaves no partial shard on any file system Spark supports.

Documents are stored in ascending ``doc_id`` order, null ids last, and never span two shards. Each
input row is a document, so duplicates in a data mix are all stored consecutively. A null or empty
text is encoded as just the end token. Special tokens that appear literally in a text map to their
own ids, matching the ``tokenizers`` library.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    from_json,
    lit,
    spark_partition_id,
    xxhash64,
)

from gridlake.llm.batches import Batches, to_list_array, map_texts
from gridlake.llm.encoding import PieceEncoder
from gridlake.llm.ordering import with_global_prefix_sum
from gridlake.llm.vocabularies import PieceBatch, Vocabulary
from gridlake.llm.wavelet import BitPlane, WaveletMatrix
from gridlake.runtime import broadcast_if_small, register_pickle_by_value, snapshot

register_pickle_by_value(__name__)

SHARD_TOKENS = 4 * 1024**2
OCCURRENCES_PER_BATCH = 65_536
SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class TokenizedDocuments(NamedTuple):
    """The ids, lengths and concatenated tokens of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


class Shard(NamedTuple):
    """A deserialized shard. Document ``k`` spans the range ``[bounds[k], bounds[k + 1])``."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    *,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write shards to ``path``, which must not exist.

    A shard is flushed after the first document that brings it to at least ``shard_tokens`` tokens.
    """
    # Salt hot ids with the source partition id, which unlike a random salt is stable on retry.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        xxhash64("text").alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    encoder = PieceEncoder(vocabulary, end_id)

    def build_shards(batches: Batches) -> Batches:
        first_shard_id = TaskContext.get().partitionId() << 32
        chunks = (
            _append_end_tokens(pieces, end_id)
            for pieces in vocabulary.map_pieces(batches, encoder)
        )
        for shard_id, documents in enumerate(
            _group_into_shards(chunks, shard_tokens), first_shard_id
        ):
            yield _serialize_shard(shard_id, documents)

    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    writer = map_texts(sorted_docs, build_shards, SHARD_SCHEMA).write
    writer.option("parquet.enable.dictionary", False).option("maxRecordsPerFile", 1)
    writer.parquet(path, compression="zstd")
    return TokenStore(docs.sparkSession, path)


class TokenStore:
    """Reader for a directory of shards. Positions are token offsets from the start of the store."""

    def __init__(self, spark: SparkSession, path: str):
        self._shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
        sizes = self._shards.select("shard", "n_tokens")
        self.manifest = snapshot(
            with_global_prefix_sum(sizes, col("shard"), col("n_tokens"), "start")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

        ``ids`` holds the token ids packed as little-endian uint32 values.
        """

        def read_documents(shard: Shard) -> Iterable[list]:
            tokens = shard.matrix.decode().astype("<u4")
            offsets = (4 * shard.bounds).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
            ids = pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers)
            yield [
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                np.diff(shard.bounds),
                ids,
            ]

        return self._map_shards(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return ``position`` and ``token_id`` for each distinct in-range position."""
        requested = np.unique(np.array(positions, np.int64))
        start = col("start")
        end = col("start") + col("n_tokens")
        positions_col = from_json(lit(str(requested.tolist())), "array<long>")
        matching_shards = self.manifest.filter(
            exists(positions_col, lambda pos: (start <= pos) & (pos < end))
        )

        def read_tokens(shard: Shard) -> Iterable[list]:
            shard_positions = requested[
                (requested >= shard.start)
                & (requested < shard.start + shard.matrix.length)
            ]
            yield [shard_positions, shard.matrix.access(shard_positions - shard.start)]

        shard_ids = [row.shard for row in matching_shards.collect()]
        return self._map_shards(read_tokens, "position long, token_id long", shard_ids)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each ``token_id``, using two rank queries per shard.

        An empty store returns no rows.
        """
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_occurrences(shard: Shard) -> Iterable[list]:
            yield [unique_ids, shard.matrix.rank(unique_ids, shard.matrix.length)]

        shard_counts = self._map_shards(count_occurrences, "token_id long, n long")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: Shard) -> Iterable[list]:
            total = shard.matrix.rank(np.array([token_id]), shard.matrix.length)[0]
            for batch_start in range(0, total, OCCURRENCES_PER_BATCH):
                ranks = np.arange(
                    batch_start, min(batch_start + OCCURRENCES_PER_BATCH, total)
                )
                positions = shard.matrix.select(token_id, ranks)
                doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
                yield [
                    shard.start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.bounds[doc_indices],
                ]

        return self._map_shards(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _map_shards(
        self,
        func: Callable[[Shard], Iterable[list]],
        schema: str,
        shard_ids: list[int] | None = None,
    ) -> DataFrame:
        names = [field.split()[0] for field in schema.split(",")]

        def process_batches(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from (
                        pa.record_batch(columns, names)
                        for columns in func(_deserialize_shard(row))
                    )

        shards = (
            self._shards
            if shard_ids is None
            else self._shards.filter(col("shard").isin(shard_ids))
        )
        shard_offsets = broadcast_if_small(self.manifest.select("shard", "start"))
        return shards.join(shard_offsets, "shard").mapInArrow(process_batches, schema)


def _append_end_tokens(pieces: PieceBatch, end_id: int) -> TokenizedDocuments:
    offsets = pieces.values.offsets.to_numpy()[pieces.bounds]
    tokens = np.insert(pieces.values.flatten().to_numpy(), offsets[1:], end_id)
    return TokenizedDocuments(
        pieces.batch["doc_id"], np.diff(offsets).astype(np.int64) + 1, tokens
    )


def _group_into_shards(
    chunks: Iterable[TokenizedDocuments], shard_tokens: int
) -> Iterator[TokenizedDocuments]:
    buffer, remaining_capacity = [], shard_tokens
    for doc_ids, lengths, tokens in chunks:
        while len(lengths):
            n_docs = min(
                int(np.searchsorted(np.cumsum(lengths), remaining_capacity)) + 1,
                len(lengths),
            )
            n_tokens = int(lengths[:n_docs].sum())
            # take() copies the ids; a slice would keep the source batch's texts in memory.
            buffer.append(
                TokenizedDocuments(
                    doc_ids.take(np.arange(n_docs)), lengths[:n_docs], tokens[:n_tokens]
                )
            )
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            tokens = tokens[n_tokens:]
            remaining_capacity -= n_tokens
            if remaining_capacity <= 0:
                yield _concat_documents(buffer)
                buffer, remaining_capacity = [], shard_tokens
    if buffer:
        yield _concat_documents(buffer)


def _concat_documents(chunks: list[TokenizedDocuments]) -> TokenizedDocuments:
    doc_ids, lengths, tokens = zip(*chunks)
    return TokenizedDocuments(
        pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(tokens)
    )


def _serialize_shard(shard_id: int, documents: TokenizedDocuments) -> pa.RecordBatch:
    planes = WaveletMatrix.of(documents.tokens).planes
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [len(documents.tokens)],
            "doc_ids": pa.ListArray.from_arrays(
                [0, len(documents.doc_ids)], documents.doc_ids
            ),
            "lengths": to_list_array([documents.lengths]),
            "planes": [[plane.to_bytes() for plane in planes]],
        }
    )


def _deserialize_shard(row: pa.StructScalar) -> Shard:
    planes = [BitPlane.from_bytes(plane.as_py()) for plane in row["planes"]]
    bounds = np.concatenate([[0], np.cumsum(row["lengths"].values.to_numpy())])
    matrix = WaveletMatrix(row["n_tokens"].as_py(), planes)
    return Shard(row["start"].as_py(), row["doc_ids"].values, bounds, matrix)
