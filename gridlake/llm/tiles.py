"""Pairwise comparison within groups of any size, split into tiles that each fit in one task.

Some members of a group are *probes*. Each probe must be compared with every other member, while
non-probes need not be compared with each other. Probes and non-probes are hash-partitioned into
blocks of bounded weight, and a tile pairs a probe block with itself or with one later block. Pairs
are only enumerated in memory within a tile, which returns at most one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gridlake.llm.hyperminhash import may_reach_threshold
from gridlake.runtime import materialize_lookup, register_pickle_by_value

register_pickle_by_value(__name__)

# Member weight is shingle count plus a fixed overhead, capping blocks at about 512 members or 8 MB.
BLOCK_WEIGHT = 2**20
MEMBER_WEIGHT = 2048
FINEST_SPLIT = 8
TILE_KEY = ("group", "low", "high")


def deal_into_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member once per tile it belongs to, dropping groups without a probe.

    ``members`` has ``group``, ``doc_id``, ``n_shingles`` and ``is_probe``. The result adds the
    member's ``block``, and the tile's two blocks ``low`` and ``high``.
    """

    def sum_weight(condition: Column) -> Column:
        return F.sum(when(condition, col("n_shingles") + MEMBER_WEIGHT).otherwise(0))

    is_probe = col("is_probe")
    block = col("block")
    other_block = col("other")
    n_probe_blocks = col("probing")
    n_non_probe_blocks = col("resting")
    # Probes are replicated per non-probe block, so fewer probes allow smaller non-probe blocks.
    target_weight = greatest(sum_weight(is_probe), lit(block_weight / FINEST_SPLIT))
    block_counts = members.groupBy("group").agg(
        ceil(sum_weight(is_probe) / block_weight).alias("probing"),
        ceil(sum_weight(~is_probe) / least(target_weight, lit(block_weight))).alias(
            "resting"
        ),
    )
    id_hash = xxhash64("doc_id")
    block_id = when(is_probe, pmod(id_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(id_hash, n_non_probe_blocks)
    )
    last_paired_block = (
        when(is_probe, n_probe_blocks + n_non_probe_blocks).otherwise(n_probe_blocks)
        - 1
    )
    return (
        members.join(
            materialize_lookup(block_counts.filter(n_probe_blocks > 0)), "group"
        )
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(lit(0), last_paired_block)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .drop("probing", "resting", "other")
    )


class Tile:
    """The members of one tile, with their sketches.

    Members with the same ``label`` are already in the same connected component. A pair that
    collides in an LSH band before the tile's ``band`` is handled by that earlier band's tile.
    """

    def __init__(self, members: pa.RecordBatch, threshold: Fraction):
        self._members = members
        self._threshold = threshold
        self._sizes = members["set_size"].to_numpy()
        self._labels = members["label"].to_numpy().copy()
        self._registers = self._matrix("registers").view(np.uint16)
        self._earlier_bands = self._matrix("bands")[:, : members["band"][0].as_py()]

    def screened(self) -> np.ndarray:
        """Return a mask of the members in at least one pair that passes the sketch prefilter."""
        is_candidate = np.zeros(len(self._members), bool)
        for probe, candidates in self._plausible_pairs():
            is_candidate[probe] = is_candidate[candidates] = True
        return is_candidate

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield label pairs verified by exact Jaccard similarity, skipping redundant edges."""
        encoded = self._members["shingles"].flatten().dictionary_encode()
        shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(self._sizes)[:-1])
        in_probe = np.zeros(len(encoded.dictionary), bool)
        labels = self._labels
        for probe, candidates in self._plausible_pairs():
            in_probe[shingle_sets[probe]] = True
            for candidate in candidates:
                if labels[candidate] != labels[probe]:
                    overlap = np.count_nonzero(in_probe.take(shingle_sets[candidate]))
                    if self._reaches(
                        overlap, self._sizes[probe] + self._sizes[candidate] - overlap
                    ):
                        yield labels[probe], labels[candidate]
                        labels[labels == labels[candidate]] = labels[probe]
            in_probe[shingle_sets[probe]] = False

    def _plausible_pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        sizes = self._sizes
        labels = self._labels
        bands = self._earlier_bands
        blocks = self._members["block"].to_numpy()
        registers = self._registers
        low, high = (self._members[side][0].as_py() for side in ("low", "high"))
        high_rows = np.flatnonzero(blocks == high)
        for probe in np.flatnonzero(blocks == low):
            size = sizes[probe]
            candidates = high_rows[probe + 1 :] if low == high else high_rows
            size_mask = self._reaches(
                np.minimum(sizes[candidates], size), np.maximum(sizes[candidates], size)
            )
            candidates = candidates[size_mask & (labels[candidates] != labels[probe])]
            candidates = candidates[(bands[candidates] != bands[probe]).all(axis=1)]
            if len(candidates):
                sketches = registers[probe], registers[candidates]
                candidates = candidates[
                    may_reach_threshold(
                        *sketches, size, sizes[candidates], float(self._threshold)
                    )
                ]
            if len(candidates):
                yield probe, candidates

    def _reaches(self, numerator, denominator):
        return (
            numerator * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )

    def _matrix(self, column: str) -> np.ndarray:
        return (
            self._members[column].flatten().to_numpy().reshape(len(self._members), -1)
        )
