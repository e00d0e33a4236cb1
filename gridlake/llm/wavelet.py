"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for storing a shard's token ids.

Plane 0 holds the most significant bit of each id. The ids are then stably sorted by that bit, plane
1 holds their next bit in the new order, and so on. Rank (counting the ones before a position) maps
a position to the next plane, and select (finding the n-th one or zero) maps it back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# One 32-bit count per 512-bit block adds 1/16 storage overhead to a plane.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
# Sort ids in chunks of this size so the index arrays fit in the CPU cache.
CHUNK_SIZE = 32_768


class BitPlane(NamedTuple):
    """A bit vector in zero-padded little-endian ``blocks``, with the count of ones before each."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, BLOCK_WORDS)
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> BitPlane:
        num_blocks = len(data) // (BLOCK_BITS // 8 + 4)
        blocks = np.frombuffer(data, "<u8", num_blocks * BLOCK_WORDS).reshape(
            -1, BLOCK_WORDS
        )
        return cls(blocks, np.frombuffer(data, "<u4", offset=blocks.nbytes))

    def to_bytes(self) -> bytes:
        return self.blocks.tobytes() + self.ones_before.tobytes()

    def unpacked(self, length: int) -> np.ndarray:
        packed = self.blocks.reshape(-1).view(np.uint8)
        return np.unpackbits(packed, count=length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.reshape(-1).view(np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block_idx, bit_offset = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64, ~np.uint64(0), (np.uint64(1) << mask_widths % 64) - 1
        )
        rank_in_block = np.bitwise_count(self.blocks[block_idx] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.ones_before[block_idx] + rank_in_block

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        word_idx, rank_in_word = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block_idx]
        )
        word_bytes = np.take_along_axis(words, word_idx[:, None], axis=1).view(np.uint8)
        bit_offset, _ = _locate_ranks(
            np.unpackbits(word_bytes, axis=1, bitorder="little"), rank_in_word
        )
        return block_idx * BLOCK_BITS + word_idx * 64 + bit_offset


class WaveletMatrix(NamedTuple):
    """A sequence of ``length`` unsigned ids, stored as one plane per bit."""

    length: int
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids, planes = ids.astype(np.min_scalar_type(max_id), copy=False), []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate(
                [
                    ids[start:].take(indices)
                    for start, indices in _iter_positions_by_bit(bits)
                ]
            )
        return cls(len(ids), planes)

    def decode(self) -> np.ndarray:
        """Return all ids in their original order by inverting the sorts, last plane first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            ids[self._zeros(plane) :] |= 1 << shift
            remaining, ids = ids, np.empty_like(ids)
            for start, indices in _iter_positions_by_bit(plane.unpacked(self.length)):
                ids[start:][indices], remaining = (
                    remaining[: len(indices)],
                    remaining[len(indices) :],
                )
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``, using one rank query per plane."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = self._descend(plane, bits, positions)
        return ids

    def rank(self, ids: np.ndarray, end: int) -> np.ndarray:
        """Count the occurrences of each of ``ids`` before position ``end``."""
        counts = self._bottom(ids, end) - self._bottom(ids, 0)
        return np.where(ids >> len(self.planes) == 0, counts, 0)

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of an id with the given zero-based ``ranks``."""
        positions = self._bottom(np.array([token_id]), 0) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def _bottom(self, ids: np.ndarray, position: int) -> np.ndarray:
        positions = np.full(len(ids), position)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = self._descend(plane, ids >> shift & 1, positions)
        return positions

    def _descend(
        self, plane: BitPlane, bits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ones, positions - ones)

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.rank(np.array([self.length]))[0])


def _iter_positions_by_bit(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (chunk offset, indices within the chunk) for all zeros, then for all ones."""
    for mask in (~bits, bits):
        for start in range(0, max(len(bits), 1), CHUNK_SIZE):
            yield start, mask[start : start + CHUNK_SIZE].nonzero()[0]


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``counts``, return the bucket containing its rank and the rank within it."""
    is_preceding = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_preceding.sum(axis=1), ranks - (counts * is_preceding).sum(
        axis=1, dtype=np.int64
    )
