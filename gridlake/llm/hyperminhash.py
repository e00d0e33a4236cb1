"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017), computed inside tasks.

The top bits of a shingle's hash choose a bucket. A bucket's register keeps the smallest of the
remaining bits as a tiny float: the count of leading zeros, and the ten bits after the first one.
That is 2 bytes where MinHash needs 8, at the price of rare chance matches, which estimates deduct.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridlake.llm.batches import flatten_words
from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
FRACTION_BITS = 53
EMPTY_REGISTER = 0
# A pair at the threshold is estimated this many standard errors too low about once in 10^6 times.
STANDARD_ERRORS = 5.0


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, a one-to-one scramble of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text: the distinct 64-bit hashes of its runs of ``width`` words, in ascending order.

    Words lie between ASCII white space, and A to Z count as lower case. A text of fewer words has
    one shingle, and a text without words has none.
    """
    words, rows = flatten_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    coded = words.cast(pa.large_binary()).dictionary_encode()
    distinct = np.fromiter(
        map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64
    )
    counts = np.bincount(rows, minlength=len(texts))

    # Zeros after each text keep shingles within it, and fill up the shingle of a short one.
    gap = width - 1
    starts = np.cumsum(counts + gap) - counts - gap
    hashes = np.zeros(len(rows) + gap * len(texts), np.uint64)
    spaced = np.zeros(len(hashes) + gap, np.uint64)
    spaced[np.arange(len(rows)) + gap * rows] = distinct[coded.indices.to_numpy()]
    for offset in range(width):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + spaced[offset : offset + len(hashes)]
        )
    hashes = mix64(hashes)
    ends = starts + np.minimum(counts, np.maximum(counts - gap, 1))
    return [_sorted_unique(hashes[start:end]) for start, end in zip(starts, ends)]


def build_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BUCKETS`` 16-bit registers per ascending set of hashes."""
    hashes = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    cells = owners * BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(cells, prepend=-1))
    fractions = (hashes[smallest] << BUCKET_BITS) >> (64 - FRACTION_BITS) | 1
    mantissas, exponents = np.frexp(fractions.astype(float))
    leading_zeros = FRACTION_BITS - exponents
    kept_bits = ((2 * mantissas - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.full(len(sets) * BUCKETS, EMPTY_REGISTER, np.uint16)
    registers[cells[smallest]] = (leading_zeros + 1) << MANTISSA_BITS | kept_bits
    return registers.reshape(len(sets), BUCKETS)


def compute_band_keys(registers: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of each of ``bands`` groups of ``rows`` registers, per sketch.

    Short texts would all agree in their empty buckets. Such a bucket therefore borrows from the
    first filled one on a random route of its own, which is the same for all texts.
    """
    used = bands * rows
    numbers = np.arange(1, used * BUCKETS + 1, dtype=np.uint64)
    routes = np.argsort(mix64(numbers).reshape(used, BUCKETS), axis=1)
    filled = registers[:, :used].astype(np.uint64)
    owners, buckets = np.nonzero(
        (filled == EMPTY_REGISTER) & registers.any(axis=1)[:, None]
    )
    for step in routes.T:
        lenders = step[buckets]
        borrowed = registers[owners, lenders]
        filled[owners, buckets] = borrowed
        owners = owners[borrowed == EMPTY_REGISTER]
        buckets = buckets[borrowed == EMPTY_REGISTER]
    keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in range(rows):
        keys = mix64(keys + filled[:, row::rows])
    return keys.view(np.int64)


def estimate_jaccard(
    one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The Jaccard similarity of one non-empty set to others, and how many buckets each rests on."""
    matches = np.count_nonzero((others == one) & (one != EMPTY_REGISTER), axis=1)
    filled = np.count_nonzero(others | one, axis=1)
    return np.maximum(matches - expected_collisions(size, sizes), 0) / filled, filled


def expected_collisions(size: int, sizes: np.ndarray) -> np.ndarray:
    """How many registers of disjoint sets of these sizes are expected to be equal.

    A bucket's minimum is exponential, with the set's shingles per bucket as its rate. Two minima
    match if they fall in the same of the equal steps into which the mantissa divides an octave.
    """
    rate, rates = size / BUCKETS, sizes / BUCKETS
    octaves = 0.5 ** np.arange(1, 32)
    beyond = np.exp(-np.outer(rate + rates, octaves))
    per_bucket = rate * rates / (rate + rates) * ((beyond - beyond**2) @ octaves)
    return BUCKETS * per_bucket / 2**MANTISSA_BITS


def may_reach_threshold(
    one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Which estimates lie within sampling error of ``threshold``, or above it."""
    estimates, filled = estimate_jaccard(one, others, size, sizes)
    unseen = np.maximum(1 - filled * (1 + threshold) / (size + sizes), 0)
    error = np.sqrt(threshold * (1 - threshold) * unseen / filled)
    return estimates + STANDARD_ERRORS * error + 1 / filled >= threshold


def choose_lsh_params(threshold: float, max_miss_rate: float) -> tuple[int, int]:
    """The most selective bands and rows that miss a pair at ``threshold`` no more often."""
    for rows in range(BUCKETS, 0, -1):
        for bands in range(1, BUCKETS // rows + 1):
            if (1 - threshold**rows) ** bands <= max_miss_rate:
                return bands, rows
    raise ValueError(
        f"{BUCKETS} registers can't find pairs at {threshold} that reliably."
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
