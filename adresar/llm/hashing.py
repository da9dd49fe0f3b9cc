"""64-bit hashing of words and word n-grams, and SimHash aggregation of those hashes."""

from collections.abc import Iterable
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42

# The increment and the two multipliers of the SplitMix64 generator.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BIT_SIGNS_BY_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1.0
_BYTE_OFFSETS = np.arange(8) * 256
_BLOCK_ITEMS = 1 << 14


def hash_each(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value, using the same seed as Spark's `xxhash64`."""
    return np.fromiter(map(xxh64_intdigest, values, repeat(SEED)), np.uint64)


def make_block_slices(count: int) -> list[slice]:
    """Return slices that split `count` items into blocks small enough to expand in memory."""
    return [
        slice(start, start + _BLOCK_ITEMS) for start in range(0, count, _BLOCK_ITEMS)
    ]


def compute_base_powers(count: int) -> np.ndarray:
    """Return `HASH_BASE` raised to the powers 1 through `count`, modulo 2**64."""
    return np.cumprod(np.full(count, HASH_BASE))


def compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a well-mixed hash for each sliding window. Requires at least `window_size` hashes."""
    mixed = np.correlate(hashes, compute_base_powers(window_size))
    mixed = (mixed ^ mixed >> 30) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> 27) * _MIX_MULTIPLIERS[1]
    return mixed ^ mixed >> 31


def simhash_from_hashes(hashes: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Return the signed 64-bit SimHash: the bits set in a strict weighted majority of `hashes`."""
    hash_bytes = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    byte_counts = np.zeros(8 * 256)
    for block in make_block_slices(len(hashes)):
        byte_weights = None if weights is None else weights[block].repeat(8)
        byte_counts += np.bincount(
            (hash_bytes[block] + _BYTE_OFFSETS).ravel(), byte_weights, len(byte_counts)
        )
    majority_bits = byte_counts.reshape(8, 256) @ _BIT_SIGNS_BY_BYTE > 0
    return int.from_bytes(
        np.packbits(majority_bits, bitorder="little").tobytes(), "little", signed=True
    )
