"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

A register encodes a bucket's minimum hash as a small floating-point number: 6 bits for the position
of the first set bit (the leading zero count plus one), and the next 10 bits of the hash as the
mantissa. A value of 0 marks an empty bucket.
"""

import numpy as np

from flatlake.llm.arrays import MAX_HASH

MANTISSA_BITS = 10

_BIT_POSITIONS = np.arange(1, 54)


def encode_registers(minima: np.ndarray) -> np.ndarray:
    """Compress 64-bit bucket minima to 16 bits."""
    # A float64 represents the top 53 bits exactly, so its exponent gives the leading zero count.
    fractions, exponents = np.frexp((minima >> 11 | 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = (54 - exponents) << MANTISSA_BITS | mantissas
    return np.where(minima == MAX_HASH, 0, registers).astype("<u2")


def expected_collisions(
    left_sizes: np.ndarray, right_sizes: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes."""
    left_rate = left_sizes[:, None] / num_buckets
    right_rate = right_sizes[:, None] / num_buckets
    # A bucket's minimum is exponentially distributed. Each bit position covers the range
    # [low, 2 * low), which the mantissa subdivides into equal intervals.
    low = 0.5**_BIT_POSITIONS
    rate = left_rate + right_rate
    density_overlap = (
        left_rate * right_rate / rate * (np.exp(-rate * low) - np.exp(-2 * rate * low))
    )
    return num_buckets * (density_overlap * low / 2**MANTISSA_BITS).sum(axis=1)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and the number of registers used for each pair of sketches.

    The sketched sets must be non-empty.
    """
    num_used = ((left | right) != 0).sum(axis=1)
    num_matches = ((left == right) & (left != 0)).sum(axis=1)
    collisions = expected_collisions(left_sizes, right_sizes, left.shape[1])
    return np.maximum(num_matches - collisions, 0) / num_used, num_used
