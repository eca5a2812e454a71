"""Deterministic random values derived from a seed and a row's key.

Unlike ``rand()``, the results do not depend on row order, partitioning or task retries.
"""

import math

import numpy as np

# Poisson(1) CDF scaled to uint32, truncated where it becomes indistinguishable from 1 at 32-bit precision.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]) * 2**32
).astype(np.uint32)
# Fewer than 4 in 1,000 rows are sampled at least this many times.
_RARE_COUNT = 5


def random_bits(seed: int, *keys: str) -> str:
    """Return a SQL expression that hashes the seed and keys to 64 random bits, as a bigint."""
    return f"xxhash64({seed}L, {', '.join(keys)})"


def uniform(seed: int, *keys: str) -> str:
    """Return a SQL expression for a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(seed, *keys)}, 11) / {2**53}D)"


def choice(count: str, seed: int, *keys: str) -> str:
    """Return a SQL expression for a random bigint in [0, ``count``)."""
    return f"pmod({random_bits(seed, *keys)}, {count})"


def derive_random_bits(bits: np.ndarray, draw_index: int) -> np.ndarray:
    """Derive independent bits from each row's unsigned ``random_bits`` using SplitMix64. Runs on executors."""
    bits = bits + np.uint64((draw_index + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


def normal_noise(bits: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` standard normal values per row using the Box-Muller transform. Runs on executors."""
    uniforms = (
        np.array(
            [
                derive_random_bits(bits, draw_index) >> 11
                for draw_index in range(2 * count)
            ]
        )
        / 2**53
    )
    return np.sqrt(-2 * np.log1p(-uniforms[:count])) * np.cos(
        2 * np.pi * uniforms[count:]
    )


def poisson_counts(bits: np.ndarray) -> np.ndarray:
    """Return each row's Poisson(1) count in a bootstrap sample of a large table. Runs on executors."""
    uniforms = (bits >> 32).astype(np.uint32)
    counts = np.zeros(len(bits), np.uint8)
    for threshold in _POISSON_CDF_THRESHOLDS[:_RARE_COUNT]:
        counts += (uniforms >= threshold).view(np.uint8)
    tail_indices = np.flatnonzero(counts == _RARE_COUNT)
    counts[tail_indices] = _POISSON_CDF_THRESHOLDS.searchsorted(
        uniforms[tail_indices], "right"
    )
    return counts
