"""Bit-sliced Hamming distance search over 64 fingerprints at a time.

A block of 64 fingerprints is stored as 64 bit planes: word p holds bit p of each fingerprint. One XOR compares a
query bit with the whole block, and carry-save adders accumulate the differences in vertical counters. The counters
are initialized to overflow when the distance exceeds the radius. A block is pruned once all its counters overflow.
"""

from collections.abc import Iterator

import numpy as np

from arrears.llm.documents import concat_ranges, slice_bounds

FINGERPRINT_BITS = 64

_ALL_ONES = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 15
_PLANES_PER_CHECK = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, where bit i of ``planes[p, b]`` is bit p of fingerprint 64b + i."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.uint64
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j < ``ends[i]`` whose Hamming distance is at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        starts < ends,
        (ends - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    for start, end in slice_bounds(block_counts, _BLOCKS_PER_BATCH):
        query_idx = np.arange(start, end).repeat(block_counts[start:end])
        block_idx = concat_ranges(
            starts[start:end] // FINGERPRINT_BITS, block_counts[start:end]
        )
        lane_masks = _lane_mask_from(
            query_idx + 1 - block_idx * FINGERPRINT_BITS
        ) & ~_lane_mask_from(ends[query_idx] - block_idx * FINGERPRINT_BITS)
        matched_idx, lane_masks = _filter_within_radius(
            fingerprints[query_idx], planes, block_idx, lane_masks, radius
        )
        row_idx, lane_idx = np.nonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
                -1, FINGERPRINT_BITS
            )
        )
        yield query_idx[matched_idx][row_idx], block_idx[matched_idx][
            row_idx
        ] * FINGERPRINT_BITS + lane_idx


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < FINGERPRINT_BITS,
        _ALL_ONES << first_lane.clip(0, FINGERPRINT_BITS - 1).astype(np.uint64),
        0,
    )


def _filter_within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, block) pairs with an active lane within ``radius``, and masks of those lanes."""
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_ONES if initial_count >> bit & 1 else 0, np.uint64)
        for bit in range(counter_bits)
    ]
    pair_idx = np.arange(len(queries))
    for plane in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[i].take(block_idx) ^ -(queries >> i & 1) for i in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff_a & diff_b | counters[0] & partial_sum,
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            pair_idx, queries, block_idx, lane_masks, *counters = (
                arr[active]
                for arr in (pair_idx, queries, block_idx, lane_masks, *counters)
            )
            if not len(pair_idx):
                break
    return pair_idx, lane_masks
