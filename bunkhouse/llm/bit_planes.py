"""Bit-sliced Hamming distance search: each machine word holds the same bit of 64 fingerprints, one per lane."""

from collections.abc import Iterator

import numpy as np

LANES = 64
ALL_LANES = np.uint64(2**LANES - 1)
QUERY_BATCH_SIZE = 512


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def to_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: lane ``i`` of ``planes[bit, block]`` belongs to fingerprint ``64 * block + i``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block and return the matching query indices and lane masks.

    The counters are biased to overflow as soon as the distance exceeds ``radius``. Lanes that overflow are masked
    out, and a comparison exits early once its block has no active lanes.
    """
    counter_bits = max(radius.bit_length(), 2)
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[digit for digit in range(counter_bits) if bias >> digit & 1]] = ALL_LANES
    query_indices = np.arange(len(queries))
    for first_bit in range(0, 64, 4):
        a, b, c, d = (
            planes[bit][blocks] ^ (queries >> bit & 1) * ALL_LANES
            for bit in range(first_bit, first_bit + 4)
        )
        ones, twos_a = _carry_save_add(counters[0], a, b)
        counters[0], twos_b = _carry_save_add(ones, c, d)
        counters[1], carry = _carry_save_add(counters[1], twos_a, twos_b)
        for digit in range(2, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            query_indices, queries, blocks, lane_masks = (
                query_indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = counters[:, active]
    return query_indices, lane_masks


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = to_planes(fingerprints)
    query_rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    for offset in range(0, len(query_rows), QUERY_BATCH_SIZE):
        rows = query_rows[offset : offset + QUERY_BATCH_SIZE]
        first_blocks = (rows + 1) // LANES
        block_counts = (ends[rows] - 1) // LANES - first_blocks + 1
        blocks = np.arange(block_counts.sum()) + np.repeat(
            first_blocks - (np.cumsum(block_counts) - block_counts), block_counts
        )
        rows = np.repeat(rows, block_counts)
        skip_low = np.maximum(rows + 1 - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - ends[rows], 0).astype(np.uint64)
        candidate_masks = (ALL_LANES << skip_low) & (ALL_LANES >> skip_high)
        matches, lane_masks = _lanes_within_radius(
            planes, fingerprints[rows], blocks, candidate_masks, radius
        )
        match_indices, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield rows[matches[match_indices]], blocks[
            matches[match_indices]
        ] * LANES + lanes
