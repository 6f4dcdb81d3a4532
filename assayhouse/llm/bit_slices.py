"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are stored transposed: a *block* of 64 becomes 64 *bit planes*, machine words that each hold one bit
position of every fingerprint in the block, one per *lane*. The distance counters are bit-sliced too, so each
bitwise operation works on one fingerprint against a whole block in parallel.
"""

from collections.abc import Iterator

import numpy as np

from assayhouse.llm.batches import slice_by_size, concat_ranges

BITS = 64
_EARLY_EXIT_INTERVAL = 8
_COMPARISON_BATCH_SIZE = 32 * 1024
# _LOW_LANE_MASKS[n] selects the first n fingerprints of a block.
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(BITS + 1)], np.uint64)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits along the last axis into 64-bit values; the inverse of ``unpack_bits``."""
    return (
        np.packbits(np.ascontiguousarray(bits), bitorder="little")
        .view(np.uint64)
        .reshape(bits.shape[:-1])
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, zero-padding the last block.

    ``planes[p, b]`` holds bit ``p`` of the fingerprints in block ``b``.
    """
    blocks = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).reshape(
        -1, BITS, BITS
    )
    return pack_bits(blocks.transpose(2, 0, 1))


def find_near_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < stops[i]`` whose Hamming distance is at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    positions = np.arange(len(fingerprints))
    first_blocks = (positions + 1) // BITS
    n_blocks = np.where(
        stops > positions + 1, (stops - 1) // BITS - first_blocks + 1, 0
    )
    for chunk in slice_by_size(n_blocks, _COMPARISON_BATCH_SIZE):
        probes = np.repeat(positions[chunk], n_blocks[chunk])
        blocks = concat_ranges(first_blocks[chunk], n_blocks[chunk])
        low, high = (
            np.clip(bound - blocks * BITS, 0, BITS)
            for bound in (probes + 1, stops[probes])
        )
        lane_masks = _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low]
        matches, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield probes[matches[match_idx]], blocks[matches[match_idx]] * BITS + lane_idx


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the masked lanes of its block.

    Return the indices of the comparisons that have lanes within ``radius``, and the masks of those lanes.
    """
    # Initialize the counters so that they overflow once radius + 1 bits differ.
    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - radius
    counters = np.array(
        [
            np.full(len(probes), _LOW_LANE_MASKS[BITS * (initial_count >> bit & 1)])
            for bit in range(counter_width)
        ]
    )
    candidates = np.arange(len(probes))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(probes >> np.uint64(bit) & np.uint64(1))
            for bit in (plane, plane + 1)
        )
        # A carry-save adder sums two planes of differences, leaving one carry to propagate to the higher bits.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            carry, counter[:] = counter & carry, counter ^ carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _EARLY_EXIT_INTERVAL == 0:
            active = np.flatnonzero(lane_masks)
            candidates, probes, blocks, lane_masks = (
                values[active] for values in (candidates, probes, blocks, lane_masks)
            )
            counters = counters[:, active]
    return candidates, lane_masks
