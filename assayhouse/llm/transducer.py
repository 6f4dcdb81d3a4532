"""Byte-pair encoding (BPE) implemented as a lazily determinized finite-state transducer."""

from array import array
from collections.abc import Mapping

import numpy as np

from assayhouse.llm.batches import concat_ranges

Tokens = tuple[int, ...]
# The buffered bytes not yet emitted, and whether they span the entire piece read so far.
State = tuple[bytes, bool]

_INITIAL_STATE: State = (b"", True)
_NO_MERGE = 1 << 62
_CHUNK_BYTES = 128 * 1024
_MIN_VECTORIZED_PIECES = 32
_HASH_MULTIPLIER = 0x9E3779B1


class MergeTransducer:
    """Streaming BPE encoder that emits each token as soon as no later byte can change it.

    A non-deterministic transducer would branch on every possible start of the current token, that is, every
    position from which the bytes read form a token prefix. Merges never cross a token boundary, so each branch
    determines all preceding tokens. The deterministic transducer tracks all branches and emits their common
    prefix. Its state is just the buffered bytes, a lookahead bounded by the vocabulary, so it runs in linear time.

    The state space is too large to precompute, so arcs are compiled on first use and cached. The cache is
    reset once it exceeds ``max_arcs``, which bounds memory usage without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 600_000):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._openings = {token[:size] for token in ranks for size in range(len(token))}
        self._slot_bits = (max_arcs + _CHUNK_BYTES).bit_length() + 1
        self._forget()

    def run(
        self, data: np.ndarray, is_piece_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each piece of ``data`` independently. Return the tokens and the byte offsets that emitted them.

        A piece that is already in the vocabulary is encoded as that single token, regardless of the merges.
        """
        tokens = [np.empty(0, np.int32)]
        positions = [np.empty(0, np.int64)]
        state = _INITIAL_STATE
        for offset in range(0, len(data), _CHUNK_BYTES):
            if len(self._targets) > self._max_arcs:
                self._forget()
            chunk, is_end = (
                values[offset : offset + _CHUNK_BYTES]
                for values in (data, is_piece_end)
            )
            arcs = self._walk(chunk, is_end, self._number(state))
            state = (
                _INITIAL_STATE if is_end[-1] else self._states[self._targets[arcs[-1]]]
            )
            outputs = 2 * arcs + is_end
            counts = np.asarray(self._output_sizes)[outputs]
            emitting = np.flatnonzero(counts)
            starts = np.asarray(self._output_starts)[outputs[emitting]]
            counts = counts[emitting]
            tokens.append(
                np.asarray(self._output_tokens)[concat_ranges(starts, counts)]
            )
            positions.append(np.repeat(emitting + offset, counts))
        return np.concatenate(tokens), np.concatenate(positions)

    def lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any state compiled so far."""
        return max(len(pending) for pending, _ in self._states)

    def _forget(self) -> None:
        self._states: list[State] = [_INITIAL_STATE]
        self._numbers: dict[State, int] = {_INITIAL_STATE: 0}
        self._merged: dict[bytes, Tokens] = {}
        # Linear-probing hash table of arcs, keyed by the label ``256 * state + byte``. 0 marks an empty slot.
        self._slots = np.zeros(1 << self._slot_bits, np.int32)
        self._labels, self._targets = array("I", [2**32 - 1]), array("I", [0])
        # Arc ``a`` emits output ``2 * a``, or output ``2 * a + 1`` if its byte ends the piece.
        self._output_starts, self._output_sizes = array("i", [0, 0]), array("h", [0, 0])
        self._output_tokens = array("i")

    def _walk(
        self, data: np.ndarray, is_piece_end: np.ndarray, start_state: int
    ) -> np.ndarray:
        """Return the arc taken at each byte, vectorizing across pieces until only a few long ones remain."""
        arcs = np.empty(len(data), np.int64)
        has_next = np.append(~is_piece_end[:-1], False)
        positions = np.append(0, np.flatnonzero(is_piece_end[:-1]) + 1)
        states = np.zeros(len(positions), np.uint32)
        states[0] = start_state
        while len(positions) >= _MIN_VECTORIZED_PIECES:
            labels = states << 8 | data[positions]
            step_arcs = self._slots.take(self._first_slot(labels))
            misses = np.flatnonzero(np.asarray(self._labels).take(step_arcs) != labels)
            step_arcs[misses] = [self._arc(label) for label in labels[misses].tolist()]
            arcs[positions] = step_arcs
            active = np.flatnonzero(has_next[positions])
            positions = positions[active] + 1
            states = np.asarray(self._targets).take(step_arcs[active])
        for start, state in zip(positions.tolist(), states.tolist()):
            for position, byte in enumerate(
                data[start : start + has_next[start:].argmin() + 1].tolist(), start
            ):
                arcs[position] = arc = self._arc(state << 8 | byte)
                state = self._targets[arc]
        return arcs

    def _first_slot(self, label: np.ndarray | int) -> np.ndarray | int:
        return (label * _HASH_MULTIPLIER & 0xFFFFFFFF) >> 32 - self._slot_bits

    def _arc(self, label: int) -> int:
        slot = self._first_slot(label)
        while (arc := self._slots.item(slot)) and self._labels[arc] != label:
            slot = (slot + 1) % len(self._slots)
        if not arc:
            self._slots[slot] = arc = self._compile(label)
        return arc

    def _compile(self, label: int) -> int:
        pending, is_whole_piece = self._states[label >> 8]
        buffer = pending + bytes([label & 0xFF])
        common_prefix = merged = self._merge(buffer)
        for start in range(len(buffer)):
            if common_prefix and buffer[start:] in self._openings:
                candidate = self._tokens_before(buffer[:start])
                while candidate[: len(common_prefix)] != common_prefix:
                    common_prefix = common_prefix[:-1]
        final_output = (
            (self._ranks[buffer],)
            if is_whole_piece and buffer in self._ranks
            else merged
        )
        for output in (common_prefix, final_output):
            self._output_starts.append(len(self._output_tokens))
            self._output_sizes.append(len(output))
            self._output_tokens.extend(output)
        self._targets.append(
            self._number(
                (
                    buffer[sum(map(self._sizes.get, common_prefix)) :],
                    is_whole_piece and not common_prefix,
                )
            )
        )
        self._labels.append(label)
        return len(self._labels) - 1

    def _number(self, state: State) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _tokens_before(self, pending: bytes) -> Tokens:
        if pending not in self._merged:
            self._merged[pending] = self._merge(pending)
        return self._merged[pending]

    def _merge(self, pending: bytes) -> Tokens:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no mergeable pair remains."""
        get_rank = self._ranks.get
        parts = [pending[i : i + 1] for i in range(len(pending))]
        pair_ranks = [
            get_rank(pending[i : i + 2], _NO_MERGE) for i in range(len(pending) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return tuple(map(get_rank, parts))
