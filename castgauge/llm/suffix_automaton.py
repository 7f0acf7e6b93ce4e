"""A suffix automaton for greedy longest-match parsing of texts against a reference sample."""

import numpy as np

# Bytes per parser lane. Lanes advance in lockstep, with one vectorized operation per byte.
_LANE_BYTES = 128


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build the minimal automaton accepting exactly the sample's substrings, online. State 0 is the initial state."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions


class SuffixAutomaton:
    """A suffix automaton stored as a dense (symbol, state) transition table, where a mismatch starts a new phrase.

    Each symbol has an extra restart state indicating that a phrase has just started with it. Symbol 0 represents all
    bytes absent from the sample; each such byte forms a single-byte phrase.
    """

    def __init__(self, sample: bytes):
        transitions = _build_transitions(sample)
        alphabet = sorted(set(sample))
        symbol_by_byte = np.zeros(256, np.int64)
        symbol_by_byte[alphabet] = np.arange(1, len(alphabet) + 1)
        self._first_opening = len(transitions)
        restart_states = self._first_opening + np.arange(len(alphabet) + 1)
        table = np.empty(
            (len(restart_states), restart_states[-1] + 1),
            np.min_scalar_type(restart_states[-1]),
        )
        table[:] = restart_states[:, None]
        edges = [
            (state, byte, target)
            for state, targets in enumerate(transitions)
            for byte, target in targets.items()
        ]
        states, symbols, targets = np.array(edges, np.int64).reshape(-1, 3).T
        table[symbol_by_byte[symbols], states] = targets
        table[:, restart_states[1:]] = table[
            :, [transitions[0][byte] for byte in alphabet]
        ]
        self._row_of = symbol_by_byte * table.shape[1]
        self._table = table.ravel()

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a phrase in a left-to-right longest-match parse.

        The data is split into lanes, and each lane is parsed speculatively as if it started a phrase. It is then
        reparsed from the previous lane's actual end state until the two parses converge, so the result is exact.
        """
        padded = np.concatenate([data, np.zeros(-len(data) % _LANE_BYTES, np.uint8)])
        lane_data = padded.reshape(-1, _LANE_BYTES).T.copy()
        n_lanes = lane_data.shape[1]
        states = np.empty(lane_data.shape, self._table.dtype)
        state = np.full(n_lanes, self._first_opening)
        for step in range(_LANE_BYTES):
            state = states[step] = self._advance(state, lane_data[step])

        active_lanes = np.arange(n_lanes)
        step = 0
        while len(active_lanes):
            if step == 0:
                has_next_lane = active_lanes + 1 < n_lanes
                active_lanes = active_lanes[has_next_lane] + 1
                state = state[has_next_lane]
            state = self._advance(state, lane_data[step, active_lanes])
            differs = state != states[step, active_lanes]
            active_lanes = active_lanes[differs]
            state = state[differs]
            states[step, active_lanes] = state
            step = (step + 1) % _LANE_BYTES
        return (states >= self._first_opening).T.ravel()[: len(data)]

    def _advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        return self._table.take(self._row_of.take(data) + states)
