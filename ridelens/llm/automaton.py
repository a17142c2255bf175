"""Suffix automaton (Blumer et al., 1985) for greedy longest-match parsing against a reference text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Delimiter for concatenated texts. This byte never occurs in UTF-8 and is never part of a match.
SEPARATOR = 0xFF

_LANE_BYTES = 384
_WARMUP_BYTES = 64


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton, stored as an edge list, whose paths from state 0 match exactly the substrings of a text."""

    text_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally. It has at most two states and three edges per input byte."""
        edges = [{}]
        suffix_link = [-1]
        max_length = [0]
        last = 0
        for symbol in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol], state = last, suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = edges[state][symbol]
            if max_length[target] > max_length[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol], state = clone, suffix_link[state]
        edge_list = [
            (src, *edge)
            for src, out in enumerate(edges)
            for edge in out.items()
            if edge[0] != SEPARATOR
        ]
        return cls(len(text), *np.array(edge_list, np.int32).reshape(-1, 3).T)

    def phrase_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a phrase, where a phrase is the longest match or one unknown byte.

        The data is split into lanes for vectorized parsing. Greedy parses converge quickly from any starting point, so
        a short warm-up almost always predicts a lane's entry state. Mispredicted lanes are reparsed.
        """
        table, byte_to_column, width = self._table()
        lanes = np.zeros((len(data) // _LANE_BYTES + 1, _LANE_BYTES), np.uint8)
        byte_to_column.take(data, out=lanes.reshape(-1)[: len(data)])
        steps = np.ascontiguousarray(lanes.T)
        entry_states = np.zeros(len(lanes), np.int32)
        starts = np.empty(steps.shape, bool)
        for symbols in steps[-_WARMUP_BYTES:, :-1]:
            entry_states[1:] = table.take(entry_states[1:] + symbols)
        exit_states = entry_states
        for symbols, step_starts in zip(steps, starts):
            exit_states = table.take(exit_states + symbols)
            np.less(exit_states, width * width, out=step_starts)

        starts, cells, state = np.ascontiguousarray(starts.T), memoryview(table), 0
        for lane, (predicted_state, exit_state) in enumerate(
            zip(entry_states.tolist(), exit_states.tolist())
        ):
            if state == predicted_state:
                state = exit_state
            else:
                starts[lane] = (
                    np.array(
                        [
                            state := cells[state + symbol]
                            for symbol in lanes[lane].tolist()
                        ]
                    )
                    < width**2
                )
        return starts.reshape(-1)[: len(data)]

    def _table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the flattened transition table, the byte-to-column mapping and the row width.

        Each cell holds the offset of the next row. Row ``c`` represents a phrase that has just started with the symbol
        of column ``c``, and is the fallback for missing edges. The automaton's states follow these rows. Column 0 is
        reserved for unknown bytes.
        """
        in_alphabet = np.bincount(self.symbols, minlength=256) > 0
        byte_to_column = (np.cumsum(in_alphabet) * in_alphabet).astype(np.uint8)
        width = int(in_alphabet.sum()) + 1
        num_states = np.maximum(self.sources, self.targets).max(initial=0) + 1
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + num_states, 1)
        )
        table[self.sources + width, byte_to_column[self.symbols]] = (
            self.targets + width
        ) * width
        table[1:width] = table[table[width, 1:] // width]
        return table.reshape(-1), byte_to_column, width
