"""A SentencePiece vocabulary and the lattice of all segmentations of a block of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ridelens.llm.arrays import lengths_to_bounds, is_run_start
from ridelens.llm.words import to_binary_array

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A model's pieces indexed by id, with a byte-level trie for matching them.

    ``steps[n]`` is the transition into trie state ``n + 1``, encoded as ``256 * parent_state + byte``. ``ending[n]`` is
    the id of the piece it completes, or -1. ``joinable`` marks the byte pairs that are adjacent in at least one piece.
    """

    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes
    steps: pd.Index
    ending: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a SentencePiece model file with byte fallback. Only the machine that submits the job needs the file.

        A unigram model's scores are already log-probabilities. A BPE model has integer merge ranks instead,
        which are converted to log-probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it can't spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(list(ids)) for check in special_checks], axis=0)
        )
        pieces = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in normal_ids.tolist()
        }
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = np.log(
                zipf / zipf.sum()
            )
        return cls.of(
            pieces,
            scores,
            byte_ids,
            b" " * model.normalize("a").startswith(_SPACE_MARK),
        )

    @classmethod
    def of(
        cls,
        pieces: dict[int, bytes],
        scores: np.ndarray,
        byte_ids: list[int],
        prefix: bytes,
    ) -> PieceModel:
        """Build a model from normal pieces keyed by id, a score for every id, and the prefix added to every text."""
        states = {}
        piece_by_state = {}
        joinable = np.zeros(1 << 16, bool)
        for piece_id, piece in pieces.items():
            state = 0
            for byte in piece:
                state = states.setdefault(state << 8 | byte, len(states) + 1)
            piece_by_state[state] = piece_id
        joinable[
            [
                left << 8 | right
                for piece in pieces.values()
                for left, right in pairwise(piece)
            ]
        ] = True
        bytes_by_id = {
            **pieces,
            **{piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)},
        }
        spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(len(scores))],
            pa.large_binary(),
        )
        terminal_ids = np.array(
            [piece_by_state.get(state, -1) for state in states.values()], np.int32
        )
        return cls(
            spellings,
            scores,
            np.array(byte_ids),
            prefix,
            pd.Index(list(states)),
            terminal_ids,
            joinable,
        )


class Lattice:
    """All segmentations of a byte array, each weighted by the product of its piece probabilities raised to ``alpha``.

    No piece spans a non-joinable byte pair, so the input splits into independent words, and identical words share a
    sublattice. A node is a position in a word; ``end`` is the terminal node of every word. The outgoing edges of node
    ``n`` are ``first[n]:first[n + 1]``. Each edge has a ``piece``, a ``width`` in bytes, a ``target`` node and
    ``log_chance``, the exact log-probability of taking the edge given that a segmentation reaches its source node.
    """

    def __init__(
        self, data: np.ndarray, bounds: np.ndarray, model: PieceModel, alpha: float
    ):
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        dictionary_bounds = lengths_to_bounds(
            pc.binary_length(words.dictionary).to_numpy()
        )
        word_bytes = np.frombuffer(
            words.dictionary.buffers()[2] or b"", np.uint8, dictionary_bounds[-1]
        )

        # Order nodes by the number of bytes remaining in their word, which is the order of the backward pass.
        remaining = np.repeat(
            dictionary_bounds[1:], np.diff(dictionary_bounds)
        ) - np.arange(len(word_bytes))
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        self.end = len(word_bytes)
        remaining = remaining[positions]
        node_at = np.empty(len(word_bytes) + 1, np.int64)
        node_at[positions] = np.arange(self.end)
        self.word_starts = word_bounds[:-1]
        self.word_nodes = node_at[dictionary_bounds[:-1]][words.indices.to_numpy()]
        node_at[dictionary_bounds] = self.end

        self.first, self.piece, self.width = _build_edges(
            word_bytes, positions, remaining, model
        )
        self.target = node_at.take(
            np.repeat(positions, np.diff(self.first)) + self.width
        )
        self.log_chance = self._condition(
            (alpha * model.scores).take(self.piece), remaining
        )
        self.chance = np.exp(self.log_chance)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self.chance[self.first[1:] - 1] = np.inf

    def draw(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample a segmentation using one uniform variate per byte. Return the edge starting at each byte, or -1."""
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        nodes = self.word_nodes
        positions = self.word_starts
        while len(nodes):
            edges = self.first.take(nodes)
            residuals = uniforms.take(positions) - self.chance.take(edges)
            pending = np.flatnonzero(residuals >= 0)
            residuals = residuals.take(pending)
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                residuals -= self.chance.take(next_edges)
                still_pending = np.flatnonzero(residuals >= 0)
                pending = pending.take(still_pending)
                residuals = residuals.take(still_pending)
            sampled_edges[positions], nodes = edges, self.target.take(edges)
            active = np.flatnonzero(nodes != self.end)
            nodes = nodes.take(active)
            positions = positions.take(active) + self.width.take(edges.take(active))
        return sampled_edges

    def _condition(self, scores: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Run the backward pass, normalizing edge scores in place into conditional log-probabilities."""
        log_beta = np.zeros(self.end + 1)
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(remaining)).tolist(), self.end]
        ):
            edges = slice(self.first[start], self.first[stop])
            offsets = self.first[start:stop] - edges.start
            degrees = np.diff(self.first[start : stop + 1])
            log_weights = scores[edges] + log_beta.take(self.target[edges])
            shift = log_weights.take(offsets)
            log_weights -= np.repeat(shift, degrees)
            log_norm = np.log(np.add.reduceat(np.exp(log_weights), offsets))
            log_beta[start:stop], scores[edges] = (
                shift + log_norm,
                log_weights - np.repeat(log_norm, degrees),
            )
        return scores


def _build_edges(
    word_bytes: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
    model: PieceModel,
) -> tuple[np.ndarray, ...]:
    """Build all nodes' edges in one vectorized trie traversal, longest piece first, with byte fallback if none match."""
    nodes = np.arange(len(positions))
    states = np.zeros(len(positions), np.int64)
    matches = []
    degrees = np.zeros(len(positions), np.int64)
    while len(nodes):
        transitions = model.steps.get_indexer(
            states << 8 | word_bytes.take(positions.take(nodes) + len(matches))
        )
        pieces = np.where(transitions >= 0, model.ending.take(transitions), -1)
        complete = np.flatnonzero(pieces >= 0)
        matches.append((nodes.take(complete), pieces.take(complete)))
        degrees[matches[-1][0]] += 1
        active = np.flatnonzero(
            (transitions >= 0) & (remaining.take(nodes) > len(matches))
        )
        nodes = nodes.take(active)
        states = transitions.take(active) + 1
    edge_bounds = lengths_to_bounds(np.maximum(degrees, 1))
    edge_pieces = np.empty(edge_bounds[-1], np.int32)
    widths = np.ones(edge_bounds[-1], np.int32)
    next_slots = edge_bounds[1:] - 1
    edge_pieces[next_slots] = model.byte_ids.take(word_bytes.take(positions))
    for length, (nodes, pieces) in enumerate(matches, 1):
        slots = next_slots.take(nodes)
        edge_pieces[slots], widths[slots], next_slots[nodes] = pieces, length, slots - 1
    return edge_bounds, edge_pieces, widths
