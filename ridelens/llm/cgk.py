"""Approximate substring search under edit distance, using an embedding into Hamming space.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit that depends only on the step and that symbol decides whether to advance. Two walks
misaligned by an edit quickly resynchronize, so a small edit distance maps to a small Hamming distance, and a few
sampled coordinates of the embedding form a locality-sensitive hash (LSH) key (Zhang and Zhang, 2017).

A window starts at every symbol of the text. The embedding of a shorter window is a prefix of that of a longer one, so
a single walk covers items of all lengths; an item's coordinates are sampled from the steps that fall within the item.
Hamming distance grows quadratically with edit distance, so long items are embedded in parts, at least one of which has
no more than the average number of edits. Symbols are positive integers, with 0 reserved for out-of-vocabulary symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ridelens.llm.arrays import (
    split_evenly,
    concat_ranges,
    splitmix64_hash,
    is_run_start,
)

PART_SYMBOLS = 64

_KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_SLOTS_PER_KEY = 8
_MAX_BATCH_CELLS = 1 << 20


@dataclass(frozen=True)
class Embedding:
    """A single CGK random walk, with LSH tables that index items by sampled embedding coordinates.

    ``samples`` holds the sorted sampled steps of each table. ``keys`` is sorted, with ``items`` and ``anchors`` as
    parallel arrays; an anchor is the offset within the item at the last sampled step. ``prefixes`` is a bitmap filter
    over the hashes of all key prefixes, used to prune a window at the first sampled symbol that matches no item.
    """

    seed: int
    samples: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray
    anchors: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def of(
        cls,
        symbols: np.ndarray,
        bounds: np.ndarray,
        n_tables: int,
        n_coords: int,
        seed: int,
    ) -> Embedding:
        """Embed the items and build ``n_tables`` LSH tables per length bucket. Items must be non-empty."""
        part_bounds, part_to_item = split_evenly(bounds, PART_SYMBOLS)
        rng, (walk_positions, walk_bounds) = np.random.default_rng(seed), embed(
            symbols, part_bounds, seed
        )
        walk_lengths = np.diff(walk_bounds)
        samples = []
        entries = []
        prefix_hashes = []
        for span in np.unique(1 << np.log2(walk_lengths).astype(int)):
            parts = np.flatnonzero((span <= walk_lengths) & (walk_lengths < 4 * span))
            for _ in range(n_tables):
                # Use stratified sampling across the span, since adjacent steps usually emit the same symbol.
                sampled_steps = (
                    (np.arange(n_coords) + rng.random(n_coords)) * span / n_coords
                )
                samples.append(np.unique(sampled_steps.astype(int)))
                keys = splitmix64_hash(np.full(len(parts), len(samples)))
                for step in samples[-1]:
                    positions = walk_positions[walk_bounds[parts] + step]
                    prefix_hashes.append(keys := _extend_hash(keys, symbols[positions]))
                entries.append(
                    (keys, part_to_item[parts], positions - bounds[part_to_item[parts]])
                )
        keys, items, anchors = map(np.concatenate, zip(*entries))
        prefix_hashes = np.concatenate(prefix_hashes)
        order = np.argsort(keys)
        prefixes = np.zeros(
            1 << (_FILTER_SLOTS_PER_KEY * len(prefix_hashes)).bit_length(), bool
        )
        prefixes[_slot_indices(prefix_hashes, prefixes)] = True
        return cls(
            seed,
            samples,
            keys[order],
            items[order].astype(np.int32),
            anchors[order].astype(np.int32),
            prefixes,
        )

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, estimated start and anchor position in ``text`` for each LSH collision."""
        states, merges = _walk_all_windows(
            text, set(np.concatenate(self.samples).tolist()), self.seed
        )
        probes = []
        for table_id, steps in enumerate(self.samples, 1):
            n_merges, positions = states[steps[0]]
            walk_ids = None
            keys = splitmix64_hash(np.array([table_id]))
            for step in steps:
                if walk_ids is not None:
                    for id_map in merges[n_merges : states[step][0]]:
                        walk_ids = id_map.take(walk_ids)
                    n_merges = states[step][0]
                    positions = states[step][1].take(walk_ids)
                keys = _extend_hash(keys, text.take(positions, mode="clip"))
                active = np.flatnonzero(
                    self.prefixes.take(_slot_indices(keys, self.prefixes))
                )
                walk_ids = active if walk_ids is None else walk_ids.take(active)
                keys = keys.take(active)
            probes.append((keys, positions.take(active)))
        keys, positions = map(np.concatenate, zip(*probes))
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        entries = concat_ranges(bucket_starts, counts)
        positions = np.repeat(positions, counts)
        return self.items[entries], positions - self.anchors[entries], positions


def embed(
    symbols: np.ndarray, bounds: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the CGK walk on each sequence and return the position at every step, plus the bounds of each walk."""
    active = np.arange(len(bounds) - 1)
    positions = bounds[:-1]
    step_positions = []
    advance_flags = _iter_advance_flags(symbols, seed)
    while len(active):
        step_positions.append(positions)
        positions = positions + next(advance_flags)[positions]
        in_bounds = positions < bounds[active + 1]
        active = active[in_bounds]
        positions = positions[in_bounds]
    walk_positions = np.sort(np.concatenate(step_positions))
    return walk_positions, np.searchsorted(walk_positions, bounds)


def find_best_alignments(
    symbols: np.ndarray,
    spans: np.ndarray,
    budgets: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return (candidate, edits, start, end) rows for candidates whose exact edit distance is within their budget.

    Candidate ``n`` is ``symbols[spans[n, 0]:spans[n, 1]]``. It may match any substring of ``text`` within ``limits[n]``
    as long as the alignment is never offset from ``starts[n]`` by more than twice its edit budget.
    """
    results = [np.empty((0, 4), np.int64)]
    radii = np.where(
        budgets > 0, 2 << np.ceil(np.log2(np.maximum(budgets, 1))).astype(int), 0
    )
    for radius in np.unique(radii).tolist():
        group = np.flatnonzero(radii == radius)
        batch_size = max(1, _MAX_BATCH_CELLS // (2 * radius + 1))
        for i in range(0, len(group), batch_size):
            results.extend(
                _align(
                    group[i : i + batch_size],
                    radius,
                    symbols,
                    spans,
                    budgets,
                    text,
                    starts,
                    limits,
                )
            )
    return np.concatenate(results)


def _align(
    active, radius, symbols, spans, budgets, text, starts, limits
) -> Iterator[np.ndarray]:
    """Compute banded edit distance one DP row at a time. Each cell is packed as ``cost * width + origin``."""
    width = 2 * radius + 1
    diagonals, inf_cost = np.arange(width), 1 << 60
    columns = starts[active, None] - radius + diagonals
    cells = np.where(
        (columns >= limits[active, :1]) & (columns <= limits[active, 1:]),
        diagonals,
        inf_cost,
    )
    row = 0
    while len(active):
        mismatch = text.take(columns, mode="clip") != symbols[spans[active, :1] + row]
        row = row + 1
        columns = columns + 1
        next_cells = cells + mismatch * width
        np.minimum(next_cells[:, :-1], cells[:, 1:] + width, out=next_cells[:, :-1])
        cells = (
            np.minimum.accumulate(next_cells - diagonals * width, axis=1)
            + diagonals * width
        )
        cells[columns > limits[active, 1:]] = inf_cost
        edits, origin = np.divmod(cells.min(axis=1), width)
        within_budget = edits <= budgets[active]
        finished = spans[active, 0] + row == spans[active, 1]
        if (hits := within_budget & finished).any():
            ends = columns[hits, 0] + cells[hits].argmin(axis=1)
            yield np.column_stack(
                [
                    active[hits],
                    edits[hits],
                    starts[active[hits]] - radius + origin[hits],
                    ends,
                ]
            )
        if not (pending := within_budget & ~finished).all():
            active = active[pending]
            cells = cells[pending]
            columns = columns[pending]


def _iter_advance_flags(symbols: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Yield one boolean mask per step, indicating whether a walk at each symbol advances."""
    symbol_hashes = splitmix64_hash(
        np.arange(symbols.max(initial=0) + 1) + (seed << 32)
    )
    while True:
        for shift in range(0, 64, 8):
            hash_bytes = (
                (symbol_hashes >> np.uint64(shift)).astype(np.uint8).take(symbols)
            )
            for bit in range(8):
                yield (hash_bytes & np.uint8(1 << bit)) != 0
        symbol_hashes = splitmix64_hash(symbol_hashes)


def _walk_all_windows(
    text: np.ndarray, sampled_steps: set[int], seed: int
) -> tuple[dict, list[np.ndarray]]:
    """Run a walk from every position at once. Converged walks stay identical, so they are merged at power-of-two steps.

    Returns a dict mapping each sampled step to the number of merges so far and the walk positions, and a list with one
    array per merge that maps old walk IDs to new ones.
    """
    positions = np.arange(len(text))
    states = {}
    merges = []
    for step, advance_flags in zip(
        range(max(sampled_steps) + 1), _iter_advance_flags(text, seed)
    ):
        if step > 1 and step.bit_count() == 1:
            is_distinct = is_run_start(positions)
            merges.append(np.cumsum(is_distinct) - 1)
            positions = positions.take(np.flatnonzero(is_distinct))
        if step in sampled_steps:
            states[step] = len(merges), positions
        positions = positions + advance_flags.take(positions, mode="clip")
    return states, merges


def _extend_hash(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return (keys + symbols.view(np.uint64)) * _KEY_MULTIPLIER


def _slot_indices(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(table).bit_length())).view(np.int64)
