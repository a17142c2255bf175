"""MinHash band keys and exact Jaccard similarity over the character shingles of lines.

A line shorter than a shingle is padded with line feeds, which no line contains, and so has exactly one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.arrays import (
    lengths_to_bounds,
    distinct,
    sequence_indices,
    concat_ranges,
    splitmix64_hash,
    is_run_start,
    encode_tuples,
)
from ridelens.llm.blocks import block_slices
from ridelens.llm.words import flatten_code_points

# Every hash function scans the whole block, so a block must fit in the CPU cache.
_SIGNING_BLOCK_BYTES = 1 << 17
_TILE_BYTES = 1 << 17
_MATRIX_CELLS = 1 << 21

# Per-line overhead added to the text size when sizing slices and tiles, which also caps their line count.
LINE_BYTES = 256


@dataclass(frozen=True)
class LineRules:
    """Similarity threshold and MinHash LSH settings for finding near-duplicate lines.

    False-positive collisions cost time and grow quadratically with corpus size. For billions of lines, use more rows
    per band and enough bands to maintain :meth:`recall`, such as 10 rows and 44 bands. ``slice_bytes`` limits how much
    text a task compares at a time and doesn't affect the result.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 16
    rows_per_band: int = 6
    seed: int = 0
    slice_bytes: int = 1 << 22

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this Jaccard similarity share a band.

        With the default settings, this is above 0.99 at the threshold.
        """
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands


def compute_band_keys(lines: pa.Array, rules: LineRules) -> np.ndarray:
    """Return one row per line, with a 64-bit key for each band of its MinHash signature."""
    rng = np.random.default_rng(rules.seed)
    multipliers = rng.integers(
        1 << 32, size=rules.bands * rules.rows_per_band, dtype=np.uint32
    ) | np.uint32(1)
    keys = np.empty((len(lines), rules.bands), np.int64)
    for block in block_slices(pc.binary_length(lines).to_numpy(), _SIGNING_BLOCK_BYTES):
        hashes, bounds = _shingle_hashes(lines[block], rules.shingle_chars)
        permuted = np.empty_like(hashes)
        signatures = np.empty((len(multipliers), len(bounds) - 1), np.uint32)
        for multiplier, min_hashes in zip(multipliers, signatures):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted),
                bounds[:-1],
                out=min_hashes,
            )
        band_hashes = splitmix64_hash(np.arange(rules.bands))[:, None]
        for row in signatures.reshape(rules.rows_per_band, rules.bands, -1):
            band_hashes = splitmix64_hash(band_hashes + row)
        keys[block] = band_hashes.view(np.int64).T
    return keys


def find_similar_pairs(
    lines: pa.Array, cell_bounds: np.ndarray, is_probe: np.ndarray, rules: LineRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of line pairs within each cell that meet the threshold and include at least one probe.

    A cell is a group of lines to compare, and ``cell_bounds`` holds the cells' offsets into ``lines``. Shingles are
    compared by value, not by hash.
    """
    weights = pc.binary_length(lines).to_numpy() + LINE_BYTES
    for block in block_slices(
        np.add.reduceat(weights, cell_bounds[:-1]), 2 * _TILE_BYTES
    ):
        span = slice(cell_bounds[block.start], cell_bounds[block.stop])
        if weights[span].sum() <= 2 * _TILE_BYTES:
            pairs = _find_pairs_batched(
                lines[span],
                cell_bounds[block.start : block.stop + 1] - span.start,
                is_probe[span],
                rules,
            )
        else:
            pairs = _find_pairs_tiled(lines[span], weights[span], is_probe[span], rules)
        yield from ((span.start + left, span.start + right) for left, right in pairs)


def _find_pairs_tiled(
    lines: pa.Array, weights: np.ndarray, is_probe: np.ndarray, rules: LineRules
) -> Iterator[tuple]:
    """Find similar pairs in one large cell by tiling its lines in order of distinct shingle count.

    Tile pairs whose shingle counts differ too much to meet the threshold are skipped.
    """
    chunks = (lines[block] for block in block_slices(weights))
    sizes = np.concatenate(
        [
            np.bincount(_build_postings(chunk, np.array([0, len(chunk)]), rules)[0])
            for chunk in chunks
        ]
    )
    order = np.argsort(sizes)
    groups = order[is_probe[order]], order[~is_probe[order]]
    probe_tiles, other_tiles = (
        [group[span] for span in block_slices(weights[group], _TILE_BYTES)]
        for group in groups
    )
    for i, tile in enumerate(probe_tiles):
        for other in probe_tiles[i:] + other_tiles:
            if (
                min(
                    sizes[tile[-1]] / sizes[other[0]], sizes[other[-1]] / sizes[tile[0]]
                )
                >= rules.threshold
            ):
                indices = tile if other is tile else np.concatenate([tile, other])
                pairs = _find_pairs_batched(
                    lines.take(indices),
                    np.array([0, len(indices)]),
                    np.isin(indices, tile),
                    rules,
                )
                yield from ((indices[left], indices[right]) for left, right in pairs)


def _find_pairs_batched(
    lines: pa.Array, cell_bounds: np.ndarray, is_probe: np.ndarray, rules: LineRules
) -> Iterator[tuple]:
    line_ids, is_new_shingle = _build_postings(lines, cell_bounds, rules)
    sizes = np.bincount(line_ids, minlength=len(lines))
    # In a two-line cell, a shingle is shared when the second line is in its posting list but isn't the first entry.
    right_ids = cell_bounds[:-1][np.diff(cell_bounds) == 2] + 1
    overlap = np.bincount(line_ids.compress(~is_new_shingle), minlength=len(lines))[
        right_ids
    ]
    matched_ids = right_ids[
        overlap / (sizes[right_ids - 1] + sizes[right_ids] - overlap) >= rules.threshold
    ]
    yield matched_ids - 1, matched_ids

    posting_bounds = lengths_to_bounds(sizes)[cell_bounds]
    for cell in np.flatnonzero(np.diff(cell_bounds) > 2):
        (start, end), span = cell_bounds[cell : cell + 2], slice(
            *posting_bounds[cell : cell + 2]
        )
        # Skip shingles that occur in only one line of the cell, as they can't contribute to an intersection.
        shared = ~(is_new_shingle[span] & np.append(is_new_shingle[span][1:], True))
        probes = np.flatnonzero(is_probe[start:end])
        overlap = _count_shared_shingles(
            line_ids[span][shared] - start,
            np.cumsum(is_new_shingle[span][shared]),
            probes,
            end - start,
        )
        union = sizes[start + probes, None] + sizes[start:end] - overlap
        rows, columns = np.nonzero(overlap / union >= rules.threshold)
        yield start + probes[rows], start + columns


def _shingle_columns(
    lines: pa.Array, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the shingles at every offset of the padded lines as ``width`` code point arrays, and the line bounds."""
    code_points, bounds = flatten_code_points(lines, "\n" * width)
    bounds[-1] -= width - 1
    return [
        code_points[offset : offset + bounds[-1]] for offset in range(width)
    ], bounds


def _mask_padding(shingles: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Overwrite shingles that overlap the padding with their line's first shingle, in place."""
    lengths = np.diff(bounds)
    lengths[-1] += width - 1
    valid_counts = np.maximum(lengths - 2 * width + 1, 1)
    starts = bounds[:-1]
    padding_counts = np.diff(bounds) - valid_counts
    shingles[concat_ranges(starts + valid_counts, padding_counts)] = np.repeat(
        shingles[starts], padding_counts
    )
    return shingles


def _shingle_hashes(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    columns, bounds = _shingle_columns(lines, width)
    hashes = np.zeros(bounds[-1], np.uint32)
    for column in columns:
        hashes += column
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
    return _mask_padding(hashes, bounds, width), bounds


def _build_postings(
    lines: pa.Array, cell_bounds: np.ndarray, rules: LineRules
) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index: line indices grouped by cell and shingle, and a mask of each posting list's start."""
    columns, bounds = _shingle_columns(lines, width := rules.shingle_chars)
    lengths = np.diff(bounds)
    line_bits = len(lines).bit_length()
    shingles = encode_tuples(
        np.repeat(sequence_indices(cell_bounds), lengths), *columns
    )
    if int(shingles.max()).bit_length() + line_bits > 63:
        shingles = pd.factorize(shingles)[0]
    postings = distinct(
        _mask_padding(shingles, bounds, width) << line_bits | sequence_indices(bounds)
    )
    return postings & (1 << line_bits) - 1, is_run_start(postings >> line_bits)


def _count_shared_shingles(
    line_ids: np.ndarray, shingle_ids: np.ndarray, probes: np.ndarray, n_lines: int
) -> np.ndarray:
    """Count the shingles each probe shares with each line by multiplying binary incidence matrices of bounded size."""
    overlap = np.zeros((len(probes), n_lines))
    start = 0
    while start < len(line_ids):
        stop = np.searchsorted(
            shingle_ids, shingle_ids[start] + max(1, _MATRIX_CELLS // n_lines)
        )
        incidence = np.zeros(
            (n_lines, shingle_ids[stop - 1] - shingle_ids[start] + 1), np.float32
        )
        incidence[
            line_ids[start:stop], shingle_ids[start:stop] - shingle_ids[start]
        ] = 1
        overlap += incidence[probes] @ incidence.T
        start = stop
    return overlap
