"""Text quality rules based on compression ratio.

The zstandard compression ratio of prose depends mostly on its length. Text that compresses much better is repetitive,
and text that compresses much worse is encoded data or noise. Document-level ratios detect long-range repetition, while
fixed-size chunks detect low-quality sections that would be averaged out in a long document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, log, log2, when

from ridelens.llm.arrays import count_per_sequence
from ridelens.llm.blocks import map_text_blocks
from ridelens.llm.words import flatten_bytes, in_repeated_window, tokenize_whitespace

# (length in bytes, min ratio, max ratio) accepted as prose, where the ratio is compressed size over raw size.
# These are wide enough for any language, so they admit some noise and spam; `narrow_bands` tightens them per corpus.
PROSE_BANDS = (
    (64, 0.55, 1.30),
    (256, 0.42, 0.92),
    (1024, 0.30, 0.74),
    (4096, 0.23, 0.68),
    (16384, 0.18, 0.64),
    (262144, 0.14, 0.62),
)

# Histogram resolution: ratio bins are 0.001 wide, and there are four length bins per power of two.
_RATIO_STEPS = 1000
_LENGTH_STEPS = 4
# Histogram weight of one document, split among its chunks as integers so that sums are independent of row order.
_TEXT_WEIGHT = 1 << 20
# Minimum sample size for a stable estimate of the spread.
_MIN_TEXTS = 50
# Floor on the deviation as a fraction of the median, since near-duplicates have almost no variance.
_MIN_DEVIATION = 0.02
# Converts the median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE = 1.4826

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, ratio double, chunk_ratios array<double>"
)


@dataclass(frozen=True)
class CompressionRules:
    """Thresholds for :func:`apply_quality_rules`. Ratio limits are interpolated between ``bands`` by log length.

    If ``chunk_band`` is unset, chunks use the limits for a document of the same length.
    """

    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    level: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50
    chunk_band: tuple[float, float] | None = None


def with_text_metrics(
    docs: DataFrame, text: str = "text", rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add word counts and compression ratios. Words are delimited by ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` words in a trigram that occurs more than once.
    ``chunk_ratios`` covers the whole text; the last chunk overlaps the previous one if needed to be full size, and text
    shorter than one chunk has no chunks. Null or empty text gets zero counts and a null ``ratio``.
    """
    return map_text_blocks(
        docs,
        text,
        _METRICS_SCHEMA,
        lambda texts: {
            **_compute_word_counts(texts),
            **_compute_compression_ratios(texts, rules),
        },
    )


def apply_quality_rules(
    docs: DataFrame, text: str = "text", rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add the :func:`with_text_metrics` columns, counts of chunks outside their band, and the quality verdict.

    ``base_failed`` flags text with too few words (including null or empty text) or too many repeated words.
    ``band`` is ``prose``, ``repetitive``, ``incompressible`` or, if only the fraction of bad chunks is too high,
    ``bad_chunks``; it is null for null or empty text. ``kept`` is true for prose that passes the base rules.
    Values exactly at a threshold pass.
    """
    return with_quality_verdicts(with_text_metrics(docs, text, rules), rules)


def with_quality_verdicts(
    metrics: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add the :func:`apply_quality_rules` verdicts using only precomputed :func:`with_text_metrics` columns."""
    min_ratio, max_ratio = _ratio_limits(col("n_bytes"), rules)
    min_chunk_ratio, max_chunk_ratio = rules.chunk_band or _ratio_limits(
        lit(rules.chunk_bytes), rules
    )
    check_cols = {
        "base_failed": (col("n_words") < rules.min_words) | _is_too_repetitive(rules),
        "n_repetitive_chunks": F.size(
            F.filter("chunk_ratios", lambda ratio: ratio < min_chunk_ratio)
        ),
        "n_incompressible_chunks": F.size(
            F.filter("chunk_ratios", lambda ratio: ratio > max_chunk_ratio)
        ),
    }
    n_bad_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    band = (
        when(col("ratio") < min_ratio, "repetitive")
        .when(col("ratio") > max_ratio, "incompressible")
        .when(
            n_bad_chunks > rules.max_bad_chunk_share * F.size("chunk_ratios"),
            "bad_chunks",
        )
        .when(col("n_bytes") > 0, "prose")
    )
    classified = metrics.withColumns(check_cols).withColumn("band", band)
    return classified.withColumn(
        "kept", ~col("base_failed") & col("band").eqNullSafe("prose")
    )


def narrow_bands(
    metrics: DataFrame,
    n_stddevs: float = 5,
    rules: CompressionRules = CompressionRules(),
) -> CompressionRules:
    """Tighten ``rules`` to within ``n_stddevs`` robust standard deviations of the corpus median ratio.

    ``metrics`` must have the :func:`with_text_metrics` columns. Limits are fitted per length bin, and separately for
    chunks. Documents are weighted equally, but those that ``rules`` already flags as repetitive or noisy are excluded,
    since they can be the majority in a bin. Sparse bins are merged with adjacent ones. Returns ``rules`` unchanged if
    there are too few documents overall.
    """
    prose = with_quality_verdicts(metrics, rules).filter(
        (col("band") == "prose") & ~_is_too_repetitive(rules)
    )
    doc_histogram = _build_ratio_histogram(
        prose.select("n_bytes", "ratio", lit(1).alias("parts"))
    )
    if not (groups := _merge_length_bins(doc_histogram)):
        return rules
    fitted = np.array(
        [
            (_median(group[:, 0], group[:, 2]), *_estimate_band(group, n_stddevs))
            for group in groups
        ]
    )
    chunk_cols = explode("chunk_ratios").alias("ratio"), F.size("chunk_ratios").alias(
        "parts"
    )
    chunk_histogram = _build_ratio_histogram(
        prose.select(lit(rules.chunk_bytes).alias("n_bytes"), *chunk_cols)
    )
    chunk_band = rules.chunk_band
    if _merge_length_bins(chunk_histogram):
        outer_limits = chunk_band or _interpolate_limits(
            math.log2(rules.chunk_bytes), rules
        )
        chunk_band = tuple(
            np.clip(_estimate_band(chunk_histogram, n_stddevs), *outer_limits).tolist()
        )
    return replace(rules, bands=_clip_bands(fitted, rules), chunk_band=chunk_band)


def fit_bands(
    reference_docs: DataFrame,
    text: str = "text",
    tolerance: float = 0.4,
    rules: CompressionRules = CompressionRules(),
) -> CompressionRules:
    """Fit bands for another domain, such as code, as a relative ``tolerance`` around the median ratio per length.

    Uses all non-empty ``reference_docs``, binned by length to the nearest power of two. Returns ``rules`` unchanged if
    there are none.
    """
    metrics = with_text_metrics(reference_docs.select(text), text, rules).filter(
        "n_bytes > 0"
    )
    medians = (
        metrics.groupBy(F.round(log2("n_bytes")).cast("int"))
        .agg(F.median(F.round("ratio", 3)))
        .collect()
    )
    bands = sorted(
        (1 << power, median * (1 - tolerance), median * (1 + tolerance))
        for power, median in medians
    )
    return replace(rules, bands=tuple(bands) or rules.bands)


def _ratio_limits(length: Column, rules: CompressionRules) -> tuple[Column, Column]:
    min_ratio, max_ratio = (
        when(length <= rules.bands[0][0], limit) for limit in rules.bands[0][1:]
    )
    for (band_length, low, high), (next_length, next_low, next_high) in pairwise(
        rules.bands
    ):
        in_range = length < next_length
        fraction = log(length / band_length) / math.log(next_length / band_length)
        min_ratio = min_ratio.when(in_range, low + fraction * (next_low - low))
        max_ratio = max_ratio.when(in_range, high + fraction * (next_high - high))
    return min_ratio.otherwise(rules.bands[-1][1]), max_ratio.otherwise(
        rules.bands[-1][2]
    )


def _interpolate_limits(
    log_lengths: np.ndarray | float, rules: CompressionRules
) -> tuple[np.ndarray, np.ndarray]:
    lengths, min_ratios, max_ratios = np.array(rules.bands).T
    return np.interp(log_lengths, np.log2(lengths), min_ratios), np.interp(
        log_lengths, np.log2(lengths), max_ratios
    )


def _is_too_repetitive(rules: CompressionRules) -> Column:
    return 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")


def _build_ratio_histogram(ratios: DataFrame) -> np.ndarray:
    """Collect sorted (log length, ratio, weight) rows. Binning bounds the result size regardless of corpus size."""
    log_length = F.round(log2("n_bytes") * _LENGTH_STEPS) / _LENGTH_STEPS
    ratio = F.round(col("ratio") * _RATIO_STEPS) / _RATIO_STEPS
    bins = ratios.groupBy(log_length, ratio).agg(
        F.sum(ceil(_TEXT_WEIGHT / col("parts")))
    )
    return np.array(sorted(bins.collect()), float).reshape(-1, 3)


def _merge_length_bins(histogram: np.ndarray) -> list[np.ndarray]:
    """Merge adjacent length bins into groups of at least ``_MIN_TEXTS`` documents. Any remainder joins the last one."""
    bounds = [0]
    for end in np.searchsorted(histogram[:, 0], np.unique(histogram[:, 0]), "right"):
        if histogram[bounds[-1] : end, 2].sum() >= _MIN_TEXTS * _TEXT_WEIGHT:
            bounds.append(end)
    return np.split(histogram, bounds[1:-1]) if len(bounds) > 1 else []


def _estimate_band(histogram: np.ndarray, n_stddevs: float) -> tuple[float, float]:
    _, ratios, weights = histogram.T
    median = _median(ratios, weights)
    stddev = max(
        _MAD_SCALE * _median(np.abs(ratios - median), weights), _MIN_DEVIATION * median
    )
    return median - n_stddevs * stddev, median + n_stddevs * stddev


def _median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))


def _clip_bands(
    fitted: np.ndarray, rules: CompressionRules
) -> tuple[tuple[int, float, float], ...]:
    """Clip fitted limits to ``rules.bands``. Outside the fitted length range they only widen, following those bands."""
    knots, low, high = fitted.T
    lengths = sorted(
        {round(2**log_length) for log_length in knots}
        | {length for length, _, _ in rules.bands}
    )
    log_lengths = np.log2(lengths)
    outer_low, outer_high = _interpolate_limits(log_lengths, rules)
    edge_low, edge_high = _interpolate_limits(
        log_lengths.clip(knots[0], knots[-1]), rules
    )
    min_ratios = np.maximum(
        np.interp(log_lengths, knots, low) + np.minimum(outer_low - edge_low, 0),
        outer_low,
    )
    max_ratios = np.minimum(
        np.interp(log_lengths, knots, high) + np.maximum(outer_high - edge_high, 0),
        outer_high,
    )
    return tuple(zip(lengths, min_ratios.tolist(), max_ratios.tolist()))


def _compute_word_counts(texts: pa.Array) -> dict:
    data, bounds = flatten_bytes(texts)
    words = tokenize_whitespace(data, bounds)
    word_ids = words.spellings.dictionary_encode().indices.to_numpy()
    word_bytes = np.diff(
        np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.bounds]
    )
    lines = (
        [line for line in raw.split(b"\n") if line.strip()]
        for raw in texts.cast(pa.large_binary()).to_pylist()
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_bytes - count_per_sequence(data & 0xC0 == 0x80, bounds),
        "n_symbols": count_per_sequence(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS]), bounds
        ),
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": count_per_sequence(
            in_repeated_window(word_ids, words.bounds, _REPEAT_WINDOW), words.bounds
        ),
    }


def _compute_compression_ratios(texts: pa.Array, rules: CompressionRules) -> dict:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    size = rules.chunk_bytes

    def compute_chunk_ratios(raw: bytes) -> list[float]:
        starts = (
            [*range(0, len(raw) - size, size), len(raw) - size]
            if len(raw) >= size
            else []
        )
        return [len(compress(raw[start : start + size])) / size for start in starts]

    encoded = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_bytes": [len(raw) for raw in encoded],
        "ratio": [len(compress(raw)) / len(raw) if raw else None for raw in encoded],
        "chunk_ratios": [compute_chunk_ratios(raw) for raw in encoded],
    }
