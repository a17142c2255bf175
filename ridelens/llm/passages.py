"""Passage splitting and feature extraction for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from ridelens.llm.arrays import (
    lengths_to_bounds,
    split_evenly,
    sequence_indices,
    is_run_start,
    encode_tuples,
)
from ridelens.llm.words import flatten_bytes, in_repeated_window, tokenize_whitespace

# ASCII character groups whose frequencies are used as passage features. All other bytes fall into two extra groups.
_CHARACTER_GROUPS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
)
_GROUPS = (*_CHARACTER_GROUPS, *string.punctuation)
_SHORT_WORD, _LONG_WORD = 3, 20

WORD_BUCKETS = 64


def extract_passage_features(
    texts: pa.Array, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row bounds of each text.

    Each text is split evenly into passages of at most ``passage_bytes`` that cover all of it; an empty text has one
    passage. The features are the frequencies of character groups, the fractions of short, long and repeated words, the
    passage and text lengths, and finally the frequencies of ``WORD_BUCKETS`` word hash buckets.
    """
    data, bounds = flatten_bytes(texts)
    passage_bounds, text_ids = split_evenly(bounds, passage_bytes)
    words = tokenize_whitespace(data, bounds)
    passage_ids = sequence_indices(np.searchsorted(words.starts, passage_bounds))
    encoded = words.spellings.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_lengths = words.ends - words.starts
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    word_masks = (
        word_lengths <= _SHORT_WORD,
        word_lengths >= _LONG_WORD,
        ~is_run_start(passage_word_keys := encode_tuples(passage_ids, word_ids)),
        pd.Index(passage_word_keys).duplicated(),
        in_repeated_window(word_ids, words.bounds, 3),
    )
    word_counts = np.maximum(np.bincount(passage_ids, minlength=len(text_ids)), 1)
    features = [
        _sqrt_frequencies(
            sequence_indices(passage_bounds),
            _build_byte_group_lookup().take(data),
            len(text_ids),
            len(_GROUPS) + 2,
        ),
        *(
            np.bincount(passage_ids, mask, len(text_ids)) / word_counts
            for mask in word_masks
        ),
        np.log(word_counts) / 4,
        np.log(np.diff(bounds)[text_ids]) / 8,
        _sqrt_frequencies(
            passage_ids,
            (hashes % WORD_BUCKETS).astype(np.int64)[word_ids],
            len(text_ids),
            WORD_BUCKETS,
        ),
    ]
    return np.column_stack(features), lengths_to_bounds(np.bincount(text_ids))


def _sqrt_frequencies(
    passage_ids: np.ndarray, group_ids: np.ndarray, n_passages: int, n_groups: int
) -> np.ndarray:
    """Return the square root of each group's relative frequency per passage, so common groups don't dominate."""
    counts = np.bincount(
        passage_ids * n_groups + group_ids, minlength=n_passages * n_groups
    ).reshape(n_passages, n_groups)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _build_byte_group_lookup() -> np.ndarray:
    lookup = np.repeat(np.array([len(_GROUPS), len(_GROUPS) + 1], np.uint8), 128)
    for group_id, chars in enumerate(_GROUPS):
        lookup[list(chars.encode())] = group_id
    return lookup
