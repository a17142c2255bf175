"""Flatten a batch of texts into a single array and tokenize it into words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.arrays import lengths_to_bounds, sequence_indices, encode_tuples

# Unicode character name prefixes of scripts that are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


@dataclass(frozen=True)
class Words:
    """Words with their offsets in the flat array, and the ``bounds`` of each text's words."""

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbers(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based vocabulary index, or 0 for out-of-vocabulary words."""
        return (
            pc.index_in(self.spellings, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts, each followed by a newline, and their bounds."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return np.frombuffer(b"\n".join([*encoded, b""]), np.uint8), lengths_to_bounds(
        [len(text) + 1 for text in encoded]
    )


def flatten_code_points(
    texts: pa.Array, terminator: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each followed by ``terminator``, and their bounds."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        terminator.join([*strings, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_bounds(
        [len(text) + len(terminator) for text in strings]
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the sequences of a flat array as an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(bounds * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def map_characters(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Apply ``func`` to every character through a lookup table, calling it once per distinct character."""
    alphabet = np.union1d(np.arange(256), code_points[code_points > 255])
    lookup = np.zeros(alphabet[-1] + 1, np.int32)
    lookup[alphabet] = [func(chr(code_point)) for code_point in alphabet]
    return lookup.take(code_points)


def tokenize_whitespace(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Split the output of :func:`flatten_bytes` on ASCII whitespace, without normalising the words."""
    in_word = (data != 32) & ((data < 9) | (data > 13))
    word_offsets = np.flatnonzero(np.diff(in_word, prepend=False))
    return _build_words(data[in_word], word_offsets[::2], word_offsets[1::2], bounds)


def tokenize_alphanumeric(code_points: np.ndarray, bounds: np.ndarray) -> Words:
    """Split the output of :func:`flatten_code_points` into lowercase alphanumeric words.

    In scripts that are written without spaces, each character counts as a word.
    """
    folded = map_characters(code_points, _fold_character)
    in_word, can_merge = folded != 0, folded > 0
    continues = np.concatenate([[False], can_merge[:-1] & can_merge[1:], [False]])[
        : len(code_points) + 1
    ]
    starts = np.flatnonzero(in_word & ~continues[:-1])
    last_indices = np.flatnonzero(in_word & ~continues[1:])
    return _build_words(folded[in_word], starts, last_indices + 1, bounds)


def in_repeated_window(
    word_ids: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the words in an n-gram of length ``width`` that occurs more than once in the same text."""
    text_ids = sequence_indices(bounds)
    end_text_ids = text_ids[width - 1 :]
    starts = np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
    ngram_ids = pd.factorize(
        encode_tuples(text_ids[starts], *(word_ids[starts + i] for i in range(width)))
    )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    for i in range(width):
        mask[repeated_starts + i] = True
    return mask


def _build_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> Words:
    return Words(
        to_binary_array(data, lengths_to_bounds(ends - starts)),
        starts,
        ends,
        np.searchsorted(starts, bounds),
    )


def _fold_character(character: str) -> int:
    """Return the case-folded code point, negated for unspaced scripts, or 0 for a word separator."""
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS):
        return -ord(character)
    return ord(
        character.casefold()[0]
        if len(character.casefold()) == 1
        else character.lower()[0]
    )
