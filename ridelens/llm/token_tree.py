"""A segment tree over a text's pre-tokens for updating its token count incrementally after edits.

Byte-level BPE first splits text into pre-tokens and never merges across them, so the token count can be summed over
chunks of whole pre-tokens. These chunks are the leaves. They end only at split points: pre-token boundaries that are
determined by the two adjacent characters, regardless of the rest of the text. An edit therefore affects only the
leaves that contain an edited character or its neighbour.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from pathlib import Path

import regex
import tiktoken

# The GPT-2 pre-tokenization pattern, and the split points derived from it.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_SPLIT_POINT_PATTERN = regex.compile(
    r"(?<=\S)(?=[ \n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[,./:;、。，])"
)

# Maximum average leaf size in an edited region, as a multiple of leaf_chars, before the tree is rebuilt.
_MAX_LOAD_FACTOR = 3
_LARGE_LEAF_THRESHOLD = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and a target leaf size. A leaf ends at the first split point after ``leaf_chars`` characters."""

    encoding: tiktoken.Encoding
    leaf_chars: int = 256

    @classmethod
    def load(cls, path: str, leaf_chars: int = 256) -> Vocabulary:
        """Read a ``.tiktoken`` rank file. The file is only needed on the driver."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return cls(
            tiktoken.Encoding(
                "ranks",
                pat_str=PRE_TOKEN_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            ),
            leaf_chars,
        )

    def leaves(self, text: str, min_chars: int) -> list[tuple[int, int]]:
        """Chunk the text at split points and return the character and token counts of each chunk."""
        leaves, start = [], 0
        while start < len(text):
            split_point = _SPLIT_POINT_PATTERN.search(text, start + min_chars)
            end = split_point.start() if split_point else len(text)
            leaves.append((end - start, self._count(text[start:end])))
            start = end
        return leaves

    def _count(self, leaf: str) -> int:
        """Count the tokens in a leaf, pre-tokenizing it first if it is large.

        tiktoken's regex engine overflows its stack on a very long whitespace run, unless that run is the entire input.
        """
        pieces = (
            regex.findall(PRE_TOKEN_PATTERN, leaf)
            if len(leaf) > _LARGE_LEAF_THRESHOLD
            else [leaf]
        )
        return sum(len(self.encoding.encode_ordinary(piece)) for piece in pieces)


@dataclass
class TokenTree:
    """A text and its array-backed segment tree of character and token counts.

    Node 1 is the root and node ``n`` has the children ``2n`` and ``2n + 1``, so the leaves occupy the second half of
    each array. Leaves may be empty.
    """

    text: str
    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, vocabulary: Vocabulary) -> TokenTree:
        """Build a tree by encoding the full text."""
        return cls(
            text, *_build_tree_arrays(vocabulary.leaves(text, vocabulary.leaf_chars))
        )

    def replace(
        self, start: int, end: int, replacement: str, vocabulary: Vocabulary
    ) -> int:
        """Replace ``text[start:end]`` with ``replacement`` and return the number of re-encoded characters."""
        first, first_start = self._leaf_at(max(start - 1, 0))
        last, last_start = self._leaf_at(min(end, len(self.text) - 1))
        region = (
            self.text[first_start:start]
            + replacement
            + self.text[end : last_start + self.chars[last]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        n_slots = last - first + 1
        if len(region) <= _MAX_LOAD_FACTOR * vocabulary.leaf_chars * n_slots:
            leaves = vocabulary.leaves(region, -(-len(region) // n_slots))
            self._store(first, leaves + [(0, 0)] * (n_slots - len(leaves)))
        else:
            nodes = list(zip(self.chars, self.tokens))
            leaves = vocabulary.leaves(region, vocabulary.leaf_chars)
            self.chars, self.tokens = _build_tree_arrays(
                [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
            )
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position`` (the first leaf for empty text)."""
        node, start = 1, 0
        while (node := 2 * node) < len(self.chars):
            if self.text and position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node // 2, start

    def _store(self, first: int, leaves: list[tuple[int, int]]) -> None:
        last = first + len(leaves) - 1
        self.chars[first : last + 1], self.tokens[first : last + 1] = zip(*leaves)
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                sums[first : last + 1] = [
                    sums[2 * node] + sums[2 * node + 1]
                    for node in range(first, last + 1)
                ]


def _build_tree_arrays(leaves: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    non_empty = [leaf for leaf in leaves if leaf[0]]
    size = 1 << max(len(non_empty) - 1, 0).bit_length()
    chars, tokens = map(
        list, zip(*[(0, 0)] * size, *non_empty, *[(0, 0)] * (size - len(non_empty)))
    )
    for sums in (chars, tokens):
        for node in range(size - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
    return chars, tokens
