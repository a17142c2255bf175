"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. The phrase count times
the logarithm of the reference length estimates the cross-entropy, and the language with the lowest estimate is chosen.
Only letters are compared: texts are lowercased, and every run of other characters is collapsed to one space.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    substring,
)

from ridelens.layout import collect_bounded, create_local_dataframe
from ridelens.llm.arrays import count_per_sequence
from ridelens.llm.automaton import SEPARATOR, SuffixAutomaton
from ridelens.llm.blocks import map_text_blocks, share, sanitize_text
from ridelens.llm.learning import softmax
from ridelens.llm.samples import draw, is_sample_candidate
from ridelens.llm.words import flatten_code_points, map_characters

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_EDGE_COLUMNS = ("sources", "symbols", "targets")
# Each automaton is unpacked once per block, so use larger blocks than elsewhere to amortize the cost.
_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageSampleConfig:
    """Limits on each language's training sample. An automaton uses at most 36 bytes per byte of sampled text."""

    passages: int = 256
    passage_chars: int = 256
    max_languages: int = 256
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, texts: pa.Array) -> dict:
        """Return each text's predicted language, score and estimated cross-entropy in bits per byte."""
        data, bounds = normalize_texts(texts)
        scorable = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        ) & bool(self.automata)
        phrase_counts = np.zeros((len(texts), max(len(self.automata), 1)))
        bits = np.ones(max(len(self.automata), 1))
        for i, automaton in enumerate(self.automata.values()):
            phrase_counts[:, i] = (
                count_per_sequence(automaton.phrase_starts(data), bounds) - 1
            )
            bits[i] = math.log2(automaton.text_bytes)
        costs = phrase_counts * bits
        return {
            "lang_pred": np.array([*self.automata, UNDETERMINED], object)[
                np.where(scorable, costs.argmin(axis=1), -1)
            ],
            "score": softmax(-costs / bits.mean()).max(axis=1) * scorable,
            "cross_entropy": pa.array(
                costs.min(axis=1) / np.maximum(np.diff(bounds) - 1, 1), mask=~scorable
            ),
        }


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    text: str = "text",
    examples: LanguageSampleConfig = LanguageSampleConfig(),
) -> LanguageModel:
    """Build each language's automaton in a separate task, from passages sampled from distinct documents.

    Documents and passages are sampled by text hash, so duplicates count once and the result is independent of
    partitioning. Rows with a null label or no letters are ignored. Raises if there are over ``max_languages`` labels.
    """

    def build_automaton(group: pa.Table) -> pa.Table:
        passages = group.sort_by("draw")["passage"][
            : examples.passages
        ].combine_chunks()
        automaton = SuffixAutomaton.of(normalize_texts(passages)[0].tobytes())
        edges = {name: [getattr(automaton, name).tobytes()] for name in _EDGE_COLUMNS}
        return pa.table(
            {
                "language": group["language"][:1],
                "text_bytes": [automaton.text_bytes],
                **edges,
            }
        )

    df = docs.select(
        col(label).cast("string").alias("language"), sanitize_text(text).alias("text")
    )
    df = df.filter(col("language").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    df = df.withColumn("draw", draw("text", examples.seed))
    counts_df = df.groupBy("language").agg(approx_count_distinct("draw"))
    counts = collect_bounded(counts_df, examples.max_languages, "languages")
    sizes_df = broadcast(
        create_local_dataframe(
            docs.sparkSession, counts, "language string, documents long"
        )
    )
    candidates_df = df.join(sizes_df, "language").filter(
        is_sample_candidate(examples.passages, col("documents"))
    )
    start = 1 + col("draw") % greatest(
        length("text") - examples.passage_chars + 1, lit(1)
    )
    passage = substring("text", start.cast("int"), examples.passage_chars).alias(
        "passage"
    )
    schema = "language string, text_bytes long, " + ", ".join(
        f"{name} binary" for name in _EDGE_COLUMNS
    )
    automata_df = (
        candidates_df.select("language", "draw", passage)
        .distinct()
        .groupBy("language")
        .applyInArrow(build_automaton, schema)
    )
    return LanguageModel(
        {
            language: SuffixAutomaton(
                text_bytes, *(np.frombuffer(column, np.int32) for column in edges)
            )
            for language, text_bytes, *edges in sorted(automata_df.collect())
        }
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Parse each text in full and add ``lang_pred``, ``score`` and ``cross_entropy`` (in bits per byte).

    ``score`` is the highest softmax probability over the normalized phrase counts; ties are broken by language name.
    Texts that are null or have no letters get ``und``, score 0 and null entropy, as do all texts if the model is empty.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double, cross_entropy double"
    return map_text_blocks(
        docs,
        text,
        schema,
        lambda texts: shared_model.value.identify(texts),
        block_bytes=_BLOCK_BYTES,
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as UTF-8 bytes, each followed by a space and the separator, and their bounds."""
    code_points, bounds = flatten_code_points(texts, "  ")
    normalized = map_characters(code_points, _normalize_character)
    normalized[bounds[1:] - 1] = ord("\n")
    drop_mask = normalized == ord(" ")
    drop_mask[1:] &= drop_mask[:-1]
    data = np.frombuffer(
        bytearray(str(normalized.compress(~drop_mask).data, "utf-32-le"), "utf-8"),
        np.uint8,
    )
    ends = np.flatnonzero(data == ord("\n"))
    data[ends] = SEPARATOR
    return data, np.append(0, ends + 1)


def _normalize_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
