"""Detect benchmark contamination in training documents, including lightly edited copies.

Texts are compared as word sequences, ignoring case, punctuation and whitespace. Candidates are generated by multiple
CGK embeddings with coordinate sampling (see ``cgk``) and verified by exact edit distance. The index is broadcast to
the executors, so documents are read once and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    split,
    unhex,
    xxhash64,
)

from ridelens.joins import join_lookup
from ridelens.llm.arrays import lengths_to_bounds, distinct, is_run_start, encode_tuples
from ridelens.llm.blocks import map_text_blocks, share, sanitize_text, temp_column_name
from ridelens.llm.cgk import PART_SYMBOLS, Embedding, find_best_alignments
from ridelens.llm.words import flatten_code_points, tokenize_alphanumeric

_MATCH_FIELDS = ("item_id", "edit_distance", "item_words", "span_start", "span_end")
_TRIALS_PER_SIZE = 300
# Recall trials truncate items to this many words, since longer items are only easier to find.
_TRIAL_WORDS = 2 * PART_SYMBOLS
_TRIAL_MARGIN = 8
_MAX_EMBEDDINGS = 64
# Estimated index overhead per item, excluding its text.
_ITEM_BYTES = 256
# Matches a single character of a script written without spaces, or a run of letters and digits.
_WORD_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]|[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class LeakRules:
    """Match threshold and recall settings for leak detection.

    An item of ``n`` words has leaked if it matches a document span within ``floor(max_edit_rate * n)`` word
    insertions, deletions and substitutions. Exact matches are always found. Embeddings are added until
    ``target_recall`` is reached for items of every length with the maximum allowed number of random edits.
    ``index_bytes`` limits the benchmark text per index; larger benchmarks are sharded across several indexes.
    """

    max_edit_rate: float = 0.1
    target_recall: float = 0.95
    tables_per_embedding: int = 2
    sampled_coordinates: int = 3
    index_bytes: int = 8 << 20
    seed: int = 0


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index of benchmark items encoded as word IDs, with their edit budgets and embeddings."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    embeddings: tuple[Embedding, ...] = ()

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: pa.Array, rules: LeakRules
    ) -> BenchmarkIndex:
        """Build an index with enough embeddings to reach the target recall, skipping items with no words."""
        words = tokenize_alphanumeric(*flatten_code_points(texts))
        vocabulary = pc.unique(words.spellings)
        bounds = distinct(words.bounds)
        budgets = _edit_budget(np.diff(bounds), rules.max_edit_rate)
        index = cls(
            item_ids.filter(np.diff(words.bounds) > 0),
            vocabulary,
            words.numbers(vocabulary),
            bounds,
            budgets,
        )
        return (
            replace(index, embeddings=_build_embeddings_for_recall(index, rules))
            if len(budgets)
            else index
        )

    def search(self, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return (document, item, edits, start, end) rows with the best match found per document and item."""
        if not len(text) or not self.embeddings:
            return np.empty((0, 5), np.int64)
        items, starts, anchors = map(
            np.concatenate, zip(*(emb.candidates(text) for emb in self.embeddings))
        )
        documents = (
            np.searchsorted(bounds, np.minimum(anchors, len(text) - 1), "right") - 1
        )
        # A match is offset from a collision by at most its budget, so one alignment covers a budget-wide start bucket.
        buckets = (starts - bounds[documents]) // (self.budgets[items] + 1)
        order = np.argsort(starts)
        dedup_keys = encode_tuples(documents, items, buckets - buckets.min(initial=0))
        unique_indices = order[np.unique(dedup_keys[order], return_index=True)[1]]
        documents = documents[unique_indices]
        items = items[unique_indices]
        starts = starts[unique_indices]
        spans = np.column_stack([self.bounds[items], self.bounds[items + 1]])
        limits = np.column_stack([bounds[documents], bounds[documents + 1]])
        alignments = find_best_alignments(
            self.symbols, spans, self.budgets[items], text, starts, limits
        )
        matches = np.column_stack(
            [documents[alignments[:, 0]], items[alignments[:, 0]], alignments[:, 1:]]
        )
        matches = matches[np.lexsort(matches.T[::-1])]
        return matches[is_run_start(encode_tuples(matches[:, 0], matches[:, 1]))]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return a list of matches for each text, with spans as character offsets."""
        code_points, bounds = flatten_code_points(texts)
        words = tokenize_alphanumeric(code_points, bounds)
        document, item, edits, start, end = self.search(
            words.numbers(self.vocabulary), words.bounds
        ).T
        spans = (
            words.starts[start] - bounds[document],
            words.ends[end - 1] - bounds[document],
        )
        columns = [
            self.item_ids.take(item),
            *map(pa.array, (edits, np.diff(self.bounds)[item], *spans)),
        ]
        offsets = np.searchsorted(document, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, _MATCH_FIELDS)
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    rules: LeakRules = LeakRules(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add ``output_col``, an array with one entry per ``benchmark`` item (``item_id``, ``text``) found in the text.

    Each entry has ``item_id``, the word-level ``edit_distance``, ``item_words``, and the zero-based, end-exclusive
    character offsets ``span_start`` and ``span_end``. If an item matches more than once, the closest match is reported,
    with ties broken by earliest position. Items that are null or have no words never match, and duplicate items count
    once. All other items are searched regardless of length. The array is empty if the text is null or empty, or if the
    benchmark is empty.
    """
    if not 0 <= rules.max_edit_rate < 0.5:
        raise ValueError("max_edit_rate must be at least 0 and below 0.5")
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    n_shards = math.ceil(total_bytes / rules.index_bytes)
    int_fields = ", ".join(f"{name}: int" for name in _MATCH_FIELDS[1:])
    schema = f"{output_col} array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, {int_fields}>>"

    def search_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        ).toArrow()
        shard = shard.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = BenchmarkIndex.of(
            shard["item_id"].combine_chunks(), shard["text"].combine_chunks(), rules
        )
        broadcast_index = share(docs.sparkSession, index)
        return map_text_blocks(
            df,
            text,
            schema,
            lambda texts: {output_col: broadcast_index.value.matches(texts)},
        )

    if n_shards == 1:
        return search_shard(docs, 0).withColumn(output_col, sort_array(output_col))
    # Search each shard in a separate pass so that a task holds only one index, then join the hits back on a text hash.
    key = temp_column_name()
    digest = unhex(md5(sanitize_text(text)))
    passes = (
        search_shard(docs.select(text), i).select(
            digest.alias(key), explode(output_col)
        )
        for i in range(n_shards)
    )
    hits = (
        reduce(lambda acc, df: acc.union(df), passes)
        .groupBy(key)
        .agg(collect_set("col").alias(output_col))
    )
    joined = join_lookup(
        docs.drop(output_col).withColumn(key, digest), hits, [key], "left"
    )
    return joined.withColumn(
        output_col, coalesce(sort_array(output_col), array())
    ).drop(key)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a match, leaving the other rows unchanged."""
    leaks_col = temp_column_name()
    return (
        find_leaks(docs, benchmark, text, rules, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def with_item_lines(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Return ``item_id`` and ``text`` for each item, plus a row with the same ID for each line unique to that item.

    Line-level deduplication removes any line of a leaked item that also occurs elsewhere, so the remainder may no
    longer match the full item. A line is included if it has at least ``min_words`` words and appears in no item with
    different text, since shared lines are instructions or templates. Null text yields no lines.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text"))
    lines = items.withColumn("item", xxhash64("text")).withColumn(
        "text", explode(split("text", r"\r?\n"))
    )
    long_lines = lines.filter(
        regexp_count("text", lit(_WORD_PATTERN)) >= min_words
    ).groupBy("text")
    flagged = long_lines.agg(
        F.min("item_id").alias("item_id"),
        (F.min("item") == F.max("item")).alias("unique"),
    )
    return items.unionByName(flagged.filter("unique").drop("unique"))


def _build_embeddings_for_recall(
    index: BenchmarkIndex, rules: LeakRules
) -> tuple[Embedding, ...]:
    """Add embeddings until recall on perturbed items exceeds the target by one standard error in every length bin."""
    rng = np.random.default_rng(rules.seed)
    sizes = np.log2(np.minimum(np.diff(index.bounds), _TRIAL_WORDS)).astype(int)
    sampled = np.concatenate(
        [
            rng.choice(np.flatnonzero(sizes == size), _TRIALS_PER_SIZE)
            for size in distinct(sizes)
        ]
    )
    trials = [_perturb_item(index, item, rules.max_edit_rate, rng) for item in sampled]
    text = np.concatenate(trials)
    bounds = lengths_to_bounds([len(trial) for trial in trials])
    min_recall = rules.target_recall + math.sqrt(
        rules.target_recall * (1 - rules.target_recall) / _TRIALS_PER_SIZE
    )
    embeddings = []
    detected = np.zeros(len(sampled), bool)
    for seed in range(rules.seed * _MAX_EMBEDDINGS, (rules.seed + 1) * _MAX_EMBEDDINGS):
        emb = Embedding.of(
            index.symbols,
            index.bounds,
            rules.tables_per_embedding,
            rules.sampled_coordinates,
            seed,
        )
        embeddings.append(emb)
        item, start, anchor = emb.candidates(text)
        trial = np.searchsorted(bounds[:-1], anchor, "right") - 1
        is_aligned = abs(start - bounds[trial] - _TRIAL_MARGIN) <= index.budgets[item]
        detected[trial[(item == sampled[trial]) & is_aligned]] = True
        if detected.reshape(-1, _TRIALS_PER_SIZE).mean(axis=1).min() >= min(
            min_recall, 1
        ):
            return tuple(embeddings)
    raise ValueError(
        f"{_MAX_EMBEDDINGS} embeddings don't reach the target recall; sample fewer coordinates"
    )


def _perturb_item(
    index: BenchmarkIndex, item: int, edit_rate: float, rng: np.random.Generator
) -> np.ndarray:
    """Apply the maximum allowed number of random edits to an item and pad both sides with random words."""
    words = index.symbols[index.bounds[item] : index.bounds[item + 1]][
        :_TRIAL_WORDS
    ].tolist()
    n_edits = _edit_budget(len(words), edit_rate)
    random_words = rng.choice(index.symbols, n_edits + 2 * _TRIAL_MARGIN).tolist()
    for position in sorted(
        rng.choice(len(words), n_edits, replace=False), reverse=True
    ):
        new_word = random_words.pop()
        words[position : position + 1] = ([], [new_word], [new_word, words[position]])[
            rng.integers(3)
        ]
    return np.array(random_words[:_TRIAL_MARGIN] + words + random_words[_TRIAL_MARGIN:])


def _edit_budget(n_words: np.ndarray | int, edit_rate: float) -> np.ndarray:
    return np.floor(n_words * edit_rate + 1e-9).astype(np.int64)
