"""Exact token counts that are updated incrementally after edits, without re-encoding whole documents.

:func:`count_tokens` adds a segment tree to each document as two array columns, which can be stored with the text.
:func:`apply_edits` takes such a table and a table of edits (e.g. redactions) and returns the updated table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, sort_array, struct

from ridelens.joins import join_lookup
from ridelens.llm.blocks import map_text_blocks, share, sanitize_text, temp_column_name
from ridelens.llm.token_tree import TokenTree, Vocabulary

_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the segment tree columns ``char_sums`` and ``token_sums``.

    Null or empty text has zero tokens. Special token strings are encoded as ordinary text.
    """
    shared_vocab = share(docs.sparkSession, vocabulary)

    def count_batch(texts: pa.Array) -> dict:
        return _trees_to_columns(
            [TokenTree.of(text, shared_vocab.value) for text in texts.to_pylist()]
        )

    return map_text_blocks(docs, text_column, _TREE_SCHEMA, count_batch)


def apply_edits(
    docs: DataFrame,
    edits: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Update each row's text, token count and tree, and add ``n_edits``, ``n_refused_edits`` and ``n_encoded_chars``.

    Each edit has a document id and a ``replacement`` for the character range ``[start, end)``; null deletes the range.
    Offsets are zero-based and refer to the text before any edits, so apply each later revision in a separate call.
    Identical edits are deduplicated. An edit is rejected if an offset is null or out of bounds, if it overlaps an edit
    that starts earlier, or if another edit with the same start has a greater ``(end, replacement)``. This leaves at
    most one edit per offset, which bounds the number of edits per document before the join with the text.

    Edits apply to every row with a matching id; unmatched edits are ignored. Null text stays null unless it is edited.
    A row is fully re-encoded if its tree is null or doesn't match the length of its text.
    """
    shared_vocab = share(docs.sparkSession, vocabulary)
    patch_col = temp_column_name()
    edited_col = temp_column_name()

    def patch_batch(*columns: pa.Array) -> dict:
        rows = zip(*(column.to_pylist() for column in columns))
        trees, n_applied, n_rejected, n_encoded = zip(
            *(_apply_patch(*row, shared_vocab.value) for row in rows)
        )
        edited_texts = [
            tree.text if count else None for tree, count in zip(trees, n_applied)
        ]
        metrics = {
            "n_edits": n_applied,
            "n_refused_edits": n_rejected,
            "n_encoded_chars": n_encoded,
        }
        return {**_trees_to_columns(trees), **metrics, edited_col: edited_texts}

    patches = _build_patches(edits, id_column).withColumnRenamed("patch", patch_col)
    joined = join_lookup(docs, patches, [id_column], "left").select(
        docs["*"], patch_col
    )
    schema = f"{_TREE_SCHEMA}, n_edits long, n_refused_edits long, n_encoded_chars long, {edited_col} string"
    patched = map_text_blocks(
        joined,
        text_column,
        schema,
        patch_batch,
        col("char_sums"),
        col("token_sums"),
        col(patch_col),
    )
    return patched.withColumn(text_column, coalesce(edited_col, text_column)).drop(
        patch_col, edited_col
    )


def _build_patches(edits: DataFrame, id_column: str) -> DataFrame:
    """Build a sorted array per document with the highest-priority edit and distinct edit count at each start offset."""
    span = col("start").cast("long"), col("end").cast("long")
    deduped = edits.select(
        col(id_column).alias("id"), *span, sanitize_text("replacement").alias("new")
    ).distinct()
    top_edit = F.max(struct("end", "new")).alias("edit")
    top_edits = deduped.groupBy("id", "start").agg(
        top_edit, F.count("*").alias("rivals")
    )
    patch = sort_array(collect_list(struct("start", "edit.end", "edit.new", "rivals")))
    return (
        top_edits.groupBy("id")
        .agg(patch.alias("patch"))
        .withColumnRenamed("id", id_column)
    )


def _apply_patch(
    text: str,
    chars: list | None,
    tokens: list | None,
    patch: list | None,
    vocabulary: Vocabulary,
) -> tuple[TokenTree, int, int, int]:
    is_valid = bool(chars and tokens) and chars[1:2] == [len(text)]
    tree, n_encoded = (
        (TokenTree(text, chars, tokens), 0)
        if is_valid
        else (TokenTree.of(text, vocabulary), len(text))
    )
    accepted, prev_end = [], 0
    for edit in patch or ():
        if None not in (edit["start"], edit["end"]) and prev_end <= edit[
            "start"
        ] <= edit["end"] <= len(text):
            accepted.append(edit)
            prev_end = edit["end"]
    for edit in reversed(accepted):
        n_encoded += tree.replace(edit["start"], edit["end"], edit["new"], vocabulary)
    return (
        tree,
        len(accepted),
        sum(edit["rivals"] for edit in patch or ()) - len(accepted),
        n_encoded,
    )


def _trees_to_columns(trees: list[TokenTree]) -> dict:
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
    }
