"""Test incremental token tree counts against a full re-encoding of the edited text."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from ridelens.layout import create_local_dataframe
from ridelens.llm.queries import document_token_counts, get_tokenizer_path
from ridelens.llm.token_counts import apply_edits, count_tokens
from ridelens.llm.token_tree import TokenTree
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose
from tests.support import collect_sorted_rows

# Fragments whose pre-tokenization depends on the surrounding text.
FRAGMENTS = [
    "the",
    "re",
    "'",
    "s",
    "ll",
    " ",
    "  ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "12",
    ".",
    ",",
    "é",
    "漢",
    "。",
    "🙂",
]


def make_edits_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id long, start long, end long, replacement string"
    )


@pytest.mark.parametrize("leaf_chars", [1, 5, 40])
def test_token_count_is_exact_after_random_edits(vocabulary, leaf_chars):
    rng = random.Random(leaf_chars)
    small_leaf_vocab = replace(vocabulary, leaf_chars=leaf_chars)

    def make_random_text(n_fragments):
        return "".join(rng.choices(FRAGMENTS, k=n_fragments))

    for _ in range(60):
        tree = TokenTree.of(
            text := make_random_text(rng.choice([0, 3, 200])), small_leaf_vocab
        )
        for _ in range(40):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 3, 500]))
            replacement = make_random_text(rng.choice([0, 1, 2, 90]))
            tree.replace(start, end, replacement, small_leaf_vocab)
            text = text[:start] + replacement + text[end:]
            assert (tree.text, tree.chars[1]) == (text, len(text))
            assert tree.tokens[1] == len(
                small_leaf_vocab.encoding.encode_ordinary(text)
            )


def test_counts_match_reference_tokenizer_including_long_character_runs(vocabulary):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=300)) for _ in range(50)] + [
        " " * 1_100_000 + "a",
        "x" * 1_100_000,
    ]
    for text in texts:
        assert TokenTree.of(text, vocabulary).tokens[1] == len(
            reference_tokenizer.encode(text, add_special_tokens=False)
        )


def test_persisted_trees_update_incrementally_across_revisions(
    spark, vocabulary, output, no_broadcasts
):
    texts = [prose(1, 100_000), *EDGE_CASE_TEXTS]
    count_tokens(documents(spark, texts), vocabulary).write.parquet(output)
    edits_df = make_edits_df(spark, [(0, 5, 9, "'s "), (0, 300_000, 300_050, None)])
    first_revision_df = apply_edits(spark.read.parquet(output), edits_df, vocabulary)
    rows_by_id = collect_by_doc_id(
        apply_edits(
            first_revision_df,
            make_edits_df(spark, [(0, 0, 0, "New"), (2, 0, 0, "filled in")]),
            vocabulary,
        )
    )
    texts[0], texts[2] = (
        f"New{texts[0][:5]}'s {texts[0][9:300_000]}{texts[0][300_050:]}",
        "filled in",
    )
    expected = [
        (text, len(vocabulary.encoding.encode_ordinary(text or ""))) for text in texts
    ]
    assert [
        (rows_by_id[n].text, rows_by_id[n].n_tokens) for n in range(len(texts))
    ] == expected
    assert (
        0 < collect_by_doc_id(first_revision_df)[0].n_encoded_chars < 1500
        and rows_by_id[3].n_encoded_chars == 0
    )


def test_invalid_and_conflicting_edits_are_rejected_and_counted(spark, vocabulary):
    counts_df = count_tokens(
        documents(spark, [(1, "0123456789"), (1, "0123456789"), (None, "alone")]),
        vocabulary,
    )
    valid_edits = [(1, 2, 5, "b"), (1, 2, 5, "b"), (1, 5, 5, "c"), (1, 10, 10, "!")]
    invalid_edits = [(1, 2, 5, "a"), (1, 2, 3, "z"), (1, 4, 6, "x")]
    invalid_edits += [(1, None, 1, "x"), (1, -1, 1, "x"), (1, 8, 7, ""), (1, 9, 11, "")]
    result_df = apply_edits(
        counts_df,
        make_edits_df(
            spark, [*valid_edits, *invalid_edits, (None, 0, 1, "x"), (7, 0, 1, "x")]
        ),
        vocabulary,
    )
    assert collect_sorted_rows(result_df, "text", "n_edits", "n_refused_edits") == [
        ("01bc56789!", 3, 7)
    ] * 2 + [("alone", 0, 0)]


def test_rebuilds_missing_or_stale_tree(spark, vocabulary):
    counts_df = count_tokens(documents(spark, ["one two", "three"]), vocabulary)
    corrupted_df = counts_df.withColumns(
        {"text": lit("a b c d"), "char_sums": expr("if(doc_id = 1, char_sums, NULL)")}
    )
    assert (
        collect_sorted_rows(
            apply_edits(corrupted_df, make_edits_df(spark, []), vocabulary),
            "n_tokens",
            "n_encoded_chars",
        )
        == [(4, 7)] * 2
    )


def test_sample_corpus_counts_match_full_encoding(spark, sample, vocabulary):
    rows = document_token_counts(spark, sample).collect()
    assert rows and all(
        row.n_tokens == len(vocabulary.encoding.encode_ordinary(row.text))
        for row in rows
    )
