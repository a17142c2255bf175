"""Test cross-parsing against naive substring search, and language identification on held-out texts."""

import random

import numpy as np
import pytest

from ridelens.layout import create_local_dataframe
from ridelens.llm.automaton import SuffixAutomaton
from ridelens.llm.language import (
    LanguageSampleConfig,
    fit_language_model,
    identify_language,
)
from ridelens.llm.queries import document_languages
from tests.llm.support import SYLLABLES, documents, prose
from tests.support import collect_sorted_rows


def reference_phrase_starts(text, training_text):
    starts, start = [], 0
    while start < len(text):
        starts.append(start)
        end = start + 1
        while (
            end < len(text)
            and 0xFF not in text[start : end + 1]
            and text[start : end + 1] in training_text
        ):
            end += 1
        start = end
    return starts


def make_labelled_df(spark, rows, partitions=3):
    return create_local_dataframe(spark, rows, "lang string, text string").repartition(
        partitions
    )


@pytest.mark.parametrize("seed", range(8))
def test_phrase_starts_match_greedy_longest_match_reference(seed):
    rng = random.Random(seed)
    training_text = (
        bytes(rng.choices(b"aaabbbccd\xff"[: 4 + seed], k=rng.choice([3, 60, 1500])))
        + b"\xff"
    )
    text = (
        bytes(rng.choices(b"aaabbbccde\xff", k=2000))
        + training_text * 2
        + b"ab" * 1500
        + b"a" * 999
    )
    starts = SuffixAutomaton.of(training_text).phrase_starts(
        np.frombuffer(text, np.uint8)
    )
    assert np.flatnonzero(starts).tolist() == reference_phrase_starts(
        text, training_text
    )


def test_identifies_languages_with_imbalanced_training_data(spark):
    class_sizes = {"north": 300, "south": 2, "east": 20}
    training_rows = [
        (lang, prose(n, 60, lang))
        for lang, count in class_sizes.items()
        for n in range(count)
    ]
    training_rows += [("north", "spam spam")] * 3000 + [
        (None, "words"),
        ("void", None),
        ("void", "123"),
    ]
    cases = {
        prose(900 + n, 6, lang).upper(): lang for lang in SYLLABLES for n in range(20)
    }
    cases[f"{prose(1, 2000)} {prose(2, 100_000, 'south')}"] = "south"
    docs_df = documents(spark, cases)
    result_df, repartitioned_result_df = (
        identify_language(
            docs_df,
            fit_language_model(make_labelled_df(spark, training_rows, partitions)),
        )
        for partitions in (2, 7)
    )
    assert {row.text: row.lang_pred for row in result_df.collect()} == cases
    assert all(
        0.5 < row.score <= 1 for row in result_df.collect()
    ) and collect_sorted_rows(result_df) == collect_sorted_rows(repartitioned_result_df)


def test_handles_non_alphabetic_text_ties_and_empty_training_data(spark):
    ambiguous_training_df = make_labelled_df(
        spark, [("b", "same words"), ("a", "same words")]
    )
    docs_df = documents(spark, [None, "", "12 ?! ½", "́", "same", "漢"])
    result_df = identify_language(docs_df, fit_language_model(ambiguous_training_df))
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "doc_id", "lang_pred", "score")
    ] == [("und", 0)] * 4 + [("a", 0.5)] * 2
    untrained_result_df = identify_language(
        docs_df, fit_language_model(ambiguous_training_df.limit(0))
    )
    assert set(collect_sorted_rows(untrained_result_df, "lang_pred", "score")) == {
        ("und", 0)
    }
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            ambiguous_training_df, examples=LanguageSampleConfig(max_languages=1)
        )


def test_held_out_accuracy_on_sample_corpus(spark, larger_sample):
    ground_truth_df = spark.read.parquet(f"{larger_sample}/documents.parquet")
    held_out_rows = (
        document_languages(spark, larger_sample)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out_rows) > 150
        and np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.98
    )
