"""Test benchmark leak detection against brute-force edit distance over all item-document pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ridelens.layout import create_local_dataframe
from ridelens.llm import cgk
from ridelens.llm.decontamination import (
    BenchmarkIndex,
    LeakRules,
    drop_contaminated,
    find_leaks,
    with_item_lines,
)
from ridelens.llm.queries import benchmark_leaks
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def min_word_edit_distance(item_words, text_words, anywhere=True):
    """Return the item's word edit distance to the closest text span, or to the whole text if `anywhere` is False."""
    row = [0] * (len(text_words) + 1) if anywhere else list(range(len(text_words) + 1))
    for i, item_word in enumerate(item_words, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text_words):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def corrupt_text(text, n_edits, rng):
    """Apply random word deletions, substitutions and insertions to the text."""
    words = text.split()
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], ["oops"], ["oops", words[position]]]
        )
    return " ".join(words)


def test_cgk_embedding_maps_small_edit_distance_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    original, unrelated = rng.integers(1, 1000, (2, 400))
    shifted = np.delete(original, 3)

    def normalized_hamming_distance(other, seed):
        left, right = (
            text[cgk.embed(text, np.array([0, len(text)]), seed)[0]][:600]
            for text in (original, other)
        )
        return np.mean(left != right)

    assert np.mean(original[:-1] != shifted) > 0.98
    assert (
        np.median([normalized_hamming_distance(shifted, seed) for seed in range(21)])
        < 0.05
    )
    assert (
        min(normalized_hamming_distance(unrelated, seed) for seed in range(21)) > 0.95
    )


@pytest.mark.parametrize("rate", [0.1, 0.25])
def test_recall_meets_target_and_edit_distances_are_exact(rate):
    rng = random.Random(1)
    items = [prose(n, rng.choice([10, 20, 40, 90])) for n in range(60)]
    leak_specs = [(n % 60, int(rate * len(items[n % 60].split()))) for n in range(360)]
    corrupted_items = [
        corrupt_text(items[item_id], max_edits, rng)
        for item_id, max_edits in leak_specs
    ]
    texts = [
        f"{prose(100 + n, 15)} {leak} {prose(-n - 900, 15)}"
        for n, leak in enumerate(corrupted_items)
    ]
    index = BenchmarkIndex.of(
        pa.array(range(60)), pa.array(items), LeakRules(max_edit_rate=rate)
    )
    matches_per_doc = index.matches(pa.array(texts)).to_pylist()
    assert np.mean([len(matches) for matches in matches_per_doc]) >= 0.95
    for text, (item_id, max_edits), matches in zip(texts, leak_specs, matches_per_doc):
        for match in matches:
            span = tokenize_words(text[match["span_start"] : match["span_end"]])
            assert match["item_id"] == item_id and match["edit_distance"] <= max_edits
            assert match["edit_distance"] == min_word_edit_distance(
                tokenize_words(items[item_id]), tokenize_words(text)
            )
            assert match["edit_distance"] == min_word_edit_distance(
                tokenize_words(items[item_id]), span, anywhere=False
            )


def test_finds_verbatim_items_of_any_length():
    items = [
        " ".join(f"w{size}x{n}" for n in range(size))
        for size in [*range(1, 40), 300, 2000]
    ] + ["ha " * 30]
    index = BenchmarkIndex.of(pa.array(range(len(items))), pa.array(items), LeakRules())
    for template in ("{}", "before {}", "{} after"):
        matches_per_doc = index.matches(
            pa.array([template.format(item) for item in items])
        ).to_pylist()
        assert [
            [(m["item_id"], m["edit_distance"]) for m in matches]
            for matches in matches_per_doc
        ] == [[(n, 0)] for n in range(42)]


def test_finds_leaks_regardless_of_case_position_and_script(spark):
    first_item = prose(1, 30)
    second_item = prose(2, 30)
    han_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往"
    words = first_item.split()
    texts = [
        f"{prose(3, 100_000)}\n{first_item}",
        f"{second_item} … {', '.join(words).upper()}",
        " ".join(words[:15]),
        " ".join(words[15:]),
        " ".join("oops" if n % 7 == 3 else word for n, word in enumerate(words)),
        f"前言{han_item[:9]}错{han_item[10:]}后记",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts, partitions=1)
    benchmark_df = benchmark(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (2, second_item),
            (None, han_item),
            (4, None),
            (5, "?!"),
        ],
    )
    for rules in (LeakRules(), LeakRules(index_bytes=700)):
        rows_by_id = collect_by_doc_id(find_leaks(docs_df, benchmark_df, rules=rules))
        leaks = {
            n: [leak.item_id for leak in row.leaks]
            for n, row in rows_by_id.items()
            if row.leaks
        }
        assert leaks == {0: [1], 1: [1, 2], 5: [None]} and len(rows_by_id) == len(texts)
        assert (
            texts[0][
                rows_by_id[0].leaks[0].span_start : rows_by_id[0].leaks[0].span_end
            ]
            == first_item[:-1]
        )
    assert set(collect_by_doc_id(drop_contaminated(docs_df, benchmark_df))) == set(
        rows_by_id
    ) - set(leaks)
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(texts)


def test_single_item_line_counts_as_leak_unless_short_or_shared(spark):
    instruction = prose(1, 12)
    question = prose(2, 30)
    answer = prose(3, 8)
    short_line = prose(4, 7)
    first_item = "\r\n".join([instruction, question, short_line, answer])
    second_item = f"{instruction}\n天地玄黄宇宙洪荒日月"
    benchmark_df = benchmark(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (2, first_item),
            (None, second_item),
            (4, None),
            (5, "\n"),
        ],
    )
    leaked_lines = [
        question,
        corrupt_text(question, 1, random.Random(0)),
        answer,
        "天地玄黄宇宙洪荒日月",
    ]
    texts = [
        *(
            f"{prose(5)} {line} {prose(6)}"
            for line in [*leaked_lines, short_line, instruction]
        ),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts)
    assert drop_contaminated(docs_df, benchmark_df).count() == len(texts)
    assert set(
        collect_by_doc_id(drop_contaminated(docs_df, with_item_lines(benchmark_df)))
    ) == set(range(len(leaked_lines), len(texts)))
    assert with_item_lines(benchmark(spark, [])).isEmpty()


def test_sample_corpus_leaks_match_brute_force(spark, sample):
    words_by_item, words_by_doc = (
        {
            row[0]: tokenize_words(row.text)
            for row in spark.read.parquet(f"{sample}/{table_name}.parquet").collect()
        }
        for table_name in ("benchmark", "documents")
    )
    expected = {
        (doc_id, item_id, distance)
        for doc_id, doc_words in words_by_doc.items()
        for item_id, item_words in words_by_item.items()
        if len(set(item_words).difference(doc_words)) <= len(item_words) // 10
        and (distance := min_word_edit_distance(item_words, doc_words))
        <= len(item_words) // 10
    }
    assert (
        expected
        and {row[:3] for row in benchmark_leaks(spark, sample).collect()} == expected
    )
