"""Test quality rules against a reference implementation and on known text categories."""

import base64
import random
import re
import string
from collections import Counter

import zstandard

from ridelens.llm.compression import (
    CompressionRules,
    apply_quality_rules,
    fit_bands,
    with_text_metrics,
    narrow_bands,
)
from ridelens.llm.queries import compression_verdicts
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def random_letters(size):
    # Synthetic noise.
    rng = random.Random(size)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(size)
    )[:size]


def keyword_spam(size):
    # Synthetic spam: 30 keywords repeated in random order.
    return " ".join(
        random.Random(size).choices(random_letters(400).split()[:30], k=size)
    )[:size]


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é", " ", "\x1c", "#<", " ", " ", " ", "\n", "\r\n", "\x0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)),
    ]
    texts += [
        prose(1, 200_000),
        " ".join([prose(2, 25), prose(3, 50), prose(2, 25)]),
        "a b",
        "c a b c",
    ]
    rows_by_id = collect_by_doc_id(apply_quality_rules(documents(spark, texts)))
    assert [
        tuple(rows_by_id[n][name] for name in COUNTS) for n in range(len(texts))
    ] == [reference_counts(text or "") for text in texts]
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
    assert (rows_by_id[0].ratio, rows_by_id[0].band, rows_by_id[0].kept) == (
        None,
        None,
        False,
    )


def test_bands_keep_prose_of_any_length_and_reject_non_prose(spark):
    noise = base64.b64encode(random.Random(1).randbytes(9000)).decode()
    spaced_noise = " ".join(
        noise[start : start + 40] for start in range(0, len(noise), 40)
    )
    repetitive_text = " ".join(f"item-number-{n}-of-the-list" for n in range(500))
    cases = {
        **{prose(n_words, n_words): "prose" for n_words in (50, 200, 2000, 50_000)},
        spaced_noise: "incompressible",
        repetitive_text: "repetitive",
        f"{prose(5, 2500)} {repetitive_text}": "bad_chunks",
        f"{prose(6, 2500)} {spaced_noise}": "bad_chunks",
        f"{prose(7, 9000)} {spaced_noise[:1500]}": "prose",
    }
    rows = apply_quality_rules(documents(spark, cases)).collect()
    assert {row.text: (row.band, row.kept) for row in rows} == {
        text: (b, b == "prose") for text, b in cases.items()
    }
    assert not any(row.base_failed for row in rows)


def test_chunks_cover_entire_text(spark):
    text_bytes = prose(1, 400).encode()
    row = apply_quality_rules(documents(spark, [text_bytes.decode()])).first()
    assert 2048 < len(text_bytes) < 3072 and row.ratio == len(
        zstandard.compress(text_bytes, 3)
    ) / len(text_bytes)
    chunks = text_bytes[:1024], text_bytes[1024:2048], text_bytes[-1024:]
    assert row.chunk_ratios == [
        len(zstandard.compress(chunk, 3)) / 1024 for chunk in chunks
    ]


def test_fit_bands_adapts_to_new_domain(spark):
    logs_df = documents(
        spark,
        [
            " ".join(f"request={n * k}&status=ok" for n in range(60 * k))
            for k in range(1, 9)
        ],
    )
    assert not any(row.kept for row in apply_quality_rules(logs_df).collect())
    fitted_rules = fit_bands(logs_df)
    assert all(
        row.kept for row in apply_quality_rules(logs_df, rules=fitted_rules).collect()
    )
    assert (
        not apply_quality_rules(documents(spark, [prose(1, 500)]), rules=fitted_rules)
        .first()
        .kept
    )
    assert fit_bands(documents(spark, [None])) == CompressionRules()


def test_corpus_thresholds_keep_prose_and_reject_noise_and_spam(spark, tmp_path):
    cases = {
        prose(seed, round(60 * 1.01**seed)): "prose" for seed in (*range(400), 680)
    }
    cases |= {
        random_letters(size): "incompressible" for size in (1024, 4096, 16_384, 280_000)
    }
    cases |= {keyword_spam(size): "repetitive" for size in (2048, 4096, 16_384)}
    cases[" ".join([prose(1, 900), keyword_spam(7000), random_letters(2000)])] = (
        "bad_chunks"
    )
    documents(spark, cases).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_doc_id(compression_verdicts(spark, str(tmp_path)))
    assert not any(row.base_failed for row in rows_by_id.values())
    assert [(rows_by_id[n].band, rows_by_id[n].kept) for n in range(len(cases))] == [
        (b, b == "prose") for b in cases.values()
    ]


def test_rejects_noise_and_spam_injected_into_sample_corpus(
    spark, larger_sample, tmp_path
):
    low_quality_texts = [
        *map(random_letters, (1024, 4096, 16_384, 280_000)),
        *map(keyword_spam, (1024, 4096, 16_384)),
    ]
    corpus_df = spark.read.parquet(f"{larger_sample}/documents.parquet").select(
        "doc_id", "text"
    )
    corpus_df.union(
        documents(spark, enumerate(low_quality_texts, -len(low_quality_texts)))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    rows = compression_verdicts(spark, str(tmp_path)).filter("doc_id < 0").collect()
    assert [(row.base_failed, row.kept) for row in rows] == [(False, False)] * len(
        low_quality_texts
    )


def test_narrow_bands_is_robust_to_duplicates_spam_and_small_corpora(spark):
    texts = [prose(seed, 600) for seed in range(60)]
    docs_df = documents(spark, [*texts, *[texts[0]] * 200, *["on sale " * 500] * 400])
    rows_by_id = collect_by_doc_id(
        apply_quality_rules(docs_df, rules=narrow_bands(with_text_metrics(docs_df)))
    )
    assert [rows_by_id[n].kept for n in range(660)] == [True] * 260 + [False] * 400
    for small_corpus in ([], [None, ""], texts[:3]):
        assert (
            narrow_bands(with_text_metrics(documents(spark, small_corpus)))
            == CompressionRules()
        )


def test_keeps_high_quality_documents_in_sample_corpus(spark, sample):
    rows_by_id = collect_by_doc_id(
        compression_verdicts(spark, sample).join(
            spark.read.parquet(f"{sample}/documents.parquet"), "doc_id"
        )
    )
    assert all(
        tuple(row[name] for name in COUNTS) == reference_counts(row.text)
        for row in rows_by_id.values()
    )
    high_quality_rows = [
        rows_by_id[row.doc_id]
        for row in spark.read.parquet(f"{sample}/labels.parquet")
        .filter("quality = 1")
        .collect()
    ]
    assert all(row.kept for row in high_quality_rows if not row.base_failed)
