"""Test segmentation sampling against exhaustive enumeration of small lattices, and round trips with a real model."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.layout import create_local_dataframe
from ridelens.llm import queries
from ridelens.llm.lattice import PieceModel
from ridelens.llm.segmentation import (
    SamplingConfig,
    decode_pieces,
    sample_segmentations,
    segment_block,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows

PIECES = dict(enumerate([b"a", b"b", b" ", b"ab", b"ba", b"aba", b" a", b" ab"], 256))
SCORES = np.array([0] * 256 + [-1.0, -1.5, -0.5, -2.0, -3.0, -2.5, -1.0, -4.0])
TOY_MODEL = PieceModel.of(PIECES, SCORES, list(range(256)), b" ")


def compute_segmentation_probabilities(text, alpha):
    """Return the probability of every segmentation under the toy model."""

    def enumerate_segmentations(suffix):
        prefix_matches = [
            (piece_id, suffix[len(piece) :])
            for piece_id, piece in PIECES.items()
            if suffix.startswith(piece)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, remainder in prefix_matches
                for tail in enumerate_segmentations(remainder)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * SCORES[list(ids)].sum())
        for ids in enumerate_segmentations(b" " + text.encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def sampled(texts, model, config):
    return segment_block(
        pa.array(texts, pa.string()), np.arange(len(texts)), model, config
    ).to_pylist()


def test_requesting_excess_samples_returns_each_segmentation_once():
    expected, (samples,) = compute_segmentation_probabilities("abab aba", 0.7), sampled(
        ["abab aba"], TOY_MODEL, SamplingConfig(500, 0.7)
    )
    assert len(samples) == len(expected)
    assert {
        tuple(s["ids"]): math.exp(s["log_probability"]) for s in samples
    } == pytest.approx(expected)
    assert all(s["log_inclusion"] == 0 for s in samples)
    scores = [s["perturbed_score"] for s in samples]
    assert scores == sorted(scores, reverse=True)


def test_samples_without_replacement_and_weighted_estimates_are_unbiased():
    probabilities = compute_segmentation_probabilities("aba ab", 1.0)
    n_trials = 12_000
    draws = sampled(["aba ab"] * n_trials, TOY_MODEL, SamplingConfig(3, 1.0))
    first_draw_counts, second_draw_counts = (
        Counter(tuple(samples[n]["ids"]) for samples in draws) for n in (0, 1)
    )
    estimates = Counter()
    for sample in (sample for samples in draws for sample in samples):
        estimates[tuple(sample["ids"])] += (
            math.exp(sample["log_probability"] - sample["log_inclusion"]) / n_trials
        )
    for ids, prob in probabilities.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probabilities.items()
            if first_ids != ids
        )
        assert first_draw_counts[ids] / n_trials == pytest.approx(
            prob, abs=4 * math.sqrt(prob / n_trials)
        )
        assert second_draw_counts[ids] / n_trials == pytest.approx(
            second_draw_prob, abs=4 * math.sqrt(second_draw_prob / n_trials)
        )
        assert estimates[ids] == pytest.approx(prob, abs=4 * math.sqrt(prob / n_trials))


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text() | st.text("the ▁\n"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(piece_model, texts):
    for samples in sampled(texts, piece_model, SamplingConfig(4)):
        assert all(sample["round_trip"] for sample in samples)
        assert len({tuple(sample["ids"]) for sample in samples}) == len(samples)


def test_samples_are_distinct_and_decodable_by_sentencepiece(spark, piece_model):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "  two   spaces ",
        prose(1, 60_000),
        "a" * 3000,
        "1234567890" * 300,
    ]
    rows = decode_pieces(
        sample_segmentations(
            documents(spark, texts), piece_model, sampling=SamplingConfig(3)
        ),
        piece_model,
    )
    rows = rows.collect()
    assert all(
        row.round_trip
        and row.decoded == reference_tokenizer.decode(row.ids) == (row.text or "")
        for row in rows
        if row.ids
    )
    assert len({(row.doc_id, tuple(row.ids)) for row in rows}) == len(rows)
    sample_counts = Counter(row.doc_id for row in rows)
    assert [
        sample_counts[texts.index(text)] for text in (None, "", "x", *texts[-3:])
    ] == [1, 1, 2, 3, 3, 1]
    assert [(row.decoded, row.log_inclusion) for row in rows if not row.ids] == [
        ("", 0)
    ] * 2


def test_samples_depend_on_key_not_partitioning(spark, piece_model):
    rows = [(n % 20 or None, prose(n % 10)) for n in range(40)]
    result_df, repartitioned_result_df = (
        sample_segmentations(documents(spark, rows, partitions), piece_model)
        for partitions in (1, 7)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        repartitioned_result_df
    )
    assert result_df.select("ids").distinct().count() == 20 * SamplingConfig().samples


def test_decoding_skips_special_and_invalid_token_ids(spark, piece_model):
    hello_ids = sampled(["hello"], piece_model, SamplingConfig(1))[0][0]["ids"]
    lead_byte_id = int(piece_model.byte_ids[0xC3])
    id_sequences = [None, [], [1, *hello_ids, None, -4, 10**6, 2], [lead_byte_id]]
    ids_df = create_local_dataframe(
        spark, enumerate(id_sequences), "n int, ids array<int>"
    )
    assert collect_sorted_rows(
        decode_pieces(ids_df, piece_model), "n", "decoded"
    ) == list(enumerate([None, "", "hello", "�"]))
