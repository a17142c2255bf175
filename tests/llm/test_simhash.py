"""Test SimHash grouping and vantage-point tree search against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ridelens.layout import create_local_dataframe
from ridelens.llm import vantage
from ridelens.llm.queries import simhash_groups
from ridelens.llm.simhash import (
    SimHashRules,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
)
from tests.support import collect_sorted_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(texts_by_id):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    )


def make_clustered_fingerprints(count, centres):
    rng = random.Random(0)
    cluster_centres = [rng.getrandbits(64) for _ in range(centres)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(count)
    )
    return np.array(
        sorted({rng.choice(cluster_centres) ^ mask for mask in flip_masks}), np.uint64
    ).view(np.int64)


def brute_force_close_pairs(points, max_distance):
    left, right = np.nonzero(
        np.bitwise_count((points[:, None] ^ points).view(np.uint64)) <= max_distance
    )
    return sorted(
        (a, b) for a, b in zip(points[left].tolist(), points[right].tolist()) if a > b
    )


@pytest.mark.parametrize("reach, centres", [(0, 500), (2, 900), (2, 1), (5, 40)])
def test_vp_tree_finds_all_pairs_within_hamming_radius(reach, centres):
    points = make_clustered_fingerprints(4000, centres)
    pairs = {
        pair
        for left, right in vantage.find_close_pairs(points, reach)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert sorted(pairs) == brute_force_close_pairs(points, reach)


@pytest.mark.parametrize(
    "points",
    [make_clustered_fingerprints(3000, 400), np.arange(64)],
    ids=["spread", "too dense to split"],
)
def test_small_overlapping_shards_preserve_all_pairs(spark, points):
    points_df = create_local_dataframe(spark, zip(points.tolist()), "point long")
    assert collect_sorted_rows(
        vantage.find_hamming_links(points_df, 2, shard_size=30, spanning=False)
    ) == brute_force_close_pairs(points, 2)


def test_dense_cluster_yields_only_spanning_edges(spark):
    edges_df = vantage.find_hamming_links(spark.range(1024).toDF("point"), 2)
    assert collect_sorted_rows(edges_df) == [(node, 0) for node in range(1, 1024)]


def test_groups_near_duplicates_transitively(spark, no_broadcasts):
    words = prose(1, 1500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\x0bwords",
        "É a b",
        "é a b",
        prose(2, 40_000),
    ]
    texts += [" ".join(words[start : start + 600]) for start in range(0, 300, 3)]
    rows = near_duplicate_groups(
        documents(spark, texts), rules=SimHashRules(shard_size=20)
    ).collect()
    expected = reference_components(dict(enumerate(texts)))
    assert (
        sorted((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows)
        == expected
    )
    assert all(
        row.group_size == sum(other.component_id == row.component_id for other in rows)
        for row in rows
    )


def test_keeps_exactly_one_row_per_group(spark):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (6, text_a.upper()),
        (6, text_b),
        (None, text_c),
        (None, text_c),
    ]
    deduped_df = drop_near_duplicates(documents(spark, [*rows, (8, None), (9, "")]))
    assert collect_sorted_rows(deduped_df) == [
        (None, text_c),
        (5, text_a),
        (6, text_b),
        (8, None),
    ]


def test_sample_corpus_groups_match_reference(spark, sample):
    texts_by_id = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(texts_by_id)
    ]
    assert (
        collect_sorted_rows(
            simhash_groups(spark, sample), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
