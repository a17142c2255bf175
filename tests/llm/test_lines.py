"""Test line deduplication against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.lines import dedup_lines
from ridelens.llm.minhash import LineRules, compute_band_keys
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    prose,
    reference_connected_components,
)
from tests.support import collect_sorted_rows


def shingles(line):
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def add_typos(line, count, rng):
    """Replace `count` randomly chosen characters in the line with digits."""
    chars = list(line)
    for position in rng.sample(range(len(line)), count):
        chars[position] = rng.choice("0123456789")
    return "".join(chars)


def reference_dedup(texts, rules):
    """Link lines that share an LSH band and meet the Jaccard threshold, then keep the first line of each component."""
    lines = list(dict.fromkeys(line for text in texts for line in text.split("\n")))
    shingle_sets = list(map(shingles, lines))
    band_keys = list(map(set, compute_band_keys(pa.array(lines), rules).tolist()))
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= rules.threshold
    ]
    edges = [(a, b) for a, b in similar_pairs if band_keys[a] & band_keys[b]]
    assert len(edges) >= 0.99 * len(similar_pairs)
    component_by_line = dict(
        zip(lines, reference_connected_components(range(len(lines)), edges).values())
    )
    seen_components = set()
    deduped_docs = []
    for text in texts:
        deduped_docs.append([])
        for line in text.split("\n"):
            if component_by_line[line] not in seen_components:
                seen_components.add(component_by_line[line])
                deduped_docs[-1].append(line)
    return ["\n".join(doc_lines) for doc_lines in deduped_docs]


def make_near_duplicate_texts():
    """Build texts with borderline near-duplicate lines, transitive chains with dissimilar ends, and exact duplicates."""
    rng, lines = random.Random(0), [prose(n, 20) for n in range(60)]
    lines += [add_typos(lines[n % 3], rng.randint(1, 5), rng) for n in range(450)]
    for start in (10, 11):
        lines.append(lines[start])
        for _ in range(25):
            lines.append(add_typos(lines[-1], 2, rng))
    lines += rng.choices(lines, k=100) + ["tiny", "tiny", "tin"]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


def test_lsh_banding_matches_theoretical_recall():
    rng, rules = random.Random(0), LineRules()
    pairs = [
        (line := prose(n, 30), add_typos(line, 3 + n % 9, rng)) for n in range(3000)
    ]
    similarity = np.array(
        [jaccard(shingles(left), shingles(right)) for left, right in pairs]
    )
    left_keys, right_keys = (
        compute_band_keys(pa.array(side), rules) for side in zip(*pairs)
    )
    is_candidate = (left_keys == right_keys).any(axis=1)
    assert rules.recall(0.8) > 0.99 and is_candidate[similarity >= 0.8].mean() > 0.99
    assert is_candidate.mean() == pytest.approx(
        rules.recall(similarity).mean(), abs=0.03
    )


def test_keeps_one_line_per_component(spark):
    texts = make_near_duplicate_texts()
    rows_by_id = collect_by_doc_id(dedup_lines(documents(spark, texts)))
    assert [rows_by_id[n].text for n in range(len(texts))] == reference_dedup(
        texts, LineRules()
    )


def test_bucket_slicing_and_shuffle_joins_preserve_results(spark, no_broadcasts):
    texts = make_near_duplicate_texts()
    rules = LineRules(slice_bytes=4000)
    rows_by_id = collect_by_doc_id(
        dedup_lines(documents(spark, texts, partitions=11), rules=rules)
    )
    assert [rows_by_id[n].text for n in range(len(texts))] == reference_dedup(
        texts, rules
    )


def test_handles_nulls_blank_lines_ties_and_duplicate_rows(spark):
    long_line = prose(1, 40_000)
    repetitive_text = "\n".join([long_line, *["again"] * 30_000, f"{long_line}!"])
    rows = [
        (None, "own\nshared"),
        (1, "a\n\n \nshared\r\n  shared"),
        (2, "twin"),
        (2, "twin"),
        (3, "twin"),
        (4, None),
    ]
    rows += [
        (5, ""),
        (6, "abcdefgh"),
        (7, "abcdefghi"),
        (8, "abcdefgX"),
        (9, repetitive_text),
        (10, "p"),
        (10, "q"),
    ]
    assert collect_sorted_rows(dedup_lines(documents(spark, rows))) == [
        (None, "own", 1),
        (1, "a\n\n \nshared\r", 1),
        *[(2, "twin", 0)] * 2,
        (3, "", 1),
        (4, None, 0),
        (5, "", 0),
        (6, "abcdefgh", 0),
        (7, "", 1),
        (8, "abcdefgX", 0),
        (9, f"{long_line}\nagain", 30_000),
        (10, "p", 0),
        (10, "q", 0),
    ]
