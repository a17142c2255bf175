"""Test data and helpers. All texts, chat turns and benchmark items in this folder are synthetic."""

import random

from ridelens.layout import create_local_dataframe

SYLLABLES = {
    "north": "ka ri mo tu sen val dor ek lin pa su got".split(),
    "south": "ça mé lou ñi za quo ré bel chi on fa je".split(),
    "east": "жа ми ро ту сен вал дор ек лин па су гот".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "123 456",
    "a\x00b\r\n",
    "İß▁ 🙂 漢字、かな。",
    "<s> <|endoftext|>",
    "same",
    "same",
]


def prose(seed, words=120, language="north"):
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(words)
        )
        + "."
    )


def documents(spark, texts, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from plain texts using their 0-based index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def reference_connected_components(nodes, edges):
    """Compute connected components by running label propagation until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
