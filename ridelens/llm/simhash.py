"""Near-duplicate detection with SimHash (Charikar, 2002): fingerprints within a small Hamming distance are linked."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ridelens.joins import join_lookup
from ridelens.llm.blocks import map_text_blocks, document_key, temp_column_name
from ridelens.llm.components import connected_components
from ridelens.llm.vantage import SHARD_SIZE, find_hamming_links
from ridelens.workspace import materialize

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashRules:
    """Fingerprinting and matching settings. ``shard_size`` limits the work per task and doesn't affect the result."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_size: int = SHARD_SIZE


def with_fingerprints(
    docs: DataFrame, text: str = "text", rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in over half of the XXH64 hashes of the text's shingles.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts. A text with
    too few words forms a single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_block(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                _compute_fingerprint(raw, rules)
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    return map_text_blocks(docs, text, "fingerprint long", fingerprint_block)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rules: SimHashRules = SimHashRules(),
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``group_size`` of every row.

    A group is a connected component of linked rows, and ``component_id`` is its smallest id. Null ids sort last, so
    it is null only if all ids in the group are null. Texts without words are linked like any others.
    """
    return _group_near_duplicates(docs, id_column, text, rules).select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rules: SimHashRules = SimHashRules(),
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Identical rows are also reduced to one. If an id occurs with different texts, a hash of the text breaks the tie.
    """
    key_col = temp_column_name()
    grouped = _group_near_duplicates(docs, id_column, text, rules).filter(
        "group_size > 1"
    )
    key_counts = grouped.groupBy(
        col("document").alias(key_col), (col("document") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    keyed = docs.withColumn(key_col, document_key(id_column, text))
    deduped = join_lookup(keyed, duplicate_keys.select(key_col), [key_col], "left_anti")
    if not (retained_keys := duplicate_keys.filter("stays").select(key_col)).isEmpty():
        deduped = deduped.union(
            join_lookup(keyed, retained_keys, [key_col], "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)


def _group_near_duplicates(
    docs: DataFrame, id_column: str, text: str, rules: SimHashRules
) -> DataFrame:
    """Assign each document to its near-duplicate group.

    Texts are read once and never shuffled, and fingerprints are deduplicated before the Hamming search.
    """
    keyed = docs.select(
        document_key(id_column, text).alias("document"), col(text).alias("text")
    )
    fingerprints = materialize(with_fingerprints(keyed, "text", rules).drop("text"))
    node_aggs = F.min("document").alias("first"), count("*").alias("group_size")
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(*node_aggs)
    )
    links = find_hamming_links(
        nodes.select(col("node").alias("point")), rules.max_distance, rules.shard_size
    )
    roots = connected_components(links)
    members = roots.union(roots.select("root", "root").distinct())
    component_aggs = F.min("first").alias("first"), F.sum("group_size").alias(
        "group_size"
    )
    linked = join_lookup(
        members,
        members.join(nodes, "node").groupBy("root").agg(*component_aggs),
        ["root"],
    ).drop("root")
    group_lookup = linked.unionByName(
        nodes.filter("group_size > 1").join(members, "node", "left_anti")
    )
    labelled = join_lookup(
        fingerprints,
        group_lookup.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    singleton_defaults = {
        "first": coalesce("first", "document"),
        "group_size": coalesce("group_size", lit(1)),
    }
    return labelled.withColumns(singleton_defaults)


def _compute_fingerprint(text_bytes: bytes, rules: SimHashRules) -> int:
    words = text_bytes.lower().split()
    width = min(rules.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(rules.seed)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
