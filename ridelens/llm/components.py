"""Distributed union-find for the connected components of a graph given as an edge list of integer node IDs.

Each iteration runs a local union-find per partition, followed by pointer jumping, which repoints each edge to its
grandparent. These are the small-star and large-star steps of Kiveris et al. (2014), with small-star extended from one
node to a whole partition, so the iteration count grows with the logarithm of component size rather than with diameter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from ridelens.joins import join_lookup
from ridelens.layout import choose_partition_count
from ridelens.workspace import materialize, materialize_measuring

LINK_COLUMNS = "node long, root long"
LINKS_PER_TASK = 1_000_000

Pairs = tuple[np.ndarray, np.ndarray]


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two integer columns; nulls, duplicates and self-loops are ignored. Each iteration
    uses all cores, with at most about ``links_per_task`` edges per task. To avoid skew from high-degree nodes, the
    first iteration distributes edges evenly and reduces them to one per node per task. Later iterations partition by
    the larger endpoint.
    """
    left, right = (col(name).cast("long") for name in ("left", "right"))
    edges = (
        links.toDF("left", "right")
        .filter(left != right)
        .select(greatest(left, right), least(left, right))
    )
    forest, metrics = materialize_measuring(
        edges.toDF("node", "root"), links=count("*")
    )
    partition_keys = ["node", "root"]
    while metrics["links"]:
        n_partitions = choose_partition_count(
            links.sparkSession, metrics["links"], 1, links_per_task
        )
        partitioned = forest.repartition(n_partitions, *partition_keys)
        partition_keys = ["node"]
        merged = materialize(partitioned.mapInArrow(_unite_task, LINK_COLUMNS))
        forest, metrics = materialize_measuring(
            _jump_pointers(merged), links=count("*"), moved=count_if("moved")
        )
        forest = forest.drop("moved")
        if (
            not metrics["moved"]
            and merged.groupBy("node").count().filter("count > 1").isEmpty()
        ):
            break
    return forest


def build_spanning_links(nodes: np.ndarray, pairs: Iterable[Pairs]) -> pa.RecordBatch:
    """Run union-find on pairs of indices into ``nodes``, linking each node to the smallest one in its component.

    Memory usage scales with the number of nodes, not the total number of pairs.
    """
    nodes, inverse = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(nodes))
    for pair_batch in pairs:
        left, right = (parent.take(inverse.take(indices)) for indices in pair_batch)
        while (disjoint := left != right).any():
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent.take(parent), parent):
                parent = grandparent
            left = parent.take(left)
            right = parent.take(right)
    non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[non_root], nodes[parent[non_root]]], names=["node", "root"]
    )


def _unite_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if links := [np.column_stack([batch["node"], batch["root"]]) for batch in batches]:
        endpoints = np.concatenate(links).ravel()
        yield build_spanning_links(
            endpoints,
            [(np.arange(0, len(endpoints), 2), np.arange(1, len(endpoints), 2))],
        )


def _jump_pointers(forest: DataFrame) -> DataFrame:
    parents = (
        forest.groupBy("node")
        .agg(F.min("root").alias("above"))
        .withColumnRenamed("node", "root")
    )
    joined = join_lookup(forest, parents, ["root"], "left")
    return joined.select(
        "node",
        coalesce("above", "root").alias("root"),
        col("above").isNotNull().alias("moved"),
    )
