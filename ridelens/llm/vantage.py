"""An exact self-join of 64-bit fingerprints by Hamming distance, using a vantage-point tree (Yianilos, 1993).

Each node has a vantage point and a radius. By the triangle inequality, two fingerprints within ``max_distance`` bits
of each other differ by at most ``max_distance`` in their distance to the vantage point. The outer branch holds points
beyond the radius and the inner branch holds points up to the radius plus ``max_distance``, so every matching pair is
co-located in at least one branch.

Spark builds the top levels of the tree to partition the points into shards of bounded size; each task then builds the
subtree for its shard. Sampling is used only to choose the splits, so it affects performance but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ridelens.joins import join_lookup
from ridelens.llm.components import LINK_COLUMNS, Pairs, build_spanning_links
from ridelens.workspace import materialize, materialize_measuring

SHARD_SIZE = 1 << 17

_MIN_SHARD_SIZE = 2048
_LEAF_SIZE = 384
_VANTAGE_TRIALS = 4
_LEVELS_PER_ROUND = 10
_SAMPLE_PER_SHARD = 16_384
_MAX_BATCH_COMPARISONS = 1 << 20
# Split a node only if at most this fraction of its pairwise comparisons remains afterwards.
_MAX_SPLIT_COST_RATIO = 0.9


def find_hamming_links(
    points: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    spanning: bool = True,
) -> DataFrame:
    """Return links (``node``, ``root``) between the distinct ``point`` values that are within ``max_distance`` bits.

    By default each shard emits only the links needed to preserve its connected components, so a dense cluster produces
    no more links than it has members. With ``spanning=False`` every matching pair is returned once, larger value first.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        pairs = find_close_pairs(
            shard_points := np.sort(shard["point"].to_numpy()), max_distance
        )
        if spanning:
            return pa.table(
                build_spanning_links(
                    shard_points, (shard_points.searchsorted(pair) for pair in pairs)
                )
            )
        return pa.Table.from_batches(
            pa.record_batch(list(pair), ["node", "root"]) for pair in pairs
        )

    # Reduce the shard size if some tasks would otherwise be idle.
    points_per_task = points.count() // int(
        points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = _assign_shards(
        points, max_distance, min(shard_size, max(points_per_task, _MIN_SHARD_SIZE))
    )
    links = shards.groupBy("shard").applyInArrow(search_shard, LINK_COLUMNS)
    return links if spanning else links.distinct()


def find_close_pairs(points: np.ndarray, max_distance: int) -> Iterator[Pairs]:
    """Yield all pairs of the distinct ``points`` within ``max_distance`` bits, in batches.

    Pairs near a split boundary may be duplicated.
    """
    rng = np.random.default_rng(0)
    branches = [np.sort(points)]
    while branches:
        branch = branches.pop()
        if len(branch) > _LEAF_SIZE and (
            split := _find_best_split(branch, max_distance, rng)
        ):
            branches.extend(_split_points(branch, *split, max_distance))
            continue
        batch_size = max(1, _MAX_BATCH_COMPARISONS // len(branch))
        for start in range(0, len(branch), batch_size):
            batch = branch[start : start + batch_size]
            prefix = branch[: start + batch_size]
            rows, cols = np.divmod(
                np.flatnonzero(
                    _hamming_distances(batch[:, None], prefix) <= max_distance
                ),
                len(prefix),
            )
            below_diagonal = cols < rows + start
            yield batch[rows[below_diagonal]], prefix[cols[below_diagonal]]


def _hamming_distances(left, right) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _split_points(
    points: np.ndarray, vantage: int, radius: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _hamming_distances(points, vantage)
    return points[distances <= radius + max_distance], points[distances > radius]


def _find_best_split(
    points: np.ndarray, max_distance: int, rng: np.random.Generator
) -> tuple[int, int] | None:
    """Return the sampled vantage point and radius that minimise comparisons, or ``None`` if the saving is too small."""
    vantages = points[rng.integers(len(points), size=_VANTAGE_TRIALS)]
    counts = [
        np.bincount(_hamming_distances(points, vantage), minlength=65 + max_distance)
        for vantage in vantages
    ]
    cdf = np.cumsum(counts, axis=1) / len(points)
    cost_ratios = cdf[:, max_distance:] ** 2 + (1 - cdf[:, :65]) ** 2
    trial, radius = divmod(int(cost_ratios.argmin()), 65)
    return (
        (int(vantages[trial]), radius)
        if cost_ratios[trial, radius] <= _MAX_SPLIT_COST_RATIO
        else None
    )


def _assign_shards(points: DataFrame, max_distance: int, shard_size: int) -> DataFrame:
    """Assign each ``point`` to overlapping shards of bounded size, so that every matching pair shares a ``shard``."""

    def build_subtree(sample: pa.Table) -> pa.Table:
        """Build a shard's next tree levels. Node ``n`` has children ``2n + 1`` and ``2n + 2``; null marks a leaf."""
        rng = np.random.default_rng(0)
        n_nodes = 2**_LEVELS_PER_ROUND - 1
        threshold = max(
            1, 0.7 * shard_size * sample.num_rows / sample["size"][0].as_py()
        )
        subsets = {0: np.sort(sample["point"].to_numpy())}
        splits = [None] * n_nodes
        for node in range(n_nodes):
            if len(subsets.get(node, ())) > threshold and (
                split := _find_best_split(subsets[node], max_distance, rng)
            ):
                splits[node] = split
                subsets[2 * node + 1], subsets[2 * node + 2] = _split_points(
                    subsets[node], *split, max_distance
                )
        tree = pa.array(
            [splits],
            pa.list_(pa.struct([("vantage", pa.int64()), ("radius", pa.int32())])),
        )
        return pa.table({"shard": sample["shard"][:1], "tree": tree}).slice(
            0, int(splits[0] is not None)
        )

    # All points start in one shard. A literal shard id would be constant-folded, resulting in nested loop joins.
    sharded = points.select(xxhash64(bit_count("point") < 0).alias("shard"), "point")
    while True:
        sizes = sharded.groupBy("shard").agg(count("*").alias("size"))
        oversized, metrics = materialize_measuring(
            sizes.filter(col("size") > shard_size), shards=count("*")
        )
        if not metrics["shards"]:
            return sharded
        is_sampled = pmod(xxhash64("shard", "point"), col("size")) < _SAMPLE_PER_SHARD
        samples = (
            join_lookup(sharded, oversized, ["shard"])
            .filter(is_sampled)
            .groupBy("shard")
        )
        trees = materialize(
            samples.applyInArrow(
                build_subtree,
                "shard long, tree array<struct<vantage: long, radius: int>>",
            )
        )
        if trees.isEmpty():
            return _tile_dense_shards(
                join_lookup(sharded, oversized, ["shard"], "left"), shard_size
            )
        sharded = materialize(
            _route_to_leaves(
                join_lookup(sharded, trees, ["shard"], "left"), max_distance
            )
        )


def _route_to_leaves(points: DataFrame, max_distance: int) -> DataFrame:
    """Route each point down its shard's tree, following every branch not pruned by the triangle inequality."""
    node = col("node")
    split = get("tree", node)
    margin = bit_count(col("point").bitwiseXOR(split["vantage"])) - split["radius"]
    branches = sequence(
        2 * node + 1 + (margin > max_distance).cast("int"),
        2 * node + 1 + (margin > 0).cast("int"),
    )
    points = points.withColumn("node", lit(0))
    for _ in range(_LEVELS_PER_ROUND):
        points = points.withColumn("node", explode(coalesce(branches, array(node))))
    return points.select(
        when(node == 0, col("shard")).otherwise(xxhash64("shard", node)).alias("shard"),
        "point",
    )


def _tile_dense_shards(points: DataFrame, shard_size: int) -> DataFrame:
    """Hash-partition shards too dense for a vantage-point split into buckets, and create a shard per bucket pair."""
    n_buckets = coalesce(ceil(col("size") / shard_size), lit(1))
    bucket = pmod(xxhash64("point"), n_buckets)
    other = col("other")
    tiled = points.withColumn("other", explode(sequence(lit(0), n_buckets - 1)))
    return tiled.select(
        xxhash64("shard", least(bucket, other), greatest(bucket, other)).alias("shard"),
        "point",
    )
