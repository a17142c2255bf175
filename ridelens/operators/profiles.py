"""Rider profiles: each rider's boarding counts by route, daypart and stop."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ridelens.functions.labels import DAYPARTS, DAYPART_EDGES, daypart
from ridelens.joins import join_lookup
from ridelens.layout import (
    collect_bounded,
    create_local_dataframe,
    choose_partition_count,
)
from ridelens.workspace import fingerprint, materialize_measuring

# A profile has one entry per route or stop, so the list of names must fit in memory, as a single profile does.
MAX_FEATURES = 100_000

# Converts sparse (place, n) entries, sorted by their index `place`, to a dense zero-filled array.
_DENSE_COUNTS_EXPR = """concat(
    flatten(transform(entries, (entry, i) ->
        array_append(array_repeat(0L, entry.place - coalesce(get(entries, i - 1).place, -1) - 1), entry.n))),
    array_repeat(0L, {size} - coalesce(try_element_at(entries, -1).place, -1) - 1))"""


@dataclass(frozen=True)
class RiderPoints:
    """Materialized ``(user_id, sessions, point)`` rows.

    Each point is a feature vector of counts for ``routes``, followed by counts for the dayparts.
    """

    rows: DataFrame
    routes: list[str]
    count: int
    all_equal: bool
    fingerprint: str

    @property
    def dimensions(self) -> int:
        return len(self.routes) + len(DAYPARTS)


def point_features(routes: Sequence[str]) -> list[tuple[str, str]]:
    """Return the ``(kind, name)`` of each feature in a point."""
    return [("route", route) for route in routes] + [
        ("daypart", name) for name in DAYPARTS
    ]


def distinct_values(rides: DataFrame, column: str) -> list[str]:
    """Collect the distinct routes or stops in ``column``, sorted by code point."""
    return sorted(
        row[0]
        for row in collect_bounded(
            rides.select(column).distinct(), MAX_FEATURES, f"{column} names"
        )
    )


def route_profiles(
    rides: DataFrame, routes: Sequence[str], edges: Sequence[int] = DAYPART_EDGES
) -> DataFrame:
    """Compute each rider's ``route_counts`` (in ``routes`` order), daypart counts and total ``sessions``.

    Rides on unlisted routes contribute only to the daypart counts and ``sessions``.
    """
    daypart_counts = {name: count_if(col("daypart") == name) for name in DAYPARTS}
    daypart_df = rides.withColumn("daypart", daypart(col("start_time"), edges))
    return _build_count_vectors(
        daypart_df,
        "route",
        routes,
        "route_counts",
        **daypart_counts,
        sessions=F.count("*"),
    )


def stop_profiles(rides: DataFrame, stops: Sequence[str]) -> DataFrame:
    """Compute each rider's ``stop_counts`` (in ``stops`` order), distinct stop count and most frequent stop."""
    counts = col("stop_counts")
    profiles = _build_count_vectors(
        rides, "boarding_stop", stops, "stop_counts"
    ).withColumns(
        {
            "stops_used": size(array_remove(counts, 0)),
            "place": (array_position(counts, array_max(counts)) - 1).cast("int"),
        }
    )
    return join_lookup(
        profiles, _build_index_lookup(rides, "main_stop", stops), ["place"], "left"
    ).drop("place")


def to_points(profiles: DataFrame) -> DataFrame:
    """Convert the output of :func:`route_profiles` to unscaled feature vectors."""
    return profiles.select(
        "user_id", "sessions", concat("route_counts", array(*DAYPARTS)).alias("point")
    )


def with_profile(points: RiderPoints) -> DataFrame:
    """Add ``route_counts`` and daypart columns unpacked from each point."""
    num_routes = len(points.routes)
    point = col("point")
    daypart_counts = {
        name: point[num_routes + index] for index, name in enumerate(DAYPARTS)
    }
    return points.rows.withColumns(
        {"route_counts": F.slice(point, 1, num_routes), **daypart_counts}
    )


def with_stop_counts(riders: DataFrame, stop_profiles_df: DataFrame) -> DataFrame:
    """Join ``stop_counts`` from :func:`stop_profiles`. Both sides have one row per rider, so neither is broadcast."""
    return riders.join(
        stop_profiles_df.select("user_id", "stop_counts").hint("merge"), "user_id"
    )


def rider_points(rides: DataFrame) -> RiderPoints:
    """Build rider feature vectors over all routes in ``rides``, materialized for reuse across model iterations."""
    routes = distinct_values(rides, "route")
    points_df, stats = materialize_measuring(
        to_points(route_profiles(rides, routes)),
        count=F.count("*"),
        all_equal=F.min(xxhash64("point")) == F.max(xxhash64("point")),
        fingerprint=fingerprint("user_id", "point"),
    )
    num_partitions = choose_partition_count(
        rides.sparkSession, stats["count"], fewest_rows=2_500, most_rows=500_000
    )
    return RiderPoints(points_df.coalesce(num_partitions), routes, **stats)


def expand_count_arrays(
    profiles: DataFrame, **names_by_kind: Sequence[str]
) -> DataFrame:
    """Expand each ``KIND_counts`` array into one column per name.

    Example: ``expand_count_arrays(profiles, route=routes, stop=stops)``.

    Spark column names are case-insensitive, so each is prefixed with its kind and index, as in ``stop_07_mill_st``.
    This avoids collisions between similar stop names, and between stops and routes with the same name. The original
    name is stored in the column comment.
    """

    def expand_array(kind: str) -> Iterator[Column]:
        digits = len(str(len(names_by_kind[kind])))
        for index, name in enumerate(names_by_kind[kind]):
            column = "_".join(
                [kind, f"{index:0{digits}}", *re.findall("[a-z0-9]+", name.lower())]
            )
            yield expr(f"{kind}_counts[{index}]").alias(
                column, metadata={"comment": name}
            )

    expanded_cols = {f"{kind}_counts": expand_array(kind) for kind in names_by_kind}
    return profiles.select(
        *(
            column
            for name in profiles.columns
            for column in expanded_cols.get(name, [name])
        )
    )


def _build_count_vectors(
    rides: DataFrame,
    column: str,
    values: Sequence[str],
    output_col: str,
    **counts: Column,
) -> DataFrame:
    """Build a dense array of each rider's ride counts over ``values``, plus any extra ``counts`` aggregates.

    Rides are pre-aggregated by rider and value before the shuffle, so each rider collects at most one entry per value.
    """
    entry = when(col("place").isNotNull(), struct("place", "n"))
    return (
        join_lookup(rides, _build_index_lookup(rides, column, values), [column], "left")
        .groupBy("user_id", "place")
        .agg(
            F.count("*").alias("n"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .select(
            "user_id",
            expr(_DENSE_COUNTS_EXPR.format(size=len(values))).alias(output_col),
            *counts,
        )
    )


def _build_index_lookup(
    rides: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    return create_local_dataframe(
        rides.sparkSession, enumerate(values), f"place int, {column} string"
    )
