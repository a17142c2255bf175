"""Corpus-wide deduplication of exact and near-duplicate lines.

Lines that share a MinHash band form an LSH bucket. Two lines in a bucket are linked if the exact Jaccard similarity of
their character shingles meets the threshold, and one line is kept per connected component.

Buckets are never expanded into all pairs. Each line is first compared with its bucket's center, which connects most
near duplicates in linear time. Lines still outside the bucket's largest component are then compared with the whole
bucket, in slices of bounded size. Only pairs that are already connected are skipped, so the components match those of
an all-pairs comparison within every bucket.

Lines are identified by a 64-bit hash, and text is shuffled only for lines that share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_xor,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ridelens.joins import join_lookup
from ridelens.layout import with_columns_once
from ridelens.llm.arrays import lengths_to_bounds
from ridelens.llm.blocks import (
    document_key,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)
from ridelens.llm.buckets import find_candidate_buckets
from ridelens.llm.components import (
    LINK_COLUMNS,
    connected_components,
    build_spanning_links,
)
from ridelens.llm.minhash import LINE_BYTES, LineRules, find_similar_pairs
from ridelens.workspace import output_folder

_WHITE_SPACE = " \t\r\x0b\x0c"


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rules: LineRules = LineRules(),
) -> DataFrame:
    """Remove exact and near-duplicate lines from every text, and add ``n_removed_lines``.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Each component keeps its first line in
    the document with the smallest id (nulls last); blank lines are always kept. Every row is returned: a null text
    stays null, and a text that loses all its lines becomes empty. Rows with the same id and text count as one document
    and get the same result; rows with the same id but different texts are separate documents.
    """
    key_col = temp_column_name()
    removed_col = temp_column_name()
    lines_col = temp_column_name()
    duplicates = find_repeated_lines(docs, id_column, text, rules)
    removals = duplicates.groupBy(col("document").alias(key_col)).agg(
        collect_set("line_no").alias(removed_col)
    )
    joined = join_lookup(
        docs.withColumn(key_col, document_key(id_column, text)),
        removals,
        [key_col],
        "left",
    )
    affected_text = when(col(removed_col).isNotNull(), col(text))
    joined = with_struct_fields(
        joined, struct(split(affected_text, "\n").alias(lines_col)), [lines_col]
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), col(removed_col)
    )
    deduped_text = array_join(
        transform(retained_indices, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_columns = {
        text: coalesce(deduped_text, col(text)),
        "n_removed_lines": coalesce(array_size(removed_col), lit(0)),
    }
    return joined.withColumns(output_columns).drop(key_col, removed_col, lines_col)


def find_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    rules: LineRules = LineRules(),
) -> DataFrame:
    """Return the ``document`` key and zero-based ``line_no`` of each line that :func:`dedup_lines` removes."""
    sorted_docs = docs.select(id_column, text).sortWithinPartitions(id_column, text)
    members = _materialize(
        find_candidate_buckets(_explode_lines(sorted_docs, id_column, text), rules)
    )
    bucket_counts = members.groupBy("line").agg(count("*").alias("buckets"))
    joined = join_lookup(
        _explode_lines(docs, id_column, text), bucket_counts, ["line"], "left"
    )
    occurrences = _materialize(
        joined.withColumn("wording", when(col("buckets") > 0, col("wording")))
    )
    candidates = (
        occurrences.filter("buckets > 0")
        .select("line", "buckets", "wording")
        .distinct()
    )
    candidates = _materialize(
        candidates.withColumn("weight", octet_length("wording") + LINE_BYTES)
    )
    members = _materialize(
        members.join(candidates.drop("wording").hint("shuffle_hash"), "line")
    )
    line_texts = candidates.select("line", "wording")

    roots = connected_components(
        _link_similar_lines(_pair_with_bucket_centers(members, line_texts), rules)
    )
    second_pass_links = _link_similar_lines(
        _build_unresolved_cells(members, roots, line_texts, rules), rules
    )
    roots = connected_components(roots.union(second_pass_links))

    occurrences = _with_root(occurrences.drop("wording"), roots)
    position = struct("document", "line_no")
    components = occurrences.groupBy("root").agg(
        xxhash64(F.min(position)).alias("kept"), count("*").alias("places")
    )
    duplicates = join_lookup(
        occurrences, components.filter("places > 1").drop("places"), ["root"]
    )
    return duplicates.filter(xxhash64(position) != col("kept")).select(
        "document", "line_no"
    )


def _explode_lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    keyed = with_columns_once(
        docs.select(id_column, text),
        document=document_key(id_column, text),
        text=sanitize_text(text),
    )
    exploded = keyed.select(
        "document", posexplode_outer(split("text", "\n")).alias("line_no", "wording")
    )
    # Trimming a set of characters is linear in the line length, so only trim lines that start or end with whitespace.
    line_text = col("wording")
    needs_trim = reduce(
        or_,
        (
            line_text.startswith(char) | line_text.endswith(char)
            for char in _WHITE_SPACE
        ),
    )
    trimmed = exploded.withColumn(
        "wording",
        when(needs_trim, btrim(line_text, lit(_WHITE_SPACE))).otherwise(line_text),
    )
    return trimmed.filter(line_text != "").withColumn("line", xxhash64(line_text))


def _materialize(df: DataFrame) -> DataFrame:
    """Write to Parquet and read back. Like a checkpoint, but with compression and column pruning."""
    path = output_folder(df.sparkSession, None, "lines")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(df, roots.withColumnRenamed("node", "line"), ["line"], "left")
    return joined.withColumn("root", coalesce("root", "line"))


def _cell_entry(root_col: str, text_col: str, is_probe: Column) -> Column:
    return struct(
        col(root_col).alias("root"),
        col(text_col).alias("wording"),
        is_probe.alias("probe"),
    )


def _pair_with_bucket_centers(members: DataFrame, line_texts: DataFrame) -> DataFrame:
    """Build two-line cells pairing each line with its bucket's center, the member in the most candidate buckets.

    Both sides of the final join come directly from a shuffle, so Spark can split partitions skewed by a hot center.
    """
    rank = shiftleft("buckets", 48) + shiftrightunsigned("line", 16)
    aggs = (
        max_by("line", rank).alias("centre"),
        bit_xor("line").alias("content"),
        count("*").alias("lines"),
    )
    centers = _materialize(members.groupBy("bucket").agg(*aggs))
    # Most buckets have exactly two lines, so XOR with the center recovers the other line's hash without a join.
    two_line_pairs = centers.filter("lines = 2").selectExpr(
        "content ^ centre AS line", "centre"
    )
    large_bucket_members = join_lookup(
        members, centers.filter("lines > 2").select("bucket", "centre"), ["bucket"]
    )
    pairs = two_line_pairs.union(
        large_bucket_members.filter("line != centre").select("line", "centre")
    ).distinct()
    pairs_with_text = pairs.join(line_texts, "line").join(
        line_texts.toDF("centre", "central_wording"), "centre"
    )
    entries = _cell_entry("centre", "central_wording", lit(True)), _cell_entry(
        "line", "wording", lit(False)
    )
    return pairs_with_text.select(array(*entries).alias("cell"))


def _build_unresolved_cells(
    members: DataFrame, roots: DataFrame, line_texts: DataFrame, rules: LineRules
) -> DataFrame:
    """Build cells that compare each line outside its bucket's largest component with all other lines in the bucket."""
    members = _with_root(members, roots)
    component_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("lines"),
        F.sum("weight").alias("weight"),
        bit_xor("line").alias("content"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("lines").alias("lines"),
        bit_xor("content").alias("content"),
        F.max(struct("weight", "root"))["root"].alias("core"),
        ceil(F.max("weight") / rules.slice_bytes).alias("core_slices"),
        ceil((F.sum("weight") - F.max("weight")) / rules.slice_bytes).alias(
            "stray_slices"
        ),
    )
    # The center pass already resolved two-line buckets. Deduplicate the rest, as bands often produce identical buckets.
    unresolved = (
        bucket_stats.filter("lines > 2 AND stray_slices > 0")
        .dropDuplicates(["content"])
        .drop("lines", "content")
    )

    # Probe (non-core) slices are numbered first and paired with every slice; core slices aren't paired with each other.
    is_probe = col("root") != col("core")
    n_probe_slices = col("stray_slices")
    slice_id = when(is_probe, pmod("line", n_probe_slices)).otherwise(
        n_probe_slices + pmod("line", "core_slices")
    )
    other_ids = sequence(
        lit(0), n_probe_slices - 1 + when(is_probe, col("core_slices")).otherwise(0)
    )
    exploded = (
        join_lookup(members, unresolved, ["bucket"])
        .join(line_texts, "line")
        .withColumn("other", explode(other_ids))
    )
    keyed = exploded.withColumn(
        "meeting",
        xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other")),
    )
    return (
        keyed.groupBy("meeting")
        .agg(collect_list(_cell_entry("root", "wording", is_probe)).alias("cell"))
        .select("cell")
    )


def _link_similar_lines(cells: DataFrame, rules: LineRules) -> DataFrame:
    """Return spanning links between the roots of similar lines in each cell. There are never more links than lines."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots, line_texts, is_probe = batch["cell"].flatten().flatten()
            cell_bounds = lengths_to_bounds(batch["cell"].value_lengths().to_numpy())
            pairs = find_similar_pairs(
                line_texts, cell_bounds, is_probe.to_numpy(zero_copy_only=False), rules
            )
            yield build_spanning_links(roots.to_numpy(), pairs)

    return cells.mapInArrow(verify_candidates, LINK_COLUMNS)
