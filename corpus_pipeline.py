"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ridelens.layout import spread
from ridelens.llm import queries
from ridelens.llm.decontamination import drop_contaminated, with_item_lines
from ridelens.llm.lines import dedup_lines
from ridelens.llm.simhash import drop_near_duplicates
from ridelens.session import build_session
from ridelens.sources import files
from ridelens.workspace import output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All documents are kept if there are no training labels."""
    scored_df = queries.with_quality_scores(
        _pack_rows(docs), queries.read(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and update ``n_chars``.

    No documents are dropped. Duplicate documents become empty, so the next stage treats them as a single group.
    """
    row = col("row").withField("text", col("text"))
    has_removed_lines = col("n_removed_lines") > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(has_removed_lines, length).otherwise(col("row.n_chars"))
        )
    return dedup_lines(_pack_rows(docs)).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash group, using three-word shingles and a maximum Hamming distance of 2."""
    return drop_near_duplicates(spread(docs, "doc_id"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark item, or of its remainder after line dedup."""
    return drop_contaminated(
        spread(docs, "doc_id"),
        with_item_lines(queries.read(spark, sf_dir, "benchmark")),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's distinct sampled SentencePiece segmentations, validated by round-trip decoding."""
    return queries.segment_documents(spread(docs, "doc_id"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    Results are written to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Pass the
    ``output`` of an interrupted run to resume after its last completed stage.
    """
    out_dir = output_folder(spark, output, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.list_committed_folders(spark, f"{out_dir}/{name}"):
            attempt = len(files.glob_paths(spark, f"{out_dir}/{name}/*"))
            stage(spark, docs, sf_dir).write.parquet(
                f"{out_dir}/{name}/attempt-{attempt}"
            )
        docs = spark.read.parquet(
            f"{out_dir}/{name}/{files.list_committed_folders(spark, f'{out_dir}/{name}')[0]}"
        )
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the original row in a struct to avoid collisions with operator output columns."""
    return spread(docs, "doc_id").select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="where to store the result of every stage"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.input, options.output)
