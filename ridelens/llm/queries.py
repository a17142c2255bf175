"""Jobs that apply the text operators to stored tables. Each takes a session and the folder containing ``NAME.parquet``.

``documents`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality``; ``benchmark`` has
``item_id`` and ``text``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    crc32,
    inline,
    lower,
    lpad,
    size,
)

from ridelens.layout import spread
from ridelens.llm.chats import format_chats
from ridelens.llm.compression import (
    with_quality_verdicts,
    with_text_metrics,
    narrow_bands,
)
from ridelens.llm.decontamination import find_leaks
from ridelens.llm.language import fit_language_model, identify_language
from ridelens.llm.lattice import PieceModel
from ridelens.llm.licenses import fit_license_model, scan_licenses
from ridelens.llm.lines import dedup_lines
from ridelens.llm.quality import fit_quality_model, score_quality
from ridelens.llm.segmentation import sample_segmentations
from ridelens.llm.simhash import near_duplicate_groups
from ridelens.llm.token_counts import count_tokens
from ridelens.llm.token_tree import Vocabulary
from ridelens.workspace import materialize

QUALITY_THRESHOLD = 0.3
PIECE_MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, distributed across all cores even if the input is a single partition."""
    return spread(read(spark, folder, "documents"), "doc_id")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout split. A null id gives null and is in neither split."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model trained on the labels outside the holdout split."""
    return score_quality(docs, fit_quality_model(docs, labels.filter(~held_out())))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per benchmark item found in a document, with its edit distance and position."""
    leaks = find_leaks(documents(spark, folder), read(spark, folder, "benchmark"))
    return leaks.select("doc_id", inline("leaks"))


def compression_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression ratio and verdict, using thresholds from the whole corpus."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    chunk_cols = (
        size("chunk_ratios").alias("n_chunks"),
        "n_repetitive_chunks",
        "n_incompressible_chunks",
    )
    metrics = materialize(
        with_text_metrics(documents(spark, folder).select("doc_id", "text")).drop(
            "text"
        )
    )
    verdicts = with_quality_verdicts(metrics, narrow_bands(metrics))
    return verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "band", "ratio", *chunk_cols
    )


def sampled_segmentations(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with their inclusion scores."""
    return segment_documents(documents(spark, folder), model_file)


def segment_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Compute :func:`sampled_segmentations` for any DataFrame of documents."""
    model = PieceModel.load(model_file or get_tokenizer_path(PIECE_MODEL_FILE))
    return (
        sample_segmentations(docs.select("doc_id", "text"), model)
        .drop("text")
        .withColumn("n_pieces", size("ids"))
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML with assistant turn spans, dropping any that are a prefix of a longer one."""
    return format_chats(read(spark, folder, "conversations"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of lines that occur earlier in the corpus."""
    return dedup_lines(documents(spark, folder).select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout split."""
    model = fit_language_model(read(spark, folder, "documents").filter(~held_out()))
    predictions = identify_language(documents(spark, folder), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy"
    )


def document_token_counts(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document with its token count and the token tree used for incremental updates after edits."""
    vocabulary = Vocabulary.load(rank_file or get_tokenizer_path(RANK_FILE))
    return count_tokens(documents(spark, folder).select("doc_id", "text"), vocabulary)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and the zero-based index of its top-attention passage."""
    return with_quality_scores(
        documents(spark, folder), read(spark, folder, "labels")
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
        (array_position("attention", array_max("attention")) - 1).alias("key_passage"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint as 16 hex digits, and the smallest id and size of its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license family and the paragraphs detected as license notices."""
    model = fit_license_model(read(spark, folder, "documents"))
    return scan_licenses(documents(spark, folder), model).select(
        "doc_id", "license_family", "findings"
    )
