"""Contract tests for document operators: each must accept empty tables and extra columns with any name."""

import pytest
from pyspark.sql.functions import lit

from ridelens.layout import create_local_dataframe
from ridelens.llm import (
    compression,
    decontamination,
    language,
    licenses,
    lines,
    quality,
    segmentation,
    simhash,
)
from ridelens.llm.token_counts import apply_edits, count_tokens
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """score attention kept band ratio leaks ids sample_no fingerprint component_id n_removed_lines
    n_tokens findings lang_pred document line root node first draw id patch start language count""".split()


@pytest.fixture
def operators(spark, piece_model, vocabulary):
    benchmark_df = create_local_dataframe(
        spark, [(1, prose(1, 20)[:-1])], "item_id long, text string"
    )
    labels_df = create_local_dataframe(
        spark, [(0, 1), (2, 0)], "doc_id long, quality int"
    )
    edits_df = create_local_dataframe(
        spark, [(0, 0, 1, "x")], "doc_id long, start long, end long, replacement string"
    )
    quality_config = quality.QualityTrainingConfig(steps=5)
    license_config = licenses.LicenseTrainingConfig(steps=5, examples_per_class=12)
    return {
        "leaks": lambda df: decontamination.find_leaks(df, benchmark_df),
        "rules": compression.apply_quality_rules,
        "pieces": lambda df: segmentation.sample_segmentations(df, piece_model),
        "lines": lines.dedup_lines,
        "language": lambda df: language.identify_language(
            df, language.fit_language_model(df, label="doc_id")
        ),
        "tokens": lambda df: apply_edits(
            count_tokens(df, vocabulary), edits_df, vocabulary
        ),
        "quality": lambda df: quality.score_quality(
            df, quality.fit_quality_model(df, labels_df, training=quality_config)
        ),
        "copies": simhash.drop_near_duplicates,
        "licenses": lambda df: licenses.scan_licenses(
            df, licenses.fit_license_model(df, training=license_config)
        ),
    }


@pytest.mark.parametrize(
    "name", "leaks rules pieces lines language tokens quality copies licenses".split()
)
def test_handles_column_name_collisions_and_empty_tables(spark, operators, name):
    operator = operators[name]
    docs_df = documents(spark, [prose(1), prose(1), prose(2), None])
    baseline_df = operator(docs_df)
    extra_columns = [
        *(column.upper() for column in CONFLICTING_COLUMN_NAMES),
        "with.dot",
    ]
    result_df = operator(
        docs_df.select("*", *(lit("mine").alias(column) for column in extra_columns))
    )
    assert collect_sorted_rows(result_df, *baseline_df.columns) == collect_sorted_rows(
        baseline_df
    )
    passthrough_df = result_df.drop(*baseline_df.columns)
    assert passthrough_df.columns == [
        column for column in extra_columns if column.lower() not in baseline_df.columns
    ]
    assert set(passthrough_df.first()) == {"mine"}
    empty_result_df = operator(docs_df.limit(0))
    assert (
        empty_result_df.dtypes == baseline_df.dtypes and empty_result_df.collect() == []
    )
