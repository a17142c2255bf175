"""Test that the corpus pipeline applies each stage's filter and resumes interrupted runs."""

from pathlib import Path

import corpus_pipeline
from ridelens.layout import create_local_dataframe
from ridelens.llm.segmentation import decode_pieces
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows, list_data_files

COLUMNS = {
    "documents": "doc_id long, text string, lang string, score string, n_chars long, n_removed_lines string, row int",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def corpus(spark, folder, **rows_by_table):
    for table_name, schema in COLUMNS.items():
        create_local_dataframe(
            spark, rows_by_table.get(table_name, []), schema
        ).write.parquet(f"{folder}/{table_name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_content(spark, tmp_path, output, piece_model):
    # Documents 40 to 60 are synthetic low-quality text.
    texts = {
        n: prose(n) if n < 40 else "$$$ ".join(prose(n).upper().split())
        for n in range(61)
    }
    benchmark_item = prose(100, 30)
    words = texts[3].split()
    texts |= {
        61: texts[1],
        62: f"{prose(62)}\n{texts[2]}!",
        64: f"{prose(64)} {benchmark_item}",
        65: texts[4],
        None: prose(65),
    }
    texts[63] = "\n".join(" ".join(words[start : start + 40]) for start in (0, 40, 80))
    rows = [(n, text, None, "mine", len(text), "mine", 7) for n, text in texts.items()]
    labels = [(n, int(n < 40)) for n in range(60)]
    input_dir = corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[0]],
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )

    encoded_df = corpus_pipeline.run(spark, input_dir, output)
    remaining_ids = set(texts)
    dropped_ids_by_stage = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{output}/{stage_name}/attempt-0")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        )
        dropped_ids_by_stage.append(
            remaining_ids
            - (remaining_ids := {row.doc_id for row in stage_df.collect()})
        )
    assert dropped_ids_by_stage == [set(range(40, 61)), set(), {63, 65}, {64}]
    texts |= {61: "", 62: prose(62)}
    expected_ids = [None, *range(40), 61, 62]
    assert collect_sorted_rows(stage_df) == [
        (n, texts[n], None, "mine", len(texts[n]), "mine", 7) for n in expected_ids
    ]
    decoded_df = (
        decode_pieces(encoded_df, piece_model).select("doc_id", "decoded").distinct()
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        stage_df, "doc_id", "text"
    )

    existing_files = list_data_files(output)
    expected = collect_sorted_rows(encoded_df)
    Path(output, "sentencepiece_encoding/attempt-0/_SUCCESS").unlink()
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, input_dir, output)) == expected
    )
    assert {
        str(Path(path).parent) for path in list_data_files(output) - existing_files
    } == {"sentencepiece_encoding/attempt-1"}


def test_detects_leak_after_line_dedup_removes_middle_line(spark, tmp_path):
    first = prose(1, 12)
    middle = prose(2, 30)
    last = prose(3, 5)
    input_dir = corpus(spark, tmp_path, benchmark=[(1, f"{first}\n{middle}\n{last}")])
    docs_df = documents(
        spark, [f"{prose(4)} {first}\n{last} {prose(5)}", f"{prose(6)} {last}"]
    )
    assert collect_sorted_rows(
        corpus_pipeline.remove_benchmark_leaks(spark, docs_df, input_dir), "doc_id"
    ) == [(1,)]


def test_handles_empty_tables_and_empty_texts(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path / "empty")).collect() == []
    rows = [(n, text, *[None] * 5) for n, text in enumerate([None, "", " \n", "word"])]
    encoded_df = corpus_pipeline.run(
        spark, corpus(spark, tmp_path / "blank", documents=rows)
    )
    assert set(collect_sorted_rows(encoded_df, "doc_id", "round_trip")) == {
        (0, True),
        (3, True),
    }
