"""Test running a text operator from the command line."""

import pytest
from pyspark.errors import AnalysisException

from ridelens.llm.__main__ import main
from tests.llm.support import documents, prose
from tests.support import collect_sorted_rows


def test_job_writes_result_and_does_not_overwrite_existing_output(
    spark, tmp_path, output
):
    documents(spark, [prose(1), "too short", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["compression_verdicts", "--input", str(tmp_path), "--output", output]
    main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
    assert collect_sorted_rows(spark.read.parquet(output), "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
    ]
