"""Command-line interface for the text operators: ``python -m ridelens.llm JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ridelens.llm import queries
from ridelens.session import build_session

JOBS = (
    queries.benchmark_leaks,
    queries.compression_verdicts,
    queries.deduplicated_lines,
    queries.document_languages,
    queries.document_licenses,
    queries.document_token_counts,
    queries.formatted_chats,
    queries.quality_scores,
    queries.sampled_segmentations,
    queries.simhash_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet. An existing output directory is never overwritten."""
    parser = argparse.ArgumentParser(
        prog="ridelens.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder that holds the tables",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"ridelens {options.job.__name__}"
    )
    options.job(spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
