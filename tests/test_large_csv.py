"""Tests for enriched tables that exceed the uncompressed CSV size limit."""

import gzip
from csv import reader
from pathlib import Path

from ridelens.plans.preparation import enrichment
from ridelens.schemas import ENRICHED
from ridelens.sources.csv import PLAIN_BYTES_SETTING
from tests.support import assert_matches_reference_sql


def test_large_table_is_written_as_gzipped_csv_with_headers(
    spark, awkward_tables, output, setting, as_large
):
    setting(PLAIN_BYTES_SETTING, "1000")
    as_large(awkward_tables, "boardings")
    enriched = enrichment.enrich_boardings(spark, awkward_tables, output)
    assert_matches_reference_sql(enriched, "enrich_boardings", awkward_tables)
    csv_parts = [
        list(reader(gzip.open(path, "rt", newline="")))
        for path in Path(output).glob("enriched/part-*")
    ]
    assert all(rows[0] == ENRICHED.names for rows in csv_parts)
    assert sum(len(rows) - 1 for rows in csv_parts) == enriched.count()


def test_report_round_trips_through_gzipped_csv(spark, awkward_tables, output, setting):
    setting(PLAIN_BYTES_SETTING, "1000")
    report = enrichment.export_enriched_report(spark, awkward_tables, output)
    assert {Path(name).suffix for name in report.inputFiles()} == {".gz"}
    assert_matches_reference_sql(report, "export_enriched_report", awkward_tables)
