"""Test license detection on notices not seen in training. Names and copyright holders are fictional."""

import pytest

from ridelens.llm.license_texts import LICENSES, License
from ridelens.llm.licenses import fit_license_model, scan_licenses
from ridelens.llm.queries import document_licenses
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

WRAPPED_APACHE_NOTICE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""

LICENSE_NOTICES = {
    WRAPPED_APACHE_NOTICE: "Apache-2.0",
    "The code in this folder is released under the terms of the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated "
    'documentation files (the "Software"), to deal in the Software without restriction.': "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Frobnicate is distributed under the GNU General Public License, version 2.": "GPL-2.0",
    "This library is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
    "Photos are available under CC BY-SA 3.0.": "CC-BY-SA-3.0",
    "Text is licensed under CC BY 4.0.": "CC-BY-4.0",
    "LICENSED UNDER CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
    "Copyright 2031 Example Works. All rights reserved.": "all-rights-reserved",
}
NON_LICENSE_TEXTS = [
    "The committee met on Tuesday and agreed to publish the report in the spring.",
    "He lost his driving license, and the public was told nothing.",
    "Version 2.0 of the timetable was released under great pressure.",
]


@pytest.fixture(scope="module")
def model(spark):
    # A single notice makes up a third of the corpus; the model must not learn it as non-license text.
    corpus = [prose(n) for n in range(100)] + ["Released under the MIT License."] * 50
    return fit_license_model(documents(spark, corpus))


def test_notices_are_classified_confirmed_and_located(spark, model):
    texts = [
        f"{prose(n, 30_000 if n == 0 else 50)}\n{notice}\n\n{prose(-n)}"
        for n, notice in enumerate(LICENSE_NOTICES)
    ]
    rows_by_id = collect_by_doc_id(scan_licenses(documents(spark, texts), model))
    family_by_license = {entry.identifier: entry.family for entry in LICENSES}
    for doc_id, (notice, license_id) in enumerate(LICENSE_NOTICES.items()):
        (finding,) = rows_by_id[doc_id].findings
        assert (finding.license_id, rows_by_id[doc_id].license_family) == (
            license_id,
            family_by_license[license_id],
        )
        assert (
            finding.confirmed
            and texts[doc_id][finding.span_start : finding.span_end].strip() == notice
        )


def test_family_is_unknown_for_unrecognized_licenses_and_none_for_non_license_text(
    spark, model
):
    unknown_notices = [
        "Licensed under the Quillmere Community License.",
        "Released under the Fair Source License 0.9.",
    ]
    rows = scan_licenses(
        documents(
            spark, [*unknown_notices, *NON_LICENSE_TEXTS, *EDGE_CASE_TEXTS, prose(999)]
        ),
        model,
    ).collect()
    assert {
        row.text: row.license_family for row in rows if row.findings
    } == dict.fromkeys(unknown_notices, "unknown")
    assert {row.license_family for row in rows if not row.findings} == {"none"}


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    row = scan_licenses(
        documents(spark, ["Licensed under Mozilla MPL terms."]), model
    ).first()
    assert [
        (finding.family, finding.confirmed, finding.license_id)
        for finding in row.findings
    ] == [("MPL", False, None)]
    assert row.license_family == "unknown"


def test_license_grant_takes_precedence_over_all_rights_reserved(spark, model):
    row = scan_licenses(
        documents(spark, ["All rights reserved.\r\nReleased under the ISC License."]),
        model,
    ).first()
    assert [finding.family for finding in row.findings] == [
        "proprietary",
        "ISC",
    ] and row.license_family == "ISC"


def test_learns_custom_license_with_empty_corpus(spark):
    custom_license = License("Q-1", "Q", ("Quillmere Community License",))
    custom_model = fit_license_model(
        documents(spark, []), licenses=[*LICENSES, custom_license]
    )
    result_df = scan_licenses(
        documents(spark, ["Licensed under the Quillmere Community License.", prose(1)]),
        custom_model,
    )
    assert [
        row.license_family for _, row in sorted(collect_by_doc_id(result_df).items())
    ] == ["Q", "none"]


def test_detects_license_families_in_sample_corpus(spark, larger_sample):
    family_by_marker = {
        "MIT L": "MIT",
        "Apache L": "Apache",
        "GNU G": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    docs_df = spark.read.parquet(f"{larger_sample}/documents.parquet")
    for row in (
        document_licenses(spark, larger_sample).join(docs_df, "doc_id").collect()
    ):
        assert {finding.family for finding in row.findings} == {
            family_by_marker[marker]
            for marker in family_by_marker
            if marker in row.text
        }
