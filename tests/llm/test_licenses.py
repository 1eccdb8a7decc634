"""Tests for license detection, using notice wordings not found in the templates. Copyright holders are fictional."""

import pytest

from lakeweir.llm import queries
from lakeweir.llm.license_templates import TEMPLATES
from lakeweir.llm.licenses import classify_paragraphs, fit_licenses, scan_licenses
from tests.llm.corpus import (
    assert_native,
    make_documents_df,
    make_edge_case_rows,
    get_query_plan,
    make_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts

NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "Apache",
    "This project is distributed under the MIT licence.": "MIT",
    "// SPDX-License-Identifier: MIT": "MIT",
    "The code is available under the terms of the GNU General Public License v2 or later.": "GPL",
    "This library is published under the GNU Lesser General Public License.": "LGPL",
    "Our server is offered under the GNU Affero General Public License, version 3.": "AGPL",
    "Use of this code is governed by a BSD-style license in the LICENSE file.": "BSD",
    "Photo by A. Person, licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Figure 2 is licensed under CC BY 4.0.": "CC-BY",
    "Shared under CC BY-NC-ND 4.0": "CC-BY-NC",
    "© 2020 Example Press. ALL RIGHTS RESERVED.": "all-rights-reserved",
    "The fishing license is sold under the bridge.": "unknown",
    "She studied at MIT and then worked on Apache Spark.": "unknown",
    "Licensed under the Frobnicator Shared Source License.": "unknown",
    "All seats are reserved, and the rights of the public are limited.": "unknown",
}

# Maps an identifying substring of each notice in the generated documents to its license family.
CORPUS_NOTICES = {
    "GNU General": "GPL",
    "All rights reserved": "all-rights-reserved",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark):
    prose_rows = [
        (
            doc_id,
            make_prose(doc_id, 60, ["the", "of", "is", "under", "work", "ba", "de"]),
        )
        for doc_id in range(100)
    ]
    notice_rows = [(doc_id, "All rights reserved.") for doc_id in range(100, 400)]
    return fit_licenses(
        with_conflicting_columns(
            make_documents_df(
                spark, [*prose_rows, *notice_rows, *make_edge_case_rows()]
            )
        )
    )


def test_classifies_notices_by_family_and_hard_negatives_as_unknown(
    spark, model, capsys
):
    expected = NOTICES | {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    predictions_df = classify_paragraphs(
        make_documents_df(spark, enumerate(expected)), model
    )
    assert_rows_equal(predictions_df.select("paragraph", "license"), expected.items())
    assert "Exchange" not in get_query_plan(predictions_df, capsys)


def test_unknown_probability_is_high_only_without_a_notice(spark, model):
    for row in collect_dicts(
        classify_paragraphs(
            make_documents_df(spark, enumerate([*NOTICES, make_prose(1, 8)])), model
        )
    ):
        assert 0 < row["probability"] <= 1
        assert (
            row["unknown_probability"] < 0.2
            if row["license"] != "unknown"
            else row["unknown_probability"] > 0.5
        )


def test_counts_prediction_without_template_match_as_unconfirmed(spark, model):
    docs_df = make_documents_df(
        spark,
        [(1, "Redistribution and use of binary forms with modification permitted")],
    )
    assert_rows_equal(
        scan_licenses(docs_df, model).select("license", "n_notices", "n_unconfirmed"),
        [("unknown", 0, 1)],
    )


def test_detects_notices_at_any_position_and_none_in_edge_case_rows(
    spark, model, capsys
):
    long_text = f"{make_prose('a', 20_000)} Released under the MIT License. {make_prose('b', 500)}".replace(
        "\n", " "
    )
    multi_license_text = (
        "All rights reserved.\r\n\r\nParts are licensed under CC BY 4.0."
    )
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                (1, long_text),
                (2, multi_license_text),
                (2, multi_license_text),
                *make_edge_case_rows(),
            ],
        )
    )
    scanned_df = scan_licenses(docs_df, model)
    expected = [
        (1, ["MIT"], 1),
        (2, ["CC-BY", "all-rights-reserved"], 4),
        *((doc_id, [], 0) for doc_id in dict(make_edge_case_rows())),
    ]
    assert_rows_equal(scanned_df.select("doc_id", "licenses", "n_notices"), expected)
    assert_native(scanned_df, capsys)


def test_empty_input_fits_model_and_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert_rows_equal(scan_licenses(docs_df, fit_licenses(docs_df)), [])


def test_document_licenses_query_scans_full_corpus(spark, sample):
    expected = [
        (
            doc["doc_id"],
            sorted(
                family
                for substring, family in CORPUS_NOTICES.items()
                if substring in doc["text"]
            ),
        )
        for doc in sample["documents"]
    ]
    assert_rows_equal(
        queries.document_licenses(spark, sample.path).select("doc_id", "licenses"),
        expected,
    )
