"""Tests for licence detection. Notices use real-world wording; names and other text are synthetic."""

from __future__ import annotations

import pytest

from shelfwright.llm import corpus, licences, queries
from shelfwright.llm.notices import HARD_NEGATIVES, TEMPLATES
from tests.llm.corpora import make_documents_df, make_documents, prose, read_rows
from tests.support import collect_sorted_rows, initial_plan

UNSEEN_LICENCE_TEXTS = {
    "This project is released under the MIT license, see the file for details.": "mit",
    "// LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE 'LICENSE')": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "The library is licensed under the GNU Lesser General Public License, version 2.1": "lgpl",
    "Photo by Jo Sample, licensed under CC BY-SA 3.0": "cc-by-sa",
    "Photo by Jo Sample, licensed under CC BY-NC 2.0": "cc-by-nc",
    "Photo by Jo Sample, licensed under CC BY 4.0": "cc-by",
    "© 2031 Sample Widgets Ltd. All rights reserved.": "proprietary",
    "He lost his license and was released under supervision.": "unknown",
    "The general gave a public speech about the gnu.": "unknown",
    "Licensed under the Sample Widgets Community Terms.": "unknown",
}
CORPUS_LICENCE_PHRASES = {
    "GNU General Public License": "gpl",
    "All rights reserved": "proprietary",
    "MIT License": "mit",
    "CC BY-NC": "cc-by-nc",
    "Apache License": "apache",
}


@pytest.fixture(scope="module")
def model(spark, medium_folder) -> licences.LicenceModel:
    return licences.fit_licence_model(corpus.documents(spark, medium_folder))


def collect_licence_results(spark, model, texts) -> list:
    return sorted(
        licences.scan_licences(
            make_documents_df(spark, make_documents(texts)), model
        ).collect()
    )


def test_classifies_templates_and_unseen_notices_by_family(spark, model):
    expected = {text: family for family, texts in TEMPLATES.items() for text in texts}
    expected |= dict.fromkeys(HARD_NEGATIVES, "unknown") | UNSEEN_LICENCE_TEXTS
    assert (
        dict(
            zip(
                expected,
                (
                    row.licence
                    for row in collect_licence_results(spark, model, expected)
                ),
            )
        )
        == expected
    )


def test_detects_all_corpus_notices_without_false_positives(
    spark, medium_folder, model
):
    expected = [
        (
            row["doc_id"],
            sorted(
                family
                for phrase, family in CORPUS_LICENCE_PHRASES.items()
                if phrase in row["text"]
            ),
        )
        for row in read_rows(medium_folder)
    ]
    actual = licences.scan_licences(corpus.documents(spark, medium_folder), model)
    assert collect_sorted_rows(actual, "doc_id", "families") == sorted(expected)


def test_prediction_requires_template_confirmation(spark, model):
    docs = make_documents_df(spark, make_documents(["Mozilla Public License"]))
    (strict,), (lenient,) = (
        licences.scan_licences(docs, model, threshold).collect()
        for threshold in (0.6, 0.3)
    )
    assert [(finding.family, finding.confirmed) for finding in strict.findings] == [
        ("mpl", False)
    ]
    assert (strict.licence, lenient.licence) == ("unknown", "mpl")


def test_scans_all_paragraphs_of_long_text(spark, model):
    body = "\n".join(prose(line, 20) for line in range(2000))
    text = f"All rights reserved.\n{body}\nReleased under the MIT License."
    (row,) = collect_licence_results(spark, model, [text])
    assert row.families == ["mit", "proprietary"]
    assert [finding.paragraph for finding in row.findings if finding.confirmed] == [
        0,
        2001,
    ]
    assert all(
        0.5 < finding.probability <= 1 for finding in row.findings if finding.confirmed
    )


def test_edge_case_documents_have_unknown_licence(odd_docs, odd_rows):
    actual = licences.scan_licences(odd_docs, licences.fit_licence_model(odd_docs))
    assert collect_sorted_rows(actual, "licence", "families") == [
        ("unknown", [])
    ] * len(odd_rows)


def test_empty_corpus_plan_has_no_python_udfs_shuffles_or_json_parsing(
    spark, empty_corpus
):
    actual = queries.stated_licences(spark, empty_corpus)
    assert collect_sorted_rows(actual) == []
    assert not any(
        operator in initial_plan(actual)
        for operator in ("Python", "Arrow", "Exchange", "from_json")
    )
