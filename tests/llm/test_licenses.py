"""Tests for license template matching, using equivalent regular expressions and real license text."""

import re
from random import Random

import pytest

from registry_mart.llm import queries
from registry_mart.llm.license_templates import LicenseTemplate
from registry_mart.llm.licenses import compile_templates, find_licenses
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support.results import rows
from tests.support.tables import read_table_rows

LICENSE_PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}

# The copyright holder is fictitious.
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.{}
 * THIS SOFTWARE IS PROVIDED BY ÉXAMPLE WORKS LTD "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
 * LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED"""
BSD_THIRD_CLAUSE = """ Neither the name of Example Works nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize(
    "markup, pattern",
    [
        ("a [b [c]] (a|b c) c", "a(bc?)?(a|bc)c"),
        ("[c] a <name:3> b [<more:2> a]", "c?a.{1,3}b(.{1,2}a)?"),
        ("(a [a]|b|) c [b|a]", "(aa?|b|)c(b|a)?"),
    ],
)
def test_automaton_matches_equivalent_regex(spark, markup, pattern):
    rng = Random(0)
    strings = ["".join(rng.choices("abcd", k=rng.randrange(25))) for _ in range(300)]
    docs = documents(spark, [", ".join(letters) for letters in strings])
    result_df = find_licenses(docs, [LicenseTemplate("x", "text", markup)])
    for letters, row in zip(strings, result_df.collect(), strict=True):
        spans = [
            (i, j)
            for j in range(len(letters) + 1)
            for i in range(j)
            if re.fullmatch(pattern, letters[i:j])
        ]
        maximal_spans = [
            (i, j)
            for i, j in spans
            if sum(start <= i and j <= end for start, end in spans) == 1
        ]
        assert [
            (match.word, match.word + match.words) for match in row.licenses
        ] == sorted(maximal_spans)
        assert row.licensed_words == len(
            {position for span in spans for position in range(*span)}
        )


def test_required_wording_must_match_exactly(spark):
    cases = {
        BSD_LICENSE_TEXT.format(""): ["bsd-2-clause"],
        BSD_LICENSE_TEXT.format(BSD_THIRD_CLAUSE): ["bsd-3-clause"],
        BSD_LICENSE_TEXT.format(" You must also send a postcard."): [],
        BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"): [],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc-4.0", "cc-by"],
        "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "Released under the MIT licenses": [],
    }
    result_rows = find_licenses(
        documents(spark, [f"😀 {text}." for text in cases])
    ).collect()
    assert [[match.label for match in row.licenses] for row in result_rows] == list(
        cases.values()
    )
    assert all(
        row.text[row.licenses[0].start : row.licenses[0].end] in cases
        for row in result_rows
        if row.licenses
    )


def test_matches_do_not_cross_document_boundaries(spark):
    assert (
        find_licenses(documents(spark, ["all rights", "reserved"]).coalesce(1))
        .filter("size(licenses) > 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "markup", ["[a]", "a [b", "a (b]", "a | b", "<name:2> a", "a <name>", ""]
)
def test_rejects_invalid_template_markup(markup):
    with pytest.raises(ValueError, match="template for x"):
        compile_templates([LicenseTemplate("x", "text", markup)])


def test_handles_edge_case_and_empty_input(spark):
    result_rows = find_licenses(make_edge_case_documents(spark)).collect()
    assert all(
        (row.n_words, row.licenses, row.key)
        == (len(reference_split_words(row.text)), [], "mine")
        for row in result_rows
    )
    assert len(result_rows) == make_edge_case_documents(spark).count()
    assert find_licenses(documents(spark, [])).collect() == []


def test_license_labels_query_lists_every_mention(spark, training_dir):
    def build_expected_row(document: dict) -> tuple:
        words = reference_split_words(document["text"])
        ngrams = {
            (start, tuple(words[start : start + length]))
            for start in range(len(words))
            for length in (2, 3)
        }
        mentions = [
            (start, LICENSE_PHRASES[ngram])
            for start, ngram in ngrams
            if ngram in LICENSE_PHRASES
        ]
        positions = [position for position, _ in mentions]
        labels = ",".join(sorted({label for _, label in mentions}))
        return (
            document["doc_id"],
            len(words),
            len(mentions),
            min(positions, default=None),
            max(positions, default=None),
            labels,
        )

    report = rows(queries.license_labels(spark, training_dir))
    assert [row[:6] for row in report] == sorted(
        map(build_expected_row, read_table_rows(training_dir, "documents"))
    )
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) and 0 <= row[7] <= 1
        for row in report
    )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0"} <= {row[6] for row in report}
