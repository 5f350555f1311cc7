"""Tests for secret scanning against reference regular expressions and on unseen strings. All credentials are fake."""

import hashlib
import re
import string
from random import Random

import pytest

from registry_mart.llm import queries
from registry_mart.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    redact_secrets,
    train_secret_model,
)
from registry_mart.llm.tables import read_table
from registry_mart.session import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support.results import row_multiset, rows
from tests.support.tables import read_table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"token PassWord api_key apikey ſecret toKen = : ' \" AKIA ABCDEFGH1234 deadbeef0123abcd é 😀 abc".split(),
    " ",
    "\n",
]
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean get_default_connection_timeout MAXIMUM_RETRY_BACKOFF_SECONDS
    internationalization src/main/resources/application 4111111111111111 quarterly-report-2021-final
    Donaudampfschifffahrtsgesellschaft XMLHttpRequestEventTarget getElementsByClassName
""".split()


def find_expected_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_secret_model(
        generate_labelled_samples(read_table(spark, sample_dir, "documents"))
    )


def find_secret_spans(spark, texts, model) -> list[list[tuple]]:
    return [
        list(map(tuple, row.secrets))
        for row in find_secrets(documents(spark, texts), model).collect()
    ]


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(1500)] + [
        "token=secret: abcdefghij"
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in find_secret_spans(spark, texts, model)
    ]
    assert actual == [find_expected_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(1)
    alphabets = [
        string.digits + letters
        for letters in (string.ascii_letters + "+/", string.ascii_uppercase, "ABCDEF")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    key_spans = find_secret_spans(spark, [f"é {key}." for key in keys], model)
    assert key_spans.count([("random", 2, 34)]) >= 0.97 * len(keys)
    assert find_secret_spans(spark, IDENTIFIERS, model) == [[]] * len(IDENTIFIERS)


def test_model_learns_random_tokens_from_training_labels(spark):
    samples = [
        ("ab" * 10, True),
        ("cd" * 10, False),
        (None, True),
        ("ab" * 10, None),
    ] * 200
    trained_model = train_secret_model(
        create_local_dataframe(spark, samples, "token string, is_random boolean")
    )
    assert find_secret_spans(spark, ["ab" * 12, "cd" * 12], trained_model) == [
        [("random", 0, 24)],
        [],
    ]


def test_redaction_removes_all_detected_secrets(spark, model):
    texts = [f'é token = "{"0a1b" * 10}" and AKIA{"Z9" * 8}', None, "clean"]
    redacted_df = redact_secrets(documents(spark, texts), model)
    assert rows(redacted_df, "doc_id", "text") == [
        (0, 'é [REDACTED]" and [REDACTED]'),
        (1, None),
        (2, "clean"),
    ]
    assert find_secrets(redacted_df, model).filter("size(secrets) > 0").isEmpty()


@pytest.mark.parametrize("keep", ["true", "false"], ids=["odd", "empty"])
def test_edge_case_and_empty_input_pass_through_unchanged(spark, keep):
    docs = make_edge_case_documents(spark).filter(keep)
    trained_model = train_secret_model(generate_labelled_samples(docs))
    assert [row.secrets for row in find_secrets(docs, trained_model).collect()] == [
        []
    ] * docs.count()
    assert row_multiset(redact_secrets(docs, trained_model)) == row_multiset(docs)


def test_secret_spans_query_covers_every_document(spark, training_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, training_dir).collect()
    }
    for document in read_table_rows(training_dir, "documents"):
        spans, row = find_expected_spans(document["text"] or ""), rows_by_id.pop(
            document["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id
