"""Tests for PII detection and redaction. All addresses, numbers and passwords are synthetic."""

import random

import pytest

from helpgauge.llm import queries
from helpgauge.llm.personal_data import find_personal_data, find_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    assert_rows_equal,
    read_stored_rows,
)


def detect_spans(text):
    return find_spans(text, brute_force.ascii_lower(text))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é a.b@c.example.", [("email", "a.b@c.example")]),
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("10.0.0.255.7 10.0.0.256", [("ip", "10.0.0.255")]),
        ("999.1.1.1.1", []),
        ("4111 1111-1111 1111, 4111111111111112", [("card", "4111 1111-1111 1111")]),
        ("+1 (555) 010-0199. +1 23", [("phone", "+1 (555) 010-0199")]),
        ("ann [AT] mail.example", [("masked_email", "ann [AT] mail.example")]),
        ("at 2001:db8::7, not a::b or 10:20:30", [("ipv6", "2001:db8::7")]),
        ("SFTP://ann:secret@host/ https://host/@ann", [("url_login", "ann:secret")]),
        ("Tel.: 030 1234567, hotel 1234567", [("local_phone", "030 1234567")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32.", []),
        ("Account no. 12345678, account 12", [("account", "12345678")]),
        ("SSN: 123-45-6789, ssn 000-12-3456", [("ssn", "123-45-6789")]),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in detect_spans(text)
    ] == expected


def test_expanded_anchors_equal_leftmost_matches():
    rng = random.Random(0)
    fragments = [
        *"@@..++-- ()a_é0",
        "1",
        "25",
        "256",
        "1.2",
        "a.b",
        "41111111",
        "11111111",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        actual = [span for span in detect_spans(text) if span[0] in queries.BASE_KINDS]
        assert actual == brute_force.personal_spans(text), text


@pytest.mark.parametrize(
    "unit", ["1", "@", "a@", "+1 ", ":", "a:", "a::", "http://", "tel ", "1" * 9 + ". "]
)
def test_detection_terminates_on_long_anchor_runs(unit):
    assert detect_spans(unit * 50_000 + "x") == []


def test_edge_case_rows_and_overlapping_spans(spark):
    texts = [*generate_edge_case_texts(0), (20, "to a@1.2.3.4 or 5.6.7.8!")]
    result_df = find_personal_data(create_documents_df(spark, texts, clashing=True))
    spans = [("email", 3, 12), ("ip", 5, 12), ("ip", 16, 23)]
    assert_rows_equal(
        result_df.select("doc_id", "personal_spans", "redacted_text"),
        [
            *((doc_id, [], text) for doc_id, text in texts[:-1]),
            (20, spans, "to [EMAIL] or [IP]!"),
        ],
    )


def test_empty_input(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        spans = brute_force.personal_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in queries.BASE_KINDS]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc_id, *counts, brute_force.sha256(serialized_spans), serialized_spans)
        )
    assert_rows_equal(queries.personal_data_report(spark, sample_dir), expected)
