"""Tests for secret scanning and redaction. All credentials are fake and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal
from tests.llm import made_up
from voltscope.llm import queries
from voltscope.llm.secrets import SecretScanner, find_secrets, redact_secrets
from voltscope.llm.tokenization import vocabulary_path

RANDOM_SECRET = "q7Zk2VxP9mLw4RtB8nYc"


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.SCANNING_VOCABULARY)


@pytest.fixture(scope="module")
def scan(vocabulary):
    scanner = SecretScanner(Path(vocabulary).read_bytes())
    return lambda text: scanner.scan(pa.array([text]))[0]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 API_Key': 'abcdefghijkl'", [("assign", 13, 25)]),
        ("token=abcdefghijk", []),
        ("secret=token = abcdefghijkl", []),
        ("to\N{KELVIN SIGN}en=abcdefghijkl", []),
        ("token: 0123456789abcdef", [("assign", 7, 23), ("hex", 7, 23)]),
        ("AKIA" + "X" * 14 + " AKIA" + "X" * 13, [("access", 0, 18)]),
        ("0123456789abcde", []),
        (f"use {RANDOM_SECRET}.", [("random", 4, 24)]),
        (f"passwd={RANDOM_SECRET}", [("assign", 7, 27)]),
    ],
)
def test_scan_returns_expected_spans(scan, text, spans):
    assert scan(text) == spans


@pytest.mark.parametrize(
    "text",
    [
        "123e4567-e89b-12d3-a456-426614174000",
        hashlib.sha1(b"").hexdigest().upper(),
        f"sha384-{RANDOM_SECRET}",
        f"data:image/png;base64,{RANDOM_SECRET}",
        "AbstractSingletonProxyFactoryBean MAX_HTTP2_FRAME_SIZE getElementsByTagNameNS",
        "usr/lib/x86_64-linux-gnu/libssl3 2024-05-17T101500Z Donaudampfschifffahrtskapitaen",
    ],
)
def test_digests_and_identifiers_are_not_secrets(scan, text):
    assert scan(text) == []


def test_detects_nearly_all_random_keys(scan):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(500)
    ]

    assert len(scan(" ".join(keys))) >= 495
    assert scan("".join(keys) * 20) == [("random", 0, 240_000)]


@pytest.mark.parametrize("letters", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize(("length", "least"), [(16, 425), (24, 465), (40, 490)])
def test_detects_most_single_case_random_keys(scan, letters, length, least):
    rng = random.Random(1)
    keys = ["".join(rng.choices(letters, k=length)) for _ in range(500)]

    assert len(scan(" ".join(keys))) >= least


def test_redacts_single_case_keys_but_not_long_words(table, vocabulary):
    # These are fake keys for testing.
    keys = "xqzvkwjhbfmdgpyu XQZVKWJHBFMDGPYU42 app_live_xqzvkwjhbfmdgpyu"
    words = (
        "kraftfahrzeugsteuer STREICHHOLZSCHAECHTELCHEN dichlorodiphenyltrichloroethane"
    )

    redacted = redact_secrets(
        table([(1, keys), (2, words)], made_up.DOCUMENTS_SCHEMA), vocabulary
    )

    assert_rows_equal(redacted, [(1, "[REDACTED] [REDACTED] [REDACTED]"), (2, words)])


def test_redacted_text_has_no_detectable_secrets(table, vocabulary):
    docs = table(
        [(1, f'é token="0123456789abcdef-x" and {RANDOM_SECRET}!')],
        made_up.DOCUMENTS_SCHEMA,
    )

    redacted = redact_secrets(docs, vocabulary)

    assert_rows_equal(redacted, [(1, 'é token="[REDACTED]" and [REDACTED]!')])
    assert_rows_equal(find_secrets(redacted, vocabulary), [(1, [])])


def test_handles_edge_case_rows(odd_docs, no_docs, vocabulary):
    rows = made_up.make_edge_case_documents()

    assert_rows_equal(
        find_secrets(odd_docs, vocabulary), [(row[0], []) for row in rows]
    )
    assert_rows_equal(redact_secrets(odd_docs, vocabulary), rows)
    assert find_secrets(no_docs, vocabulary).count() == 0


def test_job_reports_assignment_spans_starting_at_keyword(spark, table, tmp_path):
    texts = [
        "😀 API_Key': 'abcdefghijkl'",
        "token: 0123456789abcdef",
        "password=abcdefghijk",
        None,
    ]
    table(enumerate(texts), made_up.DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = [
        (1, 0, "assign:2:25"),
        (1, 1, "assign:0:23,hex:7:23"),
        (0, 0, ""),
        (0, 0, ""),
    ]
    assert_rows_equal(
        queries.secret_spans(spark, str(tmp_path)),
        [
            (
                doc_id,
                n_assign,
                0,
                n_hex,
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
                0,
            )
            for doc_id, (n_assign, n_hex, spans) in enumerate(expected)
        ],
    )


def test_job_matches_reference_regex_search(spark, medium_data, documents):
    assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]

    def build_report(text):
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        spans = ",".join(span for _, _, span in matches)
        counts = [
            sum(rule_index == i for _, rule_index, _ in matches) for i in range(3)
        ]
        return *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0

    expected = [
        (doc_id, *build_report(document["text"]))
        for doc_id, document in documents.items()
    ]
    assert_rows_equal(queries.secret_spans(spark, medium_data), expected)
