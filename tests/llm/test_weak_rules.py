"""Tests for text statistics against reference counts and the vote model against known accuracies."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal, collect_column
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, prose, split_on_whitespace
from voltscope.llm import queries
from voltscope.llm.text_statistics import text_statistics
from voltscope.llm.weak_rules import fit_vote_model, judge_quality, keep_good_documents

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def counted(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


@settings(max_examples=4)
@given(
    st.lists(
        st.text(" \n\n\r\x0b\x1c\xa0aaa#é😀", max_size=80), min_size=40, max_size=60
    )
)
def test_counts_match_python_reference(table, texts):
    rows = list(enumerate([*texts, "a " * 5, "a " * 6, "a b c d e x a b c d e"]))

    statistics = text_statistics(table(rows, DOCUMENTS_SCHEMA))

    assert_rows_equal(
        statistics.select(*COUNT_COLUMNS), [(i, *counted(text)) for i, text in rows]
    )


def test_word_and_character_counts_handle_mixed_whitespace_and_unicode(table):
    def compute_counts(text):
        words = split_on_whitespace(text)
        chars = "".join(words)
        return {
            "n_words": len(words),
            "word_chars": len(chars),
            "n_short_words": sum(len(word) <= 3 and word.isalpha() for word in words),
            "n_non_letters": sum(not char.isalpha() for char in chars),
            "n_capitals": sum(char.isupper() for char in chars),
            "n_symbols": chars.count("#"),
            "n_exclamations": chars.count("!"),
            "n_sentence_ends": sum(word[-1] in ".!" for word in words),
            "n_noisy_words": sum(bool(re.search("[7#]|!.", word)) for word in words),
        }

    # Generate synthetic noisy text.
    rng = random.Random(0)
    alphabet = "       \t\n\x0b\x0c\r\x1c\xa0aaaaaaaéж中𝐚A𝐀😀.!#7"
    texts = ["".join(rng.choices(alphabet, k=size % 60)) for size in range(600)]
    rows = [
        (1, None),
        (1, None),
        (None, " "),
        (2, "No! it is not. "),
        *enumerate(texts),
    ]

    statistics = text_statistics(table(rows, DOCUMENTS_SCHEMA)).select(
        "doc_id", *compute_counts("")
    )

    assert_rows_equal(
        statistics, [(doc_id, *compute_counts(text).values()) for doc_id, text in rows]
    )


def test_accuracies_are_recovered_without_labels(table):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((20_000, 5)) < 0.8

    model = fit_vote_model(
        table([(row,) for row in votes.tolist()], "votes array<int>"), 5
    )

    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.04)


def test_single_negative_vote_does_not_reject_document_in_clean_corpus(table):
    texts = [prose(0).upper(), *(prose(i, 20 + 5 * i) for i in range(1, 60))]

    result = judge_quality(table(enumerate(texts), DOCUMENTS_SCHEMA)).orderBy("doc_id")

    assert -1 in result.first().votes
    assert all(collect_column(result, "kept"))


def test_handles_edge_case_rows(odd_docs, no_docs):
    rows = made_up.make_edge_case_documents()

    assert_rows_equal(
        judge_quality(odd_docs).select(*COUNT_COLUMNS),
        [(r[0], *counted(r[1])) for r in rows],
    )
    filtered = keep_good_documents(odd_docs)
    assert filtered.dtypes == odd_docs.dtypes
    assert_rows_equal(filtered, [row for row in rows if split_on_whitespace(row[1])])
    assert judge_quality(no_docs).count() == 0


def test_statistics_plan_has_no_python_udf_or_shuffle(spark, small_data, capsys):
    text_statistics(spark.read.parquet(f"{small_data}/documents.parquet")).explain()

    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_statistics_plan_avoids_regex_extraction_on_full_text(
    spark, small_data, capsys
):
    text_statistics(spark.read.parquet(f"{small_data}/documents.parquet")).explain()

    regex_calls = re.findall(r"(regexp_\w+)\(lambda body#", capsys.readouterr().out)
    assert regex_calls == ["regexp_replace"]


def test_job_returns_exact_counts_and_rejects_low_quality_text(
    spark, medium_data, documents
):
    result = queries.quality_verdicts(spark, medium_data)

    assert_rows_equal(
        result.select(*COUNT_COLUMNS),
        [(i, *counted(d["text"])) for i, d in documents.items()],
    )
    predictions_by_label = {0: [], 1: [], None: []}
    for row in result.collect():
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        if not row.base_failed:
            predictions_by_label[documents[row.doc_id].get("quality")].append(row.kept)
    assert (
        np.mean(predictions_by_label[1]) > 0.99
        and np.mean(predictions_by_label[0]) < 0.1
    )
