"""Tests for the rule ensemble, evaluated by held-out accuracy."""

from __future__ import annotations

import zlib
from statistics import fmean

import pytest

from tests.comparison import collect_column
from tests.llm import made_up
from voltscope.llm import queries
from voltscope.llm.rule_ensemble import FEATURES, fit_rule_ensemble, score_quality

LABELS_SCHEMA = "doc_id long, label int"


def test_learns_conjunction_with_few_rules(spark):
    features = (
        f"pmod(hash(id, {i}), 100) / 100 AS {name}" for i, name in enumerate(FEATURES)
    )
    label = "int(word_variety > 0.4 AND capital_share < 0.6) AS label"
    df = spark.range(3000).selectExpr("id AS doc_id", *features, label)

    model = fit_rule_ensemble(
        df, df.where("doc_id < 2000"), max_examples=1500, penalty=0.003
    )

    is_correct = f"int({model.score()} >= 0.5) = label"
    assert (
        df.where("doc_id >= 2000").selectExpr(f"avg(int({is_correct}))").first()[0]
        > 0.97
    )
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.feature for condition in top_rule} == {
        "word_variety",
        "capital_share",
    }
    assert len(model.weights) < 20


def test_handles_edge_case_rows_and_labels(table, odd_docs, no_docs):
    valid_labels = [
        (made_up.EMPTY, 0),
        (made_up.BLANK, 0),
        (made_up.REPEATED, 1),
        (made_up.PLAIN, 1),
    ]
    labels = table(
        [*valid_labels, *valid_labels, (None, 0), (made_up.COPY, None), (99, 1)],
        LABELS_SCHEMA,
    )

    rows = score_quality(odd_docs, labels).collect()

    scores = dict(rows)
    assert len(rows) == odd_docs.count()
    assert (
        scores[made_up.NULL_TEXT] == scores[made_up.EMPTY] < 0.5 < scores[made_up.COPY]
    )
    assert score_quality(no_docs, labels).count() == 0


def test_single_class_labels_yield_smoothed_mean(table, odd_docs):
    scores = score_quality(odd_docs, table([(made_up.PLAIN, 1)], LABELS_SCHEMA))

    assert collect_column(scores, "score") == pytest.approx([2 / 3] * odd_docs.count())


def test_job_is_accurate_on_held_out_documents(spark, medium_data, documents):
    rows = queries.quality_scores(spark, medium_data).collect()

    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    eval_rows = [
        row for row in rows if row.held_out and "quality" in documents[row.doc_id]
    ]
    assert (
        fmean(row.predicted == documents[row.doc_id]["quality"] for row in eval_rows)
        > 0.95
    )
