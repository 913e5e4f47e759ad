"""Tests for language identification by held-out accuracy, using synthetic languages."""

from __future__ import annotations

import random
import zlib
from statistics import fmean

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_column
from tests.llm import made_up
from voltscope.llm import queries
from voltscope.llm.languages import fit_languages, identify_languages
from voltscope.llm.ngram_machines import train_linear_svm

NORTHERN = "sk orn hav fj ek tru gud ny"
SOUTHERN = "ма ли то ре ни ко да зу"
SYLLABLES = {
    "north-a": f"{NORTHERN} ø",
    "north-b": f"{NORTHERN} ö",
    "north-c": f"{NORTHERN} ij",
    "south-a": f"{SOUTHERN} щ",
    "south-b": f"{SOUTHERN} ї",
}


def make_sentence(lang, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(30)
    )


def test_linear_svm_maximizes_margin():
    features = [np.array([0, 1])] * 3
    values = [
        np.array(point, np.float32) for point in [(0.6, 0.8), (0.6, -0.8), (0, 1)]
    ]

    weights = train_linear_svm(features, values, np.array([1, -1, 1]))

    assert weights[:2] == pytest.approx([0, 1.25], abs=0.1)


def test_groups_and_classifies_similar_languages_regardless_of_partitioning(table):
    rows = [(make_sentence(lang, i), lang) for lang in SYLLABLES for i in range(150)]
    docs = table(rows, "text string, lang string")

    model, repartitioned_model = (
        fit_languages(df, texts_per_class=100) for df in (docs, docs.repartition(3))
    )

    families = [classifier.rivals for classifier in model.languages.values()]
    assert families == [("north-a", "north-b", "north-c"), ("south-a", "south-b")]
    held_out = [
        (lang, make_sentence(lang, -i)) for lang in SYLLABLES for i in range(1, 41)
    ]
    assert fmean(model.predict(text)[0] == lang for lang, text in held_out) > 0.98
    assert all(
        model.predict(text) == repartitioned_model.predict(text) for _, text in held_out
    )
    assert model.predict("12 + 3 = 15 😀") == ("und", None, 0.0)


def test_handles_edge_case_rows(odd_docs, no_docs):
    predictions = identify_languages(odd_docs, fit_languages(odd_docs))
    empty_model = fit_languages(no_docs)

    assert_rows_equal(
        predictions.drop("family"),
        [
            (
                (doc_id, "en", 1.0)
                if made_up.split_on_whitespace(text)
                else (doc_id, "und", 0.0)
            )
            for doc_id, text, *_ in made_up.make_edge_case_documents()
        ],
    )
    assert set(
        collect_column(identify_languages(odd_docs, empty_model), "lang_pred")
    ) == {"und"}
    assert identify_languages(no_docs, empty_model).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, medium_data, documents):
    rows = queries.document_languages(spark, medium_data).collect()

    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        fmean(r.lang_pred == documents[r.doc_id]["lang"] for r in rows if r.held_out)
        > 0.98
    )
