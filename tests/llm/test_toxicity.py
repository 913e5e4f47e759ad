"""Tests for fuzzy matching against edit distance, and toxicity scoring on synthetic sentences."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, prose
from voltscope.llm import queries
from voltscope.llm.fuzzy_lexicon import FuzzyLexicon
from voltscope.llm.mentions import MentionFinder, split_phrases
from voltscope.llm.toxicity import fit_toxicity, untrained_model

LABELS_SCHEMA = "doc_id long, label int"


def edit_distance(a, b):
    """Return the edit distance, counting an adjacent transposition as one edit."""
    d = {(i, j): max(i, j) for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in list(d):
        if i and j:
            substitution_cost = d[i - 1, j - 1] + (a[i - 1] != b[j - 1])
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, substitution_cost)
        if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


@settings(max_examples=300)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=5), st.integers(0, 2), max_size=5
    ),
    st.lists(st.text("abcd", max_size=6), max_size=10),
)
def test_automaton_finds_nearest_term(max_edits, words):
    lexicon = FuzzyLexicon(list(max_edits.items()))

    for word in words:
        matches = [
            (d, i)
            for i, t in enumerate(max_edits)
            if (d := edit_distance(t, word)) <= max_edits[t]
        ]
        assert lexicon.match(word) == min(matches, default=None)


def test_stem_matches_any_suffix_unless_earlier_term_matches():
    lexicon = FuzzyLexicon([("grokker", 0), ("grok*", 0)])

    matches = map(lexicon.match, ["grokker", "grokkers", "grok", "gro", "agrok"])

    assert list(matches) == [(0, 0), (0, 1), (0, 1), None, None]


@pytest.mark.parametrize(
    ("text", "quoted", "addressed"),
    [
        ("what an 1d10t!!", False, False),
        ("you,IDIOOOOT", False, True),
        ("you i.d.i.o.t", False, True),
        ('the note read "you idiot, go home" in red', True, False),
        ("someone called the mayor an idoit", True, False),
        ("I said you are an idiot", False, True),
        ('"fine" then, idiot, "whatever"', False, False),
    ],
)
def test_detects_obfuscated_terms_and_context(text, quoted, addressed):
    mentions = MentionFinder([("idiot", 1)]).find(
        split_phrases(pa.array(['you said "a', text, 'b"']))
    )

    assert [*zip(mentions.row, mentions.quoted, mentions.addressed)] == [
        (1, quoted, addressed)
    ]


def test_untrained_model_scores_direct_abuse_high_and_quoted_abuse_low(table):
    texts = [
        "you stuipd, worthles m0ron",
        'The post read "you stupid, worthless moron".',
        prose(1),
    ]

    scores = untrained_model().score(table(enumerate(texts), DOCUMENTS_SCHEMA))

    abuse, quotation, neutral = (row.score for row in sorted(scores.collect()))
    assert neutral < quotation < 0.2 and abuse > 0.9


def test_learns_new_terms_and_benign_near_matches_without_overfitting_to_duplicates(
    table,
):
    suffixes = ["ard", "ish", "oid", "ling", "er"]
    toxic = [
        f"{prose(i)} zorg{suffixes[i % 5]} {prose(-i, 5)} blarghead"
        for i in range(1, 31)
    ]
    toxic += [f"{prose(500, 300)} idiot moron {i}" for i in range(15)]
    clean = [f"{prose(i)} closer and closer and closer" for i in range(100, 400)]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic) + len(clean))]
    unseen = ["zorgette blargheed zorgard", "come closer, closer", prose(500, 300)]

    model = fit_toxicity(
        table(enumerate(toxic + clean), DOCUMENTS_SCHEMA), table(labels, LABELS_SCHEMA)
    )

    scores = sorted(model.score(table(enumerate(unseen), DOCUMENTS_SCHEMA)).collect())
    assert [row.score > 0.5 for row in scores] == [True, False, False]


def test_detects_learned_insults_with_misspelled_prefixes(table):
    # The insults and their misspellings are synthetic.
    insults = ["blarghead"] * 30 + ["zurk"] * 30 + ["blargmonger"]
    toxic = [f"{prose(i)} {insult}" for i, insult in enumerate(insults)]
    clean = [f"{prose(i)} lurk blanghead" for i in range(100, 400)]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic) + len(clean))]
    misspelled = ["blraghead", "blerghead", "larghead", "bxlarghead", "blergmonger"]
    unseen = [*misspelled, "zruk", "lurk", "blanghead", "blanket"]

    model = fit_toxicity(
        table(enumerate(toxic + clean), DOCUMENTS_SCHEMA), table(labels, LABELS_SCHEMA)
    )

    rows = sorted(model.score(table(enumerate(unseen), DOCUMENTS_SCHEMA)).collect())
    assert [row.n_mentions for row in rows] == [1] * 6 + [0] * 3
    assert [row.score > 0.5 for row in rows] == [True] * 6 + [False] * 3


def test_handles_edge_case_rows_and_labels(table, odd_docs, no_docs):
    valid_labels = [(made_up.NULL_TEXT, 1), (made_up.REPEATED, 0), (made_up.BLANK, 0)]
    labels = table(
        [*valid_labels, *valid_labels, (None, 1), (made_up.COPY, None)], LABELS_SCHEMA
    )

    rows = fit_toxicity(odd_docs, labels).score(odd_docs).collect()

    assert len(rows) == odd_docs.count() and all(0 < row.score < 1 for row in rows)
    assert (
        len(
            {
                row.score
                for row in rows
                if row.doc_id in (made_up.NULL_TEXT, made_up.EMPTY)
            }
        )
        == 1
    )
    assert fit_toxicity(no_docs, labels).score(no_docs).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, medium_data, documents):
    rows = queries.toxicity_scores(spark, medium_data).collect()

    assert sorted(row.doc_id for row in rows) == sorted(documents)
    outcomes = [
        (documents[row.doc_id].get("toxic"), row.predicted)
        for row in rows
        if row.held_out
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )
