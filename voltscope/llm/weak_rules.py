"""Weakly supervised quality filtering using only SQL expressions.

Each rule votes a text good or bad, or abstains. No labels are needed: expectation-maximization
estimates each rule's accuracy from its agreement with the others. Texts are then filtered on
their posterior probability of being good, so a single noisy vote does not reject them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from voltscope.functions.sql import Sql, array, literal
from voltscope.llm.corpus import hash128, exclude_keys
from voltscope.llm.text_statistics import text_statistics
from voltscope.operators.frames import aggregate, derive
from voltscope.runtime import materialize


@dataclass(frozen=True)
class Rule:
    """A labelling function over ``text_statistics`` that abstains if neither predicate holds."""

    name: str
    good: Sql
    bad: Sql

    @property
    def vote(self) -> Sql:
        """SQL expression for the vote: 1 for good, -1 for bad and 0 to abstain."""
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("symbols", "symbols_per_word < 0.05", "symbols_per_word > 0.2"),
    Rule(
        "letters",
        "non_letter_share < 0.1",
        "non_letter_share > 0.3 AND noisy_word_share > 0.2",
    ),
    Rule(
        "noise",
        "noisy_word_share < 0.1",
        "noisy_word_share > 0.25 AND n_noisy_words >= 8",
    ),
    Rule("capitals", "capital_share < 0.2", "capital_share > 0.5"),
    Rule("exclamations", "exclamations_per_word < 0.05", "exclamations_per_word > 0.3"),
    Rule("function_words", "short_word_share > 0.15", "short_word_share < 0.03"),
    Rule(
        "word_length",
        "mean_word_length BETWEEN 3 AND 9",
        "mean_word_length NOT BETWEEN 2 AND 14",
    ),
    Rule(
        "sentences",
        "sentence_ends_per_word BETWEEN 0.03 AND 0.3",
        "sentence_ends_per_word NOT BETWEEN 0.004 AND 0.7 AND n_words >= 100",
    ),
    Rule("variety", "word_variety > 0.85", "word_variety < 0.75"),
    Rule("doubled_words", "doubled_word_share < 0.05", "doubled_word_share > 0.3"),
    Rule("repeated_words", "repeat_word_share < 0.1", "repeat_word_share > 0.5"),
    Rule(
        "repeated_lines",
        "dup_line_share < 0.2 AND n_lines >= 3",
        "dup_line_share > 0.5",
    ),
)
# Vote patterns are collected to the driver, and there can be up to 3 ** n_rules of them.
MAX_RULES = 12

# Texts that are too short or too repetitive are rejected regardless of their votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Prior rule accuracy, and the prior's weight as a fraction of the corpus. The prior prevents a
# corpus with no low-quality texts from being forced into two classes.
PRIOR_ACCURACY = 0.8
PRIOR_SHARE = 0.02
PRIOR_DOCUMENTS = 2
MAX_ITERATIONS = 200
TOLERANCE = 1e-9


@dataclass(frozen=True)
class VoteModel:
    """The fraction of good texts and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and each rule's good and bad vote weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Sql) -> Sql:
        """Build SQL for the probability that a text is good, given its array of votes."""
        prior, good_weights, bad_weights = self.log_odds()
        terms = [
            f"{array(map(literal, (bad, 0.0, good)))}[{votes}[{rule_index}] + 1]"
            for rule_index, (good, bad) in enumerate(
                zip(good_weights, bad_weights, strict=True)
            )
        ]
        return f"1 / (1 + exp(-({' + '.join([literal(prior), *terms])})))"


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``text_statistics`` per row, plus ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    A text is kept if it passes the base check and ``p_good`` is at least ``min_probability``. Null
    and empty texts fail the base check. Duplicate rows and null ids are scored like any other row,
    extra columns are ignored, and empty input yields an empty result.
    """
    return _score_statistics(text_statistics(docs), rules, min_probability)


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all columns unchanged."""
    key = hash128("text")
    scored = _score_statistics(
        text_statistics(docs, f"{key} AS key"), rules, min_probability
    )
    return exclude_keys(docs, key, scored.where("NOT kept").select("key").distinct())


def fit_vote_model(votes_df: DataFrame, n_rules: int) -> VoteModel:
    """Estimate rule accuracies with EM, after aggregating ``votes`` to pattern counts in Spark."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"Between 1 and {MAX_RULES} rules can vote, not {n_rules}")
    patterns = sorted(aggregate(votes_df, ["votes"], {"n": "count(*)"}).collect())
    votes = np.array([row["votes"] for row in patterns]).reshape(-1, n_rules)
    counts = np.array([row["n"] for row in patterns], dtype=float)
    prior_weight = PRIOR_DOCUMENTS + PRIOR_SHARE * counts.sum()

    def estimate_accuracy(class_counts: np.ndarray, correct_vote: int) -> np.ndarray:
        n_correct = class_counts @ (votes == correct_vote)
        n_votes = class_counts @ (votes != 0)
        return (n_correct + PRIOR_ACCURACY * prior_weight) / (n_votes + prior_weight)

    # Most bad texts fail only a few rules, so initialize from negative votes, not a majority vote.
    p_good = 0.5 ** ((votes == -1).sum(axis=1) ** 2)
    for _ in range(MAX_ITERATIONS):
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        good_share = (n_good.sum() + prior_weight) / (counts.sum() + 2 * prior_weight)
        model = VoteModel(
            good_share, estimate_accuracy(n_good, 1), estimate_accuracy(n_bad, -1)
        )
        prior, good_weights, bad_weights = model.log_odds()
        log_odds = prior + (votes == 1) @ good_weights + (votes == -1) @ bad_weights
        previous = p_good
        p_good = 1 / (1 + np.exp(-log_odds))
        if np.abs(p_good - previous).max(initial=0) < TOLERANCE:
            break
    return model


def _score_statistics(
    statistics: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    votes_df = materialize(
        derive(statistics, {"votes": array(rule.vote for rule in rules)})
    )
    model = fit_vote_model(votes_df, len(rules))
    scored = derive(
        votes_df, {"p_good": model.posterior("votes"), "base_failed": BASE_FAILURE}
    )
    return derive(
        scored, {"kept": f"NOT base_failed AND p_good >= {literal(min_probability)}"}
    )
