"""Lexicon-based toxicity scoring with fuzzy matching and quotation detection.

The lexicon combines seed insults with words and stems learned from labelled documents. Each term
is weighted by its observed reliability, separately for exact and fuzzy matches. A small logistic
regression model scores each text from its unquoted, quoted and addressed mentions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.functions.sql import literal
from voltscope.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    offsets_to_parent_indices,
    sorted_unique,
    slice_text_batches,
)
from voltscope.llm.corpus import sample_labelled_rows, select_texts
from voltscope.llm.fuzzy_lexicon import STEM_WILDCARD, FuzzyLexicon
from voltscope.llm.mentions import MentionFinder, normalize_words, split_phrases
from voltscope.operators.frames import aggregate
from voltscope.runtime import materialize, compute_task_count

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jackass loser moron "
    "pathetic scum scumbag stupid trash worthless"
).split()

EXAMPLES_PER_TASK = 4000
MAX_CANDIDATES = 20_000
MAX_LEARNED_TERMS = 2000
MAX_ALLOWLIST_WORDS = 50_000
MAX_WORD_LENGTH = 40
# Stems pool counts across a word's inflections, each of which may be rare.
STEM_LENGTHS = (4, 5, 6)
# A learned term needs this minimum support in toxic texts, and must be overrepresented in them
# enough to reach this log-likelihood ratio.
MIN_TOXIC_TEXTS = 3
MIN_SIGNIFICANCE_SCORE = 8.0
MIN_LIFT = 0.4
# A stem with at least this lift covers all its words, which then need no evidence of their own.
HIGH_CONFIDENCE_LIFT = 0.9
# A term must also reach this mean attribution over the toxic texts that contain it.
MIN_ATTRIBUTION = 0.04
ATTRIBUTION_ITERATIONS = 3

# Prior (exact, fuzzy) weights for seed terms, learned terms and words with a high-confidence
# stem, followed by the prior's strength as a pseudo-count of texts.
SEED_TERM_WEIGHTS = (1.0, 0.8)
LEARNED_TERM_WEIGHTS = (0.25, 0.25)
HIGH_CONFIDENCE_WEIGHTS = tuple(
    HIGH_CONFIDENCE_LIFT * weight for weight in SEED_TERM_WEIGHTS
)
PRIOR_TEXTS = 2
# Prior coefficients for the intercept; unquoted, additional, quoted and addressed mentions;
# mention density; and text length, since longer texts accumulate more chance matches.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 2.0, 0.5, 3.0, 1.0, 0.0)
PRIOR_PRECISION = 0.5
MAX_NEWTON_STEPS = 100


class TermCounts(NamedTuple):
    """Mention counts per text and spelling: ``2t`` for exact term ``t``, ``2t + 1`` for fuzzy."""

    row: np.ndarray
    spelling: np.ndarray
    n_plain: np.ndarray
    n_quoted: np.ndarray
    n_addressed: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their maximum edit distances, per-spelling weights and logistic coefficients."""

    terms: Sequence[tuple[str, int]]
    ordinary: Sequence[str]
    weights: np.ndarray
    coefficients: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, n_mentions, n_quoted)`` for each row, without a shuffle.

        The score depends only on the text; null and empty texts are scored as having no
        mentions. Duplicate rows and null ids are scored like any other row, extra columns are
        ignored, and empty input yields an empty result.
        """
        score_fn = partial(
            _score_batches, self.terms, self.ordinary, self.weights, self.coefficients
        )
        schema = "doc_id long, score double, n_mentions long, n_quoted long"
        return map_batches(select_texts(docs), score_fn, schema)


def untrained_model(
    seed_terms: Sequence[str] = INSULTS,
    learned_terms: Sequence[str] = (),
    stem_words: Sequence[str] = (),
) -> ToxicityModel:
    """Build a model from the prior weights and coefficients.

    Words of four or more letters allow one edit, and seed terms of eight or more allow two. Stems
    allow none, as a fuzzy prefix would match too many benign words. ``stem_words``, the expansions
    of high-confidence stems, catch those misspellings instead. They come last so that exact
    matches still count towards the stem.
    """
    terms = [(term, (len(term) >= 4) + (len(term) >= 8)) for term in seed_terms]
    terms += [
        (term, int(len(term) >= 4 and not term.endswith(STEM_WILDCARD)))
        for term in (*learned_terms, *stem_words)
    ]
    weights = (
        SEED_TERM_WEIGHTS * len(seed_terms)
        + LEARNED_TERM_WEIGHTS * len(learned_terms)
        + HIGH_CONFIDENCE_WEIGHTS * len(stem_words)
    )
    return ToxicityModel(terms, (), np.array(weights), np.array(PRIOR_COEFFICIENTS))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = INSULTS,
    max_examples: int = 40_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` of the ``(doc_id, label)`` rows, where 1 is toxic.

    Falls back to ``untrained_model`` unless the sample contains both classes.
    """
    sample = materialize(
        sample_labelled_rows(select_texts(docs), labels, max_examples, seed)
    )
    n_toxic, n_total = sample.selectExpr("count_if(label = 1)", "count(*)").first()
    if not 0 < n_toxic < n_total:
        return untrained_model(seed_terms)
    sample = sample.coalesce(compute_task_count(n_total, EXAMPLES_PER_TASK))
    base_rate = n_toxic / n_total

    batch_counts = map_texts(
        sample, _word_counts, "word string, n_toxic long, n_clean long"
    )
    totals = aggregate(
        batch_counts, ["word"], {"n_toxic": "sum(n_toxic)", "n_clean": "sum(n_clean)"}
    )
    word_counts = materialize(totals)
    lifts = _select_candidate_terms(word_counts, base_rate)
    candidates = [word for word in lifts if word not in seed_terms]
    learned_terms = _filter_by_attribution(
        sample.where("label = 1"), seed_terms, candidates
    )
    stems = [
        term
        for term in learned_terms
        if term.endswith(STEM_WILDCARD) and lifts[term] >= HIGH_CONFIDENCE_LIFT
    ]
    stem_words = sorted(
        _expand_stems(stems, word_counts).difference(seed_terms, learned_terms)
    )
    model = untrained_model(seed_terms, learned_terms, stem_words)
    model = replace(model, ordinary=_build_allowlist(word_counts, model.terms))
    return _calibrate(model, sample, base_rate)


def _select_candidate_terms(
    word_counts: DataFrame, base_rate: float
) -> dict[str, float]:
    """Return the words and stems most strongly associated with toxic texts, with their lifts."""
    base = literal(base_rate)
    rate = "n_toxic / (n_toxic + n_clean)"
    significance = f"n_toxic * ln({rate} / {base}) + ifnull(n_clean * ln((1 - {rate}) / (1 - {base})), 0)"
    candidates = word_counts.selectExpr(
        "*", f"({rate} - {base}) / (1 - {base}) AS lift"
    ).where(
        f"n_toxic >= {MIN_TOXIC_TEXTS} AND {significance} >= {MIN_SIGNIFICANCE_SCORE} AND lift >= {MIN_LIFT}"
    )
    top = (
        candidates.orderBy(F.expr(significance).desc(), "word")
        .limit(MAX_CANDIDATES)
        .collect()
    )
    high_confidence = {row.word for row in top if row.lift >= HIGH_CONFIDENCE_LIFT}
    return {
        row.word: row.lift
        for row in top
        if high_confidence.isdisjoint(
            {row.word[:n] + STEM_WILDCARD for n in STEM_LENGTHS} - {row.word}
        )
    }


def _expand_stems(stems: Sequence[str], word_counts: DataFrame) -> set[str]:
    """Return all words, however rare, that match a stem and have ``n_toxic >= n_clean``."""
    prefixes = F.array(
        *(
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD))
            for n in STEM_LENGTHS
        )
    )
    toxic_words = word_counts.where(
        f"n_toxic >= n_clean AND NOT endswith(word, {literal(STEM_WILDCARD)})"
    )
    return {
        row.word
        for row in toxic_words.where(
            F.exists(prefixes, lambda stem: stem.isin(stems))
        ).collect()
    }


def _filter_by_attribution(
    toxic_docs: DataFrame, seed_terms: Sequence[str], candidates: Sequence[str]
) -> list[str]:
    """Keep candidates that explain toxic texts rather than just occur in a heavily duplicated one.

    Each text splits one unit of attribution among its terms, in proportion to their totals from
    the previous iteration. Only a word's first match counts, so the most specific terms go first.
    """
    terms = [
        *seed_terms,
        *sorted(
            candidates, key=lambda term: (term.endswith(STEM_WILDCARD), -len(term))
        ),
    ]
    counts, _ = _collect_term_counts(toxic_docs, [(term, 0) for term in terms], ())
    term_ids = counts.spelling // 2
    attribution = np.ones(len(terms))
    for _ in range(ATTRIBUTION_ITERATIONS):
        shares = (
            attribution[term_ids]
            / np.bincount(counts.row, attribution[term_ids])[counts.row]
        )
        attribution = np.bincount(term_ids, shares, len(terms))
    eligible_ids = np.flatnonzero(
        attribution > MIN_ATTRIBUTION * np.bincount(term_ids, minlength=len(terms))
    )
    top_ids = eligible_ids[
        np.argsort(-attribution[eligible_ids], kind="stable")[:MAX_LEARNED_TERMS]
    ]
    return [terms[term_id] for term_id in sorted(top_ids) if term_id >= len(seed_terms)]


def _build_allowlist(
    word_counts: DataFrame, terms: Sequence[tuple[str, int]]
) -> list[str]:
    """Return benign words that would be false fuzzy matches, such as "closer" for "loser"."""
    is_clean_word = (
        f"n_clean > n_toxic AND NOT endswith(word, {literal(STEM_WILDCARD)})"
    )
    clean_words = word_counts.where(is_clean_word).select("word", "n_clean")
    n_tasks = word_counts.sparkSession.sparkContext.defaultParallelism
    matches = map_batches(
        clean_words.coalesce(n_tasks),
        partial(_filter_fuzzy_matches, terms),
        "word string, n_clean long",
    )
    top = matches.orderBy(F.desc("n_clean"), "word").limit(MAX_ALLOWLIST_WORDS)
    return [row["word"] for row in top.collect()]


def _calibrate(
    model: ToxicityModel, sample: DataFrame, base_rate: float
) -> ToxicityModel:
    """Weight each spelling by its lift over the base toxicity rate, then fit the coefficients.

    Training features use leave-one-out weights, which exclude each text's own label.
    """
    counts, texts = _collect_term_counts(sample, model.terms, model.ordinary)
    labels = texts["label"].to_numpy()
    has_unquoted = counts.n_plain > 0
    lift = has_unquoted * (labels[counts.row] - base_rate) / (1 - base_rate)
    lift_sums = PRIOR_TEXTS * model.weights + np.bincount(
        counts.spelling, lift, len(model.weights)
    )
    n_texts = PRIOR_TEXTS + np.bincount(
        counts.spelling, has_unquoted, len(model.weights)
    )
    loo_weights = (lift_sums[counts.spelling] - lift) / (
        n_texts[counts.spelling] - has_unquoted
    )
    features = _build_features(counts, loo_weights.clip(0), texts["n_words"].to_numpy())
    return replace(
        model,
        weights=(lift_sums / n_texts).clip(0),
        coefficients=_fit_logistic_regression(features, labels),
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, regularized towards the prior."""
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    for _ in range(MAX_NEWTON_STEPS):
        p = _logistic(features @ coefficients)
        gradient = features.T @ (p - labels) + PRIOR_PRECISION * (coefficients - prior)
        hessian = features.T * (p * (1 - p)) @ features + PRIOR_PRECISION * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
        if np.allclose(step, 0):
            break
    return coefficients


def _collect_term_counts(
    sample: DataFrame, terms: Sequence[tuple[str, int]], ordinary: Sequence[str]
) -> tuple[TermCounts, pa.Table]:
    """Collect the bounded sample's term counts, along with each text's label and word count."""
    fields = TermCounts._fields[1:]
    schema = "doc_id long, label int, n_words long" + "".join(
        f", {c} array<long>" for c in fields
    )
    texts = map_batches(
        sample, partial(_count_terms_in_batches, terms, ordinary), schema
    ).toArrow()
    texts = texts.sort_by("doc_id")
    lists = [texts[name].combine_chunks() for name in fields]
    rows = lists[0].value_parent_indices().to_numpy()
    return TermCounts(rows, *(column.flatten().to_numpy() for column in lists)), texts


def _word_counts(batch: pa.RecordBatch) -> Columns:
    """Count the toxic and clean texts in the batch that contain each word and stem."""
    words = split_phrases(batch["text"])
    normalized = normalize_words(words.vocabulary)
    lengths = pc.utf8_length(normalized).to_numpy()
    codes, rows = _distinct_pairs(
        words.codes, offsets_to_parent_indices(words.offsets), len(batch)
    )
    keys = [(normalized, (lengths > 0) & (lengths <= MAX_WORD_LENGTH))] + [
        (
            pc.utf8_replace_slice(normalized, n, lengths.max(initial=n), STEM_WILDCARD),
            lengths > n,
        )
        for n in STEM_LENGTHS
    ]
    tables = []
    for key, is_eligible in keys:
        encoded = key.dictionary_encode()
        mask = is_eligible[codes]
        word, row = _distinct_pairs(
            encoded.indices.to_numpy()[codes[mask]], rows[mask], len(batch)
        )
        n_texts = np.bincount(word)
        n_toxic = np.bincount(word, batch["label"].to_numpy()[row]).astype(np.int64)
        counts = {"n_toxic": n_toxic, "n_clean": n_texts - n_toxic}
        table = pa.record_batch({"word": encoded.dictionary[: len(n_texts)], **counts})
        tables.append(table.filter(n_texts > 0))
    counts = pa.concat_batches(tables)
    return dict(zip(counts.column_names, counts.columns, strict=True))


def _distinct_pairs(
    codes: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate ``(code, row)`` pairs."""
    return np.divmod(sorted_unique(codes.astype(np.int64) * n_rows + rows), n_rows)


def _filter_fuzzy_matches(
    terms: Sequence[tuple[str, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    lexicon = FuzzyLexicon(terms)
    for batch in batches:
        is_match = [bool(lexicon.match(word)) for word in batch["word"].to_pylist()]
        yield batch.filter(is_match).to_pydict()


def _count_terms_in_batches(
    terms: Sequence[tuple[str, int]],
    ordinary: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    finder = MentionFinder(terms, ordinary)
    for batch in slice_text_batches(batches, "text"):
        counts, n_words = _count_terms(finder, batch["text"])
        offsets = counts.row.searchsorted(np.arange(len(batch) + 1))
        lists = {
            name: pa.ListArray.from_arrays(offsets, n)
            for name, n in counts._asdict().items()
        }
        yield {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "n_words": n_words,
            **lists,
        }


def _score_batches(
    terms: Sequence[tuple[str, int]],
    ordinary: Sequence[str],
    weights: np.ndarray,
    coefficients: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    finder = MentionFinder(terms, ordinary)
    for batch in slice_text_batches(batches, "text"):
        counts, n_words = _count_terms(finder, batch["text"])
        yield {
            "doc_id": batch["doc_id"],
            "score": _logistic(
                _build_features(counts, weights[counts.spelling], n_words)
                @ coefficients
            ),
            "n_mentions": np.bincount(
                counts.row, counts.n_plain + counts.n_quoted, len(batch)
            ),
            "n_quoted": np.bincount(counts.row, counts.n_quoted, len(batch)),
        }


def _count_terms(
    finder: MentionFinder, texts: pa.Array
) -> tuple[TermCounts, np.ndarray]:
    words = split_phrases(texts)
    mentions = finder.find(words)
    spellings = np.stack([mentions.row, 2 * mentions.term + (mentions.edits > 0)])
    (row, spelling), group_ids = np.unique(spellings, axis=1, return_inverse=True)
    masks = (~mentions.quoted, mentions.quoted, mentions.addressed)
    counts = (np.bincount(group_ids[mask], minlength=len(row)) for mask in masks)
    return TermCounts(row, spelling, *counts), np.diff(words.offsets)


def _build_features(
    counts: TermCounts, weights: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Build the feature matrix, scaling counts sublinearly so one weak term cannot dominate."""
    unquoted, quoted, addressed = (
        np.bincount(
            counts.row, weights * np.minimum(n, 1 + weights * np.log1p(n)), len(n_words)
        )
        for n in (counts.n_plain, counts.n_quoted, counts.n_addressed)
    )
    max_weight = np.zeros(len(n_words))
    np.maximum.at(max_weight, counts.row, weights * (counts.n_plain > 0))
    per_hundred_words = 100 * unquoted / np.maximum(n_words, 1)
    raw_features = [
        unquoted,
        unquoted - max_weight,
        quoted,
        addressed,
        per_hundred_words,
        n_words / 1000,
    ]
    return np.column_stack([np.ones(len(n_words)), *np.log1p(raw_features)])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
