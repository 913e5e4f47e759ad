"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. The classifier for two closely related languages is trained on only those two, so its
weights focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.functions.sql import literal
from voltscope.llm.batches import Columns, map_groups, map_texts
from voltscope.llm.corpus import TEXT_EXPR, select_texts
from voltscope.llm.ngram_machines import (
    N_FEATURES,
    OneVsOneClassifier,
    ngram_vector,
    train_linear_svm,
)
from voltscope.operators.frames import aggregate
from voltscope.operators.ordering import top_per_group
from voltscope.runtime import materialize, small_frame

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# The families of well-known languages, by ISO 639-1 code.
FAMILIES = {
    "finnic": "et fi",
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
}
# Minimum profile cosine similarity for an unlisted language to join its nearest neighbour's family.
FAMILY_SIMILARITY_THRESHOLD = 0.75
# The model is collected and broadcast, at four bytes per feature per classifier.
MAX_LANGUAGES = 500
MAX_CLASSIFIERS = 2000
# Augment the training data with excerpts of these word counts, as short texts are the hardest.
EXCERPT_WORDS = (1, 2, 4, 12)


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, str | None, float]:
        """Return the language, its family, and a confidence between 0 and 1."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, None, 0.0
        vector = ngram_vector(text)
        family, family_confidence = self.families.decide(vector)
        language, confidence = self.languages[family].decide(vector)
        return language, family, family_confidence * confidence


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, family, score)`` for each row's full text, without a shuffle.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
    has no languages. Duplicate rows and null ids are classified like any other row, extra columns
    are ignored, and empty input returns an empty result.
    """
    predict_fn = partial(
        _predict_batch,
        docs.sparkSession.sparkContext.broadcast(_serialize_model(model)),
    )
    schema = "doc_id long, lang_pred string, family string, score double"
    return map_texts(select_texts(docs), predict_fn, schema)


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    texts_per_class: int = 1000,
    seed: int = 42,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Each binary classifier is trained in its own task on at most ``texts_per_class`` texts per
    class. Texts are sampled by hash, so the model does not depend on partitioning.
    """
    examples = _sample_training_examples(docs, texts_per_class, seed)
    profiles = map_groups(
        examples, ["lang"], _build_language_profile, "lang string, profile binary"
    ).collect()
    members = group_into_families(
        {
            lang: np.frombuffer(profile, np.float32)
            for lang, profile in sorted(profiles)
        },
        families,
    )
    class_pairs = [
        *combinations(members.values(), 2),
        *(
            ((a,), (b,))
            for languages in members.values()
            for a, b in combinations(languages, 2)
        ),
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(f"These families need more than {MAX_CLASSIFIERS} machines")
    weights = iter(_train_classifiers(examples, class_pairs, texts_per_class))

    def build_classifier(classes: Sequence[str]) -> OneVsOneClassifier:
        pair_weights = [next(weights) for _ in combinations(classes, 2)]
        return OneVsOneClassifier(
            tuple(classes), np.array(pair_weights, np.float32).reshape(-1, N_FEATURES)
        )

    return LanguageModel(
        build_classifier(list(members)),
        {name: build_classifier(members[name]) for name in members},
    )


def group_into_families(
    profiles: Mapping[str, np.ndarray], families: Mapping[str, str]
) -> dict[str, list[str]]:
    """Group languages by family. An unlisted language with no close match gets its own family."""
    known_families = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    family_by_lang = {
        lang: known_families[lang] for lang in profiles if lang in known_families
    }
    for lang, profile in profiles.items():
        if lang not in family_by_lang:
            similarities = (
                (profile @ profiles[other], other) for other in family_by_lang
            )
            cosine, nearest = max(similarities, default=(0, None))
            family_by_lang[lang] = (
                family_by_lang[nearest]
                if cosine >= FAMILY_SIMILARITY_THRESHOLD
                else lang
            )
    names = sorted(set(family_by_lang.values()))
    return {
        name: [lang for lang in profiles if family_by_lang[lang] == name]
        for name in names
    }


def _sample_training_examples(
    docs: DataFrame, texts_per_class: int, seed: int
) -> DataFrame:
    """Sample distinct texts per language as sparse vectors, with their hash rank in ``place``.

    Each language's text count determines a hash cutoff, so only a few rows are shuffled.
    """
    valid_docs = docs.where(
        f"lang IS NOT NULL AND text RLIKE {literal(LETTER_PATTERN)}"
    )
    key_expr = f"shiftrightunsigned(xxhash64({seed}, text), 1)"
    keyed = valid_docs.selectExpr("lang", f"{key_expr} AS key", f"{TEXT_EXPR} AS text")
    counts = aggregate(keyed, ["lang"], {"n_texts": "approx_count_distinct(key)"})
    count_rows = counts.limit(MAX_LANGUAGES + 1).collect()
    if len(count_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    count_lookup = F.broadcast(
        small_frame(docs.sparkSession, count_rows, "lang string, n_texts long")
    )
    oversample_size = 2 * texts_per_class + 30
    candidates = keyed.join(count_lookup, "lang").where(
        f"key / pow(2, 63) * n_texts <= {oversample_size}"
    )
    texts = top_per_group(
        candidates.dropDuplicates(["lang", "key"]), ["lang"], ["key"], texts_per_class
    )
    schema = (
        "lang string, place int, excerpt int, features array<int>, values array<float>"
    )
    return materialize(map_texts(texts, _vectorize_batch, schema))


def _train_classifiers(
    examples: DataFrame,
    class_pairs: Sequence[Sequence[Sequence[str]]],
    texts_per_class: int,
) -> list[np.ndarray]:
    """Train one SVM per class pair, splitting each class's quota evenly across its languages."""
    assignments = [
        (lang, classifier_id, label, max(texts_per_class // len(class_langs), 1))
        for classifier_id, pair in enumerate(class_pairs)
        for class_langs, label in zip(pair, (1, -1), strict=True)
        for lang in class_langs
    ]
    assignments_df = small_frame(
        examples.sparkSession, assignments, "lang string, machine int, sign int, n int"
    )
    training_df = examples.join(F.broadcast(assignments_df), "lang").where("place <= n")
    partitioned = training_df.repartition(max(len(class_pairs), 1), "machine")
    classifiers = map_groups(
        partitioned, ["machine"], _fit_classifier, "machine int, weights binary"
    ).collect()
    return [np.frombuffer(weights, np.float32) for _, weights in sorted(classifiers)]


def _vectorize_batch(batch: pa.RecordBatch) -> Columns:
    rows = []
    for row in batch.to_pylist():
        words = row["text"].split()
        starts = [
            row["key"] % (len(words) - n + 1) for n in EXCERPT_WORDS if n < len(words)
        ]
        excerpts = (
            " ".join(words[start : start + n])
            for start, n in zip(starts, EXCERPT_WORDS)
        )
        for excerpt_index, vector in enumerate(
            map(ngram_vector, [row["text"], *excerpts])
        ):
            features = np.flatnonzero(vector).astype(np.int32)
            rows.append(
                (row["lang"], row["place"], excerpt_index, features, vector[features])
            )
    return dict(
        zip(("lang", "place", "excerpt", "features", "values"), zip(*rows), strict=True)
    )


def _build_language_profile(examples: pa.Table) -> Columns:
    ordered = examples.sort_by([("place", "ascending"), ("excerpt", "ascending")])
    features, values = (
        pc.list_flatten(ordered[name]).to_numpy() for name in ("features", "values")
    )
    feature_sums = np.bincount(features, values, N_FEATURES)
    unit_vector = (feature_sums / np.linalg.norm(feature_sums)).astype(np.float32)
    return {"lang": examples["lang"][:1], "profile": [unit_vector.tobytes()]}


def _fit_classifier(examples: pa.Table) -> Columns:
    ordered = examples.sort_by(
        [(name, "ascending") for name in ("lang", "place", "excerpt")]
    )
    weights = train_linear_svm(
        *(ordered[name].to_numpy() for name in ("features", "values", "sign"))
    )
    return {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}


def _serialize_model(model: LanguageModel) -> tuple:
    """Convert the model to built-in types so its broadcast can be loaded without this package."""
    return tuple(model.families), {
        name: tuple(classifier) for name, classifier in model.languages.items()
    }


def _predict_batch(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    families, languages = shared.value
    classifiers = {
        name: OneVsOneClassifier(*params) for name, params in languages.items()
    }
    model = LanguageModel(OneVsOneClassifier(*families), classifiers)
    lang_pred, family, score = zip(
        *map(model.predict, batch["text"].to_pylist()), strict=True
    )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": lang_pred,
        "family": family,
        "score": score,
    }
