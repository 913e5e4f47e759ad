"""A quality classifier based on a small set of interpretable rules.

Each decision path in a forest of shallow trees is a conjunction of thresholds on text statistics.
Lasso logistic regression selects a sparse subset of these rules, which compile into one column
expression, so scoring needs neither a model nor Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.functions.sql import Sql, all_of, array, as_double, literal
from voltscope.llm.corpus import sample_labelled_rows
from voltscope.llm.text_statistics import RATIOS, text_statistics
from voltscope.operators.frames import aggregate
from voltscope.runtime import materialize

FEATURES = ("n_words", *RATIOS)


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Conjunction, float]

    def score(self) -> Sql:
        """Return the probability of label 1 as SQL over the ``text_statistics`` columns."""
        terms = [
            f"IF({_rule_to_sql(rule)}, {literal(w)}, 0D)"
            for rule, w in self.weights.items()
        ]
        return f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"


def score_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Train on the ``(doc_id, label)`` rows in ``labels`` and return ``(doc_id, score)`` per row.

    The score depends only on the text, and null text is treated as empty. Duplicate rows and null
    ids are scored like any other row, extra columns are ignored, and empty input produces an
    empty result.
    """
    statistics = materialize(text_statistics(docs).select("doc_id", *FEATURES))
    model = fit_rule_ensemble(statistics, labels, max_examples)
    return statistics.selectExpr("doc_id", f"{model.score()} AS score")


def fit_rule_ensemble(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 20,
    max_conditions: int = 3,
    penalty: float = 2e-4,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` labelled rows of ``text_statistics``.

    A larger ``penalty`` selects fewer rules. If there are no labels or only one class, the model
    has no rules and predicts the smoothed label mean for every text.
    """
    sample = sample_labelled_rows(
        statistics.select("doc_id", *FEATURES), labels, max_examples, seed
    )
    # The sample is bounded, so use a single sorted partition to make training deterministic.
    examples = materialize(sample.repartition(1).sortWithinPartitions("doc_id"))
    n_pos, n_neg = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    rules = (
        _extract_tree_paths(examples, n_trees, max_conditions, seed)
        if n_pos and n_neg
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_pos + 1) / (n_neg + 1)), {})

    rule_indicators = array(f"IF({_rule_to_sql(rule)}, 1, 0)" for rule in rules)
    pattern_counts = aggregate(
        examples.selectExpr(f"{rule_indicators} AS holding", "label").coalesce(1),
        ["holding", "label"],
        {"n": "count(*)"},
    )
    lasso = LogisticRegression(
        weightCol="n",
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
    )
    model = lasso.fit(
        materialize(pattern_counts).withColumn("features", array_to_vector("holding"))
    )
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _extract_tree_paths(
    examples: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[Conjunction]:
    features = array_to_vector(F.expr(array(map(as_double, FEATURES))))
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=seed
    )
    trees = forest.fit(examples.withColumn("features", features)).trees
    # PySpark only exposes tree nodes through the underlying JVM object.
    return sorted(
        {path for tree in trees for path in _iter_paths(tree._java_obj.rootNode(), ())}
    )


def _iter_paths(node: JavaObject, path: Conjunction) -> Iterator[Conjunction]:
    """Yield the decision path to each descendant, keeping only the tightest bounds per feature."""
    if node.numDescendants() == 0:
        return
    split = node.split()
    feature = FEATURES[split.featureIndex()]
    threshold = split.threshold()
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        other_conditions = [
            cond for cond in path if (cond.feature, cond.above) != (feature, above)
        ]
        child_path = tuple(
            sorted([*other_conditions, Condition(feature, above, threshold)])
        )
        yield child_path
        yield from _iter_paths(child, child_path)


def _rule_to_sql(rule: Conjunction) -> Sql:
    return all_of(
        f"{feature} {'>' if above else '<='} {literal(threshold)}"
        for feature, above, threshold in rule
    )
