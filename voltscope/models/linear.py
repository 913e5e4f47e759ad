"""Ordinary least squares with an intercept, fitted globally or per group.

Fitting aggregates means and covariances once, then solves the normal equations in column
expressions, so the number of passes is independent of the number of groups. Unlike MLlib, which
falls back on an iterative solver, it also reports when there is no unique solution.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.features import plain
from voltscope.functions.sql import (
    Sql,
    alias_expressions,
    all_of,
    array,
    quote_identifiers,
    literal,
    null_unless,
)
from voltscope.functions.statistics import root_mean_squared_error, is_non_constant
from voltscope.models.inputs import (
    PREDICTION,
    Features,
    all_finite,
    feature_expressions,
    filter_finite_rows,
)
from voltscope.models.split import Split
from voltscope.operators.frames import aggregate, aggregate_to_rows, derive
from voltscope.operators.joins import join_lookup
from voltscope.operators.projection import filter_not_null
from voltscope.runtime import materialize, small_frame

# A feature is treated as collinear with the preceding features if they leave less than this
# fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12

_SAVED_SCHEMA = "names array<string>, expressions array<string>, intercept double, coefficients array<double>"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a coefficient per feature; both are ``None`` without a unique solution."""

    features: Mapping[str, Sql]
    intercept: float | None = None
    coefficients: Sequence[float] | None = None

    @property
    def formula(self) -> Sql:
        """The prediction as a SQL expression over the raw input columns."""
        if self.coefficients is None:
            return "CAST(NULL AS DOUBLE)"
        exprs = self.features.values()
        prediction = _linear_predictor(
            literal(self.intercept), map(literal, self.coefficients), exprs
        )
        return null_unless(all_finite(exprs), prediction)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a batch or streaming DataFrame."""
        return derive(df, {PREDICTION: self.formula})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its feature expressions to a new directory."""
        row = (
            list(self.features),
            list(self.features.values()),
            self.intercept,
            self.coefficients,
        )
        small_frame(spark, [row], _SAVED_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        names, exprs, *params = spark.read.schema(_SAVED_SCHEMA).parquet(path).first()
        return cls(dict(zip(names, exprs, strict=True)), *params)


def fit_linear(train: DataFrame, features: Features, label: str) -> LinearModel:
    """Fit one unregularized model in a single pass over ``train``."""
    exprs_by_name = feature_expressions(features)
    exprs = list(exprs_by_name.values())
    moments = _moments(train, exprs, label, by=[])
    return LinearModel(
        exprs_by_name,
        *_solve_normal_equations(moments, range(len(exprs)), by=[]).first(),
    )


def fit_linear_by(
    train: DataFrame,
    by: Sequence[str],
    features: Features,
    label: str,
    tolerance: float = COLLINEARITY_TOLERANCE,
) -> DataFrame:
    """Fit ``intercept`` and a ``coefficients`` array per group; null without a unique solution."""
    exprs = list(feature_expressions(features).values())
    return _solve_normal_equations(
        _moments(train, exprs, label, by), range(len(exprs)), by, tolerance
    )


def evaluate_linear_by(
    split: Split,
    key: str,
    features: Features,
    label: str,
    tolerance: float = COLLINEARITY_TOLERANCE,
) -> DataFrame:
    """Fit a model per non-null key and evaluate it on that key's test rows.

    Returns ``(key, n_train, n_test, intercept, coefficients, test_rmse)``.
    """
    exprs = list(feature_expressions(features).values())
    slopes = {f"_slope_{i}": f"coefficients[{i}]" for i in range(len(exprs))}
    params_df = fit_linear_by(
        split.train, [key], features, label, tolerance
    ).selectExpr(
        *quote_identifiers([key]), "intercept AS _intercept", *alias_expressions(slopes)
    )
    test_prediction = null_unless(
        split.is_test, _linear_predictor("_intercept", slopes, exprs)
    )
    measures = {
        **split.size_measures,
        "intercept": "max(_intercept)",
        "coefficients": array(f"max({slope})" for slope in slopes),
        "test_rmse": root_mean_squared_error(test_prediction, plain(label)),
    }
    joined_df = join_lookup(filter_not_null(split.rows, key), params_df, key, "left")
    return aggregate(joined_df, [key], measures)


def cross_validate_linear(
    split: Split, feature_sets: Mapping[str, Features], label: str, n_folds: int = 3
) -> DataFrame:
    """Cross-validate on the training set and return ``(feature_set, fold, n_fit, n_held, rmse)``.

    One pass fits all the models and a second scores them all. For a fair comparison, only rows
    that are valid for every feature set are used.
    """
    exprs_by_set = {
        name: feature_expressions(features) for name, features in feature_sets.items()
    }
    exprs = sorted(
        {expr for features in exprs_by_set.values() for expr in features.values()}
    )
    folds_df = derive(
        filter_finite_rows(split.train, exprs, label), {"_fold": split.fold(n_folds)}
    )

    other_folds = array(
        f"(_fold + {offset}) % {n_folds}" for offset in range(1, n_folds)
    )
    train_df = derive(folds_df, {"_held": f"explode({other_folds})"})
    moments = materialize(_moments(train_df, exprs, label, by=["_held"]))
    solutions = [
        _solve_normal_equations(
            moments, [exprs.index(expr) for expr in features.values()], by=["_held"]
        ).selectExpr(literal(name), "*")
        for name, features in exprs_by_set.items()
    ]
    fitted_params = {
        (name, fold): params
        for name, fold, *params in reduce(DataFrame.union, solutions).collect()
    }

    def build_fold_metrics(name: str, fold: int) -> dict[str, Sql]:
        model = LinearModel(exprs_by_set[name], *fitted_params.get((name, fold), ()))
        fold_prediction = null_unless(f"_fold = {fold}", model.formula)
        return {
            "feature_set": literal(name),
            "fold": literal(fold),
            "n_fit": f"count_if(_fold <> {fold})",
            "n_held": f"count_if(_fold = {fold})",
            "rmse": root_mean_squared_error(fold_prediction, plain(label)),
        }

    return aggregate_to_rows(
        folds_df,
        [
            build_fold_metrics(name, fold)
            for name in exprs_by_set
            for fold in range(n_folds)
        ],
    )


def _linear_predictor(
    intercept: Sql, slopes: Iterable[Sql], feature_exprs: Iterable[Sql]
) -> Sql:
    terms = (
        f"{slope} * {expr}" for slope, expr in zip(slopes, feature_exprs, strict=True)
    )
    return " + ".join([intercept, *terms])


def _moments(
    df: DataFrame, feature_exprs: Sequence[Sql], label: str, by: Sequence[str]
) -> DataFrame:
    """Compute the means and covariances of the features (x0, x1, ...) and the label (y)."""
    variables = {f"x{i}": expr for i, expr in enumerate(feature_exprs)} | {
        "y": plain(label)
    }
    finite_df = filter_finite_rows(df, feature_exprs, label).selectExpr(
        *quote_identifiers(by),
        *(f"{expr} AS _{name}" for name, expr in variables.items()),
    )
    measures = {"_n": "count(*)"}
    for name in variables:
        measures[f"_mean_{name}"] = f"avg(_{name})"
        measures[f"_varies_{name}"] = is_non_constant(f"_{name}")
    for a, b in combinations_with_replacement(variables, 2):
        both_vary = all_of([is_non_constant(f"_{a}"), is_non_constant(f"_{b}")])
        covariance = f"IF({both_vary}, covar_pop(_{a}, _{b}), 0D)"
        measures[f"_{a}_{b}"] = measures[f"_{b}_{a}"] = covariance
    return aggregate(finite_df, by, measures)


def _solve_normal_equations(
    moments: DataFrame,
    feature_indices: Iterable[int],
    by: Sequence[str],
    tolerance: float = COLLINEARITY_TOLERANCE,
) -> DataFrame:
    """Solve the normal equations for the selected features by Gauss-Jordan elimination.

    Each pivot is the residual variance of its feature after regressing on the preceding features.
    """
    names = [f"x{i}" for i in feature_indices]
    system = derive(moments, {f"_variance_{name}": f"_{name}_{name}" for name in names})
    for step, pivot in enumerate(names):
        updates = {}
        for column in [*names[step + 1 :], "y"]:
            scaled = f"try_divide(_{pivot}_{column}, _{pivot}_{pivot})"
            for row in names:
                entry = f"_{row}_{column}"
                updates[entry] = (
                    scaled if row == pivot else f"{entry} - _{row}_{pivot} * {scaled}"
                )
        system = derive(system, updates)

    independence_checks = (
        f"_varies_{name} AND _{name}_{name} >= {literal(tolerance)} * _variance_{name}"
        for name in names
    )
    is_full_rank = all_of([f"_n > {len(names)}", *independence_checks])
    intercept = " - ".join(
        ["_mean_y", *(f"_{name}_y * _mean_{name}" for name in names)]
    )
    return system.selectExpr(
        *quote_identifiers(by),
        f"{null_unless(is_full_rank, intercept)} AS intercept",
        f"{null_unless(is_full_rank, array(f'_{name}_y' for name in names))} AS coefficients",
    )
