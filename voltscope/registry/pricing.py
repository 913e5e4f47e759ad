"""Models that predict a vehicle's list price from its range and model year."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions import features
from voltscope.functions.sql import null_unless
from voltscope.functions.statistics import root_mean_squared_error
from voltscope.models import evaluation
from voltscope.models.clusters import k_means
from voltscope.models.evaluation import Model
from voltscope.models.linear import LinearModel, fit_linear
from voltscope.models.split import DRAW, Split, train_test_split
from voltscope.models.trees import (
    TreeModel,
    truncate_ensemble,
    fit_gbt,
    fit_random_forest,
)
from voltscope.models.tuning import (
    DEFAULT_GRID,
    ParamGrid,
    GridSearchResult,
    grid_search,
)
from voltscope.operators.duplicates import count_copies
from voltscope.operators.frames import aggregate
from voltscope.registry import rules
from voltscope.registry.cleaning import filter_clean_rows, filter_known_range_and_price
from voltscope.registry.rules import PRICE, RANGE, VEHICLE_ID, YEAR
from voltscope.runtime import materialize, run_concurrently
from voltscope.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

MODEL_INPUTS = (RANGE, YEAR)
MODEL_COLUMNS = (VEHICLE_ID, *MODEL_INPUTS, PRICE)
MODEL_NAMES = ("linear", "forest", "boosted_10", "boosted_20", "tuned")

PLAIN_FEATURES = {RANGE: RANGE, YEAR: YEAR}
LOG_FEATURES = {"log_range": features.log1p(RANGE), YEAR: YEAR}
ENGINEERED_FEATURES = {
    "interaction": features.product(YEAR, RANGE),
    YEAR: YEAR,
    "year_squared": features.product(YEAR, YEAR),
    "reg_month": features.month("registered_on"),
}
# Center the year in the interaction term to avoid precision loss from near-collinearity with
# range. Linear model predictions are unaffected because range is also a feature.
LINEAR_FEATURE_SETS = {
    "plain": PLAIN_FEATURES,
    "log": LOG_FEATURES,
    "interaction": {**PLAIN_FEATURES, "interaction": f"{RANGE} * ({YEAR} - 2020D)"},
}


def split_price_data(
    registrations: DataFrame, extra_columns: Sequence[str] = ()
) -> Split:
    """Deduplicate clean rows with a positive range and create an 80/20 train/test split by vehicle.

    Deduplication compares all columns, but only ``MODEL_COLUMNS`` and ``extra_columns`` are kept.
    """
    eligible_df = filter_clean_rows(registrations.where(rules.HAS_PRICE_FEATURES))
    return train_test_split(_deduplicate(eligible_df, extra_columns), key=VEHICLE_ID)


def fit_linear_price(train: DataFrame) -> LinearModel:
    """Fit a least squares regression on range and model year."""
    return fit_linear(train, PLAIN_FEATURES, PRICE)


def fit_forest_price(train: DataFrame) -> TreeModel:
    """Fit a random forest (100 trees, depth 5) on log range and model year."""
    return fit_random_forest(train, LOG_FEATURES, PRICE)


def fit_boosted_price(train: DataFrame, n_rounds: int = 20) -> TreeModel:
    """Fit gradient-boosted trees (GBT) of depth 5 on range and model year."""
    return fit_gbt(train, PLAIN_FEATURES, PRICE, n_rounds)


def fit_engineered_price_model(train: DataFrame) -> TreeModel:
    """Fit a GBT model on the year-range interaction, year, year squared and registration month."""
    return fit_gbt(train, ENGINEERED_FEATURES, PRICE)


RETRAINING_CANDIDATES = {
    "linear": fit_linear_price,
    "forest": fit_forest_price,
    "boosted_20": fit_boosted_price,
}


def tune_boosted_price(
    split: Split, grid: ParamGrid = DEFAULT_GRID
) -> GridSearchResult:
    """Run a cross-validated GBT grid search on range and model year, and refit the best model."""
    return grid_search(split, PLAIN_FEATURES, PRICE, grid)


def fit_price_models(
    split: Split,
    model_names: Sequence[str] = MODEL_NAMES,
    grid: ParamGrid = DEFAULT_GRID,
) -> dict[str, Model]:
    """Fit the named models concurrently on the same training set."""
    trainers = {
        "linear": lambda: fit_linear_price(split.train),
        "forest": lambda: fit_forest_price(split.train),
        "boosted_20": lambda: fit_boosted_price(split.train, 20),
        "tuned": lambda: tune_boosted_price(split, grid).model,
    }
    names_to_fit = (
        "boosted_20" if name == "boosted_10" else name for name in model_names
    )
    models = run_concurrently(
        split.rows.sparkSession, {name: trainers[name] for name in names_to_fit}
    )
    if "boosted_10" in model_names:
        models["boosted_10"] = truncate_ensemble(models["boosted_20"], 10)
    return {name: models[name] for name in model_names}


def build_importance_report(
    spark: SparkSession, models: Mapping[str, Model]
) -> DataFrame:
    """Return feature importances of the random forest and 20-tree GBT from ``fit_price_models``."""
    tree_models = {"forest": models["forest"], "boosted": models["boosted_20"]}
    return evaluation.feature_importances(spark, tree_models)


def build_comparison_report(models: Mapping[str, Model], split: Split) -> DataFrame:
    """Compare the test errors of the models from ``fit_price_models``."""
    return evaluation.compare_models(models, split, PRICE, MODEL_INPUTS)


class HoldoutResult(NamedTuple):
    """Test rows with one prediction column per model, and each model's test RMSE."""

    rows: DataFrame
    rmse: dict[str, float | None]


def evaluate_on_holdout(
    models: Mapping[str, Model], split: Split, inputs: Sequence[str] = MODEL_INPUTS
) -> HoldoutResult:
    """Score the test set once and log each RMSE. Keys of ``models`` name the prediction columns."""
    predictions_df = materialize(
        evaluation.predict_all(models, split.test, inputs).drop(DRAW)
    )
    rmse_exprs = {
        output_col: root_mean_squared_error(output_col, PRICE) for output_col in models
    }
    rmse_by_col = aggregate(predictions_df, [], rmse_exprs).first().asDict()
    for output_col, rmse in rmse_by_col.items():
        logger.info("Test RMSE of %s: %s", output_col, rmse)
    return HoldoutResult(predictions_df, rmse_by_col)


def cluster_market_segments(registrations: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster ``split_price_data`` rows by price, range and year, numbered cheapest first."""
    features_df = split_price_data(registrations).rows.select(
        VEHICLE_ID, RANGE, PRICE, YEAR
    )
    return k_means(
        materialize(features_df), [PRICE, RANGE, YEAR], n_segments, "segment"
    )


def filter_scorable_rows(registrations: DataFrame) -> DataFrame:
    """Filter to rows with a positive range and a model year, adding a nullable ``known_price``."""
    known_price_expr = f"{null_unless(rules.HAS_PRICE, PRICE)} AS known_price"
    scorable_df = registrations.where(rules.HAS_PRICE_FEATURES)
    return scorable_df.selectExpr(VEHICLE_ID, RANGE, YEAR, known_price_expr)


def publish_price_estimator(registrations: DataFrame, model_folder: str) -> None:
    """Fit the random forest on all distinct priced rows and save it with its feature transforms."""
    spark = registrations.sparkSession
    priced_df = filter_known_range_and_price(
        registrations.where(rules.HAS_PRICE_FEATURES)
    )
    model = fit_forest_price(materialize(_deduplicate(priced_df)))
    VersionedFolder(spark, model_folder).replace(partial(model.save, spark))


def estimate_prices(registrations: DataFrame, model_folder: str) -> DataFrame:
    """Score eligible rows with the saved model, returning ``estimate`` and any ``known_price``."""
    spark = registrations.sparkSession
    model = TreeModel.load(spark, VersionedFolder(spark, model_folder).latest().path)
    return evaluation.predict_all(
        {"estimate": model}, filter_scorable_rows(registrations), MODEL_INPUTS
    )


def _deduplicate(rows: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    return count_copies(rows, [*MODEL_COLUMNS, *extra_columns]).drop("n_copies")
