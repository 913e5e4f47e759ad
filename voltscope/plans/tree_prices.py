"""Random forest and gradient-boosted tree (GBT) price jobs. Prediction jobs log their test RMSE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.models import trees, tuning
from voltscope.operators.frames import derive
from voltscope.operators.projection import filter_not_null
from voltscope.plans import inputs
from voltscope.registry import pricing
from voltscope.registry.rules import PRICE, VEHICLE_ID, YEAR
from voltscope.runtime import get_work_folder
from voltscope.sources.stored import StoredTable


def forest_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with a random forest on log range and model year."""
    split = inputs.price_split(spark, data_dir)
    model = pricing.fit_forest_price(split.train)
    return pricing.evaluate_on_holdout({"prediction": model}, split).rows


def boosted_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with 10-tree and 20-tree GBT models on range and model year."""
    split = inputs.price_split(spark, data_dir)
    models = pricing.fit_price_models(split, ["boosted_10", "boosted_20"])
    models_by_col = {
        "prediction_10": models["boosted_10"],
        "prediction_20": models["boosted_20"],
    }
    return pricing.evaluate_on_holdout(models_by_col, split).rows


def engineered_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with a GBT model on engineered features, excluding null dates."""
    dated_df = filter_not_null(inputs.registrations(spark, data_dir), "registered_on")
    split = pricing.split_price_data(dated_df, ["registered_on"]).materialized()
    model = pricing.fit_engineered_price_model(split.train)
    predictions_df = pricing.evaluate_on_holdout(
        {"prediction": model}, split, inputs=()
    ).rows
    return derive(predictions_df, pricing.ENGINEERED_FEATURES).select(
        VEHICLE_ID, "interaction", YEAR, "reg_month", PRICE, "prediction"
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test error after each of 30 boosting rounds to show where it plateaus."""
    return trees.boosting_curve(
        inputs.price_split(spark, data_dir), pricing.PLAIN_FEATURES, PRICE
    )


def boosted_price_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate nine GBT hyperparameter combinations, then refit and evaluate the best."""
    split = inputs.price_split(spark, data_dir)
    return tuning.evaluate_tuned(pricing.tune_boosted_price(split), split, PRICE)


def tuned_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set prices with the best cross-validated GBT model."""
    split = inputs.price_split(spark, data_dir)
    search_result = pricing.tune_boosted_price(split)
    return pricing.evaluate_on_holdout({"prediction": search_result.model}, split).rows


def price_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test errors of the linear, random forest, GBT and tuned models on the same split."""
    split = inputs.price_split(spark, data_dir)
    return pricing.build_comparison_report(pricing.fit_price_models(split), split)


def price_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range and model year feature importances for the random forest and GBT models."""
    models = pricing.fit_price_models(
        inputs.price_split(spark, data_dir), ["forest", "boosted_20"]
    )
    return pricing.build_importance_report(spark, models)


def forest_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the random forest, then batch score the registry and write the estimates."""
    registrations = inputs.registrations(spark, data_dir)
    folder = get_work_folder(spark, "price-estimates", data_dir)
    pricing.publish_price_estimator(registrations, f"{folder}/model")
    estimates_df = pricing.estimate_prices(registrations, f"{folder}/model")
    return StoredTable(spark, f"{folder}/table").replace(estimates_df)
