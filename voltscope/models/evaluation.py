"""Model scoring, error metrics and model comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.sql import quote_identifier, quote_identifiers, literal
from voltscope.functions.statistics import root_mean_squared_error
from voltscope.models.inputs import PREDICTION
from voltscope.models.split import Split
from voltscope.models.trees import TreeModel
from voltscope.operators.frames import aggregate, aggregate_by_each, aggregate_to_rows
from voltscope.operators.joins import transform_distinct_values
from voltscope.runtime import small_frame


class Model(Protocol):
    """Prediction interface implemented by this package's models and fitted MLlib pipelines."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the column ``prediction``."""


def predict(model: Model, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
    """Add the model's prediction as ``output_col``, dropping any intermediate columns."""
    return model.transform(df).selectExpr(
        *quote_identifiers(df.columns),
        f"{PREDICTION} AS {quote_identifier(output_col)}",
    )


def predict_all(
    models: Mapping[str, Model], df: DataFrame, inputs: Sequence[str] = ()
) -> DataFrame:
    """Add one prediction column per model, named by its key.

    If the models read only columns with few distinct combinations, pass those as ``inputs``. Each
    combination is then scored once, which for a forest is far cheaper than scoring every row.
    """

    def add_predictions(scored_df: DataFrame) -> DataFrame:
        for output_col, model in models.items():
            scored_df = predict(model, scored_df, output_col)
        return scored_df

    return (
        transform_distinct_values(df, inputs, add_predictions)
        if inputs
        else add_predictions(df)
    )


def rmse(predictions: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n`` and the ``rmse`` of ``prediction``, overall or per group."""
    measures = {
        "n": "count(*)",
        "rmse": root_mean_squared_error(PREDICTION, quote_identifier(label)),
    }
    return aggregate(predictions, by, measures)


def evaluate_rmse(
    model: Model, df: DataFrame, label: str, inputs: Sequence[str] = ()
) -> float | None:
    """Return the RMSE, or ``None`` if no row is scored. For ``inputs``, see ``predict_all``."""
    return rmse(predict_all({PREDICTION: model}, df, inputs), label).first()["rmse"]


def held_out_rmse(
    model: Model, split: Split, label: str, inputs: Sequence[str] = ()
) -> float | None:
    """Return the model's RMSE on the test set. See ``evaluate_rmse``."""
    return evaluate_rmse(model, split.test, label, inputs)


def errors_by_segment(
    predictions: DataFrame, label: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the count, mean label, mean prediction and RMSE for each value of each dimension."""
    measures = {
        "n": "count(*)",
        "avg_label": f"avg({quote_identifier(label)})",
        "avg_prediction": f"avg({PREDICTION})",
        "rmse": root_mean_squared_error(PREDICTION, quote_identifier(label)),
    }
    segments = aggregate_by_each(predictions, dimensions, measures)
    return segments.select("dimension", "item", *measures)


def compare_models(
    models: Mapping[str, Model], split: Split, label: str, inputs: Sequence[str] = ()
) -> DataFrame:
    """Return each model's test ``rmse`` and the ``baseline_rmse`` of predicting the training mean.

    All models are scored in one pass over the same rows. For ``inputs``, see ``predict_all``.
    """
    training_mean = split.train.selectExpr(f"avg({quote_identifier(label)})").scalar()
    output_cols = {name: f"_prediction_{i}" for i, name in enumerate(models)}
    scored_df = predict_all(
        {output_cols[name]: models[name] for name in models}, split.test, inputs
    )
    n_train, n_test = split.sizes
    metric_rows = [
        {
            "model_name": literal(name),
            "n_train": f"{n_train}L",
            "n_test": f"{n_test}L",
            "baseline_rmse": root_mean_squared_error(
                "_baseline", quote_identifier(label)
            ),
            "rmse": root_mean_squared_error(output_col, quote_identifier(label)),
        }
        for name, output_col in output_cols.items()
    ]
    return aggregate_to_rows(
        scored_df.withColumn("_baseline", training_mean), metric_rows
    )


def feature_importances(
    spark: SparkSession, models: Mapping[str, TreeModel]
) -> DataFrame:
    """Return ``(model_name, feature, importance)`` for every feature of every tree model."""
    rows = [
        (name, *item)
        for name, model in models.items()
        for item in model.importances.items()
    ]
    return small_frame(
        spark, rows, "model_name string, feature string, importance double"
    )
