"""Linear regression of price on range and model year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscope.models import evaluation, linear
from voltscope.models.split import Split
from voltscope.plans import inputs
from voltscope.plans.shared_sql import (
    LINEAR_PREDICTION,
    MODEL_ROWS,
    PRICED,
    linear_fit,
    union_all,
)
from voltscope.registry import pricing
from voltscope.registry.rules import PRICE, YEAR
from voltscope.runtime import small_frame

# No model is fitted for a make whose squared range-year correlation is within this tolerance of 1.
MAKE_COLLINEARITY_TOLERANCE = 1e-4

_ERROR_DIMENSIONS = ("make", "ev_type", YEAR, "county")
_PREDICTED_ROWS = (
    f"(SELECT *, {LINEAR_PREDICTION} AS prediction FROM {MODEL_ROWS} AS scored)"
)
_RMSE = "sqrt(avg(pow(prediction - base_msrp, 2)))"


def linear_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear price model and return its coefficients and test RMSE."""
    split = inputs.price_split(spark, data_dir)
    model = pricing.fit_linear_price(split.train)
    test_rmse = evaluation.held_out_rmse(model, split, PRICE)
    return small_frame(
        spark,
        [
            (
                *split.sizes,
                model.intercept,
                *(model.coefficients or (None, None)),
                test_rmse,
            )
        ],
        "n_train bigint, n_test bigint, intercept double, range_coef double, year_coef double, "
        "test_rmse double",
    )


LINEAR_PRICE_FIT_SQL = f"""
WITH fit AS {linear_fit()}
SELECT count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    (SELECT intercept FROM fit) AS intercept,
    (SELECT range_coef FROM fit) AS range_coef,
    (SELECT year_coef FROM fit) AS year_coef,
    (SELECT {_RMSE} FROM {_PREDICTED_ROWS} WHERE is_test) AS test_rmse
FROM {MODEL_ROWS}
"""


def linear_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted price for each vehicle in the test set."""
    return _with_predictions(spark, data_dir).test.select(
        *pricing.MODEL_COLUMNS, "prediction"
    )


LINEAR_PRICE_PREDICTIONS_SQL = f"""
SELECT vehicle_id, electric_range, model_year, base_msrp, prediction
FROM {_PREDICTED_ROWS} WHERE is_test
"""


def linear_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every registration with a range and year, including unpriced ones."""
    registrations_df = inputs.registrations(spark, data_dir)
    model = pricing.fit_linear_price(pricing.split_price_data(registrations_df).train)
    return evaluation.predict(model, pricing.filter_scorable_rows(registrations_df))


LINEAR_PRICE_ESTIMATES_SQL = f"""
SELECT vehicle_id, electric_range, model_year, CASE WHEN {PRICED} THEN base_msrp END AS known_price,
    {LINEAR_PREDICTION} AS prediction
FROM registrations AS scored WHERE electric_range > 0 AND model_year IS NOT NULL
"""


def linear_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train and test RMSE to detect overfitting."""
    return evaluation.rmse(
        _with_predictions(spark, data_dir).labelled(), PRICE, ["split_name"]
    )


LINEAR_PRICE_ERRORS_SQL = f"""
SELECT IF(is_test, 'test', 'train') AS split_name, count(*) AS n, {_RMSE} AS rmse
FROM {_PREDICTED_ROWS} GROUP BY ALL
"""


def linear_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down test-set prediction errors by make, vehicle type, model year and county."""
    predictions_df = _with_predictions(
        spark, data_dir, "make", "ev_type", "county"
    ).test
    errors_df = evaluation.errors_by_segment(predictions_df, PRICE, _ERROR_DIMENSIONS)
    return errors_df.withColumnRenamed("avg_label", "avg_price")


LINEAR_ERRORS_BY_SEGMENT_SQL = union_all(
    f"""SELECT '{name}' AS dimension, {name}::VARCHAR AS item, count(*) AS n,
        avg(base_msrp) AS avg_price, avg(prediction) AS avg_prediction, {_RMSE} AS rmse
    FROM {_PREDICTED_ROWS} WHERE is_test GROUP BY {name}"""
    for name in _ERROR_DIMENSIONS
)


def linear_price_fit_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per make to compare the effects of range and model year on price."""
    split = inputs.price_split(spark, data_dir, "make")
    fits_df = linear.evaluate_linear_by(
        split, "make", pricing.PLAIN_FEATURES, PRICE, MAKE_COLLINEARITY_TOLERANCE
    )
    coef_exprs = ("coefficients[0] AS range_coef", "coefficients[1] AS year_coef")
    return fits_df.selectExpr(
        "make", "n_train", "n_test", "intercept", *coef_exprs, "test_rmse"
    )


LINEAR_PRICE_FIT_BY_MAKE_SQL = f"""
SELECT make, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
    intercept, range_coef, year_coef, {_RMSE} AS test_rmse
FROM (
    SELECT *, CASE WHEN is_test
        THEN intercept + range_coef * electric_range + year_coef * model_year END AS prediction
    FROM {MODEL_ROWS} LEFT JOIN {linear_fit("make", tolerance=0.0001)} ON make = fit_key
)
WHERE make IS NOT NULL GROUP BY ALL
"""


def linear_feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the log and interaction features with three-fold cross-validation."""
    split = inputs.price_split(spark, data_dir)
    return linear.cross_validate_linear(split, pricing.LINEAR_FEATURE_SETS, PRICE)


def _with_predictions(spark: SparkSession, data_dir: str, *extra_columns: str) -> Split:
    split = inputs.price_split(spark, data_dir, *extra_columns)
    return split.transform(pricing.fit_linear_price(split.train).transform)
