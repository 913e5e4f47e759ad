"""Tests for the holdout accuracy of tree model jobs with production settings."""

from __future__ import annotations

import logging
import math

import pytest

from tests import made_up
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    connect_duckdb,
)
from voltscope.plans import inputs, linear_prices, tree_prices
from voltscope.plans.shared_sql import MODEL_ROWS, PRICED
from voltscope.registry import pricing

# Tree model RMSE must be below this fraction of the baseline RMSE (predicting the mean price).
REQUIRED_RATIO = 0.65
TEST_ROWS_SQL = f"""
SELECT vehicle_id, electric_range, model_year, base_msrp FROM {MODEL_ROWS} WHERE is_test
"""


@pytest.fixture(scope="module")
def duck(medium_data):
    with connect_duckdb(medium_data) as connection:
        yield connection


@pytest.fixture(scope="module")
def error_limit(duck):
    (stddev,) = duck.sql(
        f"SELECT stddev_pop(base_msrp) FROM ({TEST_ROWS_SQL})"
    ).fetchall()[0]
    return REQUIRED_RATIO * stddev


def compute_rmse(df, prediction_col="prediction", label_col="base_msrp"):
    errors = [
        row[prediction_col] - row[label_col]
        for row in df.collect()
        if row[label_col] is not None
    ]
    return math.sqrt(sum(error**2 for error in errors) / len(errors))


def test_forest_meets_rmse_threshold_and_logs_rmse(
    spark, medium_data, duck, error_limit, caplog
):
    caplog.set_level(logging.INFO, "voltscope")

    result = tree_prices.forest_price_predictions(spark, medium_data)

    assert_matches_sql(result.drop("prediction"), duck, TEST_ROWS_SQL)
    assert compute_rmse(result) < error_limit
    assert caplog.records[-1].args == (
        "prediction",
        pytest.approx(compute_rmse(result)),
    )


def test_forest_predictions_stay_within_price_range_on_edge_cases(spark, odd_data):
    result = tree_prices.forest_price_predictions(spark, odd_data)

    assert_matches_sql(
        result.drop("prediction"), connect_duckdb(odd_data), TEST_ROWS_SQL
    )
    assert all(
        -1 <= prediction <= 90_000
        for prediction in collect_column(result, "prediction")
    )


def test_boosted_trees_improve_with_more_rounds(spark, medium_data, duck, error_limit):
    result = tree_prices.boosted_price_predictions(spark, medium_data)

    assert_matches_sql(
        result.drop("prediction_10", "prediction_20"), duck, TEST_ROWS_SQL
    )
    assert (
        compute_rmse(result, "prediction_20")
        < compute_rmse(result, "prediction_10")
        < error_limit
    )


def test_engineered_features_meet_rmse_threshold(spark, medium_data, duck, error_limit):
    result = tree_prices.engineered_price_predictions(spark, medium_data)

    assert_matches_sql(
        result.drop("prediction"),
        duck,
        f"""SELECT vehicle_id, model_year::DOUBLE * electric_range AS interaction, model_year,
            month(registered_on)::INT AS reg_month, base_msrp
        FROM {MODEL_ROWS} WHERE is_test AND registered_on IS NOT NULL""",
    )
    assert compute_rmse(result) < error_limit


def test_boosting_curve_has_decreasing_train_rmse(spark, medium_data, error_limit):
    curve_df = tree_prices.boosting_curve(spark, medium_data)

    train_rmse = collect_column(curve_df, "train_rmse")
    assert collect_column(curve_df, "round_no") == list(range(1, 31))
    assert (
        train_rmse == sorted(train_rmse, reverse=True)
        and train_rmse[-1] < train_rmse[0]
    )
    assert collect_column(curve_df, "test_rmse")[-1] < error_limit


@pytest.fixture(scope="module")
def searches():
    return []


@pytest.fixture
def one_search(searches, monkeypatch):
    """Cache one full grid search so jobs that tune on the same data can reuse it."""
    original_tune = pricing.tune_boosted_price

    def tune_once(*args):
        if not searches:
            searches.append(original_tune(*args))
        return searches[0]

    monkeypatch.setattr(pricing, "tune_boosted_price", tune_once)


def test_grid_search_selects_lowest_cv_rmse(
    spark, medium_data, duck, error_limit, one_search
):
    rows = tree_prices.boosted_price_tuning(spark, medium_data).collect()
    predictions_df = tree_prices.tuned_price_predictions(spark, medium_data)

    assert [row[:2] for row in rows] == [
        (depth, n) for depth in (5, 10, 15) for n in (10, 20, 30)
    ]
    (best,) = [row for row in rows if row.is_best]
    assert best.cv_rmse == min(row.cv_rmse for row in rows)
    assert max(best.test_rmse, *(row.cv_rmse for row in rows)) < error_limit
    assert_matches_sql(predictions_df.drop("prediction"), duck, TEST_ROWS_SQL)
    assert compute_rmse(predictions_df) == pytest.approx(best.test_rmse)


def test_model_comparison_reports_rmse_of_each_model(spark, medium_data, one_search):
    boosted_df = tree_prices.boosted_price_predictions(spark, medium_data)
    expected = {
        "linear": compute_rmse(
            linear_prices.linear_price_predictions(spark, medium_data)
        ),
        "forest": compute_rmse(
            tree_prices.forest_price_predictions(spark, medium_data)
        ),
        "boosted_10": compute_rmse(boosted_df, "prediction_10"),
        "boosted_20": compute_rmse(boosted_df, "prediction_20"),
        "tuned": compute_rmse(tree_prices.tuned_price_predictions(spark, medium_data)),
    }

    rows = tree_prices.price_model_comparison(spark, medium_data).collect()

    assert {row.model_name: row.rmse for row in rows} == pytest.approx(expected)
    assert all(
        r.rmse < REQUIRED_RATIO * r.baseline_rmse
        for r in rows
        if r.model_name != "linear"
    )


def test_holdout_evaluation_returns_rmse_with_predictions(spark, small_data):
    split = inputs.price_split(spark, small_data)

    holdout = pricing.evaluate_on_holdout(
        {"line": pricing.fit_linear_price(split.train)}, split
    )

    assert holdout.rmse == {"line": pytest.approx(compute_rmse(holdout.rows, "line"))}


def test_range_has_higher_feature_importance_than_year(spark, medium_data):
    rows = tree_prices.price_feature_importances(spark, medium_data).collect()

    importances = {(model, feature): importance for model, feature, importance in rows}
    for model, range_col in (("forest", "log_range"), ("boosted", "electric_range")):
        assert importances[model, range_col] > importances[model, "model_year"] > 0
        assert importances[model, range_col] + importances[
            model, "model_year"
        ] == pytest.approx(1)


def test_estimates_cover_unpriced_vehicles(spark, medium_data, duck, error_limit):
    result = tree_prices.forest_price_estimates(spark, medium_data)

    assert_matches_sql(
        result.drop("estimate"),
        duck,
        f"""SELECT vehicle_id, electric_range, model_year,
            CASE WHEN {PRICED} THEN base_msrp END AS known_price
        FROM registrations WHERE electric_range > 0 AND model_year IS NOT NULL""",
    )
    assert None not in collect_column(result, "estimate")
    assert compute_rmse(result, "estimate", "known_price") < error_limit


def test_empty_training_set_yields_null_predictions(spark, tmp_path):
    holdout_id = 10
    data_dir = made_up.write_tables(
        tmp_path, {"registrations": [made_up.registration(holdout_id)]}
    )

    assert_rows_equal(
        tree_prices.tuned_price_predictions(spark, data_dir),
        [(holdout_id, 100, 2020, 30000.0, None)],
    )
    model_names = ("linear", "forest", "boosted_10", "boosted_20", "tuned")
    comparison_df = tree_prices.price_model_comparison(spark, data_dir)
    assert_rows_equal(comparison_df, [(name, 0, 1, None, None) for name in model_names])
