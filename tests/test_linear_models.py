"""Tests for train/test splits and least-squares regression, checked against NumPy and MLlib."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tests.comparison import assert_rows_equal, collect_column, connect_duckdb
from voltscope.models.evaluation import predict
from voltscope.models.linear import LinearModel, fit_linear, fit_linear_by
from voltscope.models.split import train_test_split
from voltscope.plans.linear_prices import linear_feature_validation
from voltscope.plans.shared_sql import MODEL_ROWS


def test_split_assignment_of_key_is_independent_of_other_rows(spark):
    df = spark.range(6000).selectExpr("nullif(id DIV 2, 7) AS key", "id")
    split = train_test_split(df, "key")
    train_keys = set(collect_column(split.train, "key"))
    test_keys = set(collect_column(split.test, "key"))

    assert sum(split.sizes) == 6000 and not train_keys & test_keys
    assert len(test_keys) / 3000 == pytest.approx(0.2, abs=0.03)
    subset = train_test_split(df.where("key >= 1000").repartition(5), "key")
    assert set(collect_column(subset.test, "key")) == {
        key for key in test_keys if key and key >= 1000
    }


def test_split_without_key_uses_row_contents(spark):
    n_train, n_test = train_test_split(spark.range(4000), train_share=0.5).sizes

    assert n_train + n_test == 4000 and n_train == pytest.approx(2000, abs=120)


@pytest.mark.parametrize("names", ["a", "ab", "abcd"])
def test_fit_matches_numpy_and_mllib(table, names):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) + [200, 2020, 0, -5]
    y = x @ [3, -2, 0.5, 1] + rng.normal(size=300)
    schema = "a double, b double, c double, d double, y double"
    valid_df = table(np.column_stack([x, y]).tolist(), schema)
    invalid_df = table(
        [(None, 1, 1, 1, 1), (1, 1, 1, 1, math.nan), (math.inf, 1, 1, 1, 1)], schema
    )

    model = fit_linear(valid_df.union(invalid_df), list(names), "y")

    expected, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(300), x[:, : len(names)]]), y
    )
    assert [model.intercept, *model.coefficients] == pytest.approx(expected, rel=1e-8)
    features_df = VectorAssembler(
        inputCols=list(names), outputCol="features"
    ).transform(valid_df)
    mllib_model = LinearRegression(labelCol="y").fit(features_df)
    assert model.coefficients == pytest.approx(
        mllib_model.coefficients.toArray(), rel=1e-4
    )


def test_rank_deficient_groups_get_null_coefficients(table):
    groups = {
        "exact": [(0, 0), (1, 0), (0, 1)],
        "two rows": [(0, 0), (1, 5)],
        "constant": [(0.1, b) for b in range(7)],
        "collinear": [(0.1 * step, 2020 + 0.3 * step) for step in range(7)],
    }
    rows = [
        (key, a, b, 1 + 2 * a + 3 * b)
        for key, points in groups.items()
        for a, b in points
    ]
    df = table(rows, "`g.1` string, a double, b double, y double")

    assert_rows_equal(
        fit_linear_by(df, ["g.1"], ["a", "b"], "y"),
        [("exact", 1.0, [2.0, 3.0])] + [(key, None, None) for key in list(groups)[1:]],
    )


@pytest.mark.parametrize("n_rows", [0, 9])
def test_reloaded_model_scores_raw_rows(spark, table, tmp_path, n_rows):
    train_df = spark.range(n_rows).selectExpr("id AS x", "5 + 2 * id * id AS y")
    model = fit_linear(train_df, {"square": "x * x"}, "y")

    model.save(spark, str(tmp_path / "model"))
    loaded_model = LinearModel.load(spark, str(tmp_path / "model"))

    assert loaded_model == model
    scored_df = predict(loaded_model, table([(10,), (None,)], "x int"))
    assert_rows_equal(scored_df, [(10, 205.0 if n_rows else None), (None, None)])


@pytest.mark.parametrize(
    "folder", ["small_data", "odd_data", "constant_data", "empty_data"]
)
def test_cross_validation_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"SELECT electric_range, model_year, base_msrp, draw FROM {MODEL_ROWS}"
    rows = connect_duckdb(data_dir).sql(f"{query} WHERE NOT is_test").fetchall()
    miles, year, price, split_hash = np.array(rows, dtype=float).reshape(-1, 4).T
    feature_sets = {
        "plain": [miles],
        "log": [np.log1p(miles)],
        "interaction": [miles, miles * year],
    }

    expected = []
    for name, features in feature_sets.items():
        design = np.column_stack([np.ones_like(year), year, *features])
        for fold in range(3):
            is_holdout = split_hash % 3 == fold
            coefficients, _, rank, _ = np.linalg.lstsq(
                design[~is_holdout], price[~is_holdout]
            )
            errors = design[is_holdout] @ coefficients - price[is_holdout]
            rmse = math.sqrt(np.mean(errors**2)) if rank == len(coefficients) else None
            expected.append(
                (name, fold, int(np.sum(~is_holdout)), int(np.sum(is_holdout)), rmse)
            )

    assert_rows_equal(linear_feature_validation(spark, data_dir), expected)
