"""Compare tree models fitted on cells (aggregated, weighted rows) with MLlib fitted on raw rows."""

from __future__ import annotations

from statistics import fmean, stdev

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_column
from voltscope.models import evaluation, resamples, trees, tuning
from voltscope.models.cells import WEIGHT, cell_per_row
from voltscope.models.linear import fit_linear
from voltscope.models.split import train_test_split

FEATURES = ["weak", "strong"]


@pytest.fixture(scope="module")
def split(spark):
    """Imbalanced cells with unit-variance noise. Low cardinality lets MLlib try every split."""
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "id",
        "pmod(hash(id, 1), 5) AS weak",
        "int(sqrt(pmod(hash(id, 2), 64))) AS strong",
        "strong * strong + 1.3 * weak + sqrt(12) * pmod(hash(id, 3), 1000) / 1000 AS label",
    )
    return train_test_split(df, "id").materialized()


def assemble_features(df):
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def test_gbt_on_cells_matches_mllib_on_rows(split):
    mllib_model = GBTRegressor(maxIter=4, maxDepth=3).fit(
        assemble_features(split.train)
    )

    cell_model = trees.fit_gbt(split.train, FEATURES, "label", n_rounds=4, max_depth=3)
    curve = trees.boosting_curve(split, FEATURES, "label", n_rounds=4, max_depth=3)

    expected = (
        mllib_model.transform(assemble_features(split.test))
        .select("id", "prediction")
        .collect()
    )
    assert_rows_equal(
        cell_model.transform(split.test).select("id", "prediction"), expected
    )
    assert list(cell_model.importances.values()) == pytest.approx(
        list(mllib_model.featureImportances)
    )
    for metric, df in (("train_rmse", split.train), ("test_rmse", split.test)):
        expected_mse = mllib_model.evaluateEachIteration(
            assemble_features(df), "squared"
        )
        assert [rmse**2 for rmse in collect_column(curve, metric)] == pytest.approx(
            list(expected_mse)
        )


def test_truncated_ensemble_matches_model_with_fewer_rounds(spark, split, tmp_path):
    short_model, full_model = (
        trees.fit_gbt(split.train, FEATURES, "label", n, max_depth=2) for n in (2, 4)
    )

    trees.truncate_ensemble(full_model, 2).save(spark, str(tmp_path / "model"))
    truncated_model = trees.TreeModel.load(spark, str(tmp_path / "model"))

    assert_rows_equal(
        truncated_model.transform(split.test),
        short_model.transform(split.test).collect(),
    )
    assert truncated_model.importances == pytest.approx(short_model.importances)


def test_grid_search_matches_mllib_cross_validator(split):
    gbt = GBTRegressor()
    grid_builder = (
        ParamGridBuilder().addGrid(gbt.maxDepth, [1, 3]).addGrid(gbt.maxIter, [1, 3])
    )
    cv_model = CrossValidator(
        estimator=gbt,
        estimatorParamMaps=grid_builder.build(),
        evaluator=RegressionEvaluator(),
        foldCol="fold",
        parallelism=4,
    ).fit(assemble_features(split.train.selectExpr("*", f"{split.fold(3)} AS fold")))

    search = tuning.grid_search(
        split, FEATURES, "label", tuning.ParamGrid([3, 1], [1, 3])
    )
    report = tuning.evaluate_tuned(search, split, "label")

    test_rmse = RegressionEvaluator().evaluate(
        cv_model.transform(assemble_features(split.test))
    )
    assert collect_column(report, "cv_rmse") == pytest.approx(cv_model.avgMetrics)
    assert collect_column(report, "is_best") == [False, False, False, True]
    assert collect_column(report, "test_rmse") == [
        None,
        None,
        None,
        pytest.approx(test_rmse),
    ]


def test_grid_search_refits_only_best_depth(split, monkeypatch):
    depths = []

    def spy_boost(cells, n_rounds, depth):
        depths.append(depth)
        return trees.boost(cells, n_rounds, depth)

    monkeypatch.setattr(tuning, "boost", spy_boost)
    search = tuning.grid_search(
        split, FEATURES, "label", tuning.ParamGrid([1, 3], [1], folds=2)
    )

    assert search.best.max_depth == 3
    assert sorted(depths) == [1, 1, 3, 3, 3]


def test_grid_search_does_not_leak_test_data(split):
    corrupted_label = f"IF({split.is_test}, 1e9, label) AS label"
    corrupted_split = split.transform(
        lambda df: df.selectExpr("* EXCEPT (label)", corrupted_label)
    )
    grid = tuning.ParamGrid([2], [1, 2])

    baseline, corrupted = (
        tuning.grid_search(s, FEATURES, "label", grid) for s in (split, corrupted_split)
    )

    assert corrupted.cv_rmse == pytest.approx(baseline.cv_rmse)
    assert_rows_equal(
        corrupted.model.transform(split.test),
        baseline.model.transform(split.test).collect(),
    )


def test_grid_search_breaks_ties_by_simplest_model(split):
    constant_split = split.transform(
        lambda df: df.selectExpr("* EXCEPT (label)", "8D AS label")
    )

    search = tuning.grid_search(
        constant_split, FEATURES, "label", tuning.ParamGrid([3, 2], [2, 1])
    )

    assert search.best == (2, 1)
    assert search.model.importances == {"weak": 0.0, "strong": 0.0}


def make_price_data(spark, n_rows):
    """Generate price data where one feature has 300 values, far more than MLlib's 32 bins."""
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "id",
        "2010 + pmod(hash(id, 1), 16) AS weak",
        "10 + pmod(hash(id, 2), 300) AS strong",
        "2e4 + strong * strong / 2 + 400 * (weak - 2010) + pmod(hash(id, 3), 3000) AS label",
    )


def test_large_forest_matches_mllib_on_rows(spark):
    large_split = train_test_split(make_price_data(spark, 330_000), "id").materialized()
    mllib_model = RandomForestRegressor(numTrees=100, seed=trees.DEFAULT_SEED).fit(
        assemble_features(large_split.train)
    )

    model = trees.fit_random_forest(large_split.train, FEATURES, "label")

    sample_df = large_split.test.where("id < 3000")
    expected = (
        mllib_model.transform(assemble_features(sample_df))
        .select("id", "prediction")
        .collect()
    )
    assert large_split.sizes[0] > 250_000
    assert_rows_equal(model.transform(sample_df).select("id", "prediction"), expected)
    (metrics,) = evaluation.compare_models(
        {"forest": model}, large_split, "label", FEATURES
    ).collect()
    assert metrics.rmse < 0.65 * metrics.baseline_rmse


def test_forest_repartitions_oversized_partition(spark, monkeypatch):
    df = make_price_data(spark, 210_000).coalesce(1)
    original_fit = RandomForestRegressor.fit
    partition_sizes = []

    def spy_fit(estimator, dataset):
        partition_sizes.extend(
            collect_column(dataset.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_fit(estimator, dataset)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    model, refitted_model = (
        trees.fit_random_forest(df, FEATURES, "label", max_depth=0) for _ in range(2)
    )

    assert max(partition_sizes) <= 200_000 and sum(partition_sizes) == 2 * 210_000
    assert model.transform(df).first() == pytest.approx(
        refitted_model.transform(df).first(), rel=1e-12
    )


def test_forest_on_million_rows_trains_on_bootstrapped_cells(
    spark, monkeypatch, tmp_path
):
    n_rows = 1_200_000
    original_fit = RandomForestRegressor.fit
    fit_calls = []
    train_df = make_price_data(spark, n_rows)
    sample_df = make_price_data(spark, 3000)

    def spy_fit(estimator, dataset):
        model = original_fit(estimator, dataset)
        fit_calls.append(
            (model, *dataset.selectExpr("count(*)", f"sum({WEIGHT})").first())
        )
        return model

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    trees.fit_random_forest(train_df, FEATURES, "label", num_trees=6).save(
        spark, str(tmp_path / "m")
    )
    loaded_model = trees.TreeModel.load(spark, str(tmp_path / "m"))

    models, cell_counts, total_weights = zip(*fit_calls, strict=True)
    assert max(cell_counts) <= 16 * 300
    assert len(set(total_weights)) == 6 and total_weights == pytest.approx(
        [n_rows] * 6, rel=0.005
    )
    assert {(m.getBootstrap(), m.getFeatureSubsetStrategy()) for m in models} == {
        (False, "onethird")
    }
    assert [tree.depth for tree in loaded_model.ensemble.trees] == [5] * 6
    assert loaded_model.importances["strong"] > 0.8
    rmse, label_stddev = (
        loaded_model.transform(sample_df)
        .selectExpr("sqrt(avg(pow(prediction - label, 2)))", "stddev(label)")
        .first()
    )
    assert rmse < 0.65 * label_stddev


def test_cell_bootstrap_matches_row_bootstrap_distribution(spark):
    """Cell 0 has 9,000 rows across partitions, half labelled -1 and half 1. Cell 1 has one row."""
    labelled_df = spark.range(0, 9001, 1, 8).selectExpr(
        "id DIV 9000 AS `x.`", "id % 2 * 2 - 1 AS y"
    )
    row_cells = cell_per_row(labelled_df, ["x."], "y")
    sizes = resamples.cell_sizes(row_cells)

    def draw_samples(n_resamples, seed):
        sample_dfs = resamples.bootstrap_cells(
            row_cells, sizes, n_resamples, seed, rows_per_task=2000
        )
        return [[(n, mean) for _, n, mean in cells.collect()] for cells in sample_dfs]

    samples = draw_samples(100, seed=-1)

    counts, means = zip(*(large_cell for large_cell, *_ in samples), strict=True)
    singleton_cells = [cell for _, *other_cells in samples for cell in other_cells]
    assert sizes == (9001, 2, 9000)
    assert fmean(counts) == pytest.approx(9000, abs=40) and abs(fmean(means)) < 0.005
    assert (stdev(counts), stdev(means)) == pytest.approx(
        (9000**0.5, 9000**-0.5), rel=0.25
    )
    assert 48 <= len(singleton_cells) <= 78 and {
        mean for _, mean in singleton_cells
    } == {-1}
    assert draw_samples(2, seed=1) == draw_samples(2, seed=1) != draw_samples(2, seed=2)


def test_tree_on_bootstrapped_cells_matches_mllib_on_sampled_rows(
    table, split, monkeypatch
):
    monkeypatch.setattr(trees, "LONE_FIT_COST_IN_ROWS", 0)
    # Adding the label and id as features yields the same bootstrap sample at row level.
    row_cells = cell_per_row(split.train, [*FEATURES, "label", "id"], "label")
    sizes = resamples.cell_sizes(row_cells)
    (weighted_df,) = resamples.bootstrap_cells(
        row_cells, sizes, 1, trees.DEFAULT_SEED, sizes.n_rows
    )
    sampled_rows = [
        vector.toArray()[:3]
        for vector, weight, _ in weighted_df.collect()
        for _ in range(int(weight))
    ]
    sample_df = table(sampled_rows, "weak double, strong double, label double")
    mllib_model = RandomForestRegressor(numTrees=1, bootstrap=False).fit(
        assemble_features(sample_df)
    )

    cell_model = trees.fit_random_forest(split.train, FEATURES, "label", num_trees=1)

    expected = (
        mllib_model.transform(assemble_features(split.test))
        .select("id", "prediction")
        .collect()
    )
    assert_rows_equal(
        cell_model.transform(split.test).select("id", "prediction"), expected
    )
    assert list(cell_model.importances.values()) == pytest.approx(
        list(mllib_model.featureImportances)
    )


def test_high_cardinality_gbt_rmse_is_within_three_percent_of_mllib(spark):
    price_split = train_test_split(make_price_data(spark, 12_000), "id").materialized()
    mllib_model = GBTRegressor(maxIter=5).fit(assemble_features(price_split.train))

    cell_model = trees.fit_gbt(price_split.train, FEATURES, "label", n_rounds=5)

    expected = RegressionEvaluator().evaluate(
        mllib_model.transform(assemble_features(price_split.test))
    )
    assert evaluation.held_out_rmse(cell_model, price_split, "label") == pytest.approx(
        expected, rel=0.03
    )


def test_label_outlier_does_not_suppress_other_splits(spark, table):
    df = make_price_data(spark, 3000).selectExpr(
        "weak", "strong DIV 10 AS strong", "label"
    )
    outlier_df = table([(2010, 0, 1e13)], "weak int, strong long, label double")

    model = trees.fit_gbt(df.union(outlier_df), FEATURES, "label", n_rounds=3)

    n_distinct_predictions, median_abs_error = (
        model.transform(df)
        .selectExpr("count(DISTINCT prediction)", "median(abs(prediction - label))")
        .first()
    )
    assert n_distinct_predictions > 15 and median_abs_error < 2000


def test_forest_on_two_rows_predicts_between_their_labels(table):
    df = table([(1, 1, 100.0), (2, 2, 101.0)], "weak int, strong int, label double")

    model = trees.fit_random_forest(df, FEATURES, "label")

    low, high = collect_column(model.transform(df), "prediction")
    assert 100 < low < high < 101


def test_saved_forest_scores_raw_rows_and_keeps_feature_names(
    spark, table, split, tmp_path
):
    features = {"ln(1 + s.)": "log1p(strong)", "weak": "weak"}
    model = trees.fit_random_forest(split.train, features, "label", num_trees=10)

    model.save(spark, str(tmp_path / "model"))
    loaded_model = trees.TreeModel.load(spark, str(tmp_path / "model"))

    df = table([(1, 3), (None, 3), (1, -1)], "weak int, strong int")
    expected = model.transform(df).first().prediction
    assert collect_column(loaded_model.transform(df), "prediction") == [
        expected,
        None,
        None,
    ]
    assert loaded_model.importances["ln(1 + s.)"] > 0.8
    assert sum(loaded_model.importances.values()) == pytest.approx(1)


def test_models_are_compared_on_the_same_rows(split):
    models = {
        "line": fit_linear(split.train, FEATURES, "label"),
        "mean": trees.fit_gbt(split.train, FEATURES, "label", n_rounds=1, max_depth=0),
    }
    rmse_by_model = {
        name: evaluation.held_out_rmse(models[name], split, "label") for name in models
    }

    for input_columns in ((), FEATURES):
        assert_rows_equal(
            evaluation.compare_models(models, split, "label", input_columns),
            [
                (name, *split.sizes, rmse_by_model["mean"], rmse_by_model[name])
                for name in models
            ],
        )
