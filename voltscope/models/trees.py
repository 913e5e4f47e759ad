"""Random forests and gradient-boosted trees with squared error loss, trained with MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from random import Random

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from voltscope.functions.sql import (
    Sql,
    quote_identifiers,
    literal,
    null_unless,
    unquoted,
)
from voltscope.models.cells import (
    FEATURE_PREFIX,
    LABEL,
    VECTOR,
    WEIGHT,
    Cells,
    cell_per_row,
    aggregate_to_cells,
)
from voltscope.models.inputs import PREDICTION, Features, all_finite
from voltscope.models.resamples import cell_sizes, bootstrap_cells
from voltscope.models.split import Split
from voltscope.operators.frames import derive
from voltscope.runtime import run_concurrently, small_frame

DEFAULT_SEED = 42
# Every boosting task is serialized with all the trees fitted since the last checkpoint.
TREES_PER_CHECKPOINT = 4
# A random forest task stores a 4-byte bootstrap count per row and tree.
DRAWS_PER_TASK = 20_000_000
# Fitting a tree separately on cells launches its own Spark jobs. They take about as long as
# processing this many rows for one tree of a joint fit, plus an additional cost per cell.
LONE_FIT_COST_IN_ROWS = 1_000_000
CELL_COST_IN_ROWS = 20
TREES_AT_ONCE = 8

_OUTPUT = "_output"
_COLUMNS = {
    "featuresCol": VECTOR,
    "labelCol": LABEL,
    "weightCol": WEIGHT,
    "predictionCol": _OUTPUT,
}


@dataclass(frozen=True)
class TreeModel:
    """An MLlib pipeline: feature expressions, vector assembly, tree ensemble and prediction."""

    pipeline: PipelineModel

    @property
    def ensemble(self) -> GBTRegressionModel | RandomForestRegressionModel | None:
        """The fitted ensemble, or ``None`` if there were no training rows."""
        _, _, *ensemble_stages, _ = self.pipeline.stages
        return ensemble_stages[0] if ensemble_stages else None

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's share of the impurity reduction; all 0 if no tree splits.

        Names are read from the assembler, so they always match the feature vector's order.
        """
        input_cols = self.pipeline.stages[1].getInputCols()
        names = [unquoted(column).removeprefix(FEATURE_PREFIX) for column in input_cols]
        if self.ensemble is None:
            return dict.fromkeys(names, 0.0)
        return dict(
            zip(names, self.ensemble.featureImportances.toArray().tolist(), strict=True)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a batch or streaming DataFrame."""
        input_df = df.drop(PREDICTION)
        return self.pipeline.transform(input_df).select(
            *quote_identifiers(input_df.columns), PREDICTION
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its feature preprocessing to a new directory."""
        self.pipeline.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by ``save``."""
        return cls(PipelineModel.read().session(spark).load(path))


def fit_random_forest(
    train: DataFrame,
    features: Features,
    label: str,
    num_trees: int = 100,
    max_depth: int = 5,
    seed: int = DEFAULT_SEED,
) -> TreeModel:
    """Fit a forest that averages ``num_trees`` trees, each trained on a bootstrap resample.

    When rows far outnumber cells, each resample is first aggregated into cells, which avoids a
    full scan per tree level. The samples depend on which strategy is used and on the partitioning.
    ``train`` is scanned several times, so persist it if it is expensive to compute.
    """
    rows = cell_per_row(train, features, label)
    if rows.labels is None:
        return _build_pipeline_model(rows)
    # With very few rows a resample may be empty, and its tree then predicts 0. Centre the labels
    # so that a prediction of 0 corresponds to the mean.
    mean, min_label, max_label, _ = map(literal, rows.labels)
    forest = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, seed=seed, **_COLUMNS
    )
    centred_label = {LABEL: f"{LABEL} - {mean}"}
    sizes = cell_sizes(rows)
    rows_per_task = math.ceil(DRAWS_PER_TASK / num_trees)
    if sizes.n_rows > LONE_FIT_COST_IN_ROWS + CELL_COST_IN_ROWS * sizes.n_cells:
        resamples = bootstrap_cells(rows, sizes, num_trees, seed, rows_per_task)
        ensemble = _fit_tree_per_resample(
            forest, [derive(cells, centred_label) for cells in resamples]
        )
    else:
        ensemble = forest.fit(derive(rows.spread(rows_per_task).frame, centred_label))
    return _build_pipeline_model(
        rows, ensemble, f"greatest({min_label}, least({mean} + {_OUTPUT}, {max_label}))"
    )


def fit_gbt(
    train: DataFrame,
    features: Features,
    label: str,
    n_rounds: int = 20,
    max_depth: int = 5,
    seed: int = DEFAULT_SEED,
) -> TreeModel:
    """Fit ``n_rounds`` boosted trees: the first at full weight, the rest at learning rate 0.1."""
    return boost(aggregate_to_cells(train, features, label), n_rounds, max_depth, seed)


def boost(
    cells: Cells, n_rounds: int, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> TreeModel:
    """Fit boosted trees like ``fit_gbt``, on pre-aggregated cells that several fits can reuse."""
    if cells.labels is None:
        return _build_pipeline_model(cells)
    booster = GBTRegressor(maxIter=n_rounds, maxDepth=max_depth, seed=seed, **_COLUMNS)
    booster.setCheckpointInterval(TREES_PER_CHECKPOINT)
    return _build_pipeline_model(cells, booster.fit(cells.frame))


def truncate_ensemble(model: TreeModel, n_rounds: int) -> TreeModel:
    """Truncate a boosted model to its first ``n_rounds`` trees, as if training had stopped there.

    MLlib exposes the required constructor only in its JVM API.
    """
    if model.ensemble is None or n_rounds >= len(model.ensemble.treeWeights):
        return model
    preprocessor, assembler, ensemble, postprocessor = model.pipeline.stages
    java_model = ensemble._java_obj
    java_class = (
        SparkSession.active()._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    )
    java_truncated = java_class(
        java_model.uid(),
        java_model.trees()[:n_rounds],
        java_model.treeWeights()[:n_rounds],
        java_model.numFeatures(),
    )
    truncated = GBTRegressionModel._from_java(
        java_truncated.copy(java_model.extractParamMap())
    )
    return TreeModel(PipelineModel([preprocessor, assembler, truncated, postprocessor]))


def rmse_by_round(model: TreeModel, cells: Cells) -> dict[int, float]:
    """Return the RMSE over the cells' underlying rows after each boosting round.

    The result is empty if there are no cells or no trees.
    """
    if model.ensemble is None or cells.labels is None:
        return {}
    within_variance = cells.labels.variance_within
    losses = model.ensemble.evaluateEachIteration(cells.frame, "squared")
    return {
        n_trees: math.sqrt(loss + within_variance)
        for n_trees, loss in enumerate(losses, start=1)
    }


def boosting_curve(
    split: Split, features: Features, label: str, n_rounds: int = 30, max_depth: int = 5
) -> DataFrame:
    """Compute the training and test RMSE after each boosting round from a single fit."""
    cells = aggregate_to_cells(
        split.rows, features, label, apart={"_is_test": split.is_test}
    )
    train = cells.where("NOT _is_test")
    test = cells.where("_is_test")
    model = boost(train, n_rounds, max_depth)
    train_rmse = rmse_by_round(model, train)
    test_rmse = rmse_by_round(model, test)
    return small_frame(
        split.rows.sparkSession,
        [
            (n, *split.sizes, train_rmse.get(n), test_rmse.get(n))
            for n in range(1, n_rounds + 1)
        ],
        "round_no int, n_train bigint, n_test bigint, train_rmse double, test_rmse double",
    )


def _fit_tree_per_resample(
    forest: RandomForestRegressor, resamples: Sequence[DataFrame]
) -> RandomForestRegressionModel:
    """Fit one tree per resample and combine them into a forest using MLlib's JVM constructor."""
    # By default, MLlib samples a third of the features per node only when fitting several trees.
    subset_strategy = "onethird" if len(resamples) > 1 else "all"
    params = {param.name: value for param, value in forest.extractParamMap().items()}
    params |= {
        "numTrees": 1,
        "bootstrap": False,
        "featureSubsetStrategy": subset_strategy,
    }

    def fit_tree(index: int) -> RandomForestRegressionModel:
        seed = Random(f"{forest.getSeed()}:{index}").getrandbits(63)
        return RandomForestRegressor(**params).setSeed(seed).fit(resamples[index])

    spark = resamples[0].sparkSession
    fit_tasks = {i: partial(fit_tree, i) for i in range(len(resamples))}
    models = run_concurrently(spark, fit_tasks, TREES_AT_ONCE)
    regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = spark._sc._gateway.new_array(
        regression.DecisionTreeRegressionModel, len(models)
    )
    for i, model in models.items():
        java_trees[i] = model._java_obj.trees()[0]
    java_forest = regression.RandomForestRegressionModel(
        forest.uid, java_trees, models[0].numFeatures
    )
    return RandomForestRegressionModel._from_java(
        java_forest.copy(forest._to_java().extractParamMap())
    )


def _build_pipeline_model(
    cells: Cells, ensemble: Transformer | None = None, output_expr: Sql = _OUTPUT
) -> TreeModel:
    """Build the pipeline that scores raw rows. Predictions are null if there is no ensemble."""
    preprocessor, assembler = cells.feature_stages
    prediction = null_unless(
        all_finite(assembler.getInputCols()),
        output_expr if ensemble else "double(NULL)",
    )
    postprocessor = SQLTransformer(
        statement=f"SELECT *, {prediction} AS {PREDICTION} FROM __THIS__"
    )
    stages = [preprocessor, assembler, ensemble, postprocessor]
    return TreeModel(PipelineModel([stage for stage in stages if stage]))
