"""Model selection across model types, and storage of the serving model."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from voltscope.models.evaluation import Model, held_out_rmse, evaluate_rmse
from voltscope.models.linear import LinearModel
from voltscope.models.split import Split
from voltscope.models.trees import TreeModel
from voltscope.runtime import run_concurrently, small_frame
from voltscope.sources.versions import VersionedFolder

# A function that fits a model to training data, with its hyperparameters already bound.
Candidate = Callable[[DataFrame], Model]

SERVING = "serving"


class ModelInService:
    """Stores the model that jobs should use and replaces it atomically.

    ``model_classes`` are the supported model types, each implementing ``save`` and ``load``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model_classes: Sequence[type] = (LinearModel, TreeModel),
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._kinds = {
            model_class.__name__: model_class for model_class in model_classes
        }

    def replace(self, model: Model, n_train: int) -> None:
        """Save a model, including its feature preprocessing, as the new serving model."""
        class_name = type(model).__name__
        if class_name not in self._kinds:
            raise ValueError(
                f"A {class_name} could not be loaded again; name it among the kinds"
            )

        def write_version(path: str) -> None:
            model.save(self._spark, f"{path}/model")
            metadata_df = small_frame(
                self._spark, [(class_name, n_train)], "kind string, n_train bigint"
            )
            metadata_df.write.parquet(f"{path}/card")

        self._folder.replace(write_version)

    def load(self) -> tuple[Model, int]:
        """Return the serving model and its training row count."""
        path = self._folder.latest().path
        class_name, n_train = self._spark.read.parquet(f"{path}/card").first()
        return self._kinds[class_name].load(self._spark, f"{path}/model"), n_train


def cross_validate(
    candidates: Mapping[str, Candidate],
    split: Split,
    label: str,
    n_folds: int = 3,
    inputs: Sequence[str] = (),
) -> dict[str, float | None]:
    """Return each candidate's mean RMSE over the same training folds, fitting them concurrently.

    The RMSE is ``None`` if any fold could not be fitted or scored.
    For ``inputs``, see ``predict_all``.
    """

    def evaluate_fold(name: str, fold: int) -> float | None:
        is_validation = f"{split.fold(n_folds)} = {fold}"
        model = candidates[name](split.train.where(f"NOT {is_validation}"))
        return evaluate_rmse(model, split.train.where(is_validation), label, inputs)

    tasks = {
        run: partial(evaluate_fold, *run) for run in product(candidates, range(n_folds))
    }
    fold_rmse = run_concurrently(split.rows.sparkSession, tasks)
    scores_by_name = {
        name: [fold_rmse[name, fold] for fold in range(n_folds)] for name in candidates
    }
    return {
        name: None if None in scores else fmean(scores)
        for name, scores in scores_by_name.items()
    }


def run_champion_challenger(
    store: ModelInService,
    candidates: Mapping[str, Candidate],
    split: Split,
    label: str,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Replace the serving model if the best candidate has a lower test RMSE, and return a report.

    The challenger is chosen by cross-validation alone; ties go to the first candidate, and a
    missing RMSE ranks last. The report has a row per candidate and one for ``SERVING``.
    For ``inputs``, which must also cover the serving model, see ``predict_all``.
    """
    spark = split.rows.sparkSession
    champion, champion_n_train = store.load()
    n_train, n_test = split.sizes
    cv_rmse = cross_validate(candidates, split, label, inputs=inputs)
    fit_tasks = {name: partial(fit, split.train) for name, fit in candidates.items()}
    models = {SERVING: champion, **run_concurrently(spark, fit_tasks)}
    test_rmse = {
        name: held_out_rmse(model, split, label, inputs)
        for name, model in models.items()
    }

    challenger = _select_best_candidate(cv_rmse)
    winner = _select_best_candidate(
        {name: test_rmse[name] for name in (SERVING, challenger)}
    )
    if winner != SERVING:
        store.replace(models[winner], n_train)
    train_sizes = dict.fromkeys(models, n_train) | {SERVING: champion_n_train}
    return small_frame(
        spark,
        [
            (
                name,
                train_sizes[name],
                n_test,
                cv_rmse.get(name),
                test_rmse[name],
                name == winner,
            )
            for name in models
        ],
        "model_name string, n_train bigint, n_test bigint, cv_rmse double, test_rmse double, "
        "is_live boolean",
    )


def _select_best_candidate(errors: Mapping[str, float | None]) -> str:
    return min(
        errors, key=lambda name: math.inf if errors[name] is None else errors[name]
    )
