"""Cross-validated grid search over tree depth and the number of boosting rounds."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from voltscope.models.cells import aggregate_to_cells
from voltscope.models.evaluation import held_out_rmse
from voltscope.models.inputs import Features
from voltscope.models.split import Split
from voltscope.models.trees import TreeModel, boost, truncate_ensemble, rmse_by_round
from voltscope.runtime import run_concurrently, small_frame


class Hyperparameters(NamedTuple):
    """One parameter combination. Instances sort from the simplest model to the most complex."""

    max_depth: int
    n_rounds: int


@dataclass(frozen=True)
class ParamGrid:
    """All combinations of depth and number of boosting rounds, validated on ``folds`` folds."""

    depths: Sequence[int] = (5, 10, 15)
    n_rounds: Sequence[int] = (10, 20, 30)
    folds: int = 3

    @property
    def settings(self) -> list[Hyperparameters]:
        """All parameter combinations, simplest first."""
        return sorted(
            Hyperparameters(*params) for params in product(self.depths, self.n_rounds)
        )


DEFAULT_GRID = ParamGrid()


@dataclass(frozen=True)
class GridSearchResult:
    """Each combination's mean validation RMSE, and the best model refitted on all training rows."""

    cv_rmse: Mapping[Hyperparameters, float | None]
    best: Hyperparameters
    model: TreeModel


def grid_search(
    split: Split,
    features: Features,
    label: str,
    grid: ParamGrid = DEFAULT_GRID,
    parallelism: int | None = None,
) -> GridSearchResult:
    """Cross-validate all parameter combinations on the same training folds, and refit the best.

    The rows are scanned once. A boosted model with fewer rounds is a prefix of one with more, so
    one fit per depth and fold evaluates every round count. Up to ``parallelism`` fits (all by
    default) run concurrently. Only the best depth is then refitted on all training rows. The
    default grid therefore needs 10 fits instead of 28.

    Ties go to the simpler model. Folds with no training or validation rows are excluded from the
    mean.
    """
    cells = aggregate_to_cells(
        split.train, features, label, apart={"_fold": split.fold(grid.folds)}
    )

    def fit_and_evaluate(
        depth: int, validation_fold: int | None
    ) -> tuple[TreeModel, dict[int, float]]:
        is_validation = (
            "false" if validation_fold is None else f"_fold = {validation_fold}"
        )
        model = boost(cells.where(f"NOT {is_validation}"), max(grid.n_rounds), depth)
        return model, rmse_by_round(model, cells.where(is_validation))

    runs = product(grid.depths, range(grid.folds))
    tasks = {run: partial(fit_and_evaluate, *run) for run in runs}
    results = run_concurrently(split.rows.sparkSession, tasks, parallelism)
    curves = {run: curve for run, (_, curve) in results.items()}

    def mean_rmse(params: Hyperparameters) -> float | None:
        fold_curves = [curves[params.max_depth, fold] for fold in range(grid.folds)]
        scores = [curve[params.n_rounds] for curve in fold_curves if curve]
        return fmean(scores) if scores else None

    cv_rmse = {params: mean_rmse(params) for params in grid.settings}
    best_params = min(
        cv_rmse, key=lambda p: math.inf if cv_rmse[p] is None else cv_rmse[p]
    )
    refitted_model, _ = fit_and_evaluate(best_params.max_depth, None)
    return GridSearchResult(
        cv_rmse, best_params, truncate_ensemble(refitted_model, best_params.n_rounds)
    )


def evaluate_tuned(search: GridSearchResult, split: Split, label: str) -> DataFrame:
    """Return one row per parameter combination; only the refitted best one has a ``test_rmse``."""
    test_rmse = {search.best: held_out_rmse(search.model, split, label)}
    return small_frame(
        split.rows.sparkSession,
        [
            (
                *params,
                *split.sizes,
                cv_rmse,
                params == search.best,
                test_rmse.get(params),
            )
            for params, cv_rmse in search.cv_rmse.items()
        ],
        "max_depth int, n_rounds int, n_train bigint, n_test bigint, "
        "cv_rmse double, is_best boolean, test_rmse double",
    )
