"""Aggregate training data into cells: one weighted point per combination of feature values.

A tree cannot distinguish rows with identical features. Under squared error, their count and mean
label produce exactly the same splits and leaves as the original rows. The large table is
therefore scanned once, and the hundreds of boosting passes run over the cells.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscope.functions.features import plain
from voltscope.functions.sql import Sql, alias_expressions, quote_identifiers
from voltscope.functions.statistics import population_variance
from voltscope.models.inputs import Features, feature_expressions, filter_finite_rows
from voltscope.operators.frames import aggregate, other_columns
from voltscope.runtime import materialize, compute_task_count

FEATURE_PREFIX = "_feature_"
VECTOR = "_features"
LABEL = "_label"
WEIGHT = "_weight"
_VARIANCE = "_variance"

# Each tree level is a Spark job, so a few large tasks are much faster than many tiny ones.
CELLS_PER_TASK = 100_000


class LabelSummary(NamedTuple):
    """The weighted mean, minimum and maximum of the cell means, and the within-cell variance.

    Within-cell variance is irreducible, since all rows in a cell get the same prediction.
    """

    mean: float
    least: float
    greatest: float
    variance_within: float


@dataclass(frozen=True)
class Cells:
    """Feature vectors, each with its row count, mean label and label variance."""

    frame: DataFrame
    feature_stages: list[Transformer]

    def where(self, condition: Sql) -> Cells:
        """Filter cells on the extra grouping columns passed to ``aggregate_to_cells``."""
        return Cells(self.frame.where(condition), self.feature_stages)

    def spread(self, cells_per_task: int) -> Cells:
        """Repartition if any partition holds more than ``cells_per_task`` cells.

        New partitions are sorted so that random sampling is deterministic across task retries.
        """
        sizes = self.frame.groupBy(F.spark_partition_id()).count()
        n_partitions, n_cells, max_size = sizes.selectExpr(
            "count(*)", "sum(count)", "max(count)"
        ).first()
        if n_partitions == 0 or max_size <= cells_per_task:
            return self
        repartitioned = self.frame.repartition(
            max(n_partitions, compute_task_count(n_cells, cells_per_task))
        )
        sort_columns = quote_identifiers(other_columns(repartitioned, [VECTOR]))
        return Cells(
            repartitioned.sortWithinPartitions(*sort_columns), self.feature_stages
        )

    @cached_property
    def labels(self) -> LabelSummary | None:
        """Label summary statistics, or ``None`` if there are no cells."""
        weighted_means = (
            f"sum({WEIGHT} * {column}) / sum({WEIGHT})" for column in (LABEL, _VARIANCE)
        )
        summary = self.frame.selectExpr(
            f"min({LABEL})", f"max({LABEL})", *weighted_means
        )
        min_label, max_label, mean, variance_within = summary.first()
        return (
            None
            if mean is None
            else LabelSummary(mean, min_label, max_label, variance_within)
        )


def aggregate_to_cells(
    df: DataFrame,
    features: Features,
    label: str,
    apart: Mapping[str, Sql] | None = None,
) -> Cells:
    """Aggregate rows into cells, grouping by features and any ``apart`` keys, such as a fold."""
    inputs = _inputs(features)
    keys = {**inputs, **(apart or {})}
    finite_df = filter_finite_rows(df, inputs.values(), label)
    points = finite_df.selectExpr(*alias_expressions({**keys, "_y": plain(label)}))
    measures = {
        WEIGHT: "double(count(*))",
        LABEL: "avg(_y)",
        _VARIANCE: population_variance("_y"),
    }
    sql_transformer, assembler = _feature_stages(inputs)
    cells = materialize(assembler.transform(aggregate(points, list(keys), measures)))
    return Cells(
        cells.coalesce(compute_task_count(cells.count(), CELLS_PER_TASK)),
        [sql_transformer, assembler],
    )


def cell_per_row(df: DataFrame, features: Features, label: str) -> Cells:
    """Create one cell per row, for algorithms that need unaggregated rows."""
    inputs = _inputs(features)
    columns = {**inputs, WEIGHT: "1D", LABEL: plain(label), _VARIANCE: "0D"}
    points = filter_finite_rows(df, inputs.values(), label).selectExpr(
        *alias_expressions(columns)
    )
    sql_transformer, assembler = _feature_stages(inputs)
    return Cells(assembler.transform(points), [sql_transformer, assembler])


def _inputs(features: Features) -> dict[str, Sql]:
    return {
        FEATURE_PREFIX + name: expr
        for name, expr in feature_expressions(features).items()
    }


def _feature_stages(
    inputs: Mapping[str, Sql],
) -> tuple[SQLTransformer, VectorAssembler]:
    return (
        SQLTransformer(
            statement=f"SELECT *, {', '.join(alias_expressions(inputs))} FROM __THIS__"
        ),
        VectorAssembler(
            inputCols=quote_identifiers(inputs), outputCol=VECTOR, handleInvalid="keep"
        ),
    )
