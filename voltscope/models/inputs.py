"""Feature definitions and filtering of invalid model inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from voltscope.functions.features import plain
from voltscope.functions.missing import is_finite
from voltscope.functions.sql import Sql, all_of, as_double, quote_identifier

Features = Sequence[str] | Mapping[str, Sql]

PREDICTION = "prediction"


def feature_expressions(features: Features) -> dict[str, Sql]:
    """Map each feature name to its SQL expression, cast to double."""
    if not features:
        raise ValueError("A model needs at least one feature")
    if isinstance(features, Mapping):
        return {name: as_double(expr) for name, expr in features.items()}
    return {name: plain(name) for name in features}


def all_finite(exprs: Iterable[Sql]) -> Sql:
    """Build a predicate that is true where no expression is null, NaN or infinite."""
    return all_of(is_finite(expr) for expr in exprs)


def filter_finite_rows(
    df: DataFrame, feature_exprs: Iterable[Sql], label: str
) -> DataFrame:
    """Keep the rows whose feature values and label are all finite."""
    return df.where(all_finite([*feature_exprs, quote_identifier(label)]))
