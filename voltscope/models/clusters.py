"""K-means that guarantees non-empty clusters and is independent of partitioning.

MLlib's KMeans guarantees neither. Each iteration here is one aggregation over the distinct points
that updates several independent runs at once. Cluster assignment is a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from voltscope.functions.hashing import exponential
from voltscope.functions.sql import Sql, array, quote_identifier, literal
from voltscope.operators.frames import aggregate, derive
from voltscope.runtime import materialize

MAX_PASSES = 200
# A run has converged once an iteration reduces its cost by less than this fraction.
TOLERANCE = 1e-3

Centres = list[list[float]]


class _KMeansRun(NamedTuple):
    """The state of one run: its cost, its centres and the means of the resulting clusters."""

    cost: float
    centres: Centres
    means: Centres


def k_means(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    output_col: str,
    n_init: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Assign each row a cluster ID, numbered from 1 by ascending mean of the first column.

    The columns must be finite and are min-max scaled to [0, 1]. There are ``k`` clusters, or one
    per distinct point if there are fewer than ``k``. ``df`` is scanned twice.
    """
    point_counts = materialize(aggregate(df, columns, {"_n": "count(*)"}))
    bound_exprs = (
        f"double({agg}({quote_identifier(name)}))"
        for name in columns
        for agg in ("min", "max")
    )
    n_points, *bounds = point_counts.selectExpr("count(*)", *bound_exprs).first()
    if not n_points:
        return derive(df, {output_col: "int(NULL)"})
    scaled_exprs = [
        _min_max_scale(*args)
        for args in zip(columns, bounds[::2], bounds[1::2], strict=True)
    ]
    feature_cols = [f"_x{i}" for i in range(len(scaled_exprs))]

    points = derive(point_counts, dict(zip(feature_cols, scaled_exprs, strict=True)))
    best = min(_run_lloyd(points, feature_cols, min(k, n_points), n_init, seed))
    cluster_ids = (str(sorted(best.means).index(mean) + 1) for mean in best.means)
    nearest = _argmin(
        _squared_distances(
            scaled_exprs, _centres_literal(best.centres), len(best.centres)
        )
    )
    return derive(df, {output_col: f"{array(cluster_ids)}[{nearest}]"})


def _run_lloyd(
    points: DataFrame, feature_cols: Sequence[str], k: int, n_init: int, seed: int
) -> list[_KMeansRun]:
    """Run Lloyd's algorithm, sampling missing centres by squared distance as in k-means++."""
    centres = {run_id: [[0.5] * len(feature_cols)] for run_id in range(n_init)}
    best = dict.fromkeys(centres, _KMeansRun(math.inf, [], []))
    for iteration in range(MAX_PASSES):
        needs_centres = any(len(run_centres) < k for run_centres in centres.values())
        stats = _cluster_stats(
            points, feature_cols, centres, seed + iteration if needs_centres else None
        )
        for run_id in list(centres):
            run_stats = [row for row in stats if row.start == run_id]
            means = [row.mean for row in run_stats]
            cost = sum(row.cost for row in run_stats)
            samples = [row.draw for row in run_stats if row.draw and len(run_stats) < k]
            previous = best[run_id]
            is_complete = not samples and len(run_stats) == len(centres[run_id]) == len(
                previous.means
            )
            if is_complete and cost >= (1 - TOLERANCE) * previous.cost:
                del centres[run_id]
            else:
                best[run_id] = _KMeansRun(
                    cost, [centres[run_id][row.cluster] for row in run_stats], means
                )
                centres[run_id] = [*means, min(samples).point] if samples else means
        if not centres:
            break
    return list(best.values())


def _cluster_stats(
    points: DataFrame,
    feature_cols: Sequence[str],
    centres: dict[int, Centres],
    seed: int | None,
) -> list[Row]:
    """Compute each cluster's mean and cost. With a seed, also sample a point (requires a sort)."""
    run_structs = (
        f"struct({run_id}, {_centres_literal(run_centres)})"
        for run_id, run_centres in centres.items()
    )
    exploded_df = points.selectExpr(
        "_n", *feature_cols, f"inline({array(run_structs)}) AS (start, centres)"
    )
    distances = _squared_distances(
        feature_cols, "centres", max(map(len, centres.values()))
    )
    assigned_df = exploded_df.selectExpr(
        "_n", *feature_cols, "start", f"{distances} AS distances"
    ).selectExpr(
        "*", "array_min(distances) AS distance", f"{_argmin('distances')} AS cluster"
    )
    measures = {
        "mean": array(f"sum(_n * {column}) / sum(_n)" for column in feature_cols),
        "cost": "sum(_n * distance)",
        "draw": "false",
    }
    if seed is not None:
        sample_key = (
            f"{exponential(['start', *feature_cols], seed)} / (_n * distance) AS wait"
        )
        measures["draw"] = (
            f"min(IF(distance > 0, struct({sample_key}, {array(feature_cols)} AS point), NULL))"
        )
    return sorted(aggregate(assigned_df, ["start", "cluster"], measures).collect())


def _centres_literal(centres: Centres) -> Sql:
    """Encode centres as one constant, keeping them out of codegen so iterations reuse the code."""
    return array(array(map(literal, centre)) for centre in centres)


def _squared_distances(point: Sequence[Sql], centres: Sql, n_centres: int) -> Sql:
    """Build an array of squared distances to each centre, null-padded to ``n_centres``."""

    def squared_distance(centre_index: int) -> Sql:
        diffs = (
            f"({x} - get({centres}, {centre_index})[{axis}])"
            for axis, x in enumerate(point)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return array(map(squared_distance, range(n_centres)))


def _argmin(distances: Sql) -> Sql:
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _min_max_scale(column: str, min_value: float, max_value: float) -> Sql:
    """Scale a column to [0, 1], halving the values first so that the range cannot overflow."""
    half_range = max_value / 2 - min_value / 2
    return (
        f"(({quote_identifier(column)} / 2 - {literal(min_value / 2)}) / {literal(half_range)})"
        if half_range
        else "0D"
    )
