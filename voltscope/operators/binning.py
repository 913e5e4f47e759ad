"""Histograms and density grids: binned counts for plotting datasets of any size.

The first pass computes the axis ranges and the second counts the rows in each bin. Rows with a
null, NaN or infinite coordinate are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltscope.functions.missing import is_finite
from voltscope.functions.sql import (
    Sql,
    all_of,
    as_double,
    quote_identifier,
    quote_identifiers,
    literal,
)
from voltscope.operators.frames import aggregate
from voltscope.operators.projection import label_segments
from voltscope.operators.summaries import frequencies


@dataclass(frozen=True)
class Axis:
    """Equal-width bins from ``low`` to ``high``. Only the last bin includes its upper edge.

    If the bounds are equal, the range is extended by 0.5 on each side.
    """

    low: float
    high: float
    bins: int

    def bin_of(self, column: str) -> Sql:
        """Return an expression for the zero-based bin index of the column's value."""
        if self.low == self.high:
            return f"int({self.bins // 2})"
        scale, low, width = self._in_safe_units()
        position = f"({as_double(quote_identifier(column))} / {scale} - {low}) * {self.bins} / {width}"
        return f"int(least(floor({position}), {self.bins - 1}))"

    def edge(self, bin_index: Sql) -> Sql:
        """Return an expression for the lower edge of a bin."""
        if self.low == self.high:
            return f"{literal(self.low - 0.5)} + ({bin_index}) / {self.bins}"
        scale, low, width = self._in_safe_units()
        return f"({low} + ({bin_index}) * {width} / {self.bins}) * {scale}"

    def _in_safe_units(self) -> tuple[Sql, Sql, Sql]:
        """Return the scale factor, scaled lower bound and scaled axis width.

        Very large values are divided by a power of two, which is exact and prevents overflow.
        """
        scale = 2.0**64 if max(abs(self.low), abs(self.high)) > 2.0**960 else 1.0
        return (
            literal(scale),
            literal(self.low / scale),
            literal(self.high / scale - self.low / scale),
        )


NO_AXIS = Axis(low=0.0, high=1.0, bins=0)


def histogram(
    df: DataFrame, column: str, bins: int = 20, weight: Sql = "1"
) -> DataFrame:
    """Return ``(bin, bin_low, bin_high, n)`` for every bin, including empty bins.

    Counts are weighted by ``weight``. The result is empty if there are no finite values.
    """
    valid_df, axes = _fit_axes(df, [column], bins)
    (axis,) = axes or [NO_AXIS]
    binned_df = valid_df.selectExpr(f"{axis.bin_of(column)} AS bin", f"{weight} AS n")
    all_bins_df = df.sparkSession.range(0, axis.bins, 1, 1).selectExpr(
        "int(id) AS bin", "0 AS n"
    )
    counts_df = aggregate(binned_df.union(all_bins_df), ["bin"], {"n": "sum(n)"})
    return counts_df.orderBy("bin").selectExpr(
        "bin",
        f"{axis.edge('bin')} AS bin_low",
        f"{axis.edge('bin + 1')} AS bin_high",
        "n",
    )


def scatter_density(
    df: DataFrame,
    x: str,
    y: str,
    bins: int = 50,
    by: Sequence[str] = (),
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Return ``(x_bin, y_bin, x_low, y_low, n)`` for each non-empty cell. Groups share the axes.

    To skip the first pass over ``df``, pass ``extremes``: a small subset of the points that
    includes the minimum and maximum on each axis.
    """
    valid_df, axes = _fit_axes(df, [x, y], bins, extremes)
    x_axis, y_axis = axes or [NO_AXIS, NO_AXIS]
    binned_df = valid_df.selectExpr(
        *quote_identifiers(by),
        f"{x_axis.bin_of(x)} AS x_bin",
        f"{y_axis.bin_of(y)} AS y_bin",
    )
    return frequencies(binned_df, binned_df.columns).selectExpr(
        *quote_identifiers(binned_df.columns),
        f"{x_axis.edge('x_bin')} AS x_low",
        f"{y_axis.edge('y_bin')} AS y_low",
        "n",
    )


def scatter_by_segment(
    df: DataFrame,
    x: str,
    y: str,
    column: str,
    segments: Mapping[str, str],
    bins: int = 50,
    extremes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``scatter_density`` per ``segment``, with axes fitted to the given segments only.

    If provided, ``extremes`` must include each segment's minimum and maximum on both axes.
    """
    if extremes is not None:
        extremes = label_segments(extremes, column, segments)
    return scatter_density(
        label_segments(df, column, segments), x, y, bins, ["segment"], extremes
    )


def _fit_axes(
    df: DataFrame, columns: Sequence[str], bins: int, extremes: DataFrame | None = None
) -> tuple[DataFrame, list[Axis]]:
    """Return the rows with finite coordinates and one axis per column.

    The list of axes is empty if there are no such rows.
    """
    if bins < 1:
        raise ValueError("There must be at least one bin")
    is_valid = all_of(is_finite(column) for column in quote_identifiers(columns))
    valid_df = df.where(is_valid)
    points_df = valid_df if extremes is None else extremes.where(is_valid)
    values = [as_double(column) for column in quote_identifiers(columns)]
    bounds = points_df.selectExpr(
        *(f"array(min({value}), max({value}))" for value in values)
    ).first()
    return valid_df, [Axis(low, high, bins) for low, high in bounds if low is not None]
