"""Cubic interpolation of sparse curves, one curve per row."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlake.session import register_module_by_value

register_module_by_value(__name__)

MIN_KNOTS = 4


def _knot_slopes(widths: np.ndarray, secants: np.ndarray) -> np.ndarray:
    """Solve for the slopes of a not-a-knot spline at its knots (de Boor, A Practical Guide to Splines, IV)."""

    def boundary_rhs(outer: int, inner: int) -> float:
        span = widths[outer] + widths[inner]
        outer_term = (widths[outer] + 2 * span) * widths[inner] * secants[outer]
        return (outer_term + widths[outer] ** 2 * secants[inner]) / span

    lower_diag = np.r_[0.0, widths[1:], widths[-1] + widths[-2]]
    main_diag = np.r_[widths[1], 2 * (widths[:-1] + widths[1:]), widths[-2]]
    upper_diag = np.r_[widths[0] + widths[1], widths[:-1], 0.0]
    interior_rhs = 3 * (widths[1:] * secants[:-1] + widths[:-1] * secants[1:])
    slopes = np.r_[boundary_rhs(0, 1), interior_rhs, boundary_rhs(-1, -2)]
    for row in range(1, len(slopes)):
        factor = lower_diag[row] / main_diag[row - 1]
        main_diag[row] -= factor * upper_diag[row - 1]
        slopes[row] -= factor * slopes[row - 1]
    slopes[-1] /= main_diag[-1]
    for row in reversed(range(len(slopes) - 1)):
        slopes[row] = (slopes[row] - upper_diag[row] * slopes[row + 1]) / main_diag[row]
    return slopes


def _interpolate_missing(
    xs: np.ndarray | None, ys: np.ndarray | None
) -> np.ndarray | None:
    if xs is None or ys is None:
        return None
    length = min(len(xs), len(ys))
    xs = np.array(xs[:length], dtype=float)
    ys = np.array(ys[:length], dtype=float)
    is_known = ~np.isnan(xs + ys)
    knots, first_indices = np.unique(xs[is_known], return_index=True)
    if len(knots) < MIN_KNOTS:
        return ys
    knot_values = ys[is_known][first_indices]
    widths = np.diff(knots)
    secants = np.diff(knot_values) / widths
    slopes = _knot_slopes(widths, secants)

    is_gap = np.isnan(ys) & (xs > knots[0]) & (xs < knots[-1])
    segment = np.searchsorted(knots, xs[is_gap]) - 1
    offset = xs[is_gap] - knots[segment]
    t = offset / widths[segment]
    left = slopes[segment] - secants[segment]
    right = slopes[segment + 1] - secants[segment]
    ys[is_gap] = knot_values[segment] + offset * (
        secants[segment] + (1 - t) * (left * (1 - t) - right * t)
    )
    return ys


def fill_cubic(xs: str | Column, ys: str | Column) -> Column:
    """Fill nulls between the known points of the array ``ys`` using a not-a-knot cubic spline.

    Nulls outside the known range, or in curves with fewer than four known points, are left unfilled.
    """

    @F.pandas_udf("array<double>")
    def interpolate(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(list(map(_interpolate_missing, xs, ys)), dtype=object)

    return interpolate(xs, ys)
