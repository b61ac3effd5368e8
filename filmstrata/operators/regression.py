"""Single-pass ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

INTERCEPT = "intercept"

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """Fitted coefficients by term, intercept first. All are None if there is no unique solution."""

    row_count: int
    coefficients: dict[str, float | None]
    r_squared: float | None = None


def fit_linear_regression(
    moments: DataFrame, target: str, predictors: Sequence[str]
) -> LinearFit:
    """Regress ``target`` on ``predictors``, using all their pairwise moments over complete rows.

    Only the moments are collected to the driver, one row per column pair. The normal equations use
    standardized predictors to handle very different scales, such as years and binary flags.
    """
    columns = [*predictors, target]
    terms = [INTERCEPT, *predictors]
    moment_rows = moments.collect()
    if len({row.pair_count for row in moment_rows}) != 1:
        raise ValueError(
            "the moments must come from rows in which every column is finite"
        )
    undetermined_fit = LinearFit(moment_rows[0].pair_count, dict.fromkeys(terms))
    if undetermined_fit.row_count < len(terms):
        return undetermined_fit

    means = np.zeros(len(columns))
    covariance = np.zeros((len(columns), len(columns)))
    for row in moment_rows:
        i = columns.index(row.column_x)
        j = columns.index(row.column_y)
        means[i] = row.mean_x
        if row.variance_x and row.variance_y:
            covariance[i, j] = covariance[j, i] = row.covariance

    std_devs = np.sqrt(covariance.diagonal()[:-1])
    if not std_devs.all():
        return undetermined_fit
    correlation = covariance[:-1, :-1] / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return undetermined_fit

    target_covariance = covariance[:-1, -1]
    target_variance = covariance[-1, -1]
    slopes = np.linalg.solve(correlation, target_covariance / std_devs) / std_devs
    intercept = means[-1] - slopes @ means[:-1]
    return LinearFit(
        undetermined_fit.row_count,
        dict(zip(terms, map(float, [intercept, *slopes]))),
        (
            float(slopes @ target_covariance / target_variance)
            if target_variance
            else None
        ),
    )
