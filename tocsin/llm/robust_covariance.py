"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A concentration step (Rousseeuw and Van Driessen, 1999) refits a group to its nearest rows under the
current fit, which lowers the determinant. Each step runs as one aggregation over all rows of all
groups. Moments are summed in narrow distance bins, and the nearest bins are used for the next fit,
with a fractional weight for the boundary bin. A group's rows are never sorted or collected.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.sql_text import balanced_sum_sql
from tocsin.llm.tasks import Columns, flat_map_chunks
from tocsin.operators.lookup import lookup
from tocsin.sources.scratch import Measured, materialise_with_stats

# Number of bins per unit of ln(1 + squared distance).
_DISTANCE_BINS = 32
# A search has converged when a step changes the log-determinant by less than this.
_TOLERANCE = 0.02
_FITS_PER_TASK = 2_000
_FIT_SCHEMA = (
    "scope string, start int, n long, centre array<double>, whitening array<double>, "
    "log_det double, settled boolean"
)


def fit_mcd(
    vectors: DataFrame,
    floors: Sequence[float],
    *,
    support: float = 0.75,
    min_rows: int = 50,
    max_steps: int = 20,
) -> Measured:
    """Fit an MCD model to the vectors ``x`` in each ``scope`` with at least ``min_rows`` rows.

    Each fit uses the most concentrated ``support`` fraction of the rows.

    Returns ``scope``, ``n``, ``centre`` and ``whitening`` (the inverse Cholesky factor of the
    covariance, in row-major order). The covariance is scaled for consistency with normal data, and
    the squared ``floors`` are added to its diagonal so a constant feature cannot make it singular.

    Two searches run in parallel, and the fit with the lower determinant is selected. One is
    initialised from the empirical covariance, the other from its diagonal, which prevents
    correlations from masking outliers.
    """
    n_features = len(floors)
    group_moments = (
        vectors.groupBy("scope")
        .agg(_moments(n_features))
        .filter(f"sums[0] >= {min_rows}")
    )
    initial_states = group_moments.selectExpr(
        "scope",
        "explode(array(0, 1)) AS start",
        "array(sums) AS shells",
        "double(NULL) AS log_det",
    )
    fits = materialise_with_stats(
        flat_map_chunks(initial_states, partial(_refit, floors, 1.0), _FIT_SCHEMA)
    )
    distance_bin = F.floor(
        _DISTANCE_BINS * F.log1p(squared_distance(n_features))
    ).alias("shell")
    for _ in range(max_steps):
        if fits.rows.filter("NOT settled").isEmpty():
            break
        bin_moments = (
            lookup(vectors, fits, ["scope"], "inner")
            .filter("NOT settled")
            .groupBy("scope", "start", "log_det", distance_bin)
            .agg(_moments(n_features))
            .groupBy("scope", "start", "log_det")
            .agg(F.expr("sort_array(collect_list(struct(shell, sums))).sums AS shells"))
            .coalesce(math.ceil(fits.n_rows / _FITS_PER_TASK))
        )
        updated_fits = flat_map_chunks(
            bin_moments, partial(_refit, floors, support), _FIT_SCHEMA
        )
        fits = materialise_with_stats(updated_fits.union(fits.rows.filter("settled")))
    best_fit_expr = F.min(
        F.struct("log_det", "start", "n", "centre", "whitening")
    ).alias("best")
    best_fits = fits.rows.groupBy("scope").agg(best_fit_expr)
    return materialise_with_stats(
        best_fits.select("scope", "best.n", "best.centre", "best.whitening")
    )


def squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` under the fit in the same row."""
    whitened = (
        balanced_sum_sql(
            [
                f"whitening[{i * n_features + j}] * (x[{j}] - centre[{j}])"
                for j in range(i + 1)
            ]
        )
        for i in range(n_features)
    )
    return F.expr(balanced_sum_sql([f"pow({value}, 2)" for value in whitened]))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    powers = (shape + step for step in range(100 + int(value)))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_low = chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


def _moments(n_features: int) -> Column:
    """Sum the pairwise products of ``[1, *x]``, in ``np.triu_indices`` order."""
    terms = ["1D", *(f"x[{idx}]" for idx in range(n_features))]
    sums = (
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(len(terms)))
    )
    return F.expr(f"array({', '.join(sums)})").alias("sums")


def _refit(
    floors: Sequence[float], support: float, searches: pa.RecordBatch
) -> Columns:
    n_features = len(floors)
    upper_indices = np.triu_indices(n_features + 1)
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )
    fits = []
    for diagonal_init, bin_moments, prev_log_det in zip(
        searches["start"], searches["shells"], searches["log_det"]
    ):
        bin_moments = (
            bin_moments.values.flatten().to_numpy().reshape(len(bin_moments), -1)
        )
        counts = bin_moments[:, 0]
        weights = np.clip(
            (support * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1
        )
        moments = np.zeros((n_features + 1, n_features + 1))
        moments[upper_indices] = moments.T[upper_indices] = (
            weights @ bin_moments / (weights @ counts)
        )
        centre = moments[0, 1:]
        covariance = consistency_factor * (moments[1:, 1:] - np.outer(centre, centre))
        if diagonal_init.as_py() and not prev_log_det.is_valid:
            covariance = np.diag(covariance.diagonal())
        cholesky_factor = np.linalg.cholesky(covariance + np.diag(np.square(floors)))
        log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
        converged = prev_log_det.is_valid and bool(
            abs(log_det - prev_log_det.as_py()) < _TOLERANCE
        )
        fits.append(
            (
                int(counts.sum()),
                centre,
                np.linalg.inv(cholesky_factor).ravel(),
                log_det,
                converged,
            )
        )
    return searches["scope"], searches["start"], *zip(*fits)
