"""Per-group minimum covariance determinant (MCD) estimation, without sampling.

The fit is initialised from medians and quartiles, then iterates the concentration step (C-step) of
Rousseeuw and Van Driessen (1999): the mean and covariance of the rows closest to the current
estimate become the next estimate. Each step is one aggregation. It sums the rows' moments in narrow
distance bins (shells) and accumulates them from nearest to farthest, weighting the last one
fractionally, until the support fraction is reached. A group of any size is therefore reduced to a
few hundred rows before its model is updated.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.llm.tasks import ship_package
from armgauge.operators.joins import lookup_join
from armgauge.sources.scratch import materialize, release

# Shell width in log squared distance; the first and last shells are unbounded.
_SHELL_WIDTH = 1 / 32
_SHELLS_PER_SIDE = 400
_GROUPS_PER_TASK = 500
_NORMAL_IQR = 1.349

_MODEL_SCHEMA = "group bigint, centre array<double>, whitening array<double>, log_det double, gain double"


@dataclass(frozen=True)
class RobustFitSettings:
    """Settings for the MCD fit on vectors of length `dimensions`.

    `support` is the fraction of each group's vectors that the estimate is based on. `min_spread` is
    added to every standard deviation in quadrature, because many statistics are constant in clean
    text. Iteration stops once no log-determinant decreases by more than `tolerance`.
    """

    dimensions: int
    support: float = 0.6
    min_spread: float = 0.05
    tolerance: float = 0.01


def with_robust_distances(points: DataFrame, settings: RobustFitSettings) -> DataFrame:
    """Add the squared robust Mahalanobis `distance` of each `vector` within its integer `group`.

    Vectors are deduplicated per group before fitting so that heavily duplicated ones cannot
    dominate the estimate. Rows with a null group get a null distance.
    """
    grouped_points = points.select("group", "vector").filter(F.col("group").isNotNull())
    distinct_points = materialize(grouped_points.distinct())
    models = materialize(_initialize_models(distinct_points, settings))
    n_partitions = models.count() // _GROUPS_PER_TASK + 1
    while not models.filter(F.col("gain") > settings.tolerance).isEmpty():
        previous = models
        models = materialize(
            _run_concentration_step(distinct_points, models, settings).coalesce(
                n_partitions
            )
        )
        release(previous)
    release(distinct_points)
    with_models = lookup_join(points, models, "group", "left")
    return with_models.select(
        *points.columns,
        _squared_mahalanobis_distance(settings.dimensions).alias("distance"),
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    powers = shape + np.arange(int(x + 10 * math.sqrt(x)) + 40)
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(dimensions) for column in range(row + 1)]


def _squared_mahalanobis_distance(dimensions: int) -> Column:
    """Build the distance expression; `whitening` is the whitening matrix's packed lower triangle."""
    row_terms = [[] for _ in range(dimensions)]
    for index, (row, column) in enumerate(_lower_triangle_indices(dimensions)):
        row_terms[row].append(
            f"whitening[{index}] * (vector[{column}] - centre[{column}])"
        )
    return F.expr(" + ".join(f"pow({' + '.join(terms)}, 2)" for terms in row_terms))


def _initialize_models(points: DataFrame, settings: RobustFitSettings) -> DataFrame:
    # Rounding bounds the number of distinct values that an exact percentile keeps in memory.
    grid_step = settings.min_spread / 8
    quartiles = [
        F.percentile(
            F.rint(F.col("vector")[dim] / grid_step) * grid_step, [0.25, 0.5, 0.75]
        )
        for dim in range(settings.dimensions)
    ]
    medians = [q[1] for q in quartiles]
    scales = [(q[2] - q[0]) / _NORMAL_IQR for q in quartiles]
    whitening = [
        (
            1 / F.hypot(scales[row], F.lit(settings.min_spread))
            if row == column
            else F.lit(0.0)
        )
        for row, column in _lower_triangle_indices(settings.dimensions)
    ]
    return (
        points.groupBy("group")
        .agg(F.array(medians).alias("centre"), F.array(whitening).alias("whitening"))
        .withColumns({"log_det": F.lit(math.inf), "gain": F.lit(math.inf)})
    )


def _run_concentration_step(
    points: DataFrame, models: DataFrame, settings: RobustFitSettings
) -> DataFrame:
    ship_package(points.sparkSession)
    terms = [
        "1D",
        *(f"vector[{dim}]" for dim in range(settings.dimensions)),
        *(
            f"vector[{row}] * vector[{column}]"
            for row, column in _lower_triangle_indices(settings.dimensions)
        ),
    ]
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    shell = F.floor(
        F.log(_squared_mahalanobis_distance(settings.dimensions)) / _SHELL_WIDTH
    )
    clamped_shell = F.least(
        F.greatest(shell, F.lit(-_SHELLS_PER_SIDE)), F.lit(_SHELLS_PER_SIDE)
    )
    # Using only the closest rows underestimates a normal distribution's covariance by this factor.
    support_quantile = chi_square_quantile(settings.support, settings.dimensions)
    consistency_factor = settings.support / chi_square_cdf(
        support_quantile, settings.dimensions + 2
    )
    return (
        lookup_join(points, models, "group")
        .groupBy("group", "log_det", clamped_shell.alias("shell"))
        .agg(moments.alias("moments"))
        .groupBy("group")
        .applyInArrow(
            lambda shells: _update_model(shells, settings, consistency_factor),
            _MODEL_SCHEMA,
        )
    )


def _update_model(
    shells: pa.Table, settings: RobustFitSettings, consistency_factor: float
) -> pa.Table:
    moments = shells.sort_by("shell")["moments"].combine_chunks().flatten().to_numpy()
    moments = moments.reshape(len(shells), -1)
    counts = moments[:, 0]
    remaining_support = settings.support * counts.sum() - (np.cumsum(counts) - counts)
    sums = np.clip(remaining_support / counts, 0, 1) @ moments
    centre, products = np.split(sums[1:] / sums[0], [settings.dimensions])
    lower_indices = np.tril_indices(settings.dimensions)
    second_moments = np.zeros((settings.dimensions, settings.dimensions))
    second_moments[lower_indices] = second_moments.T[lower_indices] = products
    covariance = consistency_factor * (second_moments - np.outer(centre, centre))
    cholesky_factor = np.linalg.cholesky(
        covariance + settings.min_spread**2 * np.eye(settings.dimensions)
    )
    # Compare against the lowest log-determinant so far, so the iteration ends even if it cycles.
    best_log_det = shells["log_det"][0].as_py()
    log_det = min(2 * np.log(np.diag(cholesky_factor)).sum(), best_log_det)
    return pa.table(
        {
            "group": shells["group"][:1],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor)[lower_indices]],
            "log_det": [log_det],
            "gain": [best_log_det - log_det],
        }
    )
