"""Significance tests and confidence intervals for the differences between arms.

The metrics are means of integer counts, so each distribution can be stored as a *histogram*: the
number of members in a group with each count. The distinct counts sum to at most the n rows of the
log, so a group has at most about sqrt(2n) bins. Ranks, quantiles and bootstrap resamples are
computed from the histogram, which avoids sorting member-level rows.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.functions.labels import normalize_arm_label
from armgauge.functions.times import utc_week
from armgauge.operators.events import count_events_per_learner, with_known
from armgauge.operators.learners import members
from armgauge.operators.report import metric_value_columns
from armgauge.terms import ARM_LABELS, CONTROL_ARM, GROUP_COLUMN

Z_95 = 1.96
SAMPLE_RATIO_ALPHA = 0.001
PERCENTILES = (25, 50, 75, 90, 99)

_METRIC_KEYS = [GROUP_COLUMN, "metric"]


def metric_values(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot member totals to one `(group, metric, value)` row per metric and eligible member."""
    value_cols = metric_value_columns()
    stack_args = [
        column
        for metric, count in value_cols.items()
        for column in (F.lit(metric), count)
    ]
    stacked = F.stack(F.lit(len(value_cols)), *stack_args).alias("metric", "value")
    return with_known(totals.select(GROUP_COLUMN, *passthrough_cols, stacked), "value")


def compute_metric_histogram(totals: DataFrame) -> DataFrame:
    """Count `members` by group, metric and `value`."""
    return (
        metric_values(totals)
        .groupBy(*_METRIC_KEYS, "value")
        .agg(F.count("*").alias("members"))
    )


def compute_metric_moments(totals: DataFrame, *by: str) -> DataFrame:
    """Compute sample size `n`, `mean` and sample variance `var` per group and metric."""
    grouped = metric_values(totals, *by).groupBy(*_METRIC_KEYS, *by)
    return grouped.agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("var"),
    )


def join_control_stats(
    group_stats: DataFrame,
    control: str,
    stat_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the non-control rows with a `control_<name>` column for each of `stat_cols`.

    `group_stats` must have one row per group, metric and `within` key.
    """
    is_control = F.col(GROUP_COLUMN) == control
    metric_window = Window.partitionBy("metric", *within)
    control_cols = {
        f"control_{c}": F.max(F.when(is_control, F.col(c))).over(metric_window)
        for c in stat_cols
    }
    return group_stats.withColumns(control_cols).where(~is_control)


def arm_comparison(totals: DataFrame, control: str = CONTROL_ARM) -> DataFrame:
    """Compute each group's difference from the control, with lift and a normal 95% interval.

    Variances are not pooled. Both samples need at least two members for a variance to be defined.
    """
    difference = F.col("mean") - F.col("control_mean")
    std_error = F.sqrt(
        F.col("var") / F.col("n") + F.col("control_var") / F.col("control_n")
    )
    return (
        join_control_stats(
            compute_metric_moments(totals), control, ["n", "mean", "var"]
        )
        .where((F.col("n") >= 2) & (F.col("control_n") >= 2))
        .select(
            *_METRIC_KEYS,
            "n",
            "control_n",
            difference.alias("difference"),
            F.try_divide(difference, "control_mean").alias("lift"),
            std_error.alias("std_error"),
            (difference - Z_95 * std_error).alias("ci_low"),
            (difference + Z_95 * std_error).alias("ci_high"),
        )
    )


def arm_rank_test(totals: DataFrame, control: str = CONTROL_ARM) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test of each group against the control.

    `superiority` is the probability that a random member of the group has a higher value than a
    random member of the control, with ties counted as half.
    """

    def cube(count: Column) -> Column:
        decimal_count = count.cast("decimal(12,0)")
        return decimal_count * decimal_count * decimal_count

    bin_count = F.col("members")
    control_tied = F.col("tied")
    control_below = F.col("below")
    control_count = F.sum(
        F.when(F.col(GROUP_COLUMN) == control, bin_count).otherwise(0)
    )
    value_window = Window.partitionBy("metric").orderBy("value")
    rank_stats = (
        compute_metric_histogram(totals)
        .withColumn("tied", control_count.over(value_window.rangeBetween(0, 0)))
        .withColumn("below", control_count.over(value_window) - control_tied)
        .groupBy(_METRIC_KEYS)
        .agg(
            F.sum(bin_count).alias("n"),
            F.sum(bin_count * (control_below + control_tied / 2)).alias("u"),
            F.sum(cube(bin_count)).alias("cubes"),
            # Increase in the control's sum of cubed tie sizes when it is pooled with this group.
            F.sum(cube(bin_count + control_tied) - cube(control_tied)).alias(
                "added_cubes"
            ),
        )
    )
    pooled_n = F.col("n") + F.col("control_n")
    num_pairs = F.col("n").cast("double") * F.col("control_n")
    tie_adjusted_term = (
        cube(pooled_n) - F.col("control_cubes") - F.col("added_cubes")
    ).cast("double")
    variance = num_pairs / 12 * tie_adjusted_term / pooled_n / (pooled_n - 1)
    return with_known(
        join_control_stats(rank_stats, control, ["n", "cubes"]), "control_n"
    ).select(
        *_METRIC_KEYS,
        "n",
        "control_n",
        "u",
        (F.col("u") / num_pairs).alias("superiority"),
        F.try_divide(F.col("u") - num_pairs / 2, F.sqrt(variance)).alias("z"),
    )


def _with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the total member count `n` and the cumulative count by value `reached`, per `keys`."""
    key_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("members").over(key_window.orderBy("value"))
    return histogram.withColumns(
        {"n": F.sum("members").over(key_window), "reached": cumulative_count}
    )


def _quantile(percentile: Column | int) -> Column:
    """Return the smallest value whose cumulative frequency is at least `percentile` percent."""
    return F.min(
        F.when(F.col("reached") * 100 >= F.col("n") * percentile, F.col("value"))
    )


def compute_metric_quantiles(
    totals: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of the per-member counts by group and metric from the histogram."""
    return (
        _with_cumulative_counts(compute_metric_histogram(totals), _METRIC_KEYS)
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .groupBy(*_METRIC_KEYS, "percentile", "n")
        .agg(_quantile(F.col("percentile")).alias("estimate"))
    )


def winsorized_engagement(
    learners: DataFrame, logs: DataFrame, percentile: int = 99
) -> DataFrame:
    """Compute raw and winsorized engagement, capping counts at a percentile of all active members."""
    histogram = (
        count_events_per_learner(logs)
        .join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN, F.col("events").alias("value"))
        .agg(F.count("*").alias("members"))
    )
    bin_count = F.col("members")
    value = F.col("value")
    cap = F.col("cap")
    return (
        _with_cumulative_counts(histogram, [])
        .withColumn("cap", _quantile(percentile).over(Window.partitionBy()))
        .groupBy(GROUP_COLUMN)
        .agg(
            F.sum(bin_count).alias("active_members"),
            F.max(cap).alias("cap"),
            F.sum(F.when(value > cap, bin_count).otherwise(0)).alias("capped_members"),
            (F.sum(bin_count * value) / F.sum(bin_count)).alias("engagement"),
            (F.sum(bin_count * F.least(value, cap)) / F.sum(bin_count)).alias(
                "capped_engagement"
            ),
        )
    )


def compute_bootstrap_intervals(
    totals: DataFrame, resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Compute each metric's standard error and 95% percentile interval with a Poisson bootstrap.

    Each member has a Poisson(1) weight in a resample, so a histogram bin with m members has a
    Poisson(m) weight and needs only one draw, regardless of its size. Draws are seeded per bin,
    which makes them deterministic across runs and task retries.
    """

    @F.pandas_udf("array<bigint>")
    def draw_poisson_weights(seeds: pd.Series, bin_counts: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seeds.to_numpy().view(np.uint64))
        return pd.Series(
            [
                rng.poisson(count, resamples)
                for rng, count in zip(generators, bin_counts)
            ]
        )

    def weighted_mean(weight_col: str) -> Column:
        return F.try_divide(
            F.sum(F.col(weight_col) * F.col("value")), F.sum(weight_col)
        )

    weights = draw_poisson_weights(
        F.xxhash64(F.lit(seed), *_METRIC_KEYS, "value"), "members"
    )
    resample_means = (
        compute_metric_histogram(totals)
        .select("*", F.posexplode(weights).alias("resample", "drawn"))
        .groupBy(*_METRIC_KEYS, "resample")
        .agg(
            F.sum("members").alias("n"),
            weighted_mean("members").alias("mean"),
            weighted_mean("drawn").alias("resampled"),
        )
    )
    return (
        # Fix the summation order so that floating-point results are exactly reproducible.
        resample_means.repartition(*_METRIC_KEYS)
        .sortWithinPartitions("resample")
        .groupBy(*_METRIC_KEYS, "n", "mean")
        .agg(
            F.stddev_samp("resampled").alias("std_error"),
            F.percentile("resampled", 0.025).alias("ci_low"),
            F.percentile("resampled", 0.975).alias("ci_high"),
        )
    )


def sample_ratio_check(learners: DataFrame) -> DataFrame:
    """Run a chi-square test for sample ratio mismatch in each sign-up week.

    Members are expected to split evenly across the three arms.
    """
    arm = F.col("arm")
    arm_sizes = [F.col(f"n_{name}") for name in ARM_LABELS]
    expected = sum(arm_sizes) / len(arm_sizes)
    return (
        members(learners, utc_week("created_at").alias("signup_week"))
        .withColumn("arm", normalize_arm_label(F.col(GROUP_COLUMN)))
        .where(arm.isNotNull())
        .groupBy("signup_week")
        .agg(*(F.count_if(arm == name).alias(f"n_{name}") for name in ARM_LABELS))
        .withColumn(
            "chi_square", sum((size - expected) ** 2 for size in arm_sizes) / expected
        )
        # The upper tail of the chi-square distribution with two degrees of freedom.
        .withColumn("p_value", F.exp(-F.col("chi_square") / 2))
        .withColumn("mismatch", F.col("p_value") < SAMPLE_RATIO_ALPHA)
    )
