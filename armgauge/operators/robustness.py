"""Robustness checks for whether the experiment design or a single outlier explains the result."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.functions.labels import normalize_arm_label
from armgauge.operators.learners import members
from armgauge.operators.statistics import (
    Z_95,
    join_control_stats,
    compute_metric_moments,
    metric_values,
)
from armgauge.terms import ARM_LABELS, CONTROL_ARM, GROUP_COLUMN

# Standard normal quantile for a test with 80% power.
Z_POWER = 0.8416
# By a common rule of thumb, a standardized difference above this indicates imbalance.
IMBALANCE_THRESHOLD = 0.1


def member_influence(totals: DataFrame) -> DataFrame:
    """Compute each metric with and without its top contributor, breaking ties by greatest id."""
    total = F.col("total")
    top_value = F.col("top.value")
    return (
        metric_values(totals, "learner_id")
        .groupBy(GROUP_COLUMN, "metric")
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max(F.struct("value", "learner_id")).alias("top"),
        )
        .select(
            GROUP_COLUMN,
            "metric",
            "n",
            (total / F.col("n")).alias("mean"),
            F.col("top.learner_id").alias("top_learner_id"),
            F.try_divide(top_value, total).alias("top_share"),
            F.try_divide(total - top_value, F.col("n") - 1).alias("mean_without_top"),
        )
    )


def stratified_comparison(
    totals: DataFrame, stratum: str, control: str = CONTROL_ARM
) -> DataFrame:
    """Compute each group's difference from the control as a weighted average over strata.

    Early signups have had longer to accumulate events, which biases results toward an arm with more
    of them. Strata are weighted by n * control_n / (n + control_n). A stratum is included only if
    both sides have at least two members in it; `n` and `control_n` count the members included.
    """
    n, control_n = F.col("n"), F.col("control_n")
    weight = 1 / (1 / n + 1 / control_n)
    mean_diff = F.col("mean") - F.col("control_mean")
    variance = F.col("var") / n + F.col("control_var") / control_n
    moments = compute_metric_moments(totals, stratum)
    return (
        join_control_stats(moments, control, ["n", "mean", "var"], within=[stratum])
        .filter((n >= 2) & (control_n >= 2))
        .groupBy(GROUP_COLUMN, "metric")
        .agg(
            F.count("*").alias("strata"),
            F.sum(n).alias("n"),
            F.sum(control_n).alias("control_n"),
            (F.sum(weight * mean_diff) / F.sum(weight)).alias("difference"),
            (F.sqrt(F.sum(weight**2 * variance)) / F.sum(weight)).alias("std_error"),
        )
    )


def detectable_effects(
    totals: DataFrame, target_lift: float = 0.05, control: str = CONTROL_ARM
) -> DataFrame:
    """Compute the minimum detectable effect (MDE) of each comparison with the control.

    Uses a 5% significance level and 80% power. `members_needed` is the sample size per arm required
    to detect `target_lift`. Both it and `detectable_lift` are null if the control mean is 0.
    """
    z = Z_95 + Z_POWER
    variance = F.col("var")
    control_variance = F.col("control_var")
    mde = z * F.sqrt(variance / F.col("n") + control_variance / F.col("control_n"))
    target_diff = target_lift * F.col("control_mean")
    return (
        join_control_stats(
            compute_metric_moments(totals), control, ["n", "mean", "var"]
        )
        .filter((F.col("n") >= 2) & (F.col("control_n") >= 2))
        .select(
            GROUP_COLUMN,
            "metric",
            "n",
            "control_n",
            mde.alias("detectable_difference"),
            F.try_divide(mde, "control_mean").alias("detectable_lift"),
            F.ceil(
                F.try_divide(z**2 * (variance + control_variance), target_diff**2)
            ).alias("members_needed"),
        )
    )


def covariate_balance(learners: DataFrame) -> DataFrame:
    """Compare each designed arm's platform, app version and locale distribution with the control's.

    Arm labels are matched case-insensitively. Under random assignment, each arm's shares should
    match the control's. The standardized difference is null when both sides have zero variance.
    """
    covariates = ["platform", "app_version", "locale"]
    levels = F.map_from_arrays(F.lit(covariates), F.array(*covariates))
    arm = normalize_arm_label(F.col(GROUP_COLUMN))

    def compute_share(name: str) -> Column:
        return F.try_divide(F.col(name), F.sum(name).over(Window.partitionBy("trait")))

    share = F.col("share")
    control_share = F.col("control_share")
    pooled_std = F.sqrt((share * (1 - share) + control_share * (1 - control_share)) / 2)
    return (
        members(learners, "device.*", "locale")
        .filter(arm.isNotNull())
        .select(arm.alias("arm"), F.explode(levels).alias("trait", "level"))
        .groupBy("trait", "level")
        .agg(*(F.count_if(F.col("arm") == name).alias(name) for name in ARM_LABELS))
        .withColumns({name: compute_share(name) for name in ARM_LABELS})
        .withColumnRenamed(CONTROL_ARM, "control_share")
        .unpivot(["trait", "level", "control_share"], None, "arm", "share")
        .filter((share + control_share).isNotNull())
        .select(
            "arm",
            "trait",
            "level",
            share,
            control_share,
            F.try_divide(share - control_share, pooled_std).alias(
                "standardized_difference"
            ),
            (F.abs(share - control_share) > IMBALANCE_THRESHOLD * pooled_std).alias(
                "imbalanced"
            ),
        )
    )
