"""Sequential testing for daily experiment monitoring without inflating the false positive rate.

A fixed-horizon 95% confidence interval that is checked daily will eventually exclude zero by
chance. The intervals here are always valid, i.e. they hold on all days simultaneously (the mixture
sequential probability ratio test of Johari, Pekelis and Walsh, 2015). This requires a metric that
is final once measured, unlike the report's cumulative counts, so the test uses the number of days
among a member's first seven UTC days on which an event was received.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.functions.labels import normalize_arm_label
from armgauge.functions.times import utc_date
from armgauge.operators.events import with_known
from armgauge.operators.learners import members
from armgauge.terms import ARM_LABELS, CONTROL_ARM, GROUP_COLUMN

FIRST_WEEK_DAYS = 7
# The intervals use a normal approximation, so a decision requires this many members in both arms.
MIN_MEMBERS = 30


def compute_first_week_activity(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Return `arm` and `active_days` for each member with a complete first week.

    `day` is the first day after that week.
    """
    signup_day = utc_date("created_at")
    signups = members(
        learners,
        normalize_arm_label(F.col(GROUP_COLUMN)).alias("arm"),
        F.date_add(signup_day, FIRST_WEEK_DAYS).alias("day"),
    )
    visits = with_known(logs, "learner_id").select(
        "learner_id", utc_date("received_at").alias("visit")
    )
    in_first_week = F.datediff("day", "visit").between(1, FIRST_WEEK_DAYS)
    return (
        with_known(signups, "learner_id", "arm")
        .filter(F.col("day") <= logs.select(utc_date(F.max("received_at"))).scalar())
        .join(visits.distinct(), "learner_id", "left")
        .groupBy("learner_id", "arm", "day")
        .agg(F.count_if(in_first_week).alias("active_days"))
    )


def run_sequential_arm_test(
    first_week_activity: DataFrame, alpha: float = 0.05, expected_effect: float = 0.25
) -> DataFrame:
    """Return each treatment arm's difference from the control as of each day, with its interval.

    `decided` becomes true once an interval based on enough members has excluded zero. The test
    detects differences of about `expected_effect` days fastest, but is valid for any effect size.
    """
    value = F.col("active_days")
    arm = F.col("arm")
    is_control = F.col("is_control")
    treatments = F.lit([name for name in ARM_LABELS if name != CONTROL_ARM])
    cumulative_window = Window.partitionBy("arm").orderBy("day")

    def cumulative_moments(condition: Column) -> Column:
        n, total, sum_squares = (
            F.sum(F.when(condition, F.col(name))).over(cumulative_window)
            for name in ("n", "total", "squares")
        )
        variance = F.try_divide(sum_squares - total / n * total, n - 1) / n
        return F.struct(
            n.alias("n"), (total / n).alias("mean"), variance.alias("variance")
        )

    difference = F.col("own.mean") - F.col("control.mean")
    variance = F.col("own.variance") + F.col("control.variance")
    inflation_factor = 1 + variance / expected_effect**2
    log_threshold = F.log1p(expected_effect**2 / variance) - 2 * math.log(alpha)
    half_width = F.sqrt(variance * inflation_factor * log_threshold)
    is_significant = (F.least("own.n", "control.n") >= MIN_MEMBERS) & (
        F.abs(difference) > half_width
    )
    return (
        first_week_activity.groupBy("arm", "day")
        .agg(
            F.count("*").alias("n"),
            F.sum(value).alias("total"),
            F.sum(value**2).alias("squares"),
        )
        .withColumn("is_control", arm == CONTROL_ARM)
        .withColumn(
            "arm", F.explode(F.when(is_control, treatments).otherwise(F.array(arm)))
        )
        .withColumns(
            {
                "own": cumulative_moments(~is_control),
                "control": cumulative_moments(is_control),
            }
        )
        .filter(variance > 0)
        .dropDuplicates(["arm", "day"])
        .select(
            "arm",
            "day",
            "own.n",
            F.col("control.n").alias("control_n"),
            difference.alias("difference"),
            (difference - half_width).alias("ci_low"),
            (difference + half_width).alias("ci_high"),
            F.bool_or(is_significant).over(cumulative_window).alias("decided"),
        )
    )
