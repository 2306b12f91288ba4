"""Per-arm metrics over time. Days and weeks are in UTC."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.functions.times import utc_date, utc_week
from armgauge.operators.charts import LINE_POINTS
from armgauge.operators.events import (
    count_events,
    ctr,
    filter_activity,
    sum_event_counts,
    with_known,
)
from armgauge.operators.learners import group_size, members
from armgauge.operators.report import (
    learner_tallies,
    merge_tallies,
    report_aggregates,
    total_aggregates,
)
from armgauge.operators.scores import attempts, is_pass, filter_assessment_events
from armgauge.terms import GROUP_COLUMN, LAUNCH_ACTIVITY, METRICS

# 2^14 registers give the distinct-count sketches a standard error of about 0.8%.
SKETCH_PRECISION = 14


def compute_daily_group_metrics(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Count active members, first-time members and events by group and `event_time` date."""
    first_day = F.min("day").over(Window.partitionBy("learner_id"))
    return (
        with_known(logs, "learner_id", "event_time")
        .groupBy("learner_id", utc_date("event_time").alias("day"))
        .agg(*count_events())
        .withColumn("is_new", F.col("day") == first_day)
        .join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN, "day")
        .agg(
            F.count("*").alias("active_members"),
            F.count_if("is_new").alias("new_members"),
            *sum_event_counts(),
        )
    )


def metric_trajectories(
    learners: DataFrame,
    logs: DataFrame,
    outcomes: DataFrame,
    num_points: int = LINE_POINTS,
) -> DataFrame:
    """Compute cumulative metrics at `num_points` evenly spaced `cutoff` dates.

    Each point covers the events received before its cutoff. The log is aggregated once, keyed by
    the first point that includes each event.
    """
    date_range = logs.agg(
        utc_date(F.min("received_at")), utc_date(F.max("received_at"))
    )
    min_date, max_date = date_range.first()
    num_days = (max_date - min_date).days + 1 if min_date else 1
    start_date = F.lit(min_date).cast("date")
    first_point = (
        F.floor(F.datediff(utc_date("received_at"), start_date) * num_points / num_days)
        + 1
    )
    learner_counts = learner_tallies(
        logs.withColumn("since", first_point), outcomes, by=["since"]
    )
    last_point = F.lit(num_points)
    cumulative_metrics = (
        learner_counts.repartition("learner_id")
        .join(members(learners), "learner_id")
        .withColumn(
            "point", F.explode(F.sequence(F.col("since").cast("int"), last_point))
        )
        .transform(merge_tallies, by=[GROUP_COLUMN, "point"])
        .groupBy("learner_id", GROUP_COLUMN, "point")
        .agg(*total_aggregates())
        .groupBy(GROUP_COLUMN, "point")
        .agg(*report_aggregates(), F.sum("clicks").alias("ctr_clicks"))
        # These two columns only cover active members here, so they are recomputed below.
        .drop("group_size", "ctr")
    )
    cutoff = F.date_add(
        start_date, F.ceil(F.col("point") * num_days / num_points).cast("int")
    )
    date_spine = (
        group_size(learners)
        .withColumn("point", F.explode(F.sequence(F.lit(1), last_point)))
        .withColumn("cutoff", cutoff)
    )
    metrics = (
        with_known(date_spine, "cutoff")
        .join(cumulative_metrics, [GROUP_COLUMN, "point"], "left")
        .na.fill(0)
    )
    return ctr(metrics).select(GROUP_COLUMN, "point", "cutoff", *METRICS)


def cohort_retention(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute the share of each group's weekly sign-up cohorts that launches the app each week."""
    cohort_keys = [GROUP_COLUMN, "cohort_week"]
    signups = members(
        with_known(learners, "created_at"), utc_week("created_at").alias(cohort_keys[1])
    )
    cohort_sizes = signups.groupBy(cohort_keys).agg(F.count("*").alias("cohort_size"))
    return (
        filter_activity(with_known(logs, "learner_id", "event_time"), LAUNCH_ACTIVITY)
        .select("learner_id", utc_week("event_time").alias("week"))
        .distinct()
        .join(signups, "learner_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            *cohort_keys,
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("launchers"))
        .join(cohort_sizes, cohort_keys)
        .select(*cohort_keys, "week_no", "cohort_size", "launchers")
        .withColumn("share", F.col("launchers") / F.col("cohort_size"))
    )


def time_to_first_mastery(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute each group's Kaplan-Meier curve of days from sign-up to first mastered outcome.

    Members with no mastered outcome are right-censored at the end of the log.
    """
    first_passes = (
        attempts(filter_assessment_events(logs, outcomes))
        .filter(is_pass())
        .groupBy("learner_id")
        .agg(F.min("received_at").alias("mastered_at"))
    )
    end_time = F.coalesce("mastered_at", logs.select(F.max("received_at")).scalar())
    durations = (
        members(learners, "created_at")
        .join(first_passes, "learner_id", "left")
        .withColumn("days", F.datediff(utc_date(end_time), utc_date("created_at")))
    )
    group_window = Window.partitionBy(GROUP_COLUMN)
    conditional_survival = 1 - F.col("mastered") / F.col("at_risk")
    return (
        with_known(durations, "days")
        .groupBy(GROUP_COLUMN, F.greatest("days", F.lit(0)).alias("day_no"))
        .agg(F.count("*").alias("ended"), F.count("mastered_at").alias("mastered"))
        .withColumn(
            "at_risk", F.sum("ended").over(group_window.orderBy(F.desc("day_no")))
        )
        .select(
            GROUP_COLUMN,
            "day_no",
            "at_risk",
            "mastered",
            (F.col("ended") - F.col("mastered")).alias("censored"),
            F.product(conditional_survival)
            .over(group_window.orderBy("day_no"))
            .alias("unmastered_share"),
        )
    )


def build_daily_member_sketches(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of active members per group and `received_at` date."""
    return (
        logs.select("learner_id", utc_date("received_at").alias("day"))
        .distinct()
        .join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN, "day")
        # Hash the ID first because the sketch ignores empty strings.
        .agg(
            F.hll_sketch_agg(F.xxhash64("learner_id"), SKETCH_PRECISION).alias("sketch")
        )
    )


def estimate_rolling_active_members(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active members from daily sketches for each trailing window length."""
    day_window = Window.partitionBy(GROUP_COLUMN).orderBy(F.unix_date("day"))
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(day_window.rangeBetween(1 - days, 0))
        ).alias(f"active_{days}d")
        for days in window_days
    )
    return sketches.select(GROUP_COLUMN, "day", *estimates)


def estimate_active_members_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each group's distinct `active` members in an inclusive range of daily sketches."""
    active_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active")
    return (
        sketches.filter(F.col("day").between(start_date, end_date))
        .groupBy(GROUP_COLUMN)
        .agg(active_count)
    )
