"""The arm report: size, retention, engagement, clicks and mastery of each group.

The log is scanned once and aggregated in three stages:

1. *tallies*: counts per learner and mastered outcome. They are additive across parts of the log,
   so the incremental report stores them as its state.
2. *totals*: one row per learner, joined to the members.
3. the report: each metric is the mean of one total over that metric's *base* population of members.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions.columns import conform_columns
from armgauge.functions.labels import display_label
from armgauge.operators.catalogue import explode_activities
from armgauge.operators.events import with_known
from armgauge.operators.learners import members
from armgauge.operators.mastery import join_passes_to_outcomes
from armgauge.operators.scores import with_score
from armgauge.terms import (
    CLICK_ACTIVITY,
    EVENT_COUNT_COLUMNS,
    EVENT_KEY_COLUMNS,
    GROUP_COLUMN,
    LAUNCH_ACTIVITY,
)

COUNT_COLUMNS = (*EVENT_COUNT_COLUMNS, "attempts")
COUNTS_SCHEMA = "learner_id string, outcome_id string, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)
REPORT_SCHEMA = (
    f"{GROUP_COLUMN} string, group_size bigint, "
    "retention double, engagement double, ctr double, mastery_rate double"
)


def _join_events_to_outcomes(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left join events to the outcomes they master; `counts` flags the first row of each event."""
    events = with_known(with_score(logs), "learner_id")
    if dict(logs.dtypes).get("value", "void") == "void":
        return events.withColumns(
            {"outcome_id": F.lit(None).cast("string"), "counts": F.lit(True)}
        )
    indexed_outcomes = F.posexplode(F.sort_array(F.collect_set("outcome_id"))).alias(
        "nth", "outcome_id"
    )
    links = explode_activities(outcomes).groupBy("activity_id").agg(indexed_outcomes)
    return join_passes_to_outcomes(events, links).withColumn(
        "counts", F.coalesce("nth", F.lit(0)) == 0
    )


def _count_aggregates(
    launch: str = LAUNCH_ACTIVITY, click: str = CLICK_ACTIVITY
) -> list[Column]:
    is_counted = F.col("counts")
    activity = F.col("activity_id")
    return [
        F.count_if(is_counted).alias("events"),
        F.count_if(is_counted & (activity == launch)).alias("launches"),
        F.count_if(is_counted & (activity == click)).alias("clicks"),
        F.count_if(
            is_counted & activity.isNotNull() & F.col("score").isNotNull()
        ).alias("attempts"),
    ]


def learner_tallies(
    logs: DataFrame,
    outcomes: DataFrame,
    by: Sequence[str] = (),
    summed: Sequence[str] = (),
    launch: str = LAUNCH_ACTIVITY,
    click: str = CLICK_ACTIVITY,
) -> DataFrame:
    """Count events per learner and mastered outcome; `outcome_id` is null for most events.

    `by` lists additional log columns to group by, and `summed` lists additional columns to sum.
    """
    sums = [F.sum(F.when(F.col("counts"), F.col(name))).alias(name) for name in summed]
    grouped = _join_events_to_outcomes(logs, outcomes).groupBy(
        "learner_id", "outcome_id", *by
    )
    return grouped.agg(*_count_aggregates(launch, click), *sums)


def compute_learner_progress(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per learner with their event counts and set of mastered `outcomes`."""
    mastered = F.collect_set("outcome_id").alias("outcomes")
    return (
        _join_events_to_outcomes(logs, outcomes)
        .groupBy("learner_id")
        .agg(*_count_aggregates(), mastered)
    )


def merge_tallies(tallies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum tallies from several parts of the log by learner, outcome and any `by` columns."""
    grouped = tallies.groupBy("learner_id", "outcome_id", *by)
    return grouped.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))


def total_aggregates(summed: Sequence[str] = ()) -> list[Column]:
    """Return aggregates that sum a learner's tallies and count their `mastered` outcomes."""
    sums = [F.sum(name).alias(name) for name in (*COUNT_COLUMNS, *summed)]
    return [*sums, F.count("outcome_id").alias("mastered")]


def compute_learner_totals(tallies: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Aggregate tallies to one row of totals per learner."""
    return tallies.groupBy("learner_id").agg(*total_aggregates(summed))


def with_totals(learners: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join `totals` on `learner_id`, filling in 0 for learners without events."""
    return learners.join(totals, "learner_id", "left").na.fill(0, totals.columns)


def compute_member_totals(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per member with their group, totals and any additional learner `columns`."""
    return with_totals(
        members(learners, *columns),
        compute_learner_totals(learner_tallies(logs, outcomes)),
    )


def metric_value_columns() -> dict[str, Column]:
    """Map each metric to the total it averages, null for members outside its base population."""
    return {
        "retention": F.when(F.col("launches") > 0, F.col("launches")),
        "engagement": F.when(F.col("events") > 0, F.col("events")),
        "ctr": F.col("clicks"),
        "mastery_rate": F.when(F.col("attempts") > 0, F.col("mastered")),
    }


def report_aggregates() -> list[Column]:
    """Return the report's aggregates over member totals; an empty base population yields 0."""
    means = [
        F.coalesce(F.avg(value), F.lit(0.0)).alias(metric)
        for metric, value in metric_value_columns().items()
    ]
    return [F.count("*").alias("group_size"), *means]


def build_report_from_totals(learners: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the report from precomputed learner `totals`. Rows are unordered."""
    return (
        with_totals(members(learners), totals)
        .groupBy(GROUP_COLUMN)
        .agg(*report_aggregates())
    )


def build_metrics_report(
    learners: DataFrame,
    logs: DataFrame,
    outcomes: DataFrame,
    group: str = GROUP_COLUMN,
    launch: str = LAUNCH_ACTIVITY,
    click: str = CLICK_ACTIVITY,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Build the report with one row per group, unordered. Events from non-members are excluded.

    For another experiment, pass its learner column as `group` and its activity ids as `launch` and
    `click`. Pass an existing `compute_learner_totals` result as `totals` to avoid a log scan.
    """
    if group != GROUP_COLUMN:
        learners = conform_columns(learners, required=[group]).withColumn(
            GROUP_COLUMN, F.col(group)
        )
    if totals is None:
        totals = compute_learner_totals(
            learner_tallies(logs, outcomes, launch=launch, click=click)
        )
    return build_report_from_totals(learners, totals).withColumnRenamed(
        GROUP_COLUMN, group
    )


def combine_metrics(group_sizes: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left join separately computed metrics to the group sizes, filling missing values with 0."""
    return reduce(
        lambda left, right: left.join(right, GROUP_COLUMN, "left"), metrics, group_sizes
    ).na.fill(0)


def merged_label_report(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build the report with case variants of each designed arm merged into one `group_label`."""
    label = display_label(F.col(GROUP_COLUMN)).alias("group_label")
    return (
        compute_member_totals(learners, logs, outcomes)
        .groupBy(label)
        .agg(*report_aggregates())
    )


def deduplicated_report(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Build the report from deduplicated events; `resends` counts the duplicates removed."""
    unique_events = logs.groupBy(*EVENT_KEY_COLUMNS).agg(
        (F.count("*") - 1).alias("resends")
    )
    tallies = learner_tallies(unique_events, outcomes, summed=["resends"])
    totals = with_totals(
        members(learners), compute_learner_totals(tallies, summed=["resends"])
    )
    return totals.groupBy(GROUP_COLUMN).agg(
        *report_aggregates(), F.sum("resends").alias("resends")
    )


def compute_segment_metrics(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute the report's `platform`, `locale`, `both` and `all` breakdowns in one aggregation."""
    totals = compute_member_totals(
        learners, logs, outcomes, "device.platform", "locale"
    )
    grouping_sets = [
        [GROUP_COLUMN, "platform", "locale"],
        [GROUP_COLUMN, "platform"],
        [GROUP_COLUMN, "locale"],
        [GROUP_COLUMN],
    ]
    by_platform = F.grouping("platform") == 0
    by_locale = F.grouping("locale") == 0
    breakdown = (
        F.when(by_platform & by_locale, "both")
        .when(by_platform, "platform")
        .when(by_locale, "locale")
        .otherwise("all")
    )
    segments = totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        breakdown.alias("breakdown"), *report_aggregates()
    )
    return segments.select(
        GROUP_COLUMN,
        "breakdown",
        "platform",
        "locale",
        "group_size",
        *metric_value_columns(),
    )
