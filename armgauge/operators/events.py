"""Event counts and the three metrics derived solely from them: retention, engagement and CTR.

Every log row counts as an event, including duplicates. Each metric has its own denominator, and
none is a percentage: all can exceed 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions.times import DAY, to_micros
from armgauge.operators.learners import members
from armgauge.sources.schemas import conform_logs
from armgauge.terms import (
    CLICK_ACTIVITY,
    EVENT_COUNT_COLUMNS,
    EVENT_KEY_COLUMNS,
    GROUP_COLUMN,
    LAUNCH_ACTIVITY,
)


def count_events() -> list[Column]:
    """Return aggregate expressions that count log rows as `events`, `launches` and `clicks`."""
    activity = F.col("activity_id")
    return [
        F.count("*").alias("events"),
        F.count_if(activity == LAUNCH_ACTIVITY).alias("launches"),
        F.count_if(activity == CLICK_ACTIVITY).alias("clicks"),
    ]


def single_event_counts() -> list[Column]:
    """Return the row-level equivalents of `count_events`, which need no aggregation."""
    activity = F.col("activity_id")
    return [
        F.lit(1).cast("long").alias("events"),
        activity.eqNullSafe(LAUNCH_ACTIVITY).cast("long").alias("launches"),
        activity.eqNullSafe(CLICK_ACTIVITY).cast("long").alias("clicks"),
    ]


def sum_event_counts() -> list[Column]:
    """Return aggregate expressions that sum the columns produced by `count_events`."""
    return [F.sum(name).alias(name) for name in EVENT_COUNT_COLUMNS]


def with_known(rows: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any named column; unlike `dropna`, this allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in names))


def filter_activity(logs: DataFrame, activity: str) -> DataFrame:
    """Keep the events whose `activity_id` exactly matches `activity`."""
    return logs.filter(F.col("activity_id") == activity)


def untimely_reason() -> Column:
    """Return `undated`, `future` or `late`, or null for a *timely* event (received within a day)."""
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (
        F.when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay > to_micros(DAY), "late")
    )


def deduplicate_events(logs: DataFrame) -> DataFrame:
    """Deduplicate resent events, returning only the event key columns."""
    return logs.select(*EVENT_KEY_COLUMNS).distinct()


def count_events_per_learner(logs: DataFrame, activity: str | None = None) -> DataFrame:
    """Count events, launches and clicks per learner id, optionally filtered to one `activity`."""
    events = with_known(conform_logs(logs), "learner_id")
    if activity is not None:
        events = filter_activity(events, activity)
    return events.groupBy("learner_id").agg(*count_events())


def retention(
    logs: DataFrame, learners: DataFrame, activity: str = LAUNCH_ACTIVITY
) -> DataFrame:
    """Compute each group's mean launches per member who launched, omitting groups with none."""
    launchers = count_events_per_learner(logs, activity).join(
        members(learners), "learner_id"
    )
    return launchers.groupBy(GROUP_COLUMN).agg(
        F.count("*").alias("launchers"),
        F.sum("events").alias("launches"),
        F.avg("events").alias("retention"),
    )


def engagement(logs: DataFrame, learners: DataFrame) -> DataFrame:
    """Compute each group's mean events per member with any event, omitting groups with none."""
    active_members = count_events_per_learner(logs).join(
        members(learners), "learner_id"
    )
    return active_members.groupBy(GROUP_COLUMN).agg(
        F.count("*").alias("active_members"),
        F.sum("events").alias("events"),
        F.avg("events").alias("engagement"),
    )


def aggregate_recommendation_clicks(
    logs: DataFrame, learners: DataFrame, activity: str = CLICK_ACTIVITY
) -> DataFrame:
    """Compute each group's size, number of members who clicked, total clicks and clicks per member."""
    member_clicks = members(learners).join(
        count_events_per_learner(logs, activity), "learner_id", "left"
    )
    return ctr(
        member_clicks.groupBy(GROUP_COLUMN).agg(
            F.count("*").alias("group_size"),
            F.count("events").alias("clickers"),
            F.coalesce(F.sum("events"), F.lit(0)).alias("ctr_clicks"),
        )
    )


def ctr(metrics: DataFrame) -> DataFrame:
    """Add `ctr`: `ctr_clicks` per group member, including members who never clicked."""
    return metrics.withColumn("ctr", F.col("ctr_clicks") / F.col("group_size"))
