"""Point-in-time arm assignments, derived from the learner table and its change feed.

A learner's *state* is their group while they are a member, and null otherwise. The learner table
provides the initial state, with no start time; each update takes effect at its `changed_at`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.functions.columns import coerce_int
from armgauge.functions.times import time_bucket_start
from armgauge.operators.events import (
    count_events,
    single_event_counts,
    sum_event_counts,
    with_known,
)
from armgauge.operators.joins import split_by_key_skew
from armgauge.operators.learners import is_eligible, members
from armgauge.operators.timeline import Timeline
from armgauge.sources.scratch import materialize
from armgauge.terms import GROUP_COLUMN

# Skewed chunks are pre-aggregated to one row per timestamp, so a stuck clock cannot inflate them.
_CHUNK_WIDTH = timedelta(minutes=15)
_NULL_TIME_CHUNK = -(2**63)


def _build_assignment_history(learners: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one `(learner_id, at, arm)` row per state update; `at` is null for the initial state."""
    arm = F.when(~F.col("deleted") & is_eligible(), F.col(GROUP_COLUMN))
    updated_states = (
        coerce_int(updates, ["selected"])
        .groupBy("learner_id", F.col("changed_at").alias("at"))
        .agg(F.max_by(arm, "update_id").alias("arm"))
    )
    initial_states = with_known(members(learners), "learner_id").withColumnRenamed(
        GROUP_COLUMN, "arm"
    )
    return updated_states.unionByName(initial_states, allowMissingColumns=True)


def assignment_history(learners: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per continuous period a learner spent in a group (SCD type 2).

    Periods are numbered chronologically. `valid_from` is inclusive and `valid_to` is exclusive;
    null means unbounded.
    """
    timeline = Timeline(["learner_id"], "at")
    # Wrap the arm in a struct to distinguish a null arm from a missing previous row.
    states = _build_assignment_history(learners, updates).select(
        "learner_id", "at", F.struct("arm").alias("state")
    )
    changes = materialize(
        timeline.with_previous(materialize(states), "state", "earlier")
        .filter(~F.col("state.arm").eqNullSafe(F.col("earlier.arm")))
        .select("learner_id", "at", "state.arm")
    )
    is_period_start = F.col("arm").isNotNull().cast("int")
    numbered_changes = timeline.with_running_sums(changes, {"periods": is_period_start})
    periods = timeline.reversed().with_previous(
        materialize(numbered_changes), "at", "valid_to"
    )
    return with_known(periods, "arm").select(
        F.col("learner_id").alias("_id"),
        (F.col("periods_before") + 1).cast("int").alias("period_no"),
        F.col("arm").alias(GROUP_COLUMN),
        F.col("at").alias("valid_from"),
        "valid_to",
    )


def activity_by_arm_at_event_time(
    learners: DataFrame, logs: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count events by the learner's `assigned_arm` and their arm at event time.

    A range join would pair every event of a high-volume account with each of its periods. Instead,
    events and states are unioned and sorted within time chunks, and the state is forward-filled.
    Chunks are then aggregated per arm; events before a chunk's first state inherit the latest
    state from earlier chunks.
    """
    states = _build_assignment_history(learners, updates).select(
        "learner_id", "at", F.struct("at", "arm").alias("state")
    )
    events = with_known(logs, "learner_id", "event_time").select(
        "learner_id", F.col("event_time").alias("at"), "activity_id"
    )
    # Pre-aggregating by timestamp costs an extra shuffle, so only do it for skewed chunks.
    chunk = time_bucket_start("at", _CHUNK_WIDTH)
    non_skewed, skewed = split_by_key_skew(events, "learner_id", chunk.alias("chunk"))
    event_counts = non_skewed.select("learner_id", "at", *single_event_counts()).union(
        skewed.groupBy("learner_id", "at").agg(*count_events())
    )
    has_state = F.col("state").isNotNull()
    latest_state = F.last("state", ignorenulls=True)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    # State rows have null `events`, so they sort before events with the same timestamp.
    chunk_window = Window.partitionBy("learner_id", "chunk").orderBy(
        "at", F.asc_nulls_first("events")
    )
    learner_window = Window.partitionBy("learner_id").orderBy("chunk", "last_set_at")
    learner_arm_counts = (
        states.unionByName(event_counts, allowMissingColumns=True)
        .withColumn("chunk", F.coalesce(chunk, F.lit(_NULL_TIME_CHUNK)))
        .withColumn(
            "state", latest_state.over(chunk_window.rowsBetween(*running_frame))
        )
        .groupBy(
            "learner_id",
            "chunk",
            F.col("state.arm").alias("arm"),
            has_state.alias("is_set"),
        )
        .agg(F.max("state.at").alias("last_set_at"), *sum_event_counts())
        .withColumn("state", F.when(F.col("is_set"), F.struct("arm")))
        .withColumn(
            "arm_at_event",
            latest_state.over(learner_window.rowsBetween(*running_frame))["arm"],
        )
        .transform(with_known, "arm_at_event", "events")
        .groupBy("learner_id", "arm_at_event")
        .agg(*sum_event_counts())
    )
    return (
        learner_arm_counts.join(members(learners), "learner_id", "left")
        .groupBy(F.col(GROUP_COLUMN).alias("assigned_arm"), "arm_at_event")
        .agg(F.count("*").alias("learners"), *sum_event_counts())
    )
