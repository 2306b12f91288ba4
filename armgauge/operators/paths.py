"""Analysis of members' activity sequences and how they relate to pass rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.operators.catalogue import explode_activities
from armgauge.operators.events import with_known
from armgauge.operators.joins import broadcast_if_small, top_n_per_group
from armgauge.operators.learners import members
from armgauge.operators.scores import (
    attempts,
    is_pass,
    filter_assessment_events,
    with_score,
)
from armgauge.operators.timeline import Timeline
from armgauge.terms import EVENT_KEY_COLUMNS, GROUP_COLUMN


def activity_transitions(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Count transitions between consecutive activities per group, ignoring duplicate events.

    `share` is the pair's fraction of the group's transitions out of `from_activity`.
    """
    valid_events = with_known(logs, "learner_id", "activity_id", "event_time")
    # Duplicates sort adjacently, so one sort also detects them. The last tiebreaker spreads them out.
    tiebreakers = {"content": F.xxhash64("value"), "source": F.spark_partition_id()}
    dedup_keys = ["event_time", "log_id", "activity_id", "content"]
    events = valid_events.withColumns(tiebreakers).select(
        "learner_id", *dedup_keys, "source"
    )
    timeline = Timeline(["learner_id"], "event_time", [*dedup_keys[1:], "source"])
    event_pairs = timeline.with_previous(
        events, F.struct(*dedup_keys), "last", members(learners)
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy(GROUP_COLUMN, "from_activity")
    )
    return (
        event_pairs.filter(F.col("last") != F.struct(*dedup_keys))
        .withColumn("from_activity", F.col("last.activity_id"))
        .groupBy(
            GROUP_COLUMN, "from_activity", F.col("activity_id").alias("to_activity")
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", F.col("transitions") / total_outgoing)
    )


def learning_curve(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame, last_attempt_no: int = 5
) -> DataFrame:
    """Compute each group's assessment pass rate by attempt number.

    The `last_attempt_no` bucket also includes all later attempts. These do not need to be ranked:
    their counts are derived by subtracting the earlier attempts from the total.
    """
    assessment_events = filter_assessment_events(
        with_known(logs, "event_time"), outcomes
    )
    unique_attempts = (
        attempts(assessment_events).select(*EVENT_KEY_COLUMNS, "score").distinct()
    )
    early_attempts = top_n_per_group(
        unique_attempts,
        ["learner_id", "activity_id"],
        ["event_time", "log_id", "score"],
        last_attempt_no - 1,
    )
    weights = F.create_map("place", F.lit(1), F.lit(last_attempt_no), F.lit(-1))
    adjustments = early_attempts.select(
        "learner_id", "score", F.explode(weights).alias("attempt_no", "weight")
    )
    all_attempts = unique_attempts.select(
        "learner_id", "score", F.lit(last_attempt_no), F.lit(1)
    )
    return (
        adjustments.union(all_attempts)
        .groupBy("learner_id", "attempt_no")
        .agg(
            F.sum("weight").alias("attempts"),
            F.sum(F.col("weight") * is_pass().cast("int")).alias("passes"),
        )
        .join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN, "attempt_no")
        .agg(F.sum("attempts").alias("attempts"), F.sum("passes").alias("passes"))
        .filter(F.col("attempts") > 0)
        .withColumn("pass_share", F.col("passes") / F.col("attempts"))
    )


def promotion_effect(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute each outcome's first-attempt pass rate, split by prior use of content promoting it."""
    assessing = explode_activities(outcomes, "assesses").withColumn(
        "assesses", F.lit(True)
    )
    promoting = explode_activities(outcomes, "promotes").withColumn(
        "assesses", F.lit(False)
    )
    links = broadcast_if_small(assessing.union(promoting).distinct())
    event_time = F.col("event_time")
    is_assessment = F.col("assesses")
    first_attempts = (
        with_score(
            with_known(logs, "learner_id", "event_time").join(links, "activity_id")
        )
        .groupBy("learner_id", "outcome_id")
        .agg(
            F.min(F.when(is_assessment & F.col("score").isNotNull(), event_time)).alias(
                "tried_at"
            ),
            F.min(F.when(is_assessment & is_pass(), event_time)).alias("passed_at"),
            F.min(F.when(~is_assessment, event_time)).alias("promoted_at"),
        )
    )
    is_prepared = F.coalesce(F.col("promoted_at") < F.col("tried_at"), F.lit(False))
    return (
        with_known(first_attempts, "tried_at")
        .join(members(learners), "learner_id")
        .groupBy("outcome_id", is_prepared.alias("prepared"))
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("passed_at") == F.col("tried_at")).alias("passed"),
        )
        .withColumn("pass_share", F.col("passed") / F.col("members"))
    )
