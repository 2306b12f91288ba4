"""Mastery metrics. One pass on any activity that assesses an outcome masters it permanently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.operators.catalogue import (
    get_assessed_outcomes,
    get_assessment_pairs,
    explode_activities,
    resolve_outcome_id,
)
from armgauge.operators.events import with_known
from armgauge.operators.joins import (
    broadcast_if_small,
    cross_join_groups,
    is_broadcastable,
    salted_join,
)
from armgauge.operators.learners import group_size, members
from armgauge.operators.scores import attempts, is_pass, filter_assessment_events
from armgauge.sources.scratch import materialize
from armgauge.terms import GROUP_COLUMN


def per_outcome(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per event and `outcome_id` that its activity assesses."""
    return events.join(
        broadcast_if_small(get_assessment_pairs(outcomes)), "activity_id"
    )


def get_passed_assessments(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per passing attempt and `outcome_id` that its activity assesses."""
    return attempts(per_outcome(logs, outcomes)).filter(is_pass())


def get_mastered_outcomes(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the distinct `(learner_id, outcome_id)` pairs for mastered outcomes."""
    return (
        get_passed_assessments(logs, outcomes)
        .select("learner_id", "outcome_id")
        .distinct()
    )


def join_passes_to_outcomes(scored_events: DataFrame, links: DataFrame) -> DataFrame:
    """Left join passing events to `links` on activity; other events are kept with nulls.

    Links of unknown size are materialized to measure them. If they are too large to broadcast,
    only the passing events are shuffled, and skewed activities are salted.
    """
    join_key = "passed_activity"
    keyed = scored_events.withColumn(join_key, F.when(is_pass(), F.col("activity_id")))
    links = links.withColumnRenamed("activity_id", join_key)
    if is_broadcastable(links) or is_broadcastable(links := materialize(links)):
        return keyed.join(F.broadcast(links), join_key, "left")
    joined_passes = salted_join(with_known(keyed, join_key), links, join_key, "left")
    return joined_passes.unionByName(
        keyed.filter(F.col(join_key).isNull()), allowMissingColumns=True
    )


def compute_learner_mastery(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the outcomes mastered by each learner with an attempt; the count may be 0."""
    mastery_score = F.count_distinct("outcome_id").alias("mastery_score")
    return (
        join_passes_to_outcomes(attempts(logs), get_assessment_pairs(outcomes))
        .groupBy("learner_id")
        .agg(mastery_score)
    )


def mastery_rate(
    logs: DataFrame, learners: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Average outcomes mastered per member with an attempt, omitting groups with no attempts."""
    scored_members = compute_learner_mastery(logs, outcomes).join(
        members(learners), "learner_id"
    )
    return scored_members.groupBy(GROUP_COLUMN).agg(
        F.count("*").alias("scored_members"),
        F.sum("mastery_score").alias("mastered"),
        F.avg("mastery_score").alias("mastery_rate"),
    )


def count_masters_per_outcome(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return catalogue rows with their resolved id and how many learners mastered it (`masters`)."""
    learner_count = F.count("*").alias("masters")
    counts = (
        get_mastered_outcomes(logs, outcomes).groupBy("outcome_id").agg(learner_count)
    )
    return (
        resolve_outcome_id(outcomes)
        .join(counts, "outcome_id", "left")
        .na.fill(0, "masters")
    )


def count_assessment_attempts(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count `attempts` and `passes` for each entry in the outcomes' assessing activity lists."""
    counts = (
        attempts(filter_assessment_events(logs, outcomes))
        .groupBy("activity_id")
        .agg(F.count("*").alias("attempts"), F.count_if(is_pass()).alias("passes"))
    )
    entries = (
        explode_activities(outcomes).join(counts, "activity_id", "left").na.fill(0)
    )
    return entries.select("outcome_id", "activity_id", "attempts", "passes")


def compute_outcome_mastery_by_group(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count the members of each group who attempted and who mastered each assessed outcome."""
    member_counts = (
        attempts(per_outcome(logs, outcomes))
        .groupBy("learner_id", "outcome_id")
        .agg(F.bool_or(is_pass()).alias("passed"))
        .join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN, "outcome_id")
        .agg(F.count("*").alias("attempted"), F.count_if("passed").alias("mastered"))
    )
    return (
        cross_join_groups(
            group_size(learners).select(GROUP_COLUMN), get_assessed_outcomes(outcomes)
        )
        .join(member_counts, [GROUP_COLUMN, "outcome_id"], "left")
        .na.fill(0)
        .withColumn("share", F.try_divide("mastered", "attempted"))
    )


def compute_catalogue_change_impact(
    learners: DataFrame,
    logs: DataFrame,
    old_outcomes: DataFrame,
    new_outcomes: DataFrame,
) -> DataFrame:
    """Compute the mastery that each group would gain and lose under a new catalogue version.

    Both versions are evaluated in a single pass over the log.
    """
    old_links = explode_activities(old_outcomes).withColumn("is_new", F.lit(False))
    new_links = explode_activities(new_outcomes).withColumn("is_new", F.lit(True))
    mastered_in_old = F.col("old")
    mastered_in_new = F.col("new")
    per_learner = (
        join_passes_to_outcomes(attempts(logs), old_links.union(new_links).distinct())
        .groupBy("learner_id", "outcome_id")
        .agg(F.bool_or(~F.col("is_new")).alias("old"), F.bool_or("is_new").alias("new"))
        .groupBy("learner_id")
        .agg(
            F.count_if(mastered_in_new & ~mastered_in_old).alias("gained"),
            F.count_if(mastered_in_old & ~mastered_in_new).alias("lost"),
            F.count_if(mastered_in_old).alias("old_mastered"),
            F.count_if(mastered_in_new).alias("new_mastered"),
        )
    )
    return (
        per_learner.join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN)
        .agg(
            F.count("*").alias("scored_members"),
            F.count_if(F.col("gained") + F.col("lost") > 0).alias("members_changed"),
            F.sum("gained").alias("gained"),
            F.sum("lost").alias("lost"),
            F.avg("old_mastered").alias("old_rate"),
            F.avg("new_mastered").alias("new_rate"),
        )
    )
