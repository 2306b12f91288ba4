"""Flatten the manually maintained learning outcome catalogue and the app's content tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.functions.labels import list_entries
from armgauge.sources.schemas import OUTCOME_ID_HEADERS, conform_outcomes

# Sentinel values the catalogue uses for an outcome with no parent.
NO_PARENT_VALUES = ("", "-")


def resolve_outcome_id(outcomes: DataFrame) -> DataFrame:
    """Coalesce the three id columns into `outcome_id`, taking the first non-empty value untrimmed.

    Rows without any id get the empty string and are therefore treated as a single outcome.
    """
    primary_col, *fallback_cols = id_cols = list(OUTCOME_ID_HEADERS.values())
    non_empty_ids = [F.when(F.col(name) != "", F.col(name)) for name in id_cols]
    return (
        conform_outcomes(outcomes)
        .withColumn(primary_col, F.coalesce(*non_empty_ids, F.lit("")))
        .drop(*fallback_cols)
    )


def explode_activities(outcomes: DataFrame, column: str = "assesses") -> DataFrame:
    """Explode the list in `column` into `(outcome_id, activity_id)` rows, keeping duplicates."""
    entries = F.explode(list_entries(F.col(column))).alias("activity_id")
    return resolve_outcome_id(outcomes).select("outcome_id", entries)


def get_assessment_pairs(outcomes: DataFrame) -> DataFrame:
    """Return the distinct pairs of an outcome and an activity that assesses it."""
    return explode_activities(outcomes).distinct()


def get_assessing_activities(outcomes: DataFrame) -> DataFrame:
    """Return the distinct activities that assess at least one outcome."""
    return explode_activities(outcomes).select("activity_id").distinct()


def get_assessed_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the distinct outcomes assessed by at least one activity."""
    return explode_activities(outcomes).select("outcome_id").distinct()


def get_outcome_ids(outcomes: DataFrame) -> DataFrame:
    """Return the distinct outcome ids defined in the catalogue."""
    return resolve_outcome_id(outcomes).select("outcome_id").distinct()


def collect_activities_by_outcome(outcomes: DataFrame) -> DataFrame:
    """Collect each assessed outcome's assessing activities into a sorted `activities` array."""
    sorted_activities = F.sort_array(F.collect_list("activity_id")).alias("activities")
    return explode_activities(outcomes).groupBy("outcome_id").agg(sorted_activities)


def get_parent_links(outcomes: DataFrame) -> DataFrame:
    """Return the distinct `(outcome_id, parent)` pairs; the parent may not be in the catalogue."""
    child_outcomes = resolve_outcome_id(outcomes).filter(
        ~F.col("parent").isin(*NO_PARENT_VALUES)
    )
    return child_outcomes.select("outcome_id", "parent").distinct()


def explode_activity_slots(app_structure: DataFrame) -> DataFrame:
    """Return one row per activity entry in each topic, with 1-based topic and activity positions."""
    topics = app_structure.select(
        "unit_id", F.posexplode("topics").alias("topic_at", "topic")
    )
    slots = topics.select(
        "*", F.posexplode("topic.activities").alias("activity_at", "activity")
    )
    return slots.select(
        "unit_id",
        (F.col("topic_at") + 1).alias("topic_no"),
        "topic.topic_id",
        (F.col("activity_at") + 1).alias("activity_no"),
        "activity.activity_id",
        "activity.kind",
        "activity.minutes",
    )


def get_listed_activities(app_structure: DataFrame) -> DataFrame:
    """Return the distinct activities that appear anywhere in the app's content."""
    return (
        explode_activity_slots(app_structure).select("activity_id").dropna().distinct()
    )
