"""Usage metrics for the app's units, lessons and quizzes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.operators.catalogue import explode_activity_slots, get_listed_activities
from armgauge.operators.events import with_known
from armgauge.operators.joins import broadcast_if_small
from armgauge.operators.learners import members
from armgauge.operators.scores import get_best_scores, is_pass, filter_assessment_events
from armgauge.terms import GROUP_COLUMN


def filter_listed_activity_events(
    logs: DataFrame, app_structure: DataFrame
) -> DataFrame:
    """Keep the events for activities that appear in the app's content."""
    return logs.join(
        broadcast_if_small(get_listed_activities(app_structure)), "activity_id", "semi"
    )


def compute_slot_usage(app_structure: DataFrame, logs: DataFrame) -> DataFrame:
    """Return each slot in the content tree with its activity's `events` and `learners` counts."""
    usage = (
        filter_listed_activity_events(logs, app_structure)
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("learner_id").alias("learners"),
        )
    )
    slots = explode_activity_slots(app_structure)
    slot_usage = slots.join(usage, "activity_id", "left").na.fill(
        0, ["events", "learners"]
    )
    return slot_usage.select(*slots.columns, "events", "learners")


def compute_unit_completion(
    learners: DataFrame, logs: DataFrame, app_structure: DataFrame
) -> DataFrame:
    """Count each group's members who started and completed each unit, with their mean progress."""
    unit_activities = (
        with_known(explode_activity_slots(app_structure), "unit_id", "activity_id")
        .select("unit_id", "activity_id")
        .distinct()
        .withColumn("activities", F.count("*").over(Window.partitionBy("unit_id")))
    )
    return (
        filter_listed_activity_events(logs, app_structure)
        .select("learner_id", "activity_id")
        .distinct()
        .join(members(learners), "learner_id")
        .join(broadcast_if_small(unit_activities), "activity_id")
        .groupBy("learner_id", GROUP_COLUMN, "unit_id", "activities")
        .agg(F.count("*").alias("used"))
        .groupBy(GROUP_COLUMN, "unit_id", "activities")
        .agg(
            F.count("*").alias("started"),
            F.count_if(F.col("used") == F.col("activities")).alias("completed"),
            (F.avg("used") / F.col("activities")).alias("mean_progress"),
        )
    )


def get_assessment_results(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the best scores on assessing activities, with `passed` as 1 or 0."""
    best_scores = get_best_scores(filter_assessment_events(logs, outcomes))
    return best_scores.withColumn("passed", is_pass("best_score").cast("int"))


def assessment_item_stats(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute item difficulty and discrimination statistics for each assessing activity.

    `discrimination` is the item-rest correlation between passing the activity and the learner's
    pass rate on their other assessments. It is null unless both have non-zero variance.
    """
    learner_window = Window.partitionBy("learner_id")
    rest_pass_rate = F.try_divide(
        F.sum("passed").over(learner_window) - F.col("passed"),
        F.count("*").over(learner_window) - 1,
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    stddev_product = F.stddev_pop("own") * F.stddev_pop("rest")
    correlation = F.round(F.try_divide(F.covar_pop("own", "rest"), stddev_product), 6)
    return (
        get_assessment_results(logs, outcomes)
        .withColumn("rest", rest_pass_rate)
        .withColumn("own", F.when(F.col("rest").isNotNull(), F.col("passed")))
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("learners"),
            F.avg("passed").alias("pass_share"),
            F.avg("best_score").alias("mean_best"),
            F.when(has_variance("own") & has_variance("rest"), correlation).alias(
                "discrimination"
            ),
        )
    )
