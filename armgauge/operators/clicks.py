"""Recommendation click metrics: top items, diversity and follow-through."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.functions.json_text import string_content
from armgauge.functions.times import to_micros, time_bucket_start
from armgauge.operators.catalogue import get_listed_activities
from armgauge.operators.events import filter_activity, with_known
from armgauge.operators.joins import broadcast_if_small, top_n_per_group
from armgauge.operators.learners import members
from armgauge.operators.scores import is_pass, with_score
from armgauge.terms import CLICK_ACTIVITY, GROUP_COLUMN

FOLLOW_UP_WINDOW = timedelta(minutes=30)


def get_item_clicks(logs: DataFrame) -> DataFrame:
    """Return the clicks whose value is a non-empty string, extracted as `item_id`."""
    clicks = filter_activity(with_known(logs, "learner_id", "value"), CLICK_ACTIVITY)
    return clicks.withColumn("item_id", string_content(F.col("value"))).filter(
        "item_id != ''"
    )


def _aggregate_item_clicks(learners: DataFrame, clicks: DataFrame) -> DataFrame:
    return (
        clicks.groupBy("learner_id", "item_id")
        .count()
        .join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN, "item_id")
        .agg(F.count("*").alias("clickers"), F.sum("count").alias("clicks"))
    )


def get_top_recommended_items(
    learners: DataFrame, logs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each group's top items, ranked by the number of members who clicked them."""
    sort_order = [F.desc("clickers"), F.desc("clicks"), "item_id"]
    top_items = top_n_per_group(
        _aggregate_item_clicks(learners, get_item_clicks(logs)),
        [GROUP_COLUMN],
        sort_order,
        limit,
    )
    return top_items.select(GROUP_COLUMN, "place", "item_id", "clickers", "clicks")


def compute_recommendation_diversity(
    learners: DataFrame, logs: DataFrame, app_structure: DataFrame
) -> DataFrame:
    """Compute the diversity of each group's clicks over the listed activities; `entropy` is in bits."""
    listed_items = get_listed_activities(app_structure).withColumnRenamed(
        "activity_id", "item_id"
    )
    share = F.col("share")
    return (
        _aggregate_item_clicks(
            learners,
            get_item_clicks(logs).join(broadcast_if_small(listed_items), "item_id"),
        )
        .withColumn(
            "share",
            F.col("clicks") / F.sum("clicks").over(Window.partitionBy(GROUP_COLUMN)),
        )
        .groupBy(GROUP_COLUMN)
        .agg(
            F.sum("clicks").alias("clicks"),
            F.count("*").alias("distinct_items"),
            (F.count("*") / listed_items.select(F.count("*")).scalar()).alias(
                "coverage"
            ),
            F.max(share).alias("top_share"),
            F.sum(-share * F.log2(share)).alias("entropy"),
        )
    )


def click_follow_through(
    learners: DataFrame, logs: DataFrame, window: timedelta = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Count each group's clicks followed by a use, and by a pass, of the item within `window`.

    With time buckets of width `window`, a click is followed if and only if the last use in its own
    bucket is at or after it, or the first use in the next bucket is within the window. Each click
    therefore joins to at most two aggregate rows instead of all the learner's uses of the item.
    """
    window_micros = to_micros(window)
    join_keys = ["learner_id", "item_id", "slot"]
    event_micros, bucket = F.col("at"), F.col("slot")
    bucketed_events = with_known(
        logs, "learner_id", "activity_id", "event_time"
    ).withColumns(
        {
            "at": F.unix_micros("event_time"),
            "slot": time_bucket_start("event_time", window),
        }
    )
    usage_bounds = (
        with_score(bucketed_events)
        .withColumnRenamed("activity_id", "item_id")
        .groupBy(join_keys)
        .agg(
            F.min(event_micros).alias("first_use"),
            F.max(event_micros).alias("last_use"),
            F.min(F.when(is_pass(), event_micros)).alias("first_pass"),
            F.max(F.when(is_pass(), event_micros)).alias("last_pass"),
        )
    )

    def occurs_within_window(action: str) -> Column:
        first_time = F.col(f"first_{action}")
        last_time = F.col(f"last_{action}")
        return F.bool_or(
            (last_time >= event_micros) & (first_time <= event_micros + window_micros)
        )

    def count_clicks_if(flag_col: str) -> Column:
        return F.sum(F.when(F.col(flag_col), F.col("count")).otherwise(0)).alias(
            flag_col
        )

    return (
        get_item_clicks(bucketed_events)
        .groupBy(*join_keys, "at")
        .count()
        .withColumn("slot", F.explode(F.array(bucket, bucket + window_micros)))
        .join(usage_bounds, join_keys, "left")
        .groupBy("learner_id", "item_id", "at", "count")
        .agg(
            occurs_within_window("use").alias("followed"),
            occurs_within_window("pass").alias("passed"),
        )
        .groupBy("learner_id")
        .agg(
            F.sum("count").alias("clicks"),
            count_clicks_if("followed"),
            count_clicks_if("passed"),
        )
        .join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in ("clicks", "followed", "passed")))
        .withColumn("follow_rate", F.col("followed") / F.col("clicks"))
    )
