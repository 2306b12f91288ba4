"""Last-touch attribution of clicks to recommendation impressions.

A click is attributed to the latest impression for the same learner and item in the 30 minutes up
to and including the click time. The smallest `impression_id` breaks ties; null keys never match.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.functions.times import to_micros, time_bucket_start
from armgauge.operators.clicks import get_item_clicks
from armgauge.operators.events import (
    filter_activity,
    count_events_per_learner,
    with_known,
)
from armgauge.operators.joins import split_by_key_skew
from armgauge.operators.learners import members
from armgauge.sources.scratch import materialize
from armgauge.terms import CLICK_ACTIVITY, GROUP_COLUMN

ATTRIBUTION_WINDOW = timedelta(minutes=30)
CLICK_KEY = ["learner_id", "item_id", "event_time"]


def credit_clicks(
    clicks: DataFrame,
    impressions: DataFrame,
    window: timedelta = ATTRIBUTION_WINDOW,
    details: Sequence[str] = ("position",),
) -> DataFrame:
    """Return the attributed `impression_id` and `details` for each distinct `CLICK_KEY` with a match.

    A range join would pair every click of a high-volume account with each of its impressions.
    Instead, both are unioned and sorted within time buckets of width `window`, and each click takes
    the latest impression at or before it from its own bucket or the previous one.
    """
    window_micros = to_micros(window)
    bucket = F.col("slot")
    bucketed_impressions = (
        with_known(impressions, "learner_id", "item_id", "shown_at")
        .withColumn("slot", time_bucket_start("shown_at", window))
        .select("learner_id", bucket, "shown_at", "item_id", "impression_id", *details)
    )
    bucketed_clicks = (
        with_known(clicks, *CLICK_KEY)
        .withColumn("slot", time_bucket_start("event_time", window))
        .select(
            *CLICK_KEY, F.explode(F.array(bucket, bucket - window_micros)).alias("slot")
        )
    )
    combined = bucketed_impressions.unionByName(
        bucketed_clicks, allowMissingColumns=True
    )
    non_skewed, skewed = split_by_key_skew(combined, "learner_id", "slot")
    impression = F.struct(
        "shown_at", F.bitwise_not("impression_id").alias("reversed_id"), *details
    )
    timestamp = F.coalesce("shown_at", "event_time")
    running_window = Window.partitionBy("learner_id", "item_id", bucket).orderBy(
        timestamp
    )
    latest_impression = F.max(F.when(F.col("shown_at").isNotNull(), impression)).over(
        running_window
    )
    # Items from the same screen compress well when shuffled together. Duplicates don't affect
    # attribution, so only skewed buckets get a second shuffle, to deduplicate and partition by item.
    return (
        non_skewed.repartition("learner_id", bucket)
        .withColumn("latest", latest_impression)
        .union(skewed.distinct().withColumn("latest", latest_impression))
        .filter(
            F.unix_micros("event_time") - F.unix_micros("latest.shown_at")
            <= window_micros
        )
        .groupBy(*CLICK_KEY)
        .agg(F.max("latest").alias("credited"))
        .select(*CLICK_KEY, "credited.*")
        .select(
            *CLICK_KEY, F.bitwise_not("reversed_id").alias("impression_id"), *details
        )
    )


def count_impressions(logs: DataFrame, impressions: DataFrame, *by: str) -> DataFrame:
    """Count `impressions` and `clicked_impressions` per learner, optionally `by` item or position."""

    def count_distinct_impressions(df: DataFrame, output_col: str) -> DataFrame:
        deduplicated = (
            with_known(df, "learner_id")
            .select("impression_id", "learner_id", *by)
            .distinct()
        )
        return deduplicated.groupBy("learner_id", *by).agg(
            F.count("*").alias(output_col)
        )

    details = [name for name in by if name not in CLICK_KEY]
    attributed_clicks = credit_clicks(
        get_item_clicks(logs), impressions, details=details
    )
    clicked_counts = count_distinct_impressions(
        attributed_clicks, "clicked_impressions"
    )
    impression_counts = count_distinct_impressions(impressions, "impressions")
    return impression_counts.join(clicked_counts, ["learner_id", *by], "left").na.fill(
        0, "clicked_impressions"
    )


def true_click_through_rate(
    learners: DataFrame, logs: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Compute each group's clicks per impression and the share of its impressions that were clicked."""
    count_columns = ("impressions", "clicks", "clicked_impressions")
    clicks = materialize(
        filter_activity(logs, CLICK_ACTIVITY).select(
            "learner_id", "activity_id", "value", "event_time"
        )
    )
    group_totals = (
        members(learners)
        .join(count_impressions(clicks, impressions), "learner_id", "left")
        .join(count_events_per_learner(clicks, CLICK_ACTIVITY), "learner_id", "left")
        .groupBy(GROUP_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return group_totals.select(
        GROUP_COLUMN,
        "impressions",
        "clicks",
        F.try_divide("clicks", "impressions").alias("true_ctr"),
        "clicked_impressions",
        F.try_divide("clicked_impressions", "impressions").alias("clicked_share"),
    ).na.fill(0)
