"""Sessionization: group each learner's events into sessions with a 30-minute inactivity gap.

Events in the same 30-minute time bucket always belong to the same session, so each bucket is first
pre-aggregated into a *span*. A learner has at most 48 spans per day regardless of event volume, and
only spans are sorted per learner.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.functions.times import to_micros, time_bucket_start, utc_date
from armgauge.operators.events import count_events, sum_event_counts, with_known
from armgauge.terms import GROUP_COLUMN

SESSION_GAP = timedelta(minutes=30)


def compute_event_spans(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate timestamped events into start time, end time and counts per learner and bucket."""
    return (
        with_known(logs, "learner_id", "event_time")
        .groupBy("learner_id", time_bucket_start("event_time", gap).alias("slot"))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            *count_events(),
        )
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, *passthrough_cols: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge spans that overlap or are at most `gap` apart into numbered sessions.

    A session is itself a span, so new events can be merged with stored sessions. The values of
    `passthrough_cols` must be constant across a learner's spans.
    """
    learner_window = Window.partitionBy("learner_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        learner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(max_previous_end)
    return (
        spans.withColumn("opens", F.coalesce(idle_micros > to_micros(gap), F.lit(True)))
        .withColumn("session_no", F.count_if("opens").over(learner_window).cast("int"))
        .groupBy("learner_id", *passthrough_cols, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_event_counts(),
        )
    )


def learner_sessions(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per learner ID and session, numbered chronologically from 1."""
    return merge_spans(compute_event_spans(logs, gap), gap=gap)


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, event count and duration by group and UTC start date."""
    duration_seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    return sessions.groupBy(GROUP_COLUMN, utc_date("started_at").alias("day")).agg(
        F.count("*").alias("sessions"),
        F.sum("events").alias("events"),
        F.avg(duration_seconds).alias("mean_seconds"),
        F.max(duration_seconds).alias("longest_seconds"),
    )
