"""Streaming aggregation of hourly activity per experiment arm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armgauge.functions.times import HOUR, time_bucket_start
from armgauge.operators.events import count_events, sum_event_counts, untimely_reason
from armgauge.operators.joins import broadcast_if_small, filter_by_keys
from armgauge.operators.learners import members
from armgauge.session import run_concurrently
from armgauge.sources.schemas import LOGS_SCHEMA
from armgauge.sources.scratch import materialize, release
from armgauge.sources.warehouse import Table, Warehouse
from armgauge.streaming.running import start
from armgauge.terms import GROUP_COLUMN

_COUNTS_SCHEMA = "events bigint, launches bigint, clicks bigint"


def hourly_activity_table(warehouse: Warehouse) -> Table:
    """Return the table of event counts and exact `active_members` per group and UTC hour."""
    schema = f"{GROUP_COLUMN} string, hour_start timestamp, {_COUNTS_SCHEMA}, active_members bigint"
    return warehouse.table("hourly_activity", schema, key=[GROUP_COLUMN, "hour_start"])


def untimely_events_table(warehouse: Warehouse) -> Table:
    """Return the table of events excluded from hourly counts as `undated`, `future` or `late`."""
    return warehouse.table("untimely_events", f"{LOGS_SCHEMA}, reason string")


def monitor_hourly_activity(
    events: DataFrame,
    learners: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the hourly table and quarantine undated, future and late events.

    Each batch appends its counts per member and hour and flags each member's first row in an hour,
    so the affected hours can be recomputed with plain sums. Commit labels include the latest hour
    seen so far. Timely events are at most a day old, so older commits are skipped on read.
    """
    member_groups = members(learners)
    schema = f"learner_id string, hour bigint, {_COUNTS_SCHEMA}, {GROUP_COLUMN} string, is_first boolean"
    member_hours_table = warehouse.table("member_hours", schema)
    quarantine_table = untimely_events_table(warehouse)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        classified_events = batch_df.withColumn("reason", untimely_reason())
        is_timely = F.col("reason").isNull()
        counts = (
            classified_events.filter(is_timely)
            .groupBy("learner_id", time_bucket_start("event_time", HOUR).alias("hour"))
            .agg(*count_events())
        )
        batch_counts, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(counts),
            lambda: quarantine_table.append(
                classified_events.filter(~is_timely), label, merge_by="received_at"
            ),
        )
        min_hour, max_hour = batch_counts.agg(F.min("hour"), F.max("hour")).first()

        def read_affected_hours() -> DataFrame:
            recent_counts = member_hours_table.read(
                lambda commit_label: _parse_latest_hour(commit_label) >= min_hour
            )
            return recent_counts.filter(F.col("hour").between(min_hour, max_hour))

        if min_hour is not None:
            latest_hour = max(
                [max_hour, *map(_parse_latest_hour, member_hours_table.labels())]
            )
            stored_hours = read_affected_hours().select(
                "learner_id", "hour", "is_first"
            )
            existing_keys = filter_by_keys(
                stored_hours.filter("is_first"),
                batch_counts.select("learner_id", "hour"),
            )
            member_hours_table.append(
                member_groups.join(broadcast_if_small(batch_counts), "learner_id")
                .join(existing_keys, ["learner_id", "hour"], "left")
                .withColumn("is_first", F.col("is_first").isNull()),
                f"{label}_{latest_hour}",
                merge_by="hour",
            )
            hourly_activity_table(warehouse).upsert(
                read_affected_hours()
                .groupBy(GROUP_COLUMN, F.timestamp_micros("hour").alias("hour_start"))
                .agg(
                    *sum_event_counts(), F.count_if("is_first").alias("active_members")
                )
            )
        release(batch_counts)

    return start(
        events.writeStream, process_batch, warehouse, "hourly_activity", interval
    )


def _parse_latest_hour(label: str) -> int:
    return int(label.rpartition("_")[2])
