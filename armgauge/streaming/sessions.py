"""Streaming sessionization of members' study events, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armgauge.functions.times import utc_date
from armgauge.operators.joins import (
    broadcast_if_small,
    filter_by_keys,
    build_pushdown_filter,
)
from armgauge.operators.learners import members
from armgauge.operators.sessions import daily_sessions, compute_event_spans, merge_spans
from armgauge.sources.scratch import materialize
from armgauge.sources.warehouse import Table, Warehouse
from armgauge.streaming.running import start
from armgauge.terms import GROUP_COLUMN


def sessions_table(warehouse: Warehouse) -> Table:
    """Return the table of member sessions. They are never closed, as late events may extend them.

    `day` is the UTC start date, and `nights` is the number of midnights that the session spans.
    """
    schema = (
        f"learner_id string, {GROUP_COLUMN} string, started_at timestamp, ended_at timestamp, "
        "events bigint, launches bigint, clicks bigint, day date, nights int"
    )
    return warehouse.table(
        "member_sessions", schema, key=["learner_id", "day", "started_at"]
    )


def daily_sessions_table(warehouse: Warehouse) -> Table:
    """Return the table of session counts and durations per group and UTC start date."""
    schema = (
        f"{GROUP_COLUMN} string, day date, sessions bigint, events bigint, "
        "mean_seconds double, longest_seconds double"
    )
    return warehouse.table("daily_sessions", schema, key=[GROUP_COLUMN, "day"])


def track_sessions(
    events: DataFrame,
    learners: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the session tables.

    Each batch is merged with its learners' stored sessions from nearby days. Daily aggregates are
    recomputed only for the old and new start dates of the affected sessions.
    """
    member_groups = members(learners)
    session_table = sessions_table(warehouse)
    daily_table = daily_sessions_table(warehouse)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        spans = member_groups.join(
            broadcast_if_small(materialize(compute_event_spans(batch_df))), "learner_id"
        )
        candidate_sessions = None
        if session_table.exists():
            candidate_sessions = _filter_candidate_sessions(
                session_table.read(), batch_df
            )
            spans = spans.unionByName(candidate_sessions.drop("day", "nights"))
        merged_sessions = _with_day_columns(
            merge_spans(spans, GROUP_COLUMN).drop("session_no")
        )
        changed_sessions = session_table.upsert(
            merged_sessions, label, removed=candidate_sessions
        )
        is_affected_day = build_pushdown_filter("day", changed_sessions.select("day"))
        daily_stats = daily_sessions(session_table.read().filter(is_affected_day))
        daily_table.upsert(
            daily_stats, removed=daily_table.read().filter(is_affected_day)
        )

    writer = events.select("learner_id", "activity_id", "event_time").writeStream
    return start(writer, process_batch, warehouse, "sessions", interval)


def _with_day_columns(sessions: DataFrame) -> DataFrame:
    start_date = utc_date("started_at")
    dated_sessions = sessions.withColumns(
        {"day": start_date, "nights": F.datediff(utc_date("ended_at"), start_date)}
    )
    return dated_sessions.sortWithinPartitions("nights", "day")


def _filter_candidate_sessions(
    stored_sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return all stored sessions that the events could affect, using predicate pushdown.

    Unless it spans multiple midnights, such a session starts at most two days before an event's
    date and at most one day after it.
    """
    event_days = events.select(utc_date("event_time").alias("day")).distinct()
    candidate_days = event_days.select(
        F.explode(F.sequence(F.date_sub("day", 2), F.date_add("day", 1)))
    )
    candidates = stored_sessions.filter(
        build_pushdown_filter("day", candidate_days) | (F.col("nights") > 1)
    )
    return filter_by_keys(candidates, events.select("learner_id"))
