"""Streaming deduplication of redelivered events.

A duplicate can arrive arbitrarily late, so every event must be tracked indefinitely. Streaming
state would grow larger than the log itself, and all duplicates of an event would be shuffled to one
task. Instead, each batch is deduplicated and anti-joined against the output table before appending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armgauge.functions.times import utc_epoch_day
from armgauge.operators.events import deduplicate_events
from armgauge.operators.joins import filter_by_keys, build_pushdown_filter
from armgauge.sources.schemas import EVENTS_SCHEMA
from armgauge.sources.warehouse import Table, Warehouse
from armgauge.streaming.running import start
from armgauge.terms import EVENT_KEY_COLUMNS


def _clean_logs_table(warehouse: Warehouse) -> Table:
    return warehouse.table("clean_logs", f"{EVENTS_SCHEMA}, day bigint")


def clean_logs(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated events stored so far."""
    return _clean_logs_table(warehouse).read().drop("day")


def dedupe_logs(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each event to `clean_logs` exactly once, however late its duplicates arrive."""
    table = _clean_logs_table(warehouse)
    day = utc_epoch_day("event_time").alias("day")
    event_hash = F.xxhash64("log_id", "learner_id", "event_time").alias("stamp")

    def append_new_events(batch_df: DataFrame, label: str) -> None:
        new_events = deduplicate_events(batch_df)
        if table.exists():
            # Push down the day filter and prefilter by hash so only likely duplicates are shuffled.
            same_day_events = table.read().filter(
                build_pushdown_filter("day", batch_df.select(day))
            )
            candidates = filter_by_keys(
                same_day_events.select("*", event_hash), batch_df.select(event_hash)
            )
            new_events = new_events.join(
                candidates,
                [new_events[c].eqNullSafe(candidates[c]) for c in EVENT_KEY_COLUMNS],
                "anti",
            )
        table.append(
            new_events.select("*", day).sortWithinPartitions("day"),
            label,
            merge_by="day",
        )

    writer = events.select(*EVENT_KEY_COLUMNS).writeStream
    return start(writer, append_new_events, warehouse, "dedupe_logs", interval)
