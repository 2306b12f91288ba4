"""Streaming attribution of clicks to impressions, with arbitrarily late data on either side.

A stream-stream join without a watermark would keep every impression in state. Instead, both sides
are stored in tables sorted by day, and each batch looks up only its own learners, items and days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armgauge.functions.json_text import string_content
from armgauge.functions.times import utc_epoch_day
from armgauge.operators.attribution import CLICK_KEY, credit_clicks
from armgauge.operators.events import deduplicate_events, filter_activity, with_known
from armgauge.operators.joins import filter_by_keys, build_pushdown_filter
from armgauge.sources.schemas import IMPRESSIONS_SCHEMA
from armgauge.sources.scratch import materialize
from armgauge.sources.warehouse import Table, Warehouse
from armgauge.streaming.running import start
from armgauge.terms import CLICK_ACTIVITY, EVENT_KEY_COLUMNS


def _attribution_table(warehouse: Warehouse) -> Table:
    schema = (
        "click struct<log_id: bigint, learner_id: string, activity_id: string, value: string, "
        "event_time: timestamp>, day bigint, item_id string, impression_id bigint, position int"
    )
    return warehouse.table("click_attribution", schema, key=["click", "day"])


def read_attributed_clicks(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored click, with its item and attributed impression, if any."""
    click_columns = (f"click.{name}" for name in ("log_id", "learner_id", "event_time"))
    attributions = _attribution_table(warehouse).read()
    return attributions.select(*click_columns, "item_id", "impression_id", "position")


def attribute_clicks(
    events: DataFrame,
    impressions: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Attribute new clicks, and re-attribute stored clicks that a late impression may affect."""
    attribution_table = _attribution_table(warehouse)
    impressions_table = warehouse.table(
        "shown_items", f"{IMPRESSIONS_SCHEMA}, day bigint"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_impressions = with_known(
            batch_df.select("impression.*"), "learner_id", "item_id", "shown_at"
        )
        new_impressions = impressions_table.append(
            _sort_by_day(valid_impressions, "shown_at"), label, merge_by="day"
        )
        clicks = _select_click_fields(batch_df)
        if attribution_table.exists():
            clicks = clicks.union(
                _select_click_fields(
                    _filter_candidate_rows(
                        attribution_table.read(), new_impressions, +1
                    )
                )
            )
        item_id = F.nullif(string_content(F.col("value")), F.lit(""))
        clicks = deduplicate_events(clicks).withColumn("item_id", item_id)
        clicks = materialize(clicks.withColumn("day", utc_epoch_day("event_time")))
        attributions = credit_clicks(
            clicks, _filter_candidate_rows(impressions_table.read(), clicks, -1)
        )
        attributed_clicks = clicks.join(
            attributions, CLICK_KEY, "left"
        ).sortWithinPartitions("day")
        attribution_table.upsert(
            attributed_clicks.withColumn("click", F.struct(*EVENT_KEY_COLUMNS)), label
        )

    combined_stream = filter_activity(events, CLICK_ACTIVITY).select(
        F.struct(*EVENT_KEY_COLUMNS).alias("click")
    )
    combined_stream = combined_stream.unionByName(
        impressions.select(F.struct("*").alias("impression")), True
    )
    return start(
        combined_stream.writeStream,
        process_batch,
        warehouse,
        "click_attribution",
        interval,
    )


def _select_click_fields(df: DataFrame) -> DataFrame:
    return with_known(df, "click").select("click.*")


def _sort_by_day(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn("day", utc_epoch_day(timestamp_column)).sortWithinPartitions(
        "day"
    )


def _filter_candidate_rows(
    stored_df: DataFrame, new_df: DataFrame, day_offset: int
) -> DataFrame:
    """Return a superset of the stored rows that match a new row on learner, item and day.

    A stored row matches on the new row's `day` or on `day + day_offset`.
    """
    days = new_df.select(F.explode(F.array("day", F.col("day") + day_offset)))
    if "click" in stored_df.columns:
        stored_df = stored_df.withColumn("learner_id", F.col("click.learner_id"))
    return filter_by_keys(
        stored_df.filter(build_pushdown_filter("day", days)),
        new_df.select("learner_id", "item_id"),
    )
