"""Streaming job that records when each learner first mastered each outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from armgauge.operators.mastery import get_passed_assessments
from armgauge.sources.warehouse import Table, Warehouse
from armgauge.streaming.running import start


def first_mastery_table(warehouse: Warehouse) -> Table:
    """Return the table of the first passing attempt's time and activity per learner and outcome."""
    schema = "learner_id string, outcome_id string, mastered_at timestamp, activity_id string"
    return warehouse.table("first_mastery", schema, key=["learner_id", "outcome_id"])


def track_first_mastery(
    events: DataFrame,
    outcomes: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert first-mastery records, correcting them when an earlier attempt arrives late.

    Attempts with a null timestamp sort last, and ties are broken by the smallest activity ID.
    """
    table = first_mastery_table(warehouse)
    attempt = F.struct(
        F.col("event_time").isNull().alias("undated"),
        F.col("event_time").alias("mastered_at"),
        "activity_id",
    )
    first_masteries = (
        get_passed_assessments(events, outcomes)
        .groupBy("learner_id", "outcome_id")
        .agg(F.min(attempt).alias("first"))
        .select("learner_id", "outcome_id", "first.mastered_at", "first.activity_id")
    )
    writer = first_masteries.writeStream.outputMode("update")
    # Omit the label so a replayed batch is rewritten: it must run anyway to update the state store.
    return start(
        writer,
        lambda batch_df, _: table.upsert(batch_df),
        warehouse,
        "first_mastery",
        interval,
    )
