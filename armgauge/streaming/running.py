"""Helper for starting checkpointed, resumable streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from armgauge.sources.scratch import scratch_scope
from armgauge.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter,
    process_batch: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    checkpoint_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch.

    The query triggers every `interval` (e.g. "5 minutes"). Without an interval, it processes all
    available data and stops.

    `process_batch` also receives a commit label that is stable across replays of a batch. The label
    includes the query ID because batch IDs reset with a new checkpoint.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            process_batch(batch_df, f"{query_id}.{batch_id}")

    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    checkpointed_writer = writer.option(
        "checkpointLocation", warehouse.stream_checkpoint(checkpoint_name)
    )
    return (
        checkpointed_writer.foreachBatch(run_batch).trigger(**trigger_options).start()
    )
