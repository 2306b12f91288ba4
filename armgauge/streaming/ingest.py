"""Streaming ingestion of log files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from armgauge.jobs.log_files import append_log_files, get_latest_import_label
from armgauge.sources.files import filter_by_inputs
from armgauge.sources.warehouse import Warehouse
from armgauge.streaming.running import start


def ingest_logs(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append log files not yet in the `logs` table, and quarantine unreadable ones.

    The checkpoint is tied to the latest import. Stop the stream before running an import. On
    restart, it rescans all files and re-ingests those that were missing from the export.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        append_log_files(batch_df, warehouse, label)

    checkpoint_name = f"ingest_logs-{get_latest_import_label(warehouse)}"
    return start(
        filter_by_inputs(files, "logs").writeStream,
        process_batch,
        warehouse,
        checkpoint_name,
        interval,
    )
