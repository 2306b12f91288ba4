"""Log file manifest, used by imports, uploads and streaming ingestion to load each file once.

A load writes its manifest entries first and its rows second, under the same commit label. Entries
are valid only while the `logs` table has a commit with that label. An interrupted load therefore
leaves no valid entries, and an import invalidates all earlier entries by overwriting the table.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.operators.joins import broadcast_if_small
from armgauge.operators.scores import with_score
from armgauge.sources.files import filter_by_inputs, with_file_status
from armgauge.sources.records import log_records
from armgauge.sources.schemas import FILES_SCHEMA, LOGS_SCHEMA
from armgauge.sources.warehouse import Table, Warehouse

IMPORT_LABEL_PREFIX = "import."


def _get_manifest_table(warehouse: Warehouse) -> Table:
    return warehouse.table("log_files", f"{FILES_SCHEMA}, status string, reason string")


def read_log_manifest(warehouse: Warehouse) -> DataFrame:
    """Read the valid manifest entries. Those marked `quarantined` include `content` and `reason`."""
    return _get_manifest_table(warehouse).read(
        set(warehouse.table("logs").labels()).__contains__
    )


def enter_import(files: DataFrame, warehouse: Warehouse) -> str:
    """Add an export's log files to the manifest and return the commit label their rows must use."""
    label = IMPORT_LABEL_PREFIX + uuid.uuid4().hex
    loaded_status = F.lit("loaded").alias("status")
    entries = filter_by_inputs(files, "logs").select(
        "file_path", "delivered_at", loaded_status
    )
    _get_manifest_table(warehouse).append(entries, label)
    return label


def get_latest_import_label(warehouse: Warehouse) -> str:
    """Return the label of the last import into the `logs` table, or an empty string if none."""
    labels = warehouse.table("logs").labels()
    return next(
        (label for label in labels if label.startswith(IMPORT_LABEL_PREFIX)), ""
    )


def append_log_files(
    files: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Append records from log files whose paths are new, and quarantine unreadable files."""
    label = label or f"upload.{uuid.uuid4().hex}"
    is_readable = F.col("status") == "ok"
    processed_paths = broadcast_if_small(
        read_log_manifest(warehouse).select("file_path")
    )
    new_files = with_file_status(
        filter_by_inputs(files, "logs").join(processed_paths, "file_path", "anti")
    ).persist()
    try:
        if new_files.count():
            entries = new_files.select(
                "file_path",
                F.when(~is_readable, F.col("content")).alias("content"),
                "delivered_at",
                F.when(is_readable, "loaded").otherwise("quarantined").alias("status"),
                F.when(~is_readable, F.col("status")).alias("reason"),
            )
            _get_manifest_table(warehouse).append(entries, label)
            warehouse.table("logs").append(
                log_records(new_files.filter(is_readable)), label
            )
    finally:
        new_files.unpersist()


def summarize_log_files(warehouse: Warehouse) -> DataFrame:
    """Return each log file's `status` and its stored row, distinct learner and valid score counts."""
    scored_logs = with_score(
        warehouse.table("logs", f"{LOGS_SCHEMA}, file_path string").read()
    )
    counts = scored_logs.groupBy("file_path").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("learner_id").alias("learner_ids"),
        F.count("score").alias("valid_scores"),
    )
    manifest = read_log_manifest(warehouse).select("file_path", "status")
    return manifest.join(counts, "file_path", "left").na.fill(0)
