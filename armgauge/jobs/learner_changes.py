"""Update stored learners from uploads or a change feed, without a full reimport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.functions.columns import conform_columns
from armgauge.operators.joins import top_n_per_group
from armgauge.session import run_concurrently
from armgauge.sources.files import (
    filter_by_inputs,
    filter_readable_files,
    with_file_status,
)
from armgauge.sources.records import learner_records
from armgauge.sources.schemas import DEVICE_TYPE, FILES_SCHEMA
from armgauge.sources.warehouse import Table, Warehouse
from armgauge.terms import GROUP_COLUMN

_MUTABLE_COLUMNS = (GROUP_COLUMN, "selected", "launch_count")
_IMMUTABLE_COLUMNS = ("created_at", "locale", "device")
_STATE_SCHEMA = (
    f"_id string, {GROUP_COLUMN} string, selected string, launch_count string, created_at timestamp, "
    f"locale string, device {DEVICE_TYPE}, origin string, deleted boolean, "
    "version struct<changed_at: timestamp, update_id: bigint>"
)


def rejected_uploads(warehouse: Warehouse) -> Table:
    """Return the quarantine table of unreadable learner uploads and their `status`."""
    return warehouse.table(
        "rejected_uploads", f"{FILES_SCHEMA}, status string", key=["file_path"]
    )


def overwrite_learners_from_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the learner table with the records from readable learner files, and return it."""
    files = filter_by_inputs(files, "learners")
    learners, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("learners").replace(
            learner_records(filter_readable_files(files))
        ),
        lambda: _quarantine_unreadable_files(files, warehouse),
    )
    return learners


def merge_learner_uploads(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert uploaded learner files into the imported learner table, and return it.

    Records are deduplicated by ID, preferring uploads over imports, then the highest
    `delivered_at`, `file_path` and `record_no`. The selected record replaces the entire row.
    Records with a null ID are keyed by file path and record number, so the merge is idempotent.
    """
    files = filter_by_inputs(files, "learners")
    table = warehouse.table("learners")
    existing = conform_columns(table.read(), defaults={"uploaded": False})
    uploads = learner_records(filter_readable_files(files)).withColumn(
        "uploaded", F.lit(True)
    )
    dedup_keys = [
        "_id",
        F.when(F.col("_id").isNull(), F.struct("file_path", "record_no")),
    ]
    newest_first = [
        F.desc(name) for name in ("uploaded", "delivered_at", "file_path", "record_no")
    ]
    deduplicated = top_n_per_group(
        existing.unionByName(uploads), dedup_keys, newest_first, 1
    ).drop("place")
    merged, _ = run_concurrently(
        warehouse.spark,
        lambda: table.replace(deduplicated),
        lambda: _quarantine_unreadable_files(files, warehouse),
    )
    return merged


def _quarantine_unreadable_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    unreadable_files = with_file_status(files).filter(F.col("status") != "ok")
    return rejected_uploads(warehouse).upsert(
        unreadable_files.drop("input_name", "objects")
    )


class LearnerStateTable:
    """A learner table maintained from a change data capture (CDC) feed of updates and deletes.

    Each row stores the version of its last update, and deletes leave a tombstone. An update is
    applied only if it is newer than the row, so batches can be replayed or arrive out of order.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table("learner_states", _STATE_SCHEMA, key=["_id"])

    def start_from(self, learners: DataFrame) -> None:
        """Initialize the table from a snapshot of learners, unless it already exists."""
        if not self._table.exists():
            initial_state = {"origin": F.lit("kept"), "deleted": F.lit(False)}
            self._table.replace(
                learners.select(
                    "_id", *_MUTABLE_COLUMNS, *_IMMUTABLE_COLUMNS
                ).withColumns(initial_state)
            )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates, writing only the affected learners."""
        versioned = updates.withColumn("version", F.struct("changed_at", "update_id"))
        latest_values = F.max_by(
            F.struct(*_MUTABLE_COLUMNS, "deleted", "version"), "version"
        ).alias("new")
        latest_updates = versioned.groupBy(F.col("learner_id").alias("_id")).agg(
            latest_values
        )
        origin = F.when(F.col("origin") != "inserted", "updated").otherwise("inserted")
        self._table.upsert(
            latest_updates.join(self._table.read(), "_id", "left")
            .filter(
                F.col("version").isNull() | (F.col("new.version") > F.col("version"))
            )
            .select("_id", "new.*", *_IMMUTABLE_COLUMNS, origin.alias("origin"))
        )

    def current(self) -> DataFrame:
        """Return non-deleted learners, with `origin` set to `kept`, `updated` or `inserted`."""
        return self._table.read().filter(~F.col("deleted")).drop("deleted", "version")
