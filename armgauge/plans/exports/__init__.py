"""Queries that read, validate and import a dataset's source files."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armgauge.functions import json_text
from armgauge.functions.columns import coerce_int, create_empty_df
from armgauge.jobs import importing, learner_changes, publishing, refreshing
from armgauge.operators.report import REPORT_SCHEMA
from armgauge.sources import exports, records
from armgauge.sources import warehouse as stored
from armgauge.sources.dataset import Dataset
from armgauge.sources.files import filter_by_folder
from armgauge.sources.warehouse import Warehouse
from armgauge.terms import GROUP_COLUMN

# Folders for the full export and for later, unvalidated uploads.
EXPORT_FOLDER = "export"
UPLOAD_FOLDER = "inbox"

_log = logging.getLogger(__name__)

_Reader = Callable[[DataFrame], DataFrame]


def _load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_folder(Dataset(spark, data_dir).files, EXPORT_FOLDER)


def _read_or_empty(
    files: DataFrame, validating_reader: _Reader, raw_reader: _Reader
) -> DataFrame:
    """Read `files`; on a validation error, log it and return no rows with the same schema."""
    try:
        return validating_reader(files)
    except exports.ExportValidationError as exc:
        _log.error("read refused: %s", exc)
        return raw_reader(files.filter(F.lit(False)))


def read_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's learner records as a typed table; empty if any file is unreadable."""
    files = _load_export_files(spark, data_dir)
    learners = _read_or_empty(files, exports.read_learners, records.learner_records)
    counter_cols = ["selected", "launch_count"]
    return coerce_int(learners, counter_cols).select(
        "file_path",
        "_id",
        GROUP_COLUMN,
        *counter_cols,
        "created_at",
        "locale",
        "device",
        "goal",
    )


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's logs with each value's JSON type; empty if any file is unreadable."""
    logs = _read_or_empty(
        _load_export_files(spark, data_dir), exports.read_logs, records.log_records
    )
    value = F.col("value")
    return logs.select(
        "file_path",
        "log_id",
        "learner_id",
        "activity_id",
        "event_time",
        json_text.kind(value).alias("value_kind"),
        json_text.parse_json_number(value).alias("value_number"),
        json_text.string_content(value).alias("value_text"),
    )


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the export's catalogue file verbatim."""
    files = _load_export_files(spark, data_dir)
    outcomes = _read_or_empty(files, exports.read_outcomes, records.outcome_records)
    return outcomes.select("outcome_id", "outcome", "parent", "promotes", "assesses")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's nested unit documents; empty if any file is unreadable."""
    units = _read_or_empty(
        _load_export_files(spark, data_dir),
        exports.read_documents,
        records.unit_records,
    )
    return units.select("file_path", "unit_id", "title", "unit_order", "topics")


def validate_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source files would fail import validation, and why."""
    return exports.validate_files(Dataset(spark, data_dir).files)


def export_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and their JSON types in the learner and log files."""
    return exports.profile_fields(Dataset(spark, data_dir).files)


def import_dataset(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Import the export into four tables and return their row counts; empty if validation fails."""
    try:
        return importing.import_files(
            _load_export_files(spark, data_dir), Warehouse(spark, warehouse)
        )
    except exports.ExportValidationError as exc:
        _log.error("import refused: %s", exc)
        return create_empty_df(spark, "table_name string, row_count bigint")


def files_to_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Import the export and publish the arm report from it; empty if validation fails."""
    tables = Warehouse(spark, warehouse)
    try:
        importing.import_files(_load_export_files(spark, data_dir), tables)
    except exports.ExportValidationError as exc:
        _log.error("import refused: %s", exc)
        return create_empty_df(spark, REPORT_SCHEMA)
    return publishing.publish_report_from_warehouse(spark, tables.location)


def refresh_from_uploads(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Import the export, ingest each upload exactly once, and publish the combined report."""
    tables = Warehouse(spark, warehouse)
    try:
        importing.import_files(_load_export_files(spark, data_dir), tables)
    except exports.ExportValidationError as exc:
        _log.error("import refused: %s", exc)
        return create_empty_df(
            spark, f"{REPORT_SCHEMA}, imported_events bigint, uploaded_events bigint"
        )
    return refreshing.ingest_uploads(
        filter_by_folder(Dataset(spark, data_dir).files, UPLOAD_FOLDER), tables
    )


def merge_learner_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the uploaded learner files into the export's learners and return the result."""
    files = Dataset(spark, data_dir).files
    tables = Warehouse(spark, warehouse)
    learner_changes.overwrite_learners_from_files(
        filter_by_folder(files, EXPORT_FOLDER), tables
    )
    merged = learner_changes.merge_learner_uploads(
        filter_by_folder(files, UPLOAD_FOLDER), tables
    )
    counter_cols = ["selected", "launch_count"]
    return coerce_int(merged, counter_cols).select(
        "_id", GROUP_COLUMN, *counter_cols, "file_path"
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's learner table without enforcing a schema."""
    return stored.scan_table(spark, f"{data_dir}/learners.parquet")


def replace_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the warehouse's learner table with the dataset's, and read it back."""
    location = f"{Warehouse(spark, warehouse).location}/learners"
    stored.replace_table(Dataset(spark, data_dir).learners, location)
    return stored.scan_table(spark, location)
