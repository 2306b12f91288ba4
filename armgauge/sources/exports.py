"""Validating readers for export files. Each input is either read in full or rejected."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions import csv_text
from armgauge.sources import records
from armgauge.sources.files import (
    folder_name,
    filter_by_inputs,
    keep_first_log_file,
    filter_readable_files,
    with_file_status,
)
from armgauge.sources.scratch import materialize

_UNREADABLE_STATUSES = ("malformed", "wrong_shape")


class ExportValidationError(ValueError):
    """Raised when export files fail validation; the message identifies the files and reasons."""


def validation_aggregates() -> list[Column]:
    """Return aggregate expressions over one input's file statuses, for use by `objections`."""
    columns = [F.count("*").alias("files")]
    for status in _UNREADABLE_STATUSES:
        path = F.when(F.col("status") == status, F.col("file_path"))
        columns += [F.count(path).alias(status), F.min(path).alias(f"first_{status}")]
    return columns


def objections(input_name: str, stats: Mapping[str, object]) -> list[str]:
    """Return errors for missing or unreadable files, given the `validation_aggregates` results."""
    if not stats["files"]:
        return [f"no {input_name} file"]
    unreadable = (status for status in _UNREADABLE_STATUSES if stats[status])
    return [
        f"{s}: {stats[f'first_{s}']}{_format_more_suffix(stats[s])}" for s in unreadable
    ]


def get_duplicate_id_errors(learners: DataFrame) -> list[str]:
    """Return a validation error if multiple learner records share a non-null `_id`."""
    duplicate_ids = learners.groupBy("_id").count().filter(F.col("count") > 1)
    first_id, count = duplicate_ids.agg(F.min("_id"), F.count("_id")).first()
    return (
        [f"duplicate_id: learner {first_id!r}{_format_more_suffix(count)}"]
        if count
        else []
    )


def _format_more_suffix(count: int) -> str:
    return f" and {count - 1} more" if count > 1 else ""


def require_readable(files: DataFrame, input_name: str) -> None:
    """Raise `ExportValidationError` if the input has no files or any of them is unreadable."""
    stats = (
        with_file_status(filter_by_inputs(files, input_name))
        .agg(*validation_aggregates())
        .first()
    )
    if errors := objections(input_name, stats.asDict()):
        raise ExportValidationError("; ".join(errors))


def _learner_ids() -> Column:
    """Extract the non-null IDs from a readable learner file as an array of strings."""
    return F.array_compact(F.from_json("content", "array<struct<_id: string>>")["_id"])


def read_learners(files: DataFrame) -> DataFrame:
    """Validate and parse all `learners*.json` files."""
    require_readable(files, "learners")
    return records.learner_records(files)


def read_logs(files: DataFrame, first_only: bool = False) -> DataFrame:
    """Validate and parse all `logs*.json` files, or only the first by name if `first_only`."""
    files = keep_first_log_file(files) if first_only else files
    require_readable(files, "logs")
    return records.log_records(files)


def read_outcomes(files: DataFrame) -> DataFrame:
    """The records of `outcomes.csv`."""
    require_readable(files, "outcomes")
    return records.outcome_records(files)


def read_documents(files: DataFrame) -> DataFrame:
    """Validate and parse all `app_structure*.json` files."""
    require_readable(files, "app_structure")
    return records.unit_records(files)


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's input name, status and record count without raising on invalid files.

    In addition to the statuses from `with_file_status`, a learner file is marked `duplicate_id` if
    it contains an ID that occurs more than once across the readable learner files in its folder.
    """
    input_name = F.col("input_name")
    is_readable = F.col("status") == "ok"
    csv_row_count = F.greatest(F.size(csv_text.records(F.col("content"))) - 1, F.lit(0))
    record_count = F.when(input_name == "outcomes", csv_row_count).otherwise(
        F.col("objects")
    )
    statuses = materialize(
        with_file_status(files).select(
            "file_path",
            input_name,
            "status",
            F.when(is_readable, record_count).alias("records"),
            F.when(is_readable & (input_name == "learners"), _learner_ids()).alias(
                "ids"
            ),
        )
    )
    ids = statuses.select(
        "file_path", folder_name().alias("folder"), F.explode("ids").alias("_id")
    )
    duplicate_ids = ids.groupBy("folder", "_id").count().filter(F.col("count") > 1)
    files_with_duplicates = (
        ids.distinct()
        .join(duplicate_ids, ["folder", "_id"], "semi")
        .select("file_path", F.lit("duplicate_id").alias("clash"))
        .distinct()
    )
    return (
        statuses.join(files_with_duplicates, "file_path", "left")
        .withColumn("status", F.coalesce("clash", "status"))
        .drop("clash", "ids")
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count the records and files per field and JSON type in the learner and log inputs."""
    documents = records.parse_json_records(
        filter_readable_files(filter_by_inputs(files, "learners", "logs"))
    )
    variant_type = F.col("variant_type")
    json_type = (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "none")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    return (
        documents.select(
            "*", F.explode(records.document_fields()).alias("field", "value")
        )
        .withColumn("variant_type", F.schema_of_variant("value"))
        .groupBy("input_name", "file_path", "field", json_type.alias("kind"))
        .count()
        .groupBy("input_name", "field", "kind")
        .agg(F.sum("count").alias("records"), F.count("*").alias("files"))
    )
