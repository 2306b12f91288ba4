"""Import a full export into the warehouse."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from armgauge.jobs.log_files import enter_import
from armgauge.session import run_concurrently
from armgauge.sources import records
from armgauge.sources.exports import (
    ExportValidationError,
    validation_aggregates,
    objections,
    get_duplicate_id_errors,
)
from armgauge.sources.files import (
    with_input_name,
    filter_by_inputs,
    keep_first_log_file,
    read_folder,
    with_file_status,
)
from armgauge.sources.storage import OwnedFolder
from armgauge.sources.warehouse import Warehouse

# Each input is loaded into the table with the same name.
_READERS = {
    "learners": records.learner_records,
    "logs": records.log_records,
    "outcomes": records.outcome_records,
    "app_structure": records.unit_records,
}


def import_files(
    files: DataFrame, warehouse: Warehouse, first_log_only: bool = False
) -> DataFrame:
    """Overwrite the four input tables and return each `table_name` with its stored `row_count`.

    Each file is read once and validated while it is written to a staging table. Raises
    `ExportValidationError` before any table changes if an input has no files, a file is
    unreadable, or learner IDs are duplicated.
    """
    spark = warehouse.spark
    files = keep_first_log_file(files) if first_log_only else files
    label, *staged_inputs = run_concurrently(
        spark,
        partial(enter_import, files, warehouse),
        *(partial(_stage_input, files, name, warehouse) for name in _READERS),
    )
    if errors := [error for staged in staged_inputs for error in staged.objections]:
        for staged in staged_inputs:
            staged.folder.remove()
        raise ExportValidationError("; ".join(errors))
    row_counts = []
    for name, staged in zip(_READERS, staged_inputs):
        warehouse.table(name).replace_by(staged.folder, label)
        table_df = warehouse.table(name, "file_path string").read()
        row_counts.append(table_df.select(F.lit(name), F.count("*")))
    return reduce(DataFrame.union, row_counts).toDF("table_name", "row_count")


class _StagedInput(NamedTuple):
    folder: OwnedFolder
    objections: list[str]


def _stage_input(files: DataFrame, name: str, warehouse: Warehouse) -> _StagedInput:
    observation = Observation()
    files_with_status = with_file_status(filter_by_inputs(files, name)).observe(
        observation, *validation_aggregates()
    )
    folder = warehouse.table(name).stage(
        _READERS[name](files_with_status.filter(F.col("status") == "ok"))
    )
    errors = objections(name, observation.get)
    if name == "learners":
        learner_ids = warehouse.spark.read.schema("_id string").parquet(folder.location)
        errors += get_duplicate_id_errors(learner_ids)
    return _StagedInput(folder, errors)


def import_folder(
    spark: SparkSession,
    input_folder: str,
    warehouse_location: str,
    first_log_only: bool = False,
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import the export in `input_folder`; see `import_files`.

    `patterns` overrides the default file name patterns, e.g. `{"logs": "*_events.json"}`.
    """
    files = with_input_name(read_folder(spark, input_folder), patterns)
    return import_files(files, Warehouse(spark, warehouse_location), first_log_only)
