"""Incrementally refresh a warehouse and its report between full exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armgauge.jobs.importing import import_folder
from armgauge.jobs.learner_changes import merge_learner_uploads
from armgauge.jobs.log_files import IMPORT_LABEL_PREFIX, append_log_files
from armgauge.jobs.publishing import publish_with_snapshot
from armgauge.operators.learners import members
from armgauge.operators.report import (
    learner_tallies,
    compute_learner_totals,
    report_aggregates,
    with_totals,
)
from armgauge.session import run_concurrently
from armgauge.sources.files import read_folder
from armgauge.sources.schemas import LOGS_SCHEMA
from armgauge.sources.warehouse import Warehouse
from armgauge.terms import GROUP_COLUMN

_EVENT_SOURCE_COLUMNS = ("imported_events", "uploaded_events")


def ingest_uploads(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest each learner and log upload once into the imported tables, then publish the report.

    The report also includes the counts of imported and uploaded events for each group.
    """
    learners, _ = run_concurrently(
        warehouse.spark,
        lambda: merge_learner_uploads(uploads, warehouse),
        lambda: append_log_files(uploads, warehouse),
    )

    def read_events(imported: bool) -> DataFrame:
        logs_table = warehouse.table("logs", LOGS_SCHEMA)
        events = logs_table.read(
            lambda label: label.startswith(IMPORT_LABEL_PREFIX) == imported
        )
        return events.withColumns(
            dict(zip(_EVENT_SOURCE_COLUMNS, [F.lit(+imported), F.lit(1 - imported)]))
        )

    logs = read_events(True).union(read_events(False))
    outcomes = warehouse.table("outcomes").read()
    totals = compute_learner_totals(
        learner_tallies(logs, outcomes, summed=_EVENT_SOURCE_COLUMNS),
        _EVENT_SOURCE_COLUMNS,
    )
    grouped = with_totals(members(learners), totals).groupBy(GROUP_COLUMN)
    report = grouped.agg(
        *report_aggregates(),
        *(F.sum(name).alias(name) for name in _EVENT_SOURCE_COLUMNS)
    )
    return publish_with_snapshot(report, learners, warehouse)


def refresh_from_folders(
    spark: SparkSession,
    export_folder: str | None,
    upload_folder: str,
    warehouse_location: str,
) -> DataFrame:
    """Import `export_folder`, if given, then run `ingest_uploads` on `upload_folder`."""
    if export_folder:
        import_folder(spark, export_folder, warehouse_location)
    return ingest_uploads(
        read_folder(spark, upload_folder), Warehouse(spark, warehouse_location)
    )
