"""Publish the arm report and a snapshot of the learners it covers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from armgauge.jobs.importing import import_folder
from armgauge.operators.charts import to_chart_fields, serialize_metrics_json
from armgauge.operators.learners import get_eligible_learners
from armgauge.operators.report import build_metrics_report
from armgauge.session import run_concurrently
from armgauge.sources.storage import Folder, OwnedFolder
from armgauge.sources.warehouse import Warehouse
from armgauge.terms import GROUP_COLUMN

SNAPSHOT_TABLE = "learner_snapshot"
REPORT_TABLE = "group_metrics"
JSON_FOLDER = "group_metrics_json"


def snapshot_learners(learners: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the snapshot table with the cleaned, eligible learners, and return it."""
    return warehouse.table(SNAPSHOT_TABLE).replace(get_eligible_learners(learners))


def publish_metrics(
    report: DataFrame, warehouse: Warehouse, label: str = ""
) -> DataFrame:
    """Overwrite the report table and return it sorted by group.

    Downstream consumers read it from two stable paths: the `group_metrics.parquet` file and the
    `group_metrics_json` folder, which holds the records for the chart page.
    """
    table = warehouse.table(REPORT_TABLE)
    root = Folder(warehouse.spark, warehouse.location)
    # The report has only one row per group, so write it as a single file.
    staging_folder = table.stage(report.coalesce(1))
    staged_report = warehouse.spark.read.schema(report.schema).parquet(
        staging_folder.location
    )
    json_folder = OwnedFolder(warehouse.spark, staging_folder.child("_records"))
    to_chart_fields(staged_report).coalesce(1).write.json(
        json_folder.location, "append"
    )
    for folder, target_path in (staging_folder, f"{REPORT_TABLE}.parquet"), (
        json_folder,
        f"{JSON_FOLDER}/all.json",
    ):
        [part_file] = (name for name in folder.names() if name.startswith("part-"))
        root.copy_file(folder.child(part_file), target_path)
    json_folder.remove()
    table.replace_by(staging_folder, label)
    published = warehouse.spark.read.schema(report.schema).parquet(
        staging_folder.location
    )
    return published.coalesce(1).orderBy(GROUP_COLUMN)


def publish_json(report: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the report and return each group's JSON `record` in the chart page's format."""
    return serialize_metrics_json(publish_metrics(report, warehouse))


def publish_with_snapshot(
    report: DataFrame, learners: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the report and learner snapshot concurrently, and return the published report."""
    published, _ = run_concurrently(
        warehouse.spark,
        lambda: publish_metrics(report, warehouse),
        lambda: snapshot_learners(learners, warehouse),
    )
    return published


def publish_report(
    learners: DataFrame,
    logs: DataFrame,
    outcomes: DataFrame,
    warehouse: Warehouse,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Compute the report, write it with the learner snapshot, and return the published report."""
    report = build_metrics_report(learners, logs, outcomes, totals=totals)
    return publish_with_snapshot(report, learners, warehouse)


def publish_report_from_warehouse(
    spark: SparkSession, warehouse_location: str, totals: DataFrame | None = None
) -> DataFrame:
    """Compute and publish the report from the warehouse's imported tables.

    To avoid scanning the `logs` table, pass its `compute_learner_totals` result as `totals`.
    """
    warehouse = Warehouse(spark, warehouse_location)
    tables = [warehouse.table(name).read() for name in ("learners", "logs", "outcomes")]
    return publish_report(*tables, warehouse, totals)


def publish_report_from_folder(
    spark: SparkSession,
    input_folder: str,
    warehouse_location: str,
    first_log_only: bool = False,
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import raw export files and publish the report. Nothing changes if validation fails."""
    import_folder(spark, input_folder, warehouse_location, first_log_only, patterns)
    return publish_report_from_warehouse(spark, warehouse_location)
