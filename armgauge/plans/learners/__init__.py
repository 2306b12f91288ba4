"""Plans for cleaning learner records and applying the learner change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from armgauge.functions import columns
from armgauge.jobs import erasure, publishing
from armgauge.jobs.learner_changes import LearnerStateTable
from armgauge.operators import assignments, learners, mastery
from armgauge.session import run_concurrently
from armgauge.sources.dataset import Dataset
from armgauge.sources.warehouse import Warehouse


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed with its ID columns normalized to strings."""
    return columns.normalize_keys(
        Dataset(spark, data_dir).updates, ["update_id", "learner_id"]
    )


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all learners with their loosely typed fields coerced to integers."""
    return columns.coerce_int(
        Dataset(spark, data_dir).learners, ["selected", "launch_count"]
    )


def eligible_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned learners who are eligible for the experiment."""
    return learners.get_eligible_learners(Dataset(spark, data_dir).learners)


def snapshot_learners(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write a snapshot of the cleaned, eligible learners with all their columns."""
    tables = Warehouse(spark, warehouse)
    return publishing.snapshot_learners(Dataset(spark, data_dir).learners, tables)


def attach_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored learner's mastery and group; the group is null if they are ineligible."""
    data = Dataset(spark, data_dir)
    return learners.attach_group(
        mastery.compute_learner_mastery(data.logs, data.outcomes), data.learners
    )


def upsert_learners(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Apply the feed's upserts and deletes, republish the report and return current learners."""
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    state_table = LearnerStateTable(tables)
    state_table.start_from(data.learners)
    state_table.apply(data.updates)
    publishing.publish_report(state_table.current(), data.logs, data.outcomes, tables)
    return state_table.current().drop("device")


def erase_deleted_learners(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Erase the feed's deleted learners from the warehouse and count erased and remaining rows.

    Tables missing from the warehouse are first copied from the dataset, which is never modified.
    """
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    sources = dict(
        zip(erasure.PERSONAL_DATA_TABLES, (data.learners, data.logs, data.impressions))
    )
    sources["outcomes"] = data.outcomes
    if missing := [name for name in sources if not tables.table(name).exists()]:
        copy_actions = (
            partial(tables.table(name).replace, sources[name]) for name in missing
        )
        run_concurrently(spark, *copy_actions)
    erasure_summary = erasure.erase_learners(spark, tables.location, data.updates)
    return erasure_summary.replace("logs", "learner_logs", "table_name")


def arm_assignment_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write each learner's arm assignment history to the warehouse."""
    data = Dataset(spark, data_dir)
    history = assignments.assignment_history(data.learners, data.updates)
    return Warehouse(spark, warehouse).table("assignment_history").replace(history)


def activity_by_arm_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure activity where the arm at event time differs from the learner's assigned arm."""
    data = Dataset(spark, data_dir)
    return assignments.activity_by_arm_at_event_time(
        data.learners, data.logs, data.updates
    )
