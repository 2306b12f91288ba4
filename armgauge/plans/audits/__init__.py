"""Data quality checks on the report's inputs."""

from pyspark.sql import DataFrame, SparkSession

from armgauge.operators import audits
from armgauge.sources.dataset import Dataset
from armgauge.sources.warehouse import Warehouse


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the learners in each arm who qualify for each of the report's denominators."""
    data = Dataset(spark, data_dir)
    return audits.build_eligibility_funnel(data.learners, data.logs, data.outcomes)


def log_attribution_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Summarize attribution of all log rows and write excluded rows to `quarantined_events`."""
    data = Dataset(spark, data_dir)
    quarantine_table = Warehouse(spark, warehouse).table("quarantined_events")
    quarantine_table.replace(audits.get_excluded_events(data.learners, data.logs))
    return audits.summarize_log_attribution(data.learners, data.logs)


def clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undated, future-dated and late-arriving events by platform and app version."""
    data = Dataset(spark, data_dir)
    return audits.clock_audit(data.learners, data.logs)


def value_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types of each activity's values and count how many are scores."""
    return audits.profile_value_types(Dataset(spark, data_dir).logs)


def launch_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learners whose stored launch count does not match the log."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_launch_counts(data.learners, data.logs)


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the outcome catalogue against the app's content and the log, and return any issues."""
    data = Dataset(spark, data_dir)
    return audits.audit_catalogue(data.outcomes, data.app_structure, data.logs)


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (account, activity) pairs with a disproportionate share of log events."""
    return audits.find_heavy_hitters(Dataset(spark, data_dir).logs)
