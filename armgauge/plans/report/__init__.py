"""Plans for the arm report, its individual metrics, its variants and its chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armgauge.jobs import incremental, publishing
from armgauge.operators import charts, events, learners, mastery, report
from armgauge.sources.dataset import Dataset
from armgauge.sources.warehouse import Warehouse
from armgauge.terms import GROUP_COLUMN, LAUNCH_ACTIVITY, METRICS


def _build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return report.build_metrics_report(data.learners, data.logs, data.outcomes)


def metrics_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish a report comparing the arms by size, retention, engagement, clicks and mastery."""
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    return publishing.publish_report(data.learners, data.logs, data.outcomes, tables)


def publish_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the stored report without updating the learner snapshot."""
    return publishing.publish_metrics(
        _build_report(spark, data_dir), Warehouse(spark, warehouse)
    )


def incremental_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the log month by month and return the report published after each load.

    Rerunning against the same warehouse merges only the rows that arrived since the last run.
    """
    data = Dataset(spark, data_dir)
    job = incremental.IncrementalReport(
        data.learners, data.outcomes, Warehouse(spark, warehouse)
    )
    for month, monthly_logs, extent in incremental.iter_monthly_loads(data.logs):
        job.add_load(month.isoformat(), monthly_logs, extent)
    load_month = F.col("load_id").cast("date").alias("load_month")
    return job.history().select(load_month, GROUP_COLUMN, "group_size", *METRICS)


def merged_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with case variants of the three planned arm labels merged."""
    data = Dataset(spark, data_dir)
    return report.merged_label_report(data.learners, data.logs, data.outcomes)


def deduplicated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report after deduplicating resent events."""
    data = Dataset(spark, data_dir)
    return report.deduplicated_report(data.learners, data.logs, data.outcomes)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report by device platform and locale, with subtotals."""
    data = Dataset(spark, data_dir)
    return report.compute_segment_metrics(data.learners, data.logs, data.outcomes)


def filter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launch events used to compute retention."""
    return events.filter_activity(Dataset(spark, data_dir).logs, LAUNCH_ACTIVITY)


def learner_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, launches and clicks per learner ID, adding the group for eligible learners."""
    data = Dataset(spark, data_dir)
    counts = learners.attach_group(
        events.count_events_per_learner(data.logs), data.learners
    )
    return counts.select("learner_id", GROUP_COLUMN, "events", "launches", "clicks")


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each arm."""
    return learners.group_size(Dataset(spark, data_dir).learners)


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm's launches per launching member."""
    data = Dataset(spark, data_dir)
    return events.retention(data.logs, data.learners)


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's events per active member."""
    data = Dataset(spark, data_dir)
    return events.engagement(data.logs, data.learners)


def recommendation_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arm's clicks on recommended items and the members who clicked."""
    data = Dataset(spark, data_dir)
    return events.aggregate_recommendation_clicks(data.logs, data.learners)


def ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's clicks per member."""
    return recommendation_clicks(spark, data_dir).select(GROUP_COLUMN, "ctr")


def combine_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four metrics separately and join them, keeping numerators and denominators."""
    data = Dataset(spark, data_dir)
    return report.combine_metrics(
        events.aggregate_recommendation_clicks(data.logs, data.learners),
        events.retention(data.logs, data.learners),
        events.engagement(data.logs, data.learners),
        mastery.mastery_rate(data.logs, data.learners, data.outcomes),
    )


def metrics_json(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the report as JSON records for the chart page."""
    return publishing.publish_json(
        _build_report(spark, data_dir), Warehouse(spark, warehouse)
    )


def normalize_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report with each group's display label."""
    return charts.normalize_group(_build_report(spark, data_dir))


def dedupe_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report to one row per display label."""
    return charts.dedupe_groups(_build_report(spark, data_dir))


def select_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows shown in the charts, with their display positions."""
    return charts.filter_active_groups(dedupe_groups(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the five charts, with all three arms enabled."""
    return charts.build_metric_series(_build_report(spark, data_dir))
