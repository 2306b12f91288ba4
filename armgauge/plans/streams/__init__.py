"""Plans that run a streaming query over all available data and return its output table.

Rerunning against the same warehouse processes only the files that arrived since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from armgauge.jobs.log_files import summarize_log_files
from armgauge.sources.dataset import Dataset
from armgauge.sources.warehouse import Warehouse
from armgauge.streaming import (
    attribution,
    dedupe,
    hourly,
    ingest,
    mastery,
    report,
    sessions,
)


def stream_log_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest new log files into the log table exactly once and return a per-file summary."""
    tables = Warehouse(spark, warehouse)
    ingest.ingest_logs(
        Dataset(spark, data_dir).file_stream(), tables
    ).awaitTermination()
    return summarize_log_files(tables)


def stream_metrics_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update the arm report from the event stream."""
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    query = report.maintain_report(
        data.log_stream(), data.learners, data.outcomes, tables
    )
    query.awaitTermination()
    return report.read_current_report(data.learners, tables)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate each arm's hourly activity, excluding late events and invalid timestamps."""
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    hourly.monitor_hourly_activity(
        data.log_stream(), data.learners, tables
    ).awaitTermination()
    return hourly.hourly_activity_table(tables).read()


def stream_dedupe_logs(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate the event stream and append it to the clean log table."""
    tables = Warehouse(spark, warehouse)
    dedupe.dedupe_logs(Dataset(spark, data_dir).log_stream(), tables).awaitTermination()
    return dedupe.clean_logs(tables)


def stream_session_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Track each arm's daily study sessions, extending and merging them as late events arrive."""
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    sessions.track_sessions(data.log_stream(), data.learners, tables).awaitTermination()
    return sessions.daily_sessions_table(tables).read()


def stream_first_mastery(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Track when each learner first mastered each outcome."""
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    mastery.track_first_mastery(
        data.log_stream(), data.outcomes, tables
    ).awaitTermination()
    return mastery.first_mastery_table(tables).read()


def stream_click_attribution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Attribute each click to a recommendation impression, using the log and impression streams."""
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    query = attribution.attribute_clicks(
        data.log_stream(), data.impression_stream(), tables
    )
    query.awaitTermination()
    return attribution.read_attributed_clicks(tables)
