"""Reshape the arm report for the chart page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.functions.labels import display_label
from armgauge.terms import ARM_LABELS, GROUP_COLUMN, METRICS

ALL_LABELS = tuple(ARM_LABELS.values())
LINE_POINTS = 5

# Maps each chart to the report column it plots. Line charts repeat the value at every point.
BAR_CHARTS = {"group_size": "group_size", "mastery_rate": "mastery_rate"}
LINE_CHARTS = {
    "retention": "retention",
    "engagement": "engagement",
    "mastery_trajectory": "mastery_rate",
}


def normalize_group(df: DataFrame) -> DataFrame:
    """Add `group_label`, the group's display name in the charts."""
    return df.withColumn("group_label", display_label(F.col(GROUP_COLUMN)))


def dedupe_groups(report: DataFrame) -> DataFrame:
    """Deduplicate the report by `group_label`, keeping the row whose group sorts last.

    Metrics are not re-aggregated; use `merged_label_report` to pool the learners instead.
    """
    last_row = F.max_by(F.struct(*report.columns), GROUP_COLUMN).alias("row")
    return (
        normalize_group(report)
        .groupBy("group_label")
        .agg(last_row)
        .select("group_label", "row.*")
    )


def filter_active_groups(
    labelled_df: DataFrame, active: Sequence[str] = ALL_LABELS
) -> DataFrame:
    """Keep the rows whose `group_label` is in `active`, adding its 1-based index as `position`."""
    labels = F.array(*map(F.lit, active)).cast("array<string>")
    position = F.array_position(labels, F.col("group_label")).cast("int")
    return labelled_df.withColumn("position", position).filter(F.col("position") > 0)


def build_metric_series(
    report: DataFrame, active: Sequence[str] = ALL_LABELS, points: int = LINE_POINTS
) -> DataFrame:
    """Build the data points of the five charts for the `active` labels."""
    charts = [
        F.struct(
            F.lit(chart).alias("metric"),
            F.lit(num_points).alias("points"),
            F.col(column).cast("double").alias("value"),
        )
        for chart_columns, num_points in ((BAR_CHARTS, 1), (LINE_CHARTS, points))
        for chart, column in chart_columns.items()
    ]
    point = F.explode(F.sequence(F.lit(1), "points")).alias("point")
    return (
        filter_active_groups(dedupe_groups(report), active)
        .select("group_label", "position", F.inline(F.array(*charts)))
        .select("group_label", "position", "metric", point, "value")
    )


def to_chart_fields(report: DataFrame) -> DataFrame:
    """Select and rename the report columns to match the chart page's schema."""
    return report.select(GROUP_COLUMN, "group_size", *METRICS).withColumnRenamed(
        "ctr", "CTR"
    )


def serialize_metrics_json(report: DataFrame) -> DataFrame:
    """Serialize each report row to a JSON string in `record`."""
    return to_chart_fields(report).select(
        GROUP_COLUMN, F.to_json(F.struct("*")).alias("record")
    )
