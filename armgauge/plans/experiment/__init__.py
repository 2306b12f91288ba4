"""Experiment analysis queries: statistical inference, robustness checks and trends."""

from pyspark.sql import Column, DataFrame, SparkSession

from armgauge.functions.times import utc_week
from armgauge.operators import robustness, sequential, statistics, trends
from armgauge.operators.joins import repartition_across_cores
from armgauge.operators.report import compute_member_totals
from armgauge.sources.dataset import Dataset
from armgauge.sources.warehouse import Warehouse


def _load_member_totals(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    data = Dataset(spark, data_dir)
    return compute_member_totals(data.learners, data.logs, data.outcomes, *columns)


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each sign-up week for sample ratio mismatch against an even three-arm split."""
    return statistics.sample_ratio_check(Dataset(spark, data_dir).learners)


def arm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each arm with the control, reporting lift, standard error and a 95% interval."""
    return statistics.arm_comparison(_load_member_totals(spark, data_dir))


def arm_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each arm with the control using a rank test, which is robust to outlier accounts."""
    return statistics.arm_rank_test(_load_member_totals(spark, data_dir))


def sequential_arm_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-week activity with the control, using intervals valid for daily monitoring."""
    data = Dataset(spark, data_dir)
    return sequential.run_sequential_arm_test(
        sequential.compute_first_week_activity(data.learners, data.logs)
    )


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether platforms, app versions and locales are balanced across arms."""
    return robustness.covariate_balance(Dataset(spark, data_dir).learners)


def stratified_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arms with the control, stratified by sign-up week to avoid uneven-split bias."""
    totals = _load_member_totals(
        spark, data_dir, utc_week("created_at").alias("signup_week")
    )
    return robustness.stratified_comparison(totals, "signup_week")


def detectable_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comparison's minimum detectable lift and the sample size for a 5% lift."""
    return robustness.detectable_effects(_load_member_totals(spark, data_dir))


def member_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each report metric to a single account."""
    return robustness.member_influence(_load_member_totals(spark, data_dir))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for every report metric."""
    return statistics.compute_bootstrap_intervals(_load_member_totals(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the per-member counts underlying each report metric."""
    return statistics.compute_metric_quantiles(_load_member_totals(spark, data_dir))


def winsorized_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute engagement with per-account event counts capped at the 99th percentile."""
    data = Dataset(spark, data_dir)
    return statistics.winsorized_engagement(data.learners, data.logs)


def daily_group_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write each arm's daily activity to a table partitioned by day."""
    data = Dataset(spark, data_dir)
    daily_metrics = repartition_across_cores(
        trends.compute_daily_group_metrics(data.learners, data.logs), "day"
    )
    return (
        Warehouse(spark, warehouse)
        .table("daily_metrics")
        .replace(daily_metrics, partition_by=["day"])
    )


def metric_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four metrics cumulatively at five cutoff dates during the experiment."""
    data = Dataset(spark, data_dir)
    return trends.metric_trajectories(data.learners, data.logs, data.outcomes)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each arm's weekly sign-up cohorts that launches the app each week."""
    data = Dataset(spark, data_dir)
    return trends.cohort_retention(data.learners, data.logs)


def time_to_first_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's survival curve for time to first mastered outcome."""
    data = Dataset(spark, data_dir)
    return trends.time_to_first_mastery(data.learners, data.logs, data.outcomes)


def approx_active_learners(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write `member_sketches` and use it to estimate 1-, 7- and 28-day active members per arm."""
    data = Dataset(spark, data_dir)
    sketches = trends.build_daily_member_sketches(data.learners, data.logs)
    stored_sketches = (
        Warehouse(spark, warehouse).table("member_sketches").replace(sketches)
    )
    return trends.estimate_rolling_active_members(stored_sketches)
