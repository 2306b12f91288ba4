"""Learner behaviour queries: sessions, paths, clicks and content progress."""

from pyspark.sql import DataFrame, SparkSession

from armgauge.operators import attribution, clicks, content, paths, sessions
from armgauge.sources.dataset import Dataset


def learner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each learner's events into study sessions."""
    return sessions.learner_sessions(Dataset(spark, data_dir).logs)


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutive activities in each arm."""
    data = Dataset(spark, data_dir)
    return paths.activity_transitions(data.learners, data.logs)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's pass rate over repeated attempts at an assessment."""
    data = Dataset(spark, data_dir)
    return paths.learning_curve(data.learners, data.logs, data.outcomes)


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-attempt success per outcome with and without the content that promotes it."""
    data = Dataset(spark, data_dir)
    return paths.promotion_effect(data.learners, data.logs, data.outcomes)


def click_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a recommendation click converts to using, and passing, the item."""
    data = Dataset(spark, data_dir)
    return clicks.click_follow_through(data.learners, data.logs)


def top_recommended_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's top ten recommended items by number of members who selected them."""
    data = Dataset(spark, data_dir)
    return clicks.get_top_recommended_items(data.learners, data.logs)


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the content diversity of each arm's selected recommendations."""
    data = Dataset(spark, data_dir)
    return clicks.compute_recommendation_diversity(
        data.learners, data.logs, data.app_structure
    )


def flatten_app_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the content tree to one row per activity slot, with usage statistics."""
    data = Dataset(spark, data_dir)
    return content.compute_slot_usage(data.app_structure, data.logs)


def unit_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute member progress through each unit, by arm."""
    data = Dataset(spark, data_dir)
    return content.compute_unit_completion(data.learners, data.logs, data.app_structure)


def assessment_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item difficulty and discrimination for each assessment."""
    data = Dataset(spark, data_dir)
    return content.assessment_item_stats(data.logs, data.outcomes)


def true_click_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's clicks per impression and the share of impressions that were clicked."""
    data = Dataset(spark, data_dir)
    return attribution.true_click_through_rate(
        data.learners, data.logs, data.impressions
    )
