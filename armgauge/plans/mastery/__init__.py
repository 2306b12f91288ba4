"""Plans for scores, the outcome catalogue and learner mastery."""

from pyspark.sql import DataFrame, SparkSession

from armgauge.operators import catalogue, hierarchy, mastery, scores
from armgauge.plans.exports import EXPORT_FOLDER
from armgauge.sources.dataset import Dataset
from armgauge.sources.files import filter_by_folder
from armgauge.sources.records import outcome_records
from armgauge.sources.scratch import materialize
from armgauge.sources.warehouse import Warehouse


def numeric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose value is a valid score, with the score parsed as a number."""
    scored_events = scores.filter_scored_events(Dataset(spark, data_dir).logs)
    return scored_events.select("log_id", "learner_id", "activity_id", "score")


def best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's highest score on each activity."""
    return scores.get_best_scores(Dataset(spark, data_dir).logs)


def score_matrix(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the dense best-score matrix and write its activities to `score_matrix_activities`."""
    matrix = scores.build_score_matrix(best_scores(spark, data_dir))
    Warehouse(spark, warehouse).table("score_matrix_activities").replace(
        matrix.activities
    )
    return matrix.rows


def resolve_outcome_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each catalogue row's outcome ID and count the learners who mastered it."""
    data = Dataset(spark, data_dir)
    return mastery.count_masters_per_outcome(data.logs, data.outcomes)


def explode_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalogue's `assesses` lists and count attempts and passes for each entry."""
    data = Dataset(spark, data_dir)
    return mastery.count_assessment_attempts(data.logs, data.outcomes)


def outcome_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities that assess each outcome."""
    return catalogue.collect_activities_by_outcome(Dataset(spark, data_dir).outcomes)


def outcome_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outcome's transitive ancestors, tolerating undefined parents and cycles."""
    return hierarchy.outcome_ancestors(Dataset(spark, data_dir).outcomes)


def mastered_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes each learner has mastered."""
    data = Dataset(spark, data_dir)
    return mastery.get_mastered_outcomes(data.logs, data.outcomes)


def learner_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcomes each scored learner has mastered."""
    data = Dataset(spark, data_dir)
    return mastery.compute_learner_mastery(data.logs, data.outcomes)


def mastery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mastered outcomes per scored member for each arm."""
    data = Dataset(spark, data_dir)
    return mastery.mastery_rate(data.logs, data.learners, data.outcomes)


def outcome_mastery_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each arm who attempted and mastered each outcome."""
    data = Dataset(spark, data_dir)
    return mastery.compute_outcome_mastery_by_group(
        data.learners, data.logs, data.outcomes
    )


def mastery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each arm's mastery over the curriculum hierarchy."""
    data = Dataset(spark, data_dir)
    return hierarchy.mastery_rollup(data.learners, data.logs, data.outcomes)


def next_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three outcomes for each member to master next."""
    data = Dataset(spark, data_dir)
    return hierarchy.next_outcomes(data.learners, data.logs, data.outcomes)


def catalogue_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each arm's mastery would change under the export's catalogue."""
    data = Dataset(spark, data_dir)
    # Materialize the catalogue, or its size estimate from the files table prevents a broadcast.
    new_outcomes = materialize(
        outcome_records(filter_by_folder(data.files, EXPORT_FOLDER))
    )
    return mastery.compute_catalogue_change_impact(
        data.learners, data.logs, data.outcomes, new_outcomes
    )
