"""Plans that fit models and write auxiliary tables (parameters, quality) to the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from armgauge.models import activity_rank as pagerank
from armgauge.models import (
    difficulty,
    dropout,
    knowledge,
    position_bias,
    recommender,
    segments,
    similarity,
    uplift,
)
from armgauge.operators.content import get_assessment_results
from armgauge.operators.paths import activity_transitions
from armgauge.operators.report import compute_member_totals
from armgauge.sources.dataset import Dataset
from armgauge.sources.warehouse import Warehouse


def activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank activities by PageRank over each arm's transition graph."""
    data = Dataset(spark, data_dir)
    return pagerank.compute_activity_pagerank(
        activity_transitions(data.learners, data.logs)
    )


def activity_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's ten most similar activities, based on shared members."""
    data = Dataset(spark, data_dir)
    return similarity.compute_activity_similarity(
        data.learners, data.logs, data.app_structure
    )


def cf_recommendations(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Recommend ten new activities per member and write hit rates to `recommendation_quality`."""
    data = Dataset(spark, data_dir)
    sequences = recommender.build_activity_sequences(
        data.learners, data.logs, data.app_structure
    )
    model = recommender.recommend(sequences)
    Warehouse(spark, warehouse).table("recommendation_quality").replace(model.quality)
    return model.ranked


def dropout_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict each member's dropout risk after week one and write metrics to `dropout_quality`."""
    data = Dataset(spark, data_dir)
    model = dropout.fit_dropout(
        dropout.build_dropout_examples(data.learners, data.logs)
    )
    Warehouse(spark, warehouse).table("dropout_quality").replace(model.quality)
    return model.predictions


def learner_segments(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster active members into five behaviour segments; write centroids to `segment_centres`."""
    data = Dataset(spark, data_dir)
    model = segments.segment_members(
        compute_member_totals(data.learners, data.logs, data.outcomes)
    )
    Warehouse(spark, warehouse).table("segment_centres").replace(model.centres)
    return model.members


def item_difficulty_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate ability-adjusted item difficulty and write abilities to `learner_abilities`."""
    data = Dataset(spark, data_dir)
    model = difficulty.fit_difficulties(
        get_assessment_results(data.logs, data.outcomes)
    )
    Warehouse(spark, warehouse).table("learner_abilities").replace(model.abilities)
    return model.difficulties


def knowledge_tracing(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the probability that each learner knows each outcome, modelling guesses and slips.

    Writes the fitted parameters to `knowledge_parameters` and holdout error to `knowledge_quality`.
    """
    data = Dataset(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    model = knowledge.fit_knowledge_tracing(
        knowledge.build_answer_histories(data.logs, data.outcomes)
    )
    tables.table("knowledge_parameters").replace(model.parameters)
    tables.table("knowledge_quality").replace(model.quality)
    return model.knowledge


def arm_uplift_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict each member's response to each arm and write holdout results to `uplift_policies`."""
    data = Dataset(spark, data_dir)
    model = uplift.fit_uplift(
        uplift.build_experiment_results(data.learners, data.logs, data.outcomes)
    )
    Warehouse(spark, warehouse).table("uplift_policies").replace(model.policies)
    return model.prospects


def position_bias_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate click bias per list position and write item attractiveness to `item_appeals`."""
    data = Dataset(spark, data_dir)
    placements = position_bias.aggregate_placements(
        data.learners, data.logs, data.impressions
    )
    model = position_bias.fit_position_bias(placements)
    Warehouse(spark, warehouse).table("item_appeals").replace(model.appeals)
    return model.positions
