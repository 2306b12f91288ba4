"""Next-activity recommendations using item-to-item collaborative filtering.

A member's sequence (`trail`) holds the listed activities they used, in order of first use, so its
length is bounded by the number of activities in the app. The model is an item-to-item matrix of
how closely one activity follows another across all sequences. A candidate's score is the sum of
its weights over the member's whole sequence, with exponential decay for older activities.
Popularity breaks ties.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.operators.content import filter_listed_activity_events
from armgauge.operators.joins import top_n_per_group
from armgauge.operators.learners import members
from armgauge.sources.scratch import materialize

# Sequences at least this long have their last activity held out for evaluation.
MIN_USES_TO_HOLD_OUT = 5

# Added to an activity's usage count to downweight transitions from rare activities.
SHRINKAGE = 5

# The item-to-item matrix is broadcast in tiles of about this many entries, with one pass per tile.
TILE_ENTRIES = 2_000_000

_POPULARITY_WEIGHT = 1e-6


class Recommendations(NamedTuple):
    """Ranked activities per member, and one row of holdout hit rates."""

    ranked: DataFrame
    quality: DataFrame


def build_activity_sequences(
    learners: DataFrame, logs: DataFrame, app_structure: DataFrame
) -> DataFrame:
    """Return each member's training sequence (`trail`) and `held_out` last activity, if any."""
    sequence = F.col("used")
    has_holdout = F.size(sequence) >= MIN_USES_TO_HOLD_OUT
    sorted_activities = F.sort_array(
        F.collect_list(F.struct("first_at", "activity_id"))
    )
    return (
        filter_listed_activity_events(logs, app_structure)
        .groupBy("learner_id", "activity_id")
        .agg(F.min("received_at").alias("first_at"))
        .groupBy("learner_id")
        .agg(sorted_activities["activity_id"].alias("used"))
        .join(members(learners), "learner_id")
        .select(
            "learner_id",
            F.slice(sequence, 1, F.size(sequence) - has_holdout.cast("int")).alias(
                "trail"
            ),
            F.when(has_holdout, F.element_at(sequence, -1)).alias("held_out"),
        )
    )


def recommend(
    sequences: DataFrame,
    limit: int = 10,
    decay: float = 0.5,
    tile_entries: int = TILE_ENTRIES,
) -> Recommendations:
    """Return each member's top `limit` unused activities, drawn from other members' sequences.

    Weights are multiplied by `decay` for each activity between a co-occurring pair, and for each
    step back from the member's latest activity.
    """
    sequences = materialize(sequences)
    interactions = sequences.select(F.explode("trail").alias("activity_id"))
    usage_counts = materialize(interactions.groupBy("activity_id").count())
    weights = materialize(
        _compute_cooccurrence_weights(sequences, decay)
        .join(usage_counts.toDF("source", "uses"), "source")
        .withColumn("strength", F.col("closeness") / (F.col("uses") + SHRINKAGE))
    )
    num_tiles = usage_counts.count() ** 2 // tile_entries + 1
    tile_filters = [
        F.pmod(F.hash("activity_id"), F.lit(num_tiles)) == tile
        for tile in range(num_tiles)
    ]
    tile_candidates = (
        _select_top_candidates(
            sequences,
            usage_counts.filter(in_tile),
            weights.filter(in_tile),
            limit,
            decay,
        )
        for in_tile in tile_filters
    )
    candidates = reduce(DataFrame.union, tile_candidates)
    sort_order = [F.desc("score"), "activity_id"]
    top_candidates = materialize(
        top_n_per_group(candidates, ["learner_id", "model"], sort_order, limit)
    )
    num_held_out = sequences.select(F.count("held_out")).scalar()
    is_model = F.col("model")
    is_hit = F.col("hit")
    metrics = top_candidates.agg(
        num_held_out.alias("held_out"),
        F.try_divide(F.count_if(is_hit & is_model), num_held_out).alias("hit_share"),
        F.try_divide(F.count_if(is_hit & ~is_model), num_held_out).alias(
            "popularity_hit_share"
        ),
    )
    ranked = top_candidates.filter(is_model).select(
        "learner_id", "place", "activity_id", "score"
    )
    return Recommendations(ranked, metrics)


def _compute_cooccurrence_weights(sequences: DataFrame, decay: float) -> DataFrame:
    """Count how often `activity_id` follows `source`, decayed by the gap between them.

    Each batch is pre-aggregated one gap size at a time.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["trail"].flatten().dictionary_encode()
            activity_ids, codes = encoded.dictionary, encoded.indices.to_numpy().astype(
                np.int64
            )
            lengths = batch["trail"].value_lengths().to_numpy()
            sequence_ends = np.repeat(np.cumsum(lengths), lengths)
            source_idx = np.arange(len(codes))
            gap = 1
            while len(
                source_idx := source_idx[source_idx + gap < sequence_ends[source_idx]]
            ):
                pair_codes = (
                    codes[source_idx] * len(activity_ids) + codes[source_idx + gap]
                )
                pair_codes, counts = np.unique(pair_codes, return_counts=True)
                pair_ids = [
                    activity_ids.take(idx)
                    for idx in np.divmod(pair_codes, len(activity_ids))
                ]
                columns = [*pair_ids, counts * decay ** (gap - 1)]
                yield pa.record_batch(columns, ["source", "activity_id", "closeness"])
                gap += 1

    return (
        sequences.select("trail")
        .mapInArrow(
            aggregate_batches, "source string, activity_id string, closeness double"
        )
        .groupBy("source", "activity_id")
        .agg(F.sum("closeness").alias("closeness"))
    )


def _select_top_candidates(
    sequences: DataFrame,
    usage_counts: DataFrame,
    weights: DataFrame,
    limit: int,
    decay: float,
) -> DataFrame:
    """Select each member's top unused activities in one tile, by model score and by popularity."""
    candidates = usage_counts.toArrow().sort_by("activity_id")
    entries = weights.toArrow()
    candidate_ids = candidates["activity_id"].combine_chunks()
    source_ids = entries["source"].unique()
    popularity = np.log(candidates["count"].to_numpy())

    def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
        """Return each value's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
        return pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()

    matrix = np.zeros((len(source_ids) + 1, len(candidate_ids)))
    entry_idx = lookup_indices(entries["source"], source_ids), lookup_indices(
        entries["activity_id"], candidate_ids
    )
    matrix[entry_idx] = entries["strength"].to_numpy()
    broadcast_matrix = sequences.sparkSession.sparkContext.broadcast(matrix)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[n : n + 1000]
            for full_batch in batches
            for n in range(0, len(full_batch), 1000)
        ):
            used_ids = batch["trail"].flatten()
            lengths = batch["trail"].value_lengths().to_numpy()
            is_unused = np.ones((len(batch), len(candidate_ids) + 1), bool)
            is_unused[
                np.repeat(np.arange(len(batch)), lengths),
                lookup_indices(used_ids, candidate_ids),
            ] = False
            baseline_scores = np.where(is_unused[:, :-1], popularity, -np.inf)
            model_scores = _POPULARITY_WEIGHT * baseline_scores
            source_rows = lookup_indices(used_ids, source_ids)
            for lag in range(lengths.max()):
                lag_idx = np.cumsum(lengths)[lengths > lag] - 1 - lag
                model_scores[lengths > lag] += (
                    decay**lag * broadcast_matrix.value[source_rows[lag_idx]]
                )
            for is_model, scores in (True, model_scores), (False, baseline_scores):
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :limit]
                member_idx, rank = np.take_along_axis(is_unused, top_idx, 1).nonzero()
                recommended_ids = candidate_ids.take(top_idx[member_idx, rank])
                yield pa.record_batch(
                    {
                        "learner_id": batch["learner_id"].take(member_idx),
                        "model": np.full(len(member_idx), is_model),
                        "activity_id": recommended_ids,
                        "score": scores[member_idx, top_idx[member_idx, rank]],
                        "hit": pc.equal(
                            recommended_ids, batch["held_out"].take(member_idx)
                        ),
                    }
                )

    schema = "learner_id string, model boolean, activity_id string, score double, hit boolean"
    return sequences.mapInArrow(score_batches, schema)
