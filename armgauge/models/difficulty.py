"""Rasch model that jointly fits assessment difficulties and learner abilities.

A learner with ability a passes an activity with difficulty d with probability
1 / (1 + exp(d - a)). Both parameters have a standard normal prior. With the difficulties fixed,
each learner's ability can be solved independently, from at most one result per assessment
activity. Each iteration therefore solves the abilities within each partition, then aggregates
three terms per activity for a Newton step on the difficulties:

- `gradient`: the derivative of the loss with respect to the difficulty.
- `curvature`: the second derivative, with the abilities held fixed.
- `stiffness`: the change in the gradient when all difficulties rise and abilities are refitted.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.operators.joins import broadcast_if_small
from armgauge.sources.scratch import materialize, release

# The fit converges when every difficulty is estimated to be within this distance of the optimum.
TOLERANCE = 0.01
MAX_ITERATIONS = 200


class DifficultyModel(NamedTuple):
    """Fitted `difficulty` per activity and `ability` per learner."""

    difficulties: DataFrame
    abilities: DataFrame


def fit_difficulties(results: DataFrame) -> DifficultyModel:
    """Fit the model to one row `(learner_id, activity_id, passed)` per learner and activity."""
    results = materialize(results.select("learner_id", "activity_id", "passed"))
    # Cache the results partitioned by learner to avoid a shuffle on every iteration.
    by_learner = results.repartition("learner_id").persist()
    log_odds = F.log((F.count("*") - F.sum("passed") + 2) / (F.sum("passed") + 2))
    terms = estimate = materialize(
        results.groupBy("activity_id").agg(log_odds.alias("difficulty"))
    )
    gradient, curvature, stiffness = map(F.col, ("gradient", "curvature", "stiffness"))
    coupling = 1 - stiffness / curvature
    try:
        for _ in range(MAX_ITERATIONS):
            previous, terms = terms, materialize(
                _compute_newton_terms(by_learner, estimate)
            )
            release(previous)
            max_error, shift = terms.agg(
                F.max(F.abs(gradient) / stiffness),
                F.sum(coupling * gradient) / F.sum(coupling * stiffness),
            ).first()
            if max_error is None or max_error <= TOLERANCE:
                fitted = terms.select("activity_id", "learners", "passed", "difficulty")
                return DifficultyModel(
                    fitted, _solve_abilities(results, fitted, per_learner=True)
                )
            # Use the diagonal of the Hessian, corrected for a joint shift of all difficulties.
            step = F.greatest(
                F.lit(-1), F.least(F.lit(1), gradient / curvature + coupling * shift)
            )
            estimate = terms.withColumn("difficulty", F.col("difficulty") - step)
    finally:
        by_learner.unpersist()
    raise RuntimeError(f"the difficulties did not settle in {MAX_ITERATIONS} passes")


def _compute_newton_terms(results: DataFrame, estimate: DataFrame) -> DataFrame:
    return (
        _solve_abilities(results, estimate, per_learner=False)
        .groupBy("activity_id", "difficulty")
        .agg(
            F.sum("learners").cast("long").alias("learners"),
            F.sum("passed").cast("long").alias("passed"),
            (F.sum("gradient") + F.col("difficulty")).alias("gradient"),
            (F.sum("curvature") + 1).alias("curvature"),
            (F.sum("stiffness") + 1).alias("stiffness"),
        )
    )


def _solve_abilities(
    results: DataFrame, estimate: DataFrame, per_learner: bool
) -> DataFrame:
    """Solve for the optimal abilities given the estimated difficulties.

    Return the abilities if `per_learner` is set, otherwise partial sums of the Newton terms per
    activity.
    """
    term_names = ("learners", "passed", "gradient", "curvature", "stiffness")

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            activity_ids, passed, difficulty = batch["answers"].flatten().flatten()
            passed = passed.to_numpy()
            difficulty = difficulty.to_numpy()
            learner_idx = np.repeat(
                np.arange(len(batch)), batch["answers"].value_lengths().to_numpy()
            )
            ability, step = np.zeros(len(batch)), np.ones(1)
            while np.abs(step).max() > 1e-7:
                p_pass = 1 / (1 + np.exp(difficulty - ability[learner_idx]))
                weight = p_pass * (1 - p_pass)
                information = 1 + np.bincount(learner_idx, weight)
                step = (
                    ability + np.bincount(learner_idx, p_pass - passed)
                ) / information
                ability -= np.clip(step, -1, 1)
            if per_learner:
                yield pa.record_batch(
                    {"learner_id": batch["learner_id"], "ability": ability}
                )
                continue
            activity_idx = activity_ids.dictionary_encode().indices.to_numpy()
            first_idx = np.unique(activity_idx, return_index=True)[1]
            stiffness = weight / information[learner_idx]
            terms = (np.ones(len(passed)), passed, passed - p_pass, weight, stiffness)
            sums = {
                name: np.bincount(activity_idx, term)
                for name, term in zip(term_names, terms)
            }
            yield pa.record_batch(
                {
                    "activity_id": activity_ids.take(first_idx),
                    "difficulty": difficulty[first_idx],
                    **sums,
                }
            )

    difficulties = broadcast_if_small(estimate.select("activity_id", "difficulty"))
    learner_answers = (
        results.join(difficulties, "activity_id")
        .groupBy("learner_id")
        .agg(
            F.collect_list(F.struct("activity_id", "passed", "difficulty")).alias(
                "answers"
            )
        )
    )
    if per_learner:
        return learner_answers.mapInArrow(
            solve_batches, "learner_id string, ability double"
        )
    sums_schema = ", ".join(f"{name} double" for name in ("difficulty", *term_names))
    return learner_answers.select("answers").mapInArrow(
        solve_batches, f"activity_id string, {sums_schema}"
    )
