"""Parse and aggregate scores from the log's mixed-type `value` field.

An *attempt* is an event with a valid score, a learner and an activity. It *passes* if the score
is above 0.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions.json_text import valid_score
from armgauge.operators.catalogue import get_assessing_activities
from armgauge.operators.events import with_known
from armgauge.operators.joins import broadcast_if_small
from armgauge.sources.schemas import conform_logs
from armgauge.sources.scratch import materialize


class ScoreMatrix(NamedTuple):
    """Matrix rows `(learner_id, scores)` and the `(position, activity_id)` index of the arrays."""

    rows: DataFrame
    activities: DataFrame


def is_pass(score_column: str = "score") -> Column:
    """Return a predicate for a passing score; any score above 0 passes."""
    return F.col(score_column) > 0


def with_score(logs: DataFrame) -> DataFrame:
    """Add a `score` column, which is null for events without a valid score."""
    return conform_logs(logs).withColumn("score", valid_score(F.col("value")))


def filter_scored_events(logs: DataFrame) -> DataFrame:
    """Return the events whose value is a valid score, with the parsed `score` column."""
    events_with_value = with_known(conform_logs(logs), "value")
    # The explode blocks predicate pushdown, so each value is parsed once rather than once per use.
    score = F.explode(F.array(valid_score(F.col("value"))))
    return with_known(events_with_value.withColumn("score", score), "score")


def attempts(logs: DataFrame) -> DataFrame:
    """Return the scored events with a non-null `learner_id` and `activity_id`."""
    return with_known(filter_scored_events(logs), "learner_id", "activity_id")


def filter_assessment_events(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the events whose activity assesses at least one outcome."""
    return logs.join(
        broadcast_if_small(get_assessing_activities(outcomes)), "activity_id", "semi"
    )


def get_best_scores(logs: DataFrame) -> DataFrame:
    """Return each learner's `best_score` on each activity that they attempted."""
    best_score = F.max("score").alias("best_score")
    return attempts(logs).groupBy("learner_id", "activity_id").agg(best_score)


def build_score_matrix(
    best_scores: DataFrame, max_width: int = 1_000_000
) -> ScoreMatrix:
    """Build one dense array of best scores per learner over all scored activities, 0 if missing.

    Uses arrays rather than columns because ids that differ only in case would collide as column
    names. The activity list is as long as one result row. Raises `ValueError` if there are more
    than `max_width` activities; use the sparse output of `get_best_scores` in that case.
    """
    best_scores = materialize(best_scores)
    width = best_scores.select("activity_id").distinct().count()
    if width > max_width:
        raise ValueError(f"{width} activities have scores, but a row takes {max_width}")
    sorted_ids = best_scores.agg(
        F.sort_array(F.collect_set("activity_id")).alias("ids")
    )
    activities = materialize(
        sorted_ids.select(F.posexplode("ids").alias("position", "activity_id"))
    )
    cells = F.col("cells")

    def zeros(count: Column) -> Column:
        return F.array_repeat(F.lit(0.0), count)

    def left_pad_cell(cell: Column, index: Column) -> Column:
        next_position = F.coalesce(F.get(cells, index - 1)["position"] + 1, F.lit(0))
        return F.concat(
            zeros(cell["position"] - next_position), F.array(cell["best_score"])
        )

    trailing_zeros = zeros(width - 1 - F.element_at(cells, -1)["position"])
    scores = F.concat(F.flatten(F.transform(cells, left_pad_cell)), trailing_zeros)
    rows = (
        best_scores.join(broadcast_if_small(activities), "activity_id")
        .groupBy("learner_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "best_score"))).alias(
                "cells"
            )
        )
        .select("learner_id", scores.alias("scores"))
    )
    return ScoreMatrix(rows, activities)


def pivot_scores(best_scores: DataFrame, activities: list[str]) -> DataFrame:
    """Pivot best scores to one column per activity in `activities`, filling missing scores with 0."""
    return (
        best_scores.groupBy("learner_id")
        .pivot("activity_id", activities)
        .max("best_score")
        .na.fill(0)
    )
