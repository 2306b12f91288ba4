"""Click model that separates position bias (`attention`) from item attractiveness (`appeal`).

An impression is clicked with probability `rate * attention * appeal`, where `rate` is the overall
click-through rate. Each factor is smoothed towards 1 by adding a pseudo-count of one to both its
observed and expected clicks. The fit alternates between the two sets of factors, using counts per
group, item and position.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.operators.attribution import count_impressions
from armgauge.operators.events import with_known
from armgauge.operators.joins import broadcast_if_small
from armgauge.operators.learners import members
from armgauge.sources.scratch import materialize, release
from armgauge.terms import GROUP_COLUMN

# The fit converges when the estimated relative error of every attention factor is below this.
TOLERANCE = 1e-3
MAX_ITERATIONS = 1_000

_COUNT_COLUMNS = ("impressions", "clicked_impressions")


class PositionBiasModel(NamedTuple):
    """Attention per position relative to position 1, and `appeal` per group and item."""

    positions: DataFrame
    appeals: DataFrame


def aggregate_placements(
    learners: DataFrame, logs: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Count members' total and clicked impressions per group, item and position.

    Only impressions with an item, a timestamp and a position of at least 1 are counted.
    """
    valid_impressions = with_known(impressions, "item_id", "shown_at")
    return (
        count_impressions(logs, valid_impressions, "item_id", "position")
        .filter(F.col("position") >= 1)
        .join(members(learners), "learner_id")
        .groupBy(GROUP_COLUMN, "item_id", "position")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def fit_position_bias(placements: DataFrame) -> PositionBiasModel:
    """Fit the model to the output of `aggregate_placements`.

    `relative_attention` is null if there is no data for position 1.
    """
    placements = materialize(placements)
    ctr = (
        placements.agg(F.sum("clicked_impressions") / F.sum("impressions")).first()[0]
        or 0.0
    )
    fitted = estimate = placements.select(
        "position", F.lit(1.0).alias("attention")
    ).distinct()
    last_change = 0.0
    for _ in range(MAX_ITERATIONS):
        previous = fitted
        fitted = materialize(
            _estimate_attentions(_estimate_appeals(placements, estimate, ctr), ctr)
        )
        release(previous)
        scale, change = _compute_rescaling(fitted)
        estimate = fitted.withColumn("attention", F.col("attention") * scale)
        # Changes shrink geometrically, so their ratio gives an estimate of the remaining error.
        if change < TOLERANCE**3 or change * last_change < TOLERANCE * (
            last_change - change
        ):
            break
        last_change = change
    else:
        raise RuntimeError(f"the attentions did not settle in {MAX_ITERATIONS} passes")
    top_attention = estimate.filter("position = 1").select("attention").scalar()
    relative_attention = (F.col("attention") / top_attention).alias(
        "relative_attention"
    )
    appeals = (
        _estimate_appeals(placements, estimate, ctr)
        .select(GROUP_COLUMN, "item_id", "appeal")
        .distinct()
    )
    return PositionBiasModel(
        estimate.select("position", *_COUNT_COLUMNS, relative_attention), appeals
    )


def _estimate_appeals(
    placements: DataFrame, estimate: DataFrame, ctr: float
) -> DataFrame:
    """Add each (group, item) pair's `appeal`, and `part`, the reciprocal of its row count."""
    item_window = Window.partitionBy(GROUP_COLUMN, "item_id")
    weighted_impressions = F.sum(F.col("impressions") * F.col("attention")).over(
        item_window
    )
    appeal = (F.sum("clicked_impressions").over(item_window) + 1) / (
        ctr * weighted_impressions + 1
    )
    with_attention = placements.join(
        broadcast_if_small(estimate.select("position", "attention")), "position"
    )
    return with_attention.withColumns(
        {"appeal": appeal, "part": 1 / F.count("*").over(item_window)}
    )


def _estimate_attentions(appeals: DataFrame, ctr: float) -> DataFrame:
    weighted_impressions = F.sum(F.col("impressions") * F.col("appeal"))
    return appeals.groupBy("position", F.col("attention").alias("before")).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        ((F.sum("clicked_impressions") + 1) / (ctr * weighted_impressions + 1)).alias(
            "attention"
        ),
        F.sum("part").alias("pairs"),
        F.sum(F.col("part") * F.col("appeal")).alias("appeal"),
    )


def _compute_rescaling(fitted: DataFrame) -> tuple[float, float]:
    """Return the optimal attention scale factor and the largest absolute log change after scaling.

    Multiplying all attentions and dividing all appeals by the same factor leaves the likelihood
    unchanged, so alternating updates alone would converge very slowly. At the optimum,
    `sum(attention - 1)` equals `sum(appeal - 1)`.
    """
    log_change = F.log(F.col("attention") / F.col("before"))
    attention_sum, appeal_sum, excess_pairs, min_change, max_change = fitted.agg(
        F.sum("attention"),
        F.sum("appeal"),
        F.sum(F.col("pairs") - 1),
        F.min(log_change),
        F.max(log_change),
    ).first()
    if attention_sum is None:
        return 1.0, 0.0
    scale = (
        2
        * appeal_sum
        / (excess_pairs + math.sqrt(excess_pairs**2 + 4 * attention_sum * appeal_sum))
    )
    return scale, max(
        abs(min_change + math.log(scale)), abs(max_change + math.log(scale))
    )
