"""Compute PageRank over each group's activity transitions using iterative joins.

Both teleportation and dangling nodes lead to a uniformly random activity. The stationary
distribution is therefore proportional to the solution of

    visits = 1 + damping * (incoming visits)

An estimate minus its damped inflow is its implied source term, `supply`. If the source terms agree
within a relative tolerance, the estimate is proportional to the solution within that tolerance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.operators.joins import broadcast_if_small
from armgauge.sources.scratch import materialize, release
from armgauge.terms import GROUP_COLUMN

DAMPING = 0.85
TOLERANCE = 1e-4

_STEPS_PER_CHECK = 8
_NODE_KEY = [GROUP_COLUMN, "activity_id"]


def compute_activity_pagerank(
    transitions: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Return each activity's PageRank as `importance`, normalized to sum to 1 per group."""
    edges = materialize(transitions.withColumnRenamed("from_activity", "activity_id"))
    endpoints = F.explode(F.array("activity_id", "to_activity")).alias("activity_id")
    initial_visits = materialize(
        edges.select(GROUP_COLUMN, endpoints)
        .distinct()
        .withColumn("visits", F.lit(1.0))
    )

    def propagate(visits: DataFrame) -> DataFrame:
        contribution = damping * F.col("share") * F.col("visits")
        inflow = visits.join(broadcast_if_small(edges), _NODE_KEY).select(
            GROUP_COLUMN, "to_activity", contribution
        )
        return (
            initial_visits.union(inflow)
            .groupBy(_NODE_KEY)
            .agg(F.sum("visits").alias("visits"))
        )

    visits, materialized_dfs, source_term = (
        initial_visits,
        (),
        F.col("before") - F.col("visits") + 1,
    )
    while True:
        for _ in range(_STEPS_PER_CHECK - 1):
            visits = propagate(visits)
        previous = materialize(visits)
        current = materialize(
            propagate(previous).join(previous.toDF(*_NODE_KEY, "before"), _NODE_KEY)
        )
        group_stats = materialize(
            current.groupBy(GROUP_COLUMN).agg(
                F.sum("visits").alias("total"),
                F.avg(source_term).alias("supply"),
                (F.max(source_term) <= F.min(source_term) * (1 + TOLERANCE)).alias(
                    "settled"
                ),
            )
        )
        release(previous, *materialized_dfs)
        visits, materialized_dfs = current.join(
            broadcast_if_small(group_stats), GROUP_COLUMN
        ), (current, group_stats)
        if group_stats.filter("NOT settled").isEmpty():
            return visits.select(
                *_NODE_KEY, (F.col("visits") / F.col("total")).alias("importance")
            )
        # The overall scale is the slowest component to converge, so rescale directly.
        visits = visits.select(
            *_NODE_KEY, (F.col("visits") / F.col("supply")).alias("visits")
        )
