"""Operators on the catalogue's parent-child hierarchy, which may have cycles and dangling links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.operators.catalogue import (
    get_assessed_outcomes,
    get_outcome_ids,
    get_parent_links,
)
from armgauge.operators.events import with_known
from armgauge.operators.joins import (
    broadcast_if_small,
    cross_join_groups,
    top_n_per_group,
)
from armgauge.operators.learners import group_size, members
from armgauge.operators.mastery import get_mastered_outcomes
from armgauge.sources.scratch import materialize
from armgauge.terms import GROUP_COLUMN


def _compute_shortest_paths(outcomes: DataFrame) -> DataFrame:
    """Compute every `(outcome_id, ancestor_id, distance)` in O(log depth) iterations.

    Any undiscovered shortest path starts with a known path of maximum length, so joining only
    those paths to all known paths doubles the distance covered in each iteration.
    """
    edges = get_parent_links(outcomes).withColumnRenamed("parent", "ancestor_id")
    paths = materialize(edges.withColumn("distance", F.lit(1)))
    max_distance = 1
    while not (frontier := paths.filter(F.col("distance") == max_distance)).isEmpty():
        next_hops = paths.withColumnRenamed("outcome_id", "via")
        extended = (
            frontier.select("outcome_id", F.col("ancestor_id").alias("via"))
            .join(next_hops, "via")
            .select("outcome_id", "ancestor_id", F.col("distance") + max_distance)
        )
        grouped = paths.union(extended).groupBy("outcome_id", "ancestor_id")
        paths = materialize(grouped.agg(F.min("distance").alias("distance")))
        max_distance = 2 * max_distance
    return paths


def outcome_ancestors(outcomes: DataFrame) -> DataFrame:
    """Return each outcome's ancestors at any depth. An outcome in a cycle is its own ancestor."""
    catalogue_ids = get_outcome_ids(outcomes).select(
        F.col("outcome_id").alias("ancestor_id"), F.lit(True).alias("in_catalogue")
    )
    ancestors = (
        _compute_shortest_paths(outcomes)
        .join(catalogue_ids, "ancestor_id", "left")
        .na.fill(False)
    )
    return ancestors.select("outcome_id", "ancestor_id", "distance", "in_catalogue")


def mastery_rollup(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Aggregate mastery by group and *branch* (an outcome and its assessed descendants)."""
    ancestors = outcome_ancestors(outcomes).filter("in_catalogue")
    assessed = get_assessed_outcomes(outcomes)
    branches = materialize(
        ancestors.select("outcome_id", F.col("ancestor_id").alias("branch"))
        .join(assessed, "outcome_id", "semi")
        .union(assessed.withColumn("branch", F.col("outcome_id")))
        .distinct()
        .withColumn("branch_outcomes", F.count("*").over(Window.partitionBy("branch")))
    )
    branch_size = F.col("branch_outcomes")
    branch_mastery = (
        get_mastered_outcomes(logs, outcomes)
        # Repartition by learner first to avoid another shuffle after the join fans out the rows.
        .repartition("learner_id")
        .join(members(learners), "learner_id")
        .join(broadcast_if_small(branches), "outcome_id")
        .groupBy("learner_id", GROUP_COLUMN, "branch", branch_size)
        .count()
        .groupBy(GROUP_COLUMN, "branch")
        .agg(
            F.sum("count").alias("mastered"),
            F.count("*").alias("members_any"),
            F.count_if(F.col("count") == branch_size).alias("members_all"),
        )
    )
    return (
        cross_join_groups(
            group_size(learners), branches.select("branch", branch_size).distinct()
        )
        .join(branch_mastery, [GROUP_COLUMN, "branch"], "left")
        .na.fill(0)
        .select(
            GROUP_COLUMN,
            F.col("branch").alias("outcome_id"),
            branch_size,
            "mastered",
            "members_any",
            "members_all",
            (F.col("mastered") / (branch_size * F.col("group_size"))).alias("coverage"),
        )
    )


def next_outcomes(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame, limit: int = 3
) -> DataFrame:
    """Recommend the most widely mastered outcomes that each member is ready for.

    A member is ready for an unmastered, assessed outcome once they have mastered all its assessed
    parents. Outcomes with such parents are found by joining on the member's mastered outcomes; the
    rest come from one ranked list. This avoids cross joining members with the whole catalogue.
    """
    member_ids = with_known(members(learners), "learner_id").select("learner_id")
    progress = materialize(
        member_ids.join(get_mastered_outcomes(logs, outcomes), "learner_id", "left")
        .groupBy("learner_id")
        .agg(F.collect_list("outcome_id").alias("done"))
    )
    candidates = materialize(_get_candidate_outcomes(outcomes, progress))
    ready = _get_unlocked_candidates(progress, candidates).union(
        _get_top_root_candidates(progress, candidates, limit)
    )
    unmastered = ready.filter(~F.array_contains("done", F.col("outcome_id"))).drop(
        "done"
    )
    ranked = top_n_per_group(
        unmastered, ["learner_id"], [F.desc("masters"), "outcome_id"], limit
    )
    return ranked.select("learner_id", "place", "outcome_id", "masters")


def _get_candidate_outcomes(outcomes: DataFrame, progress: DataFrame) -> DataFrame:
    """Return assessed outcomes with their `masters` count and assessed `parents` (null if none)."""
    assessed = get_assessed_outcomes(outcomes)
    mastery_counts = (
        progress.select(F.explode("done").alias("outcome_id"))
        .groupBy("outcome_id")
        .count()
    )
    prerequisites = (
        get_parent_links(outcomes)
        .filter(F.col("parent") != F.col("outcome_id"))
        .join(assessed.withColumnRenamed("outcome_id", "parent"), "parent", "semi")
        .groupBy("outcome_id")
        .agg(F.collect_list("parent").alias("parents"))
    )
    return (
        assessed.join(mastery_counts, "outcome_id", "left")
        .join(prerequisites, "outcome_id", "left")
        .select("outcome_id", F.coalesce("count", F.lit(0)).alias("masters"), "parents")
    )


def _get_unlocked_candidates(progress: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return candidates whose parents a member has all mastered, joining on the first parent."""
    children = broadcast_if_small(
        candidates.withColumn("first_parent", F.array_min("parents"))
    )
    return (
        progress.withColumn("first_parent", F.explode("done"))
        .join(children, "first_parent")
        .filter(F.size(F.array_except("parents", "done")) == 0)
        .select("learner_id", "done", "outcome_id", "masters")
    )


def _get_top_root_candidates(
    progress: DataFrame, candidates: DataFrame, limit: int
) -> DataFrame:
    """Return enough top root candidates per member to leave `limit` after removing mastered ones."""
    sort_key = F.struct((-F.col("masters")).alias("order"), "outcome_id", "masters")
    # Cap the shared array at `limit` more elements than the longest existing `done` array.
    max_roots = limit + (progress.agg(F.max(F.size("done"))).first()[0] or 0)
    ranked_roots = candidates.filter("parents IS NULL").orderBy(
        F.desc("masters"), "outcome_id"
    )
    top_roots = ranked_roots.limit(max_roots).select(
        F.sort_array(F.collect_list(sort_key))
    )
    member_roots = progress.withColumn(
        "roots", F.slice(top_roots.scalar(), 1, F.size("done") + limit)
    )
    return member_roots.select("learner_id", "done", F.inline("roots")).drop("order")
