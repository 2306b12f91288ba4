"""Experiment eligibility and group membership.

A learner is *eligible* if `selected` coerces to 0. A *member* is an eligible learner with a
`recommendation_method`; that exact string is the member's *group*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions.columns import coerce_int, conform_columns, normalize_keys
from armgauge.terms import GROUP_COLUMN


def clean_learners(learners: DataFrame) -> DataFrame:
    """Normalize learner ids to strings and coerce `selected` and `launch_count` to integers.

    Only `recommendation_method` is required. If `selected` is missing, every learner is eligible.
    """
    defaults = {"_id": None, "selected": 0, "launch_count": 0}
    conformed = conform_columns(learners, required=[GROUP_COLUMN], defaults=defaults)
    return coerce_int(
        normalize_keys(conformed, ["_id", GROUP_COLUMN]), ["selected", "launch_count"]
    )


def is_eligible() -> Column:
    """Return a predicate for whether a cleaned learner is eligible for the experiment."""
    return F.col("selected") == 0


def get_eligible_learners(learners: DataFrame) -> DataFrame:
    """Return the cleaned, eligible learners with all their columns."""
    return clean_learners(learners).filter(is_eligible())


def members(learners: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each member's `learner_id` and group, plus any additional `columns`."""
    assigned = get_eligible_learners(learners).filter(F.col(GROUP_COLUMN).isNotNull())
    return assigned.select(F.col("_id").alias("learner_id"), GROUP_COLUMN, *columns)


def attach_group(per_learner: DataFrame, learners: DataFrame) -> DataFrame:
    """Add the group of each `learner_id`; it is null for unknown and ineligible learners."""
    return per_learner.join(members(learners), "learner_id", "left")


def group_size(learners: DataFrame) -> DataFrame:
    """Count the members of each group, including inactive ones."""
    return members(learners).groupBy(GROUP_COLUMN).agg(F.count("*").alias("group_size"))
