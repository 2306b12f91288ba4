"""Data quality checks for records that are excluded from the report or distort its metrics."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions.json_text import kind
from armgauge.functions.times import utc_date
from armgauge.operators import catalogue
from armgauge.operators.events import (
    count_events_per_learner,
    untimely_reason,
    with_known,
)
from armgauge.operators.joins import salted_join
from armgauge.operators.learners import clean_learners, is_eligible
from armgauge.operators.report import (
    learner_tallies,
    compute_learner_totals,
    with_totals,
)
from armgauge.operators.scores import (
    attempts,
    is_pass,
    filter_assessment_events,
    with_score,
)
from armgauge.sources.scratch import materialize
from armgauge.terms import GROUP_COLUMN, LAUNCH_ACTIVITY

# Maps each funnel stage to the total that must be positive for a learner to reach it.
_FUNNEL_STAGES = {
    "active": "events",
    "launched": "launches",
    "clicked": "clicks",
    "scored": "attempts",
    "mastering": "mastered",
}


def build_eligibility_funnel(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count the learners in each of the report's base populations, per group label (including null)."""
    all_learners = clean_learners(learners).select(
        F.col("_id").alias("learner_id"), GROUP_COLUMN, "selected"
    )
    stage_counts = [
        F.count_if(is_eligible() & (F.col(total_col) > 0)).alias(stage)
        for stage, total_col in _FUNNEL_STAGES.items()
    ]
    return (
        with_totals(
            all_learners, compute_learner_totals(learner_tallies(logs, outcomes))
        )
        .groupBy(GROUP_COLUMN)
        .agg(
            F.count("*").alias("learners"),
            F.count_if(is_eligible()).alias("eligible"),
            *stage_counts,
        )
    )


def _classify_learners(learners: DataFrame) -> DataFrame:
    status = (
        F.when(~is_eligible(), "ineligible")
        .when(F.col(GROUP_COLUMN).isNull(), "no_group")
        .otherwise("counted")
    )
    return clean_learners(learners).select(
        F.col("_id").alias("learner_id"), status.alias("fate")
    )


def _event_status() -> Column:
    unmatched_reason = F.when(F.col("learner_id").isNull(), "no_learner_id").otherwise(
        "unknown_learner"
    )
    return F.coalesce("fate", unmatched_reason).alias("fate")


def get_excluded_events(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the log rows excluded from the report, with the exclusion reason in `fate`."""
    joined = salted_join(logs, _classify_learners(learners), "learner_id", "left")
    return joined.select(*logs.columns, _event_status()).filter(
        F.col("fate") != "counted"
    )


def summarize_log_attribution(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Count log rows and learner ids by arrival date and status (`fate`)."""
    return (
        logs.groupBy("learner_id", utc_date("received_at").alias("day"))
        .count()
        .join(_classify_learners(learners), "learner_id", "left")
        .groupBy("day", _event_status())
        .agg(F.sum("count").alias("events"), F.count("learner_id").alias("learner_ids"))
    )


def clock_audit(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Count known learners' total, undated, future and late events per platform and app version.

    `affected_learners` distinguishes a few faulty device clocks from a release-wide bug.
    """
    reasons = ("undated", "future", "late")
    devices = clean_learners(learners).select(
        F.col("_id").alias("learner_id"), "device.*"
    )
    return (
        logs.withColumn("reason", untimely_reason())
        .groupBy("learner_id")
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in reasons
            ),
        )
        .join(devices, "learner_id")
        .groupBy("platform", "app_version")
        .agg(
            F.count("*").alias("learners"),
            F.count_if(F.greatest(*reasons) > 0).alias("affected_learners"),
            *(F.sum(name).alias(name) for name in ("events", *reasons)),
        )
    )


def profile_value_types(logs: DataFrame) -> DataFrame:
    """Profile `value` by activity and JSON type: event count, score counts and maximum length."""
    return (
        with_score(logs)
        .groupBy("activity_id", kind(F.col("value")).alias("kind"))
        .agg(
            F.count("*").alias("events"),
            F.count("score").alias("valid_scores"),
            F.count_if(is_pass()).alias("positive_scores"),
            F.coalesce(F.max(F.length("value")), F.lit(0)).alias("longest"),
        )
    )


def reconcile_launch_counts(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the learners whose reported `launch_count` differs from their logged launches."""
    launches = count_events_per_learner(logs, LAUNCH_ACTIVITY)
    return (
        clean_learners(learners)
        .select("_id", GROUP_COLUMN, F.col("launch_count").alias("reported"))
        .join(launches, F.col("_id") == F.col("learner_id"), "left")
        .select(
            "_id",
            GROUP_COLUMN,
            "reported",
            F.coalesce("launches", F.lit(0)).alias("logged"),
        )
        .filter(F.col("reported") != F.col("logged"))
        .withColumn("difference", F.try_subtract("reported", "logged"))
    )


def audit_catalogue(
    outcomes: DataFrame, app_structure: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return one row per outcome issue; `detail` names the offending parent or activity, if any."""
    id_counts = catalogue.resolve_outcome_id(outcomes).groupBy("outcome_id").count()
    is_missing_id = F.col("outcome_id") == ""
    assessment_pairs = catalogue.get_assessment_pairs(outcomes)
    referenced_pairs = assessment_pairs.union(
        catalogue.explode_activities(outcomes, "promotes")
    ).distinct()
    parent_links = catalogue.get_parent_links(outcomes)
    valid_parents = id_counts.select(F.col("outcome_id").alias("parent"))
    listed_activities = catalogue.get_listed_activities(app_structure)
    scored_activities = (
        attempts(filter_assessment_events(logs, outcomes))
        .select("activity_id")
        .distinct()
    )
    no_detail = F.lit("")
    parent = F.col("parent")
    activity = F.col("activity_id")
    checks = {
        "missing_id": (id_counts.filter(is_missing_id), no_detail),
        "repeated_id": (
            id_counts.filter(~is_missing_id & (F.col("count") > 1)),
            no_detail,
        ),
        "unassessed": (
            id_counts.join(assessment_pairs, "outcome_id", "anti"),
            no_detail,
        ),
        "unknown_parent": (parent_links.join(valid_parents, "parent", "anti"), parent),
        "unlisted_activity": (
            referenced_pairs.join(listed_activities, "activity_id", "anti"),
            activity,
        ),
        "never_scored": (
            assessment_pairs.join(scored_activities, "activity_id", "anti"),
            activity,
        ),
    }
    findings = (
        violations.select(
            "outcome_id", F.lit(issue).alias("issue"), detail.alias("detail")
        )
        for issue, (violations, detail) in checks.items()
    )
    return reduce(DataFrame.union, findings)


def find_heavy_hitters(logs: DataFrame, one_in: int = 2000) -> DataFrame:
    """Find the learner-activity pairs with at least 1/`one_in` of the rows that have both keys.

    Counting all pairs would shuffle most of the log, so the first pass counts hash buckets instead.
    A frequent pair must fall in a frequent bucket, of which there are at most `one_in`. The second
    pass computes exact counts for only the pairs in those buckets.
    """
    pairs = with_known(logs, "learner_id", "activity_id").withColumn(
        "bucket", F.pmod(F.xxhash64("learner_id", "activity_id"), F.lit(16 * one_in))
    )
    bucket_counts = materialize(pairs.groupBy("bucket").count())
    is_frequent = (
        F.col("count") * one_in >= bucket_counts.select(F.sum("count")).scalar()
    )
    return (
        pairs.join(F.broadcast(bucket_counts.filter(is_frequent)), "bucket", "semi")
        .groupBy("learner_id", "activity_id")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "estimated_events")
    )
