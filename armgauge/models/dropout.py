"""Predict from a member's first week whether they will be inactive for the next three weeks."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions.times import DAY, to_micros
from armgauge.models.evaluation import area_under_roc, assign_split
from armgauge.operators.events import with_known
from armgauge.operators.joins import salted_join
from armgauge.operators.learners import members
from armgauge.sources.scratch import materialize
from armgauge.terms import CLICK_ACTIVITY, GROUP_COLUMN, LAUNCH_ACTIVITY

EARLY_PERIOD = timedelta(days=7)
OBSERVED_PERIOD = timedelta(days=28)

_COUNT_FEATURES = ("events", "launches", "clicks", "active_days", "days_reached")
_CATEGORICAL_FEATURES = (GROUP_COLUMN, "locale", "platform", "app_version")
# Strength of the ridge penalty, expressed as a number of training rows.
_PENALTY_ROWS = 10


class DropoutModel(NamedTuple):
    """Dropout `probability` and `dropped` label per member, and one row of test metrics."""

    predictions: DataFrame
    quality: DataFrame


def build_dropout_examples(learners: DataFrame, logs: DataFrame) -> DataFrame:
    """Build features and the `dropped` label for each member with a full observation period."""
    signup_micros = F.unix_micros("created_at")
    log_end_micros = logs.select(F.unix_micros(F.max("received_at"))).scalar()
    eligible_members = with_known(
        members(
            learners, "created_at", "locale", "device.platform", "device.app_version"
        ),
        "learner_id",
    ).filter(signup_micros + to_micros(OBSERVED_PERIOD) <= log_end_micros)
    events = salted_join(
        with_known(logs, "learner_id").select(
            "learner_id", "activity_id", "received_at"
        ),
        eligible_members.select("learner_id", "created_at"),
        "learner_id",
    )
    account_age = F.unix_micros("received_at") - signup_micros
    is_early = account_age < to_micros(EARLY_PERIOD)
    day_index = F.when(
        is_early, F.greatest(F.floor(account_age / to_micros(DAY)), F.lit(0))
    )
    activity_stats = events.groupBy("learner_id").agg(
        F.count_if(is_early).alias("events"),
        F.count_if(is_early & (F.col("activity_id") == LAUNCH_ACTIVITY)).alias(
            "launches"
        ),
        F.count_if(is_early & (F.col("activity_id") == CLICK_ACTIVITY)).alias("clicks"),
        F.bit_count(F.bit_or(F.pow(2, day_index).cast("long"))).alias("active_days"),
        F.max(day_index + 1).alias("days_reached"),
        F.bool_and(is_early | (account_age >= to_micros(OBSERVED_PERIOD))).alias(
            "dropped"
        ),
    )
    return (
        eligible_members.join(activity_stats, "learner_id", "left")
        .na.fill({"dropped": True, **dict.fromkeys(_COUNT_FEATURES, 0)})
        .withColumn("split", assign_split("learner_id"))
    )


def fit_dropout(
    examples: DataFrame, num_hash_buckets: int = 256, auc_bins: int = 10_000
) -> DropoutModel:
    """Fit a ridge logistic regression on the training split and score all examples.

    `examples` is the output of `build_dropout_examples`. Categorical features are hashed into
    `num_hash_buckets` buckets. See `area_under_roc` for `auc_bins`.
    """
    examples = materialize(examples)
    scored = materialize(
        _with_probability(examples, num_hash_buckets).select(
            F.col("learner_id").alias("_id"),
            "split",
            "dropped",
            "probability",
            "events",
        )
    )
    label = F.col("dropped").cast("double")
    train_rate = scored.filter("split = 'train'").select(F.avg(label)).scalar()
    test_df = scored.filter("split = 'test'").withColumn("train_rate", train_rate)

    def mean_squared_error(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) - label) ** 2)

    metrics = test_df.agg(
        F.count("*").alias("test_rows"),
        mean_squared_error("probability").alias("mean_squared_error"),
        mean_squared_error("train_rate").alias("train_rate_mean_squared_error"),
    )
    scores = {
        "auc": F.col("probability"),
        "fewest_events_auc": 1 / (1 + F.col("events")),
    }
    aucs = {
        name: area_under_roc(test_df, score, "dropped", auc_bins)
        for name, score in scores.items()
    }
    return DropoutModel(scored.drop("events"), metrics.withColumns(aucs))


def _with_probability(examples: DataFrame, num_hash_buckets: int) -> DataFrame:
    is_train = F.col("split") == "train"
    num_rows, num_dropped = (
        examples.filter(is_train).agg(F.count("*"), F.count_if("dropped")).first()
    )
    if num_dropped in (0, num_rows):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return examples.withColumn(
            "probability", F.lit((num_dropped + 1) / (num_rows + 2))
        )
    hasher = FeatureHasher(
        numFeatures=num_hash_buckets,
        inputCols=_CATEGORICAL_FEATURES,
        outputCol="traits",
    )
    log_counts = {f"log_{name}": F.log1p(name) for name in _COUNT_FEATURES}
    assembler = VectorAssembler(inputCols=[*log_counts, "traits"], outputCol="features")
    features_df = assembler.transform(
        hasher.transform(examples.withColumns(log_counts))
    )
    train_df = features_df.filter(is_train).withColumn(
        "label", F.col("dropped").cast("double")
    )
    # Iteratively reweighted least squares takes a few iterations; gradient descent takes dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=_PENALTY_ROWS / num_rows,
        tol=1e-3,
        predictionCol="probability",
    )
    return estimator.fit(materialize(train_df.select("features", "label"))).transform(
        features_df
    )
