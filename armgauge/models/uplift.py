"""Uplift model that predicts which arm maximizes each learner's launches and mastery.

Arms were randomly assigned, so one regression per target on the arm, the sign-up features and
their interactions estimates any member's outcome in any arm. Targets are modelled as
log(1 + count) to limit the influence of shared accounts, and back-transformed to *typical* counts.
Regularization strength is tuned on a validation subset of the training members: if the features
have no predictive power, every member is recommended the best overall arm.
"""

from functools import partial
from typing import NamedTuple

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions.labels import normalize_arm_label
from armgauge.models.evaluation import assign_split
from armgauge.operators.events import with_known
from armgauge.operators.report import compute_member_totals
from armgauge.session import run_concurrently
from armgauge.sources.scratch import materialize
from armgauge.terms import ARM_LABELS, CONTROL_ARM, GROUP_COLUMN

TARGET_METRICS = ("launches", "mastered")
CATEGORICAL_FEATURES = ("locale", "platform", "app_version")

# Candidate ridge penalties, each expressed as the member count at which a feature's effect is halved.
_RIDGE_PENALTIES = (30, 1_000, 30_000)
# Scale up the arm indicators so their coefficients are small enough to be effectively unpenalized.
_ARM_SCALE = 1_000.0


class UpliftModel(NamedTuple):
    """Predicted outcomes per member and arm, and policy evaluation results on held-out members."""

    prospects: DataFrame
    policies: DataFrame


def build_experiment_results(
    learners: DataFrame, logs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each member's features and targets; `assigned_arm` is null outside the designed arms."""
    totals = compute_member_totals(
        learners, logs, outcomes, "locale", "device.platform", "device.app_version"
    )
    return with_known(totals, "learner_id").select(
        "learner_id",
        normalize_arm_label(F.col(GROUP_COLUMN)).alias("assigned_arm"),
        *CATEGORICAL_FEATURES,
        *TARGET_METRICS,
    )


def fit_uplift(results: DataFrame, num_hash_buckets: int = 256) -> UpliftModel:
    """Fit on the training split of `build_experiment_results` and predict for each member and arm.

    Uplift is relative to the control. The `recommended` arm maximizes the sum of the two log targets.
    The categorical features and their arm interactions are hashed into `num_hash_buckets` features.
    """
    results = materialize(results.withColumn("split", assign_split("learner_id")))
    train = with_known(results, "assigned_arm").filter("split = 'train'")
    candidates = results.withColumn("arm", F.explode(F.lit(list(ARM_LABELS))))
    train_with_arm = train.withColumn("arm", F.col("assigned_arm"))
    predictions = _with_predictions(candidates, train_with_arm, num_hash_buckets)

    # Break ties in favour of the control arm.
    rank_key = F.struct(
        sum(F.col(f"log_{target}") for target in TARGET_METRICS),
        F.col("arm") == CONTROL_ARM,
        "arm",
    )
    typical_counts = {
        target: F.expm1(F.greatest(f"log_{target}", F.lit(0.0)))
        for target in TARGET_METRICS
    }
    arm_prediction = F.struct(
        "arm",
        *(
            typical_counts[target].alias(f"typical_{target}")
            for target in TARGET_METRICS
        ),
    )
    recommendations = materialize(
        predictions.groupBy("learner_id", "split", "assigned_arm", *TARGET_METRICS).agg(
            F.max_by("arm", rank_key).alias("best_arm"),
            F.max_by(arm_prediction, F.col("arm") == CONTROL_ARM).alias("control"),
            F.collect_list(arm_prediction).alias("options"),
        )
    )
    uplift_estimates = recommendations.select("*", F.inline("options")).select(
        "learner_id",
        "split",
        "assigned_arm",
        "arm",
        *(f"typical_{target}" for target in TARGET_METRICS),
        *(
            (F.col(f"typical_{target}") - F.col(f"control.typical_{target}")).alias(
                f"{target}_uplift"
            )
            for target in TARGET_METRICS
        ),
        (F.col("arm") == F.col("best_arm")).alias("recommended"),
    )
    return UpliftModel(uplift_estimates, _evaluate_policies(recommendations))


def _with_features(df: DataFrame, num_buckets: int) -> DataFrame:
    interactions = {
        f"arm_{name}": F.concat_ws("/", "arm", name) for name in CATEGORICAL_FEATURES
    }
    arm_indicators = {
        f"in_{arm}": (F.col("arm") == arm).cast("int") * _ARM_SCALE
        for arm in ARM_LABELS
    }
    hasher = FeatureHasher(
        numFeatures=num_buckets,
        inputCols=[*CATEGORICAL_FEATURES, *interactions],
        outputCol="hashed",
    )
    assembler = VectorAssembler(
        inputCols=[*arm_indicators, "hashed"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(df.withColumns({**interactions, **arm_indicators}))
    )


def _with_predictions(df: DataFrame, train: DataFrame, num_buckets: int) -> DataFrame:
    """Add `log_<target>` predictions, fitting on segments of identical features weighted by size."""
    is_validation = (F.pmod(F.xxhash64("learner_id"), F.lit(3)) == 0).alias("validates")
    aggregated = train.groupBy("arm", *CATEGORICAL_FEATURES, is_validation).agg(
        F.count("*").alias("members"),
        *(F.avg(F.log1p(target)).alias(target) for target in TARGET_METRICS),
    )
    segments = materialize(
        _with_features(aggregated, num_buckets).withColumn(
            "merit", sum(map(F.col, TARGET_METRICS))
        )
    )
    split_sizes = dict(segments.groupBy("validates").sum("members").collect())
    if not split_sizes:
        return df.withColumns(
            {f"log_{target}": F.lit(0.0) for target in TARGET_METRICS}
        )
    penalty = (
        _select_best_penalty(segments, split_sizes[False])
        if len(split_sizes) == 2
        else max(_RIDGE_PENALTIES)
    )
    estimators = [
        _build_ridge_regression(
            target, f"log_{target}", penalty / sum(split_sizes.values())
        )
        for target in TARGET_METRICS
    ]
    return _fit_and_predict(estimators, segments, _with_features(df, num_buckets))


def _select_best_penalty(segments: DataFrame, train_size: int) -> int:
    estimators = [
        _build_ridge_regression("merit", f"with_{n}", n / train_size)
        for n in _RIDGE_PENALTIES
    ]
    predictions = _fit_and_predict(
        estimators, segments.filter("NOT validates"), segments.filter("validates")
    )
    residuals = [F.col(f"with_{n}") - F.col("merit") for n in _RIDGE_PENALTIES]
    squared_errors = predictions.agg(
        *(F.sum(F.col("members") * residual**2) for residual in residuals)
    ).first()
    return min(zip(squared_errors, _RIDGE_PENALTIES))[1]


def _build_ridge_regression(
    label_col: str, prediction_col: str, reg_param: float
) -> LinearRegression:
    return LinearRegression(
        labelCol=label_col,
        predictionCol=prediction_col,
        weightCol="members",
        regParam=reg_param,
        standardization=False,
        solver="normal",
    )


def _fit_and_predict(
    estimators: list[LinearRegression], train: DataFrame, df: DataFrame
) -> DataFrame:
    for model in run_concurrently(
        train.sparkSession, *(partial(estimator.fit, train) for estimator in estimators)
    ):
        df = model.transform(df)
    return df


def _evaluate_policies(recommendations: DataFrame) -> DataFrame:
    """Estimate each policy's typical outcomes from test members whose assigned arm matches its choice.

    Each arm's matches are weighted by the number of members the policy would assign to that arm.
    """
    baseline_entries = (
        F.lit(text) for arm in ARM_LABELS for text in (f"always_{arm}", arm)
    )
    arm_by_policy = F.create_map(F.lit("model"), F.col("best_arm"), *baseline_entries)
    is_match = F.col("arm") == F.col("assigned_arm")
    policy_count = F.col("sent")
    matched_count = F.col("matched")

    def estimate_with_std_error(target: str) -> list[Column]:
        log_mean = F.sum(policy_count * F.col(f"{target}_mean")) / F.sum(policy_count)
        log_std_error = F.sqrt(
            F.sum(policy_count**2 * F.col(f"{target}_var") / matched_count)
        ) / F.sum(policy_count)
        return [
            F.expm1(log_mean).alias(f"typical_{target}"),
            (F.exp(log_mean) * log_std_error).alias(f"{target}_std_error"),
        ]

    return (
        with_known(recommendations, "assigned_arm")
        .filter("split = 'test'")
        .select(
            "assigned_arm",
            *TARGET_METRICS,
            F.explode(arm_by_policy).alias("policy", "arm"),
        )
        .groupBy("policy", "arm")
        .agg(
            F.count("*").alias("sent"),
            F.count_if(is_match).alias("matched"),
            *(
                F.avg(F.when(is_match, F.log1p(target))).alias(f"{target}_mean")
                for target in TARGET_METRICS
            ),
            *(
                F.var_samp(F.when(is_match, F.log1p(target))).alias(f"{target}_var")
                for target in TARGET_METRICS
            ),
        )
        .filter(matched_count > 0)
        .groupBy("policy")
        .agg(
            F.sum(matched_count).alias("matched_members"),
            *(
                column
                for target in TARGET_METRICS
                for column in estimate_with_std_error(target)
            ),
        )
    )
