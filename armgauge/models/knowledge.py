"""Bayesian knowledge tracing (Corbett and Anderson, 1994), fitted per outcome and learner level.

A learner knows an outcome initially with probability `prior`, or learns it after each attempt
with probability `learn`. A learner who does not know it passes with probability `guess`, and one
who does fails with probability `slip`. Most histories are short, so the rates are conditioned on
the learner's *level* on other outcomes.

The standard forward filter processes a learner's attempts sequentially, which does not scale to
shared accounts with very long histories. Because the model has no forgetting, the only latent
variable is the attempt at which the outcome was learned. Each attempt therefore adds one term to
the odds, which can be computed from running counts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.models.evaluation import assign_split
from armgauge.models.knowledge_fit import DEFAULT_RATES, RATES_KEY, fit_rates
from armgauge.operators.joins import broadcast_if_small
from armgauge.operators.mastery import per_outcome
from armgauge.operators.scores import attempts, is_pass, filter_assessment_events
from armgauge.operators.timeline import Timeline
from armgauge.sources.scratch import materialize
from armgauge.terms import EVENT_KEY_COLUMNS

_HISTORY_KEY = ["learner_id", "outcome_id"]
_EVENT_KEY = ["learner_id", "at", "log_id"]
# Log-odds above this cap already round to a probability of 1 in double precision.
_MAX_LOG_ODDS = 300


class KnowledgeModel(NamedTuple):
    """Knowledge estimates per learner and outcome, the fitted rates, and holdout metrics."""

    knowledge: DataFrame
    parameters: DataFrame
    quality: DataFrame


def build_answer_histories(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per attempt and assessed outcome, with running `tries` and `passes` counts.

    Resent events are deduplicated. An attempt with no event time uses its earliest `received_at`.
    """
    answers = materialize(
        attempts(filter_assessment_events(logs, outcomes))
        .groupBy(*EVENT_KEY_COLUMNS, is_pass().cast("int").alias("passed"))
        .agg(F.coalesce("event_time", F.min("received_at")).alias("at"))
        .transform(per_outcome, outcomes)
        .select(*_HISTORY_KEY, "at", "log_id", "passed")
    )
    counts = {"tries": F.lit(1), "passes": F.col("passed")}
    return Timeline(_HISTORY_KEY, "at", ["log_id", "passed"]).with_running_sums(
        answers, counts
    )


def fit_knowledge_tracing(
    histories: DataFrame, levels: int = 4, max_effective_tries: int = 24
) -> KnowledgeModel:
    """Fit the parameters to the output of `build_answer_histories` and score every full history.

    For test learners, the last event of each history with more than one attempt is held out for
    evaluation. It is excluded from both the fit and the levels, for every outcome it assesses.

    Histories are not truncated. Those longer than `max_effective_tries` are downweighted to count
    as that many answers, so that shared accounts do not dominate the fit.
    """
    histories = materialize(histories)
    summaries = materialize(_summarize_training_histories(histories, levels))
    parameters = fit_rates(
        _deduplicate_histories(histories, summaries, max_effective_tries)
    )
    with_levels = histories.join(
        broadcast_if_small(summaries.select(*_HISTORY_KEY, "level")), _HISTORY_KEY
    )
    knowledge = materialize(estimate_knowledge(with_levels, parameters))
    metrics = _evaluate_holdout(knowledge, parameters)
    return KnowledgeModel(knowledge.drop("passed_last"), parameters, metrics)


def _summarize_training_histories(histories: DataFrame, levels: int) -> DataFrame:
    """Return the training `tries` and `passes`, `pattern` hash and `level` of each history.

    The counts stop before any held-out event. The level is the bucketed first-attempt pass rate
    on the learner's other outcomes.
    """
    is_test = assign_split("learner_id") == "test"
    has_holdout = is_test & (F.col("tries_total") > 1)
    last_attempts = histories.filter(
        has_holdout & (F.col("tries_before") == F.col("tries_total") - 1)
    )
    holdout_events = last_attempts.select(
        *_EVENT_KEY, F.lit(True).alias("held")
    ).distinct()
    flagged = (
        histories.filter(is_test)
        .join(holdout_events, _EVENT_KEY, "left")
        .unionByName(histories.filter(~is_test), allowMissingColumns=True)
    )

    def pack_counts(suffix: str) -> Column:
        return F.struct(
            *(F.col(f"{name}_{suffix}").alias(name) for name in ("tries", "passes"))
        )

    is_first_train_attempt = (F.col("tries_before") == 0) & F.col("held").isNull()
    summaries = flagged.groupBy(_HISTORY_KEY).agg(
        F.min(
            F.when(F.col("held"), pack_counts("before")).otherwise(pack_counts("total"))
        ).alias("counts"),
        F.max(F.when(is_first_train_attempt, F.col("passed"))).alias("first"),
        F.bit_xor(F.xxhash64("tries_before", "passed")).alias("pattern"),
    )
    # Impute 0.5 for the history's own outcome and for any held-out first attempt.
    learner_window = Window.partitionBy("learner_id")
    first_result = F.coalesce("first", F.lit(0.5))
    pass_rate = (
        F.sum(first_result).over(learner_window) - first_result + 0.5
    ) / F.count("*").over(learner_window)
    level = F.floor(pass_rate * levels).cast("int").alias("level")
    return summaries.select(*_HISTORY_KEY, "counts.*", "pattern", level)


def _deduplicate_histories(
    histories: DataFrame, summaries: DataFrame, max_effective_tries: int
) -> DataFrame:
    """Build the `fit_rates` input, keeping one weighted copy of each set of identical histories."""
    weight = (
        F.count("*")
        * max_effective_tries
        / F.greatest("tries", F.lit(max_effective_tries))
    )
    representatives = summaries.groupBy(*RATES_KEY, "tries", "passes", "pattern").agg(
        F.min("learner_id").alias("learner_id"), weight.alias("weight")
    )
    # Each training row emits the counts before its answer; the first also emits the final counts.
    prefix_counts = F.array(
        F.when(
            F.col("tries_before") < F.col("tries"),
            F.array("tries_before", "passes_before"),
        ),
        F.when(F.col("tries_before") == 0, F.array("tries", "passes")),
    )
    return (
        histories.join(broadcast_if_small(materialize(representatives)), _HISTORY_KEY)
        .withColumn("cut", F.explode(F.array_compact(prefix_counts)))
        .withColumns({"unaware": F.col("cut")[0], "guessed": F.col("cut")[1]})
        .select(
            *RATES_KEY, "learner_id", "weight", "tries", "passes", "unaware", "guessed"
        )
    )


def _evaluate_holdout(knowledge: DataFrame, parameters: DataFrame) -> DataFrame:
    """Compute the holdout mean squared error of the model and of the single-pass baseline.

    The baseline gets its best case: it predicts the actual holdout pass rates of learners with
    and without an earlier pass.
    """
    learn, guess, slip, label = map(F.col, ("learn", "guess", "slip", "passed_last"))
    # Invert the last learning transition and Bayes update to recover the belief before that answer.
    p_unknown = (1 - F.col("p_known")) / (1 - learn)
    unknown_weight = p_unknown / F.when(label == 1, guess).otherwise(1 - guess)
    known_weight = (1 - p_unknown) / F.when(label == 1, 1 - slip).otherwise(slip)
    predicted = (known_weight * (1 - slip) + unknown_weight * guess) / (
        known_weight + unknown_weight
    )
    num_answers = F.col("answers")
    return (
        knowledge.filter(
            (assign_split("learner_id") == "test") & (F.col("attempts") > 1)
        )
        .join(broadcast_if_small(parameters), RATES_KEY)
        .groupBy(F.col("passes") > label)
        .agg(
            F.count("*").alias("answers"),
            F.avg((predicted - label) ** 2).alias("model"),
            F.var_pop(label).alias("rule"),
        )
        .agg(
            F.coalesce(F.sum(num_answers), F.lit(0)).alias("held_out"),
            (F.sum(num_answers * F.col("model")) / F.sum(num_answers)).alias(
                "mean_squared_error"
            ),
            (F.sum(num_answers * F.col("rule")) / F.sum(num_answers)).alias(
                "one_pass_mean_squared_error"
            ),
        )
    )


def estimate_knowledge(histories: DataFrame, parameters: DataFrame) -> DataFrame:
    """Estimate the probabilities of knowing each attempted outcome and passing the next attempt.

    For comparison, `mastered` applies the report's rule that a single pass counts as mastery.
    """
    prior, learn, guess, slip = map(F.col, DEFAULT_RATES)

    def likelihood_ratio(tries: Column, passes: Column) -> Column:
        """Return the likelihood ratio of the last `tries` answers, known versus never learned."""
        log_ratio = (
            passes * F.log((1 - slip) / guess)
            + (tries - passes) * F.log(slip / (1 - guess))
            - tries * F.log(1 - learn)
        )
        return F.exp(F.least(log_ratio, F.lit(_MAX_LOG_ODDS)))

    tries_before = F.col("tries_before")
    passes_before = F.col("passes_before")
    onset_weight = F.when(
        tries_before == 0, prior * (1 - learn) / (1 - prior)
    ).otherwise(learn)
    suffix_ratio = likelihood_ratio(
        F.col("tries_total") - tries_before, F.col("passes_total") - passes_before
    )
    p_known = F.col("p_known")
    return (
        histories.join(broadcast_if_small(parameters), RATES_KEY)
        .groupBy(*_HISTORY_KEY, "level", learn, guess, slip)
        .agg(
            F.count("*").alias("attempts"),
            F.sum("passed").alias("passes"),
            (F.max("passed") > 0).alias("mastered"),
            F.max_by("passed", tries_before).alias("passed_last"),
            (1 - (1 - learn) / (1 + F.sum(onset_weight * suffix_ratio))).alias(
                "p_known"
            ),
        )
        .withColumn("p_next_pass", p_known * (1 - slip) + (1 - p_known) * guess)
        .drop(*DEFAULT_RATES)
    )
