"""Fit knowledge tracing rates to full histories with Newton's method on their log-odds.

A history's only latent variable is its *onset*: the number of answers given before the outcome
was learned. Given the onset, each rate has a binomial likelihood of successes out of trials. The
gradient is then the expected residual (observed minus expected successes), and the curvature is
the complete-data information minus the variance of the residual (Louis, 1982). Both are sums over
the possible onsets. The onsets are packed into chunks once, so each iteration shuffles only one
row of partial sums per chunk.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.operators.joins import broadcast_if_small
from armgauge.sources.scratch import materialize, release

# Means of the rates' beta priors, and the prior strength in pseudo-observations.
DEFAULT_RATES = {"prior": 0.4, "learn": 0.2, "guess": 0.2, "slip": 0.1}
DEFAULT_RATES_WEIGHT = 10

RATES_KEY = ["outcome_id", "level"]

# The fit stops when no log-odds changes by more than this. The maximum step decays each iteration.
TOLERANCE = 0.02
_STEP_SHRINKAGE = 0.85
_MIN_CURVATURE_RATIO = 0.02

# Onsets per chunk, which splits up very long histories, and chunks that a task processes at a
# time. Neither setting affects the results.
_CHUNK_SIZE = 512
_CHUNKS_PER_BLOCK = 256

_HISTORY_KEY = [*RATES_KEY, "learner_id", "weight"]
_RATE_INDICES = range(len(DEFAULT_RATES))
_RATE_INDEX_PAIRS = list(combinations_with_replacement(_RATE_INDICES, 2))
# Summed terms: the constant 1, each rate's residual `s` and trials `c`, and residual products.
_TERM_NAMES = [
    "one",
    *(f"{name}{n}" for name in "sc" for n in _RATE_INDICES),
    *(f"s{a}{b}" for a, b in _RATE_INDEX_PAIRS),
]


def fit_rates(onsets: DataFrame) -> DataFrame:
    """Return the maximum a posteriori rates per outcome and level.

    `onsets` has one row per history and possible onset. Each row holds the history's `learner_id`,
    `tries`, `passes` and `weight`, the number of answers before learning (`unaware`, from 0 to
    `tries`), and the number of passes among those answers (`guessed`).
    """
    chunks = materialize(_chunk_onsets(onsets))
    initial_rates = chunks.select(
        *RATES_KEY, F.lit(list(DEFAULT_RATES.values())).alias("rates")
    ).distinct()
    estimate = initial_rates.withColumn("move", F.lit([0.0] * len(DEFAULT_RATES)))
    max_step = 1.0
    while True:
        gradient_terms = _compute_gradient_terms(chunks, estimate).join(
            broadcast_if_small(estimate), RATES_KEY
        )
        updated = gradient_terms.withColumn("next", _newton_step(max_step))
        previous = estimate
        estimate = materialize(updated.select(*RATES_KEY, "next.*"))
        release(previous)
        if estimate.filter(
            F.exists("move", lambda delta: F.abs(delta) > TOLERANCE)
        ).isEmpty():
            break
        max_step *= _STEP_SHRINKAGE
    release(chunks)
    rate_columns = (
        F.col("rates")[n].alias(name) for n, name in enumerate(DEFAULT_RATES)
    )
    return estimate.select(*RATES_KEY, *rate_columns)


def _chunk_onsets(onsets: DataFrame) -> DataFrame:
    """Return one row per chunk, with its minimum `unaware` and its ordered `guessed` counts."""
    # A running count is non-decreasing, so sorting it restores the answer order.
    guessed = F.sort_array(F.collect_list("guessed")).alias("guessed")
    return (
        onsets.withColumn("stretch", F.expr(f"unaware DIV {_CHUNK_SIZE}"))
        .groupBy(*_HISTORY_KEY, "tries", "passes", "stretch")
        .agg(F.min("unaware").alias("unaware"), guessed)
    )


def _compute_gradient_terms(chunks: DataFrame, estimate: DataFrame) -> DataFrame:
    """Aggregate the inputs to the Newton step per outcome and level.

    These are the expected residuals (`surplus`), the expected trials (`chances`) and the
    covariance of the residuals (`spread`).
    """
    with_rates = chunks.join(broadcast_if_small(estimate), RATES_KEY)
    history_sums = _sum_history_terms(
        with_rates.withColumn("sums", _sum_chunk_terms()).select(
            *_HISTORY_KEY, "sums.*"
        )
    )

    def sum_expectations(name: str, expressions: list[str]) -> Column:
        return F.array(
            [F.expr(f"sum(weight * ({e}) / one)") for e in expressions]
        ).alias(name)

    return history_sums.groupBy(RATES_KEY).agg(
        sum_expectations("surplus", [f"s{n}" for n in _RATE_INDICES]),
        sum_expectations("chances", [f"c{n}" for n in _RATE_INDICES]),
        sum_expectations(
            "spread", [f"s{a}{b} - s{a} * s{b} / one" for a, b in _RATE_INDEX_PAIRS]
        ),
    )


def _sum_chunk_terms() -> Column:
    """Return a chunk's maximum log-likelihood (`log_belief`) and its weighted term sums.

    Each onset is weighted by its likelihood relative to that maximum.
    """
    field_names = ["log_belief", *_TERM_NAMES]

    def sum_block(rates: pa.Array, guessed: pa.Array, *counts: pa.Array) -> pa.Array:
        lengths = guessed.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths

        def repeat_per_onset(values: np.ndarray) -> np.ndarray:
            return np.repeat(values, lengths, axis=-1)

        rates = rates.flatten().to_numpy().reshape(len(lengths), -1).T
        guessed = guessed.flatten().to_numpy()
        tries_before, tries, passes = (
            repeat_per_onset(count.to_numpy()) for count in counts
        )
        tries_before = (
            tries_before + np.arange(len(guessed)) - repeat_per_onset(offsets)
        )
        tries_after = tries - tries_before
        # (successes, trials) per rate, given `guessed` passes in `tries_before` pre-onset answers.
        binomial_counts = (
            ((tries_before == 0) & (tries > 0), tries > 0),
            (
                (tries_before > 0) & (tries_after > 0),
                np.maximum(np.minimum(tries_before, tries - 1), 0),
            ),
            (guessed, tries_before),
            (tries_after - passes + guessed, tries_after),
        )
        successes, trials = (
            np.array(values, float) for values in zip(*binomial_counts)
        )
        log_p, log_q = repeat_per_onset(np.log([rates, 1 - rates]))
        log_lik = (successes * log_p + (trials - successes) * log_q).sum(axis=0)
        max_log_lik = np.maximum.reduceat(log_lik, offsets)
        weights = np.exp(log_lik - repeat_per_onset(max_log_lik))
        residuals = successes - repeat_per_onset(rates) * trials
        terms = (
            1,
            *residuals,
            *trials,
            *(residuals[a] * residuals[b] for a, b in _RATE_INDEX_PAIRS),
        )
        sums = (np.add.reduceat(weights * term, offsets) for term in terms)
        return pa.StructArray.from_arrays([max_log_lik, *sums], field_names)

    @F.arrow_udf(f"struct<{', '.join(f'{name}: double' for name in field_names)}>")
    def sum_batch(*arrays: pa.Array) -> pa.Array:
        block_starts = range(0, len(arrays[0]), _CHUNKS_PER_BLOCK)
        blocks = (
            [array.slice(start, _CHUNKS_PER_BLOCK) for array in arrays]
            for start in block_starts
        )
        return pa.concat_arrays([sum_block(*block) for block in blocks])

    return sum_batch("rates", "guessed", "unaware", "tries", "passes")


def _sum_history_terms(chunks: DataFrame) -> DataFrame:
    """Merge chunk sums per history, rescaling by the maximum `log_belief` to avoid underflow."""
    max_log_lik = F.max("log_belief").over(Window.partitionBy(*RATES_KEY, "learner_id"))
    weighted = chunks.withColumn("belief", F.exp(F.col("log_belief") - max_log_lik))
    return weighted.groupBy(_HISTORY_KEY).agg(
        *(F.expr(f"sum(belief * {t}) AS {t}") for t in _TERM_NAMES)
    )


def _newton_step(max_step: float) -> Column:
    """Return the updated `rates` and the step in their log-odds (`move`).

    The step is capped at `max_step`, or at half the previous step if it reverses direction.
    """
    prior_means, (rows, columns) = np.array(list(DEFAULT_RATES.values())), np.transpose(
        _RATE_INDEX_PAIRS
    )

    @F.arrow_udf("struct<rates: array<double>, move: array<double>>")
    def update_rates(*arrays: pa.Array) -> pa.Array:
        matrices = (
            array.flatten().to_numpy().reshape(len(array), -1) for array in arrays
        )
        rates, previous_step, residuals, trials, covariance = matrices
        scale = ((trials + DEFAULT_RATES_WEIGHT) * rates * (1 - rates)) ** -0.5
        gradient = scale * (residuals + DEFAULT_RATES_WEIGHT * (prior_means - rates))
        missing_information = np.zeros((*rates.shape, len(prior_means)))
        missing_information[:, columns, rows] = (
            covariance * scale[:, rows] * scale[:, columns]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(missing_information)
        # Force positive curvature so the step still ascends where the objective is flat or convex.
        curvature = np.maximum(np.abs(1 - eigenvalues), _MIN_CURVATURE_RATIO)
        step = scale * np.einsum(
            "gij,gj,gkj,gk->gi", eigenvectors, 1 / curvature, eigenvectors, gradient
        )
        is_reversal = (step * previous_step).sum(axis=1) < 0
        step_limit = np.where(
            is_reversal, np.abs(previous_step).max(axis=1) / 2, max_step
        )
        step /= np.maximum(np.abs(step).max(axis=1) / step_limit, 1)[:, None]
        odds = rates / (1 - rates) * np.exp(step)
        fields = [pa.array(list(odds / (1 + odds))), pa.array(list(step))]
        return pa.StructArray.from_arrays(fields, ["rates", "move"])

    return update_rates("rates", "move", "surplus", "chances", "spread")
