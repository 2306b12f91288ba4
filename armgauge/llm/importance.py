"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

A generative model is fitted to each of the target and raw corpora: a distribution over hashed
unigrams and bigrams, counted across all documents. A document's importance weight is its
likelihood ratio under the two models. Taking the top `k` log-weights after adding Gumbel noise
gives a weighted sample without replacement.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.llm.corpus import doc_key
from armgauge.llm.ranking import with_rank
from armgauge.llm.tasks import apply_text_udf, ship_package
from armgauge.llm.texts import (
    WORD_PUNCT_TOKEN_TABLE,
    TextBlock,
    iter_text_blocks,
    hash_ngrams,
    segment_sums,
    window_starts,
)
from armgauge.sources.scratch import materialize

MAX_BUCKET_BITS = 22


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for importance resampling. Each model has `2 ** bucket_bits` hash buckets.

    The target model is smoothed towards the raw model with `smoothing` pseudocounts per bucket, so
    buckets missing from a small target by chance have little effect. Log-weights of texts longer
    than `example_tokens` are normalized to that length; otherwise length alone would produce
    extreme weights.
    """

    bucket_bits: int = 14
    smoothing: float = 1.0
    example_tokens: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.bucket_bits <= MAX_BUCKET_BITS and self.smoothing > 0):
            raise ValueError(
                f"bucket_bits must be 1 to {MAX_BUCKET_BITS}, and smoothing above 0"
            )


def resample(
    docs: DataFrame,
    target: DataFrame,
    sample_size: int,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `log_weight`, zero-based `rank` and `kept` flag.

    `kept` is true for the top `sample_size` rows. `target` must have a `text` column. Tokens are
    case-sensitive words and runs of punctuation. A null or tokenless text has log-weight 0 but
    ranks last. If the target is empty, all log-weights are 0 and the sample is uniform. The noise
    is a hash of id, text and seed, so the sample is deterministic. Duplicate rows tie and get
    consecutive ranks.
    """
    raw_counts = _count_buckets(docs, settings.bucket_bits)
    target_counts = _count_buckets(target, settings.bucket_bits)
    raw_model = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + settings.smoothing * len(raw_model) * raw_model
    log_ratios = np.log(smoothed_counts / smoothed_counts.sum() / raw_model)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        ngrams = list(_hash_ngrams_to_buckets(texts, settings.bucket_bits))
        sums = sum(
            segment_sums(log_ratios[buckets], bounds) for buckets, bounds in ngrams
        )
        token_counts = np.diff(ngrams[0][1])
        return pa.array(
            sums / np.maximum(token_counts / settings.example_tokens, 1),
            mask=token_counts == 0,
        )

    log_weight = apply_text_udf(docs.sparkSession, compute_log_weights, "double")
    weighted = materialize(docs.select(doc_key(), log_weight.alias("log_weight")))
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc", F.lit(settings.seed)), 12) + 0.5
    ) / 2**52
    gumbel = -F.log(-F.log(uniform))
    perturbed = weighted.withColumns(
        {"key": F.col("log_weight") + gumbel, "all": F.lit(0)}
    )
    return with_rank(perturbed, "all", [F.desc("key"), "doc"]).select(
        "doc.doc_id",
        F.coalesce("log_weight", F.lit(0.0)).alias("log_weight"),
        "rank",
        (F.col("rank") < sample_size).alias("kept"),
    )


def _hash_ngrams_to_buckets(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket ids and per-text offsets for all unigrams, then for all bigrams."""
    block = TextBlock(texts)
    tokens = block.tokens(WORD_PUNCT_TOKEN_TABLE)
    unigrams = block.hashes(tokens)
    bigram_starts, bigram_bounds = window_starts(tokens.bounds, 2)
    bigrams = hash_ngrams(unigrams, 2)[bigram_starts]
    # Map all repeated-token bigrams to one feature; hashed separately, they would look like normal text.
    bigrams[unigrams[bigram_starts] == unigrams[bigram_starts + 1]] = 0
    for ngrams, bounds in (unigrams, tokens.bounds), (bigrams, bigram_bounds):
        yield (ngrams >> np.uint64(64 - bucket_bits)).view(np.int64), bounds


def _count_buckets(df: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per bucket across all texts, pre-aggregating within each partition."""
    ship_package(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bucket_bits, np.int64)
        for batch in batches:
            for texts in iter_text_blocks(batch["text"]):
                for buckets, _ in _hash_ngrams_to_buckets(texts, bucket_bits):
                    counts += np.bincount(buckets, minlength=len(counts))
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    texts = df.select(F.col("text").cast("string"))
    partial_counts = texts.mapInArrow(count_partition, "bucket bigint, count bigint")
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), 2**bucket_bits
    )
