"""Rejecting documents whose statistics lie far from those usual for their language and source.

Two fixed rules come first: too few words, and too much repetition. The other documents become
vectors of variance-stabilised statistics, and are judged by their Mahalanobis distance from a
minimum-covariance-determinant estimate, which the junk itself cannot drag along.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.llm.corpus import doc_key, anti_join_keys
from armgauge.llm.robust import (
    RobustFitSettings,
    chi_square_quantile,
    with_robust_distances,
)
from armgauge.llm.text_statistics import STATISTICS, text_statistics
from armgauge.operators.joins import lookup_join
from armgauge.sources.scratch import materialize, release


@dataclass(frozen=True)
class QualitySettings:
    """The fixed rules, and how far out a document may lie.

    `false_alarms` is the share of a normal cloud beyond the cut-off. A squared distance counts
    half at `noisy_words` words, because the shares of short texts scatter widely. Sources with
    fewer than `min_peers` distinct texts in a language are judged with its other small ones.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_alarms: float = 1e-4
    noisy_words: int = 20
    min_peers: int = 50


def score_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Each row's `doc_id`, text statistics, `base_failed`, robust `distance` and `kept`.

    `docs` also has `lang` and `source`, of which null is a value like any other. Null and empty
    texts fail the fixed rules; such documents have no distance and take no part in the fit. Equal
    texts of one language and source get the same verdict and count once, so a lone text is kept.
    """
    judged = _score_documents(docs, settings)
    return judged.select("doc.doc_id", *STATISTICS, "base_failed", "distance", "kept")


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """The rows, with all their columns, of the documents that `judge_quality` nowhere rejects."""
    return anti_join_keys(docs, _score_documents(docs, settings).filter(~F.col("kept")))


def _build_feature_columns() -> list[Column]:
    """The statistics on scales where a step of about 0.05 means little, whatever the source."""

    def root_share(part: str, whole: str) -> Column:
        return F.sqrt(F.col(part) / F.col(whole))

    return [
        F.log(F.col("word_chars") / F.col("n_words")) / 2,
        F.log1p("n_distinct_words") / F.log1p("n_words") * 1.5,
        root_share("n_short_words", "n_words"),
        root_share("n_symbols", "word_chars") * 1.25,
        root_share("n_marks", "word_chars"),
        root_share("n_capitals", "word_chars"),
        root_share("n_digits", "word_chars") / 2,
        root_share("n_dup_lines", "n_lines") / 3,
        root_share("n_repeat_words", "n_words") / 3,
    ]


def _score_documents(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    # Hashes skip nulls, so each value is marked first.
    lang, source = (F.struct(F.isnull(name), name) for name in ("lang", "source"))
    words = F.col("n_words")
    too_short = words < max(settings.min_words, 1)
    repetitive = 100 * F.col("n_repeat_words") > settings.max_repeat_percent * words
    measured = materialize(
        docs.select(
            doc_key(),
            F.xxhash64(lang).alias("language"),
            F.xxhash64(lang, source).alias("origin"),
            text_statistics(docs.sparkSession).alias("statistics"),
        )
        .select("doc", "language", "origin", "statistics.*")
        .withColumn("base_failed", too_short | repetitive)
    )
    passed = ~F.col("base_failed")
    features = _build_feature_columns()
    texts = measured.filter(passed).select("origin", "doc.text_hash").distinct()
    origins = texts.groupBy("origin").count()
    large = materialize(origins.filter(F.col("count") >= settings.min_peers))
    peers = F.when(F.col("count").isNull(), F.col("language")).otherwise(
        F.col("origin")
    )
    points = materialize(
        lookup_join(measured, large, "origin", "left").select(
            "doc",
            *STATISTICS,
            "base_failed",
            F.when(passed, peers).alias("group"),
            F.when(passed, F.array(features)).alias("vector"),
        )
    )
    release(measured, large)
    cut_off = chi_square_quantile(1 - settings.false_alarms, len(features)) ** 0.5
    return (
        with_robust_distances(points, RobustFitSettings(len(features)))
        .withColumn(
            "distance",
            F.sqrt(F.col("distance") * words / (words + settings.noisy_words)),
        )
        .withColumn("kept", passed & (F.col("distance") <= cut_off))
    )
