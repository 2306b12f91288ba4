"""Test robust outlier distances and importance resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from armgauge.llm.importance import ResamplingSettings, resample
from armgauge.llm.quality import score_quality
from armgauge.llm.queries import read_table
from armgauge.llm.robust import (
    RobustFitSettings,
    chi_square_quantile,
    chi_square_cdf,
    with_robust_distances,
)
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents, generate_text


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 9) == pytest.approx(27.877, abs=1e-3)


def multistart_mcd_distances(
    points: np.ndarray, settings: RobustFitSettings
) -> np.ndarray:
    """Return squared Mahalanobis distances from exact MCD C-steps started from random subsets."""
    rng, results = np.random.default_rng(0), []
    for _ in range(10):
        subset = rng.choice(len(points), 5, replace=False)
        for _ in range(60):
            centred = points - points[subset].mean(axis=0)
            covariance = np.cov(points[subset].T, ddof=0)
            distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
            subset = np.argsort(distances)[: int(settings.support * len(points))]
        results.append((np.linalg.det(covariance), distances))
    consistency_factor = (
        chi_square_cdf(chi_square_quantile(settings.support, 3), 5) / settings.support
    )
    return min(results, key=lambda result: result[0])[1] * consistency_factor


def test_detects_outliers_that_only_violate_correlation(spark):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal(
        [5, 5, 0], [[1, 0.95, 0], [0.95, 1, 0], [0, 0, 4]], 1500
    )
    points = np.vstack([inliers, rng.normal([6.5, 3.5, 0], [0.3, 0.3, 2], (400, 3))])
    rows = [(n, 7, vector) for n, vector in enumerate(points.tolist())]
    points_df = make_df(spark, "n int, `group` bigint, vector array<double>", rows)
    settings = RobustFitSettings(3, min_spread=0.001, tolerance=0.001)
    distances = np.array(
        [
            row[-1]
            for row in collect_sorted_rows(with_robust_distances(points_df, settings))
        ]
    )
    assert (
        np.median(np.abs(distances / multistart_mcd_distances(points, settings) - 1))
        < 0.1
    )
    is_outlier = distances > chi_square_quantile(0.999, 3)
    assert is_outlier[:1500].mean() < 0.01 and is_outlier[1500:].all()


def test_outlier_baseline_is_per_source_and_ignores_duplicates(spark):
    def make_uppercase_text(seed: int) -> str:
        return generate_text(seed, 150).upper()

    rows = [
        (n, make_uppercase_text(n) if n < 15 else generate_text(n, 150), "en", "web")
        for n in range(60)
    ]
    rows += [
        (n, generate_text(n, 150) if n < 75 else make_uppercase_text(n), "en", "telex")
        for n in range(60, 120)
    ]
    rows += [(n, make_uppercase_text(0), None, None) for n in range(120, 180)]
    rows += [(0, make_uppercase_text(0), "en", "web")] * 500
    scored_df = score_quality(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert {row[0] for row in collect_sorted_rows(scored_df) if not row[-1]} == {
        *range(15),
        *range(60, 75),
    }


def test_resampling_selects_high_quality_holdout_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_train = F.col("doc_id") % 2 == 0
    target_df = docs_df.join(
        labels_df.filter(is_train & (F.col("quality") == 1)), "doc_id"
    )
    holdout_df = resample(docs_df, target_df, round(0.85 * docs_df.count())).join(
        labels_df.filter(~is_train), "doc_id"
    )
    keep_rates = dict(
        collect_sorted_rows(
            holdout_df.groupBy("quality").agg(F.avg(F.col("kept").cast("double")))
        )
    )
    assert keep_rates[1] > 0.93 and keep_rates[0] < 0.2


def test_resampling_follows_weights_and_is_deterministic_per_seed(spark):
    docs_df = documents(spark, ["red", "blue"] * 10_000)
    target_df = documents(spark, ["red"] * 3000 + ["blue"] * 1000)
    settings = ResamplingSettings(bucket_bits=6)
    sample = collect_sorted_rows(resample(docs_df, target_df, 1000, settings))
    assert sample[0][1] - sample[1][1] == pytest.approx(np.log(3), abs=0.05)
    sampled_ids = [doc_id for doc_id, _, _, is_sampled in sample if is_sampled]
    assert (
        len(sampled_ids) == 1000
        and 700 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) < 790
    )
    assert (
        collect_sorted_rows(resample(docs_df.repartition(5), target_df, 1000, settings))
        == sample
    )
    assert (
        collect_sorted_rows(
            resample(docs_df, target_df, 1000, ResamplingSettings(6, seed=1))
        )
        != sample
    )
