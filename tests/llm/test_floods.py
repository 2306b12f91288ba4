"""Data skew tests: one duplicate group or source is at least a third of the corpus, and broadcast joins are disabled."""

import pytest
from pyspark.sql import functions as F

from armgauge.llm.minhash import SimilaritySettings
from armgauge.llm.near_duplicates import find_duplicate_groups
from armgauge.llm.repeats import remove_repeated_substrings
from armgauge.llm.robust import RobustFitSettings, with_robust_distances
from armgauge.operators import joins
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, generate_text
from tests.shuffles import assert_no_shuffle_skew


@pytest.fixture
def without_broadcasts(as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)


def test_large_duplicate_group_is_assigned_without_shuffle_skew(
    spark, without_broadcasts
):
    duplicated_text = generate_text("flood", 150)
    texts = [duplicated_text] * 1500 + [
        apply_random_edits(duplicated_text, n, 1) for n in range(60)
    ]
    texts += [f"alone {n}" for n in range(1500)]
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilaritySettings(3, 85), chunk_docs=8
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [0] * 1560 + list(
        range(1560, 3060)
    )
    assert_no_shuffle_skew(groups_df)


def test_removes_all_duplicates_of_frequent_passage(spark, without_broadcasts):
    passage = generate_text("passage", 60)
    texts = [f"{n} {passage} {n}" for n in range(100)] + [
        generate_text(n, 50) for n in range(200)
    ]
    expected = brute_force.remove_repeated_spans(list(enumerate(texts)), 200, True)
    deduplicated_df = remove_repeated_substrings(documents(spark, texts)).select(
        "doc_id", "kept"
    )
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        [(doc_id, kept_bytes) for doc_id, _, _, kept_bytes in expected],
    )


def test_robust_distances_for_large_source_avoid_shuffle_skew(spark, request):
    points_df = spark.range(6000).select(
        "id",
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 40).alias("group"),
        F.array(F.hash("id") / 2**31, F.xxhash64("id") / 2.0**63).alias("vector"),
    )
    fit_settings = RobustFitSettings(2, tolerance=0.5)
    expected = [
        row[-1]
        for row in collect_sorted_rows(
            with_robust_distances(points_df, fit_settings).drop("vector")
        )
    ]
    request.getfixturevalue("without_broadcasts")
    distances_df = with_robust_distances(points_df, fit_settings).drop("vector")
    assert [row[-1] for row in collect_sorted_rows(distances_df)] == pytest.approx(
        expected
    )
    assert_no_shuffle_skew(distances_df)
