"""Test that the MinHash coordinate join finds every edge, however posting lists are chunked."""

import random

import pyarrow as pa
import pytest

from armgauge.llm import near_duplicates
from armgauge.llm.components import find_connected_components
from armgauge.llm.minhash import NUM_PERMUTATIONS, SimilaritySettings, compute_sketches
from armgauge.llm.near_duplicates import find_duplicate_groups
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, generate_text


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows that each pass sends to the tiled comparison."""
    row_counts = []
    original_fn = near_duplicates.per_sorted_groups

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_fn(df, *args)

    monkeypatch.setattr(near_duplicates, "per_sorted_groups", record_row_count)
    return row_counts


def test_matches_brute_force_near_threshold_with_small_chunks(spark):
    original = generate_text("cloud", 150)
    texts = [apply_random_edits(original, n, 1 + n % 5) for n in range(90)]
    texts += [apply_random_edits(text, text, 2) for text in texts[::2]]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 3))
    random.Random(0).shuffle(texts)
    expected = brute_force.duplicate_groups(enumerate(texts), 3, 85)
    assert 10 < sum(row[-1] for row in expected) < 100
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilaritySettings(3, 85), chunk_docs=6
    )
    assert_same_rows(collect_sorted_rows(groups_df), expected)


def test_tile_rows_scale_linearly_for_large_groups(spark, tile_rows):
    large_group_text = generate_text("crowd", 300)
    small_group_text = generate_text("rival", 200)
    texts = [apply_random_edits(large_group_text, n, 1) for n in range(700)] + [
        large_group_text
    ] * 300
    # The mixed document is in the larger group, so it ranks most central in some posting lists of the smaller group.
    texts += [
        f"{large_group_text} {' '.join(small_group_text.split()[:20])}",
        *(apply_random_edits(small_group_text, n, 1) for n in range(400)),
    ]
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilaritySettings(3, 85), chunk_docs=8
    )
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [
        (0, 1001),
        (1001, 400),
    ]
    assert sum(tile_rows) < NUM_PERMUTATIONS * 1100


def test_tile_rows_scale_linearly_for_templated_pages(spark, tile_rows):
    template = generate_text("template", 200)
    pages = [f"{template} {generate_text(n, 30)}" for n in range(600)]
    texts = pages + [f"{page} again" for page in pages[:150]]
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilaritySettings(3, 85), chunk_docs=8
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [
        n % 600 for n in range(750)
    ]
    assert sum(tile_rows) < NUM_PERMUTATIONS * 750


def test_finds_all_duplicates_among_templated_pages(spark):
    template = " ".join(f"t{n}" for n in range(170))
    # Two pages match if they add at most 30 words combined, so the shortest matches about a fifth of all pages.
    extra_word_counts = [*(16 + n % 10 for n in range(80)), 13, 15, 15]
    texts = [
        template + "".join(f" p{n}w{w}" for w in range(size))
        for n, size in enumerate(extra_word_counts)
    ]
    expected = brute_force.duplicate_groups(enumerate(texts), 1, 85)
    assert sum(row[-1] for row in expected) == 65
    docs_df = documents(spark, texts)
    groups_df = find_duplicate_groups(
        docs_df.union(docs_df), SimilaritySettings(1, 85), chunk_docs=3
    )
    assert_same_rows(collect_sorted_rows(groups_df), sorted(expected * 2))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(part)
        for part in (words[:100], words[:85], words[100:], words[100:184])
    ]
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilaritySettings(1, 85)
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [0, 0, 2, 3]


def test_signature_matches_follow_binomial_distribution():
    def make_text(pair_id: int, num_words: int) -> str:
        return " ".join(f"{pair_id}x{n}" for n in range(num_words))

    texts = [
        make_text(pair_id, num_words)
        for pair_id in range(3000)
        for num_words in (100, 85)
    ]
    signatures = (
        compute_sketches(pa.array(texts), 1).field("signature").flatten().to_numpy()
    )
    left, right = signatures.reshape(-1, 2, NUM_PERMUTATIONS).transpose(1, 0, 2)
    matches = (left == right).sum(axis=1)
    assert matches.mean() == pytest.approx(0.85 * NUM_PERMUTATIONS, rel=0.01)
    assert matches.var() == pytest.approx(0.85 * 0.15 * NUM_PERMUTATIONS, rel=0.15)
    assert matches.min() >= SimilaritySettings(1, 85).min_matches


def test_connected_components_map_long_chains_to_min_node(spark):
    nodes = random.Random(1).sample(range(200), 200)
    chains = [nodes[:120], nodes[120:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots_df = find_connected_components(
        make_df(spark, "doc bigint, root bigint", edges)
    )
    assert collect_sorted_rows(roots_df) == sorted(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )


def test_rejects_threshold_too_low_for_signature():
    with pytest.raises(ValueError):
        SimilaritySettings(min_percent=10)
