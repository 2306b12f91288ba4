"""Test pigeonhole search and bit-parallel edit distance against a dynamic programming reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from armgauge.llm.decontamination import (
    LeakSettings,
    PieceIndex,
    min_substring_edit_distance,
    find_leaks,
)
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import SCHEMAS, documents, apply_random_edits, generate_text

PHRASES = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=150))
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert min_substring_edit_distance(pattern, text) == brute_force.min_edit_distance(
        pattern, text
    )


@settings(deadline=None)
@given(
    st.lists(PHRASES, min_size=1, max_size=4),
    st.lists(PHRASES, max_size=4),
    st.floats(0, 0.5),
)
def test_piece_index_finds_all_matches_within_max_edit_rate(
    texts, items, max_edit_rate
):
    table = pa.table(
        {"item_id": range(len(items)), "text": pa.array(items, pa.string())}
    )
    matches = (
        PieceIndex(table, LeakSettings(max_edit_rate, 1))
        .search(pa.array(texts))
        .to_pylist()
    )
    actual = [
        (doc_id, *match.values())
        for doc_id, doc_matches in enumerate(matches)
        for match in doc_matches
    ]
    assert sorted(actual) == sorted(
        brute_force.find_benchmark_leaks(
            enumerate(texts), enumerate(items), max_edit_rate, 1
        )
    )


def test_finds_perturbed_items_across_benchmark_blocks(spark):
    items = [generate_text(f"item{n}", 40) for n in range(6)]
    words = items[3].split(" ")
    texts = [
        items[0].upper().replace(" ", " —\u00a0"),
        f"{generate_text(1, 50)} {apply_random_edits(items[1], 1, 8)}",
        f"{generate_text(2, 50)} {apply_random_edits(items[2], 2, 9)}",
        " ".join([*words[:9], "extra", *words[9:30], *words[32:]]),
        " ".join(words[:20]),
        " ".join(words[20:]),
    ]
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], enumerate(items))
    leaks_df = find_leaks(
        documents(spark, texts), benchmark_df, LeakSettings(block_bytes=700)
    )
    assert collect_sorted_rows(leaks_df) == [
        (0, 0, 40, 0),
        (1, 1, 40, 8),
        (3, 3, 40, 3),
    ]
