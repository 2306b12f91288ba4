"""Test longest-previous-factor arrays and substring deduplication against brute force."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from armgauge.llm.repeats import remove_repeated_substrings
from armgauge.llm.suffixes import (
    split_into_segments,
    longest_previous_factors,
    build_suffix_array,
)
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text


@given(st.text("ab\0é", min_size=8, max_size=80), st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(text, depth):
    data = text.encode()
    windows = [data[n : n + depth] for n in range(len(data) - depth + 1)]
    suffix_array, lcp = build_suffix_array(data, np.arange(len(windows)), depth)
    assert suffix_array.tolist() == sorted(range(len(windows)), key=windows.__getitem__)
    expected = [
        max(
            (len(commonprefix([windows[n], previous])) for previous in windows[:n]),
            default=0,
        )
        for n in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=120), min_size=1, max_size=5), st.integers(8, 60)
)
def test_segments_cover_each_window_once_with_consistent_anchor(texts, length):
    anchors = {}
    for text, segments in zip(
        texts, split_into_segments(pa.array(texts), length).to_pylist()
    ):
        covered = []
        for segment in segments:
            starts = range(segment["start"], segment["start"] + segment["windows"])
            windows = {text[n : n + length] for n in starts}
            assert segment["periodic"] or len(windows) == len(starts)
            for window in windows:
                assert (
                    anchors.setdefault(window, segment["anchor"]) == segment["anchor"]
                )
            covered += starts
        assert covered == list(range(len(text) - length + 1))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(("length", "bucket_bytes"), [(12, 400), (60, 10_000)])
def test_removes_repeated_substrings_with_skewed_anchors(
    spark, length, bucket_bytes, keep_first
):
    rng = random.Random(length)
    passage = generate_text("passage", 40)
    texts = [None, "", "é" * 900, "x" * length, "y" * (length + 1), passage + passage]
    texts += ["".join(rng.choices("ab", k=200)) for _ in range(6)]
    for i in range(80):
        excerpt = passage[rng.randrange(90) : -rng.randrange(1, 150)]
        texts.append(generate_text(i, i % 9) + excerpt + generate_text(-i, i % 7))
    deduped_df = remove_repeated_substrings(
        documents(spark, texts), length, keep_first, bucket_bytes
    )
    actual = [
        (doc_id, size, [(span["start"], span["end"]) for span in spans], remaining)
        for doc_id, size, spans, remaining in collect_sorted_rows(deduped_df)
    ]
    assert actual == brute_force.remove_repeated_spans(
        list(enumerate(texts)), length, keep_first
    )
