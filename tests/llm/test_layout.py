"""Tests for sharding, tokenization and sequence packing."""

import math
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from armgauge.llm import tokenizing
from armgauge.llm.packing import (
    PackingSettings,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from armgauge.llm.sharding import HashRing, assign_shards, write_shards
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text

CHUNKS_SCHEMA = "doc_id bigint, piece int, length bigint"


def test_overflow_skips_only_full_shards(spark):
    ring = HashRing(6, virtual_nodes=2, slack=0.2)
    docs_df = documents(spark, [f"text {n}" for n in range(1000)])
    assignments = collect_sorted_rows(
        assign_shards(docs_df, ring, F.xxhash64("text").alias("position"))
    )
    loads = Counter(shard for _, _, shard, _ in assignments)
    points, owners = ring.points(np.arange(6))
    skipped_shards = set()
    for _, position, shard, _ in assignments:
        clockwise_shards = np.roll(owners, -np.searchsorted(points, position)).tolist()
        skipped_shards.update(clockwise_shards[: clockwise_shards.index(shard)])
    assert max(loads.values()) == 200 and {
        loads[shard] for shard in skipped_shards
    } == {200}


def test_adding_shard_moves_few_documents_and_repartitioning_moves_none(spark):
    docs_df = documents(spark, [f"text {n}" for n in range(4000)])
    eight_shard_rows, nine_shard_rows = (
        collect_sorted_rows(assign_shards(docs_df, HashRing(num_shards)))
        for num_shards in (8, 9)
    )
    assert (
        sum(a[1] != b[1] for a, b in zip(eight_shard_rows, nine_shard_rows))
        < 1.7 * 4000 / 9
    )
    assert (
        collect_sorted_rows(assign_shards(docs_df.repartition(5), HashRing(8)))
        == eight_shard_rows
    )


def test_written_shards_are_balanced_despite_duplicate_texts(spark, tmp_path):
    texts = ["the same"] * 70 + [None] + [f"text {n}" for n in range(30)]
    write_shards(documents(spark, texts), HashRing(4), str(tmp_path / "shards"))
    written = pq.read_table(tmp_path / "shards").sort_by("doc_id").to_pydict()
    assert written["text"] == texts
    assert sorted(zip(written["slot"], written["shard"])) == [
        divmod(n, 4) for n in range(101)
    ]


@pytest.fixture(scope="module")
def encoders():
    with open(brute_force.get_tokenizer_path(), encoding="utf-8") as file:
        tokenizer_json = file.read()
    return tokenizing.TextEncoder(tokenizer_json), tokenizing.CachedWordEncoder(
        tokenizer_json
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.text(" \n'sΣ\u0301\u00a0.1e"), min_size=1, max_size=5
    )
)
def test_cached_word_encoder_matches_text_encoder(encoders, texts):
    expected, actual = (
        encoder.encode(pa.array(texts, pa.string())) for encoder in encoders
    )
    assert all(map(np.array_equal, expected, actual))


def test_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 50)
    for seed in range(3):
        expected, actual = (
            encoder.encode(pa.array([generate_text(seed, 80)])) for encoder in encoders
        )
        assert all(map(np.array_equal, expected, actual))


def test_packed_sequences_decode_to_original_documents(spark):
    texts = [None, "", *(generate_text(n, 3 * n) for n in range(25))]
    tokenizer_path = brute_force.get_tokenizer_path("byte_bpe_50k.json")
    chunks_df = tokenizing.tokenize_to_pieces(
        documents(spark, texts), tokenizer_path, 512, end_id=50256
    )
    tokenizer = tokenizing.Tokenizer.from_file(tokenizer_path)
    decoded_texts = {}
    sequences_df = assemble_sequences(pack_pieces(chunks_df, PackingSettings(512)))
    for _, token_bytes, doc_ids, lengths in collect_sorted_rows(sequences_df):
        token_ids = struct.unpack(f"<{sum(lengths)}I", token_bytes)
        for doc_id, doc_token_ids in zip(
            doc_ids, np.split(np.array(token_ids), np.cumsum(lengths))
        ):
            decoded_texts[doc_id] = tokenizer.decode(doc_token_ids.tolist())
    assert decoded_texts == {doc_id: text or "" for doc_id, text in enumerate(texts)}


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_selects_fullest_bin_that_fits(sizes):
    loads = Counter()
    for size, bin_id, offset in zip(sizes, *pack_best_fit(sizes, 20)[:2]):
        best_fit_load = max(
            (load for load in loads.values() if load + size <= 20), default=0
        )
        assert offset == loads[bin_id] == best_fit_load
        loads[bin_id] += size


def test_tree_merge_combines_underfilled_bins_from_small_cells(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 12) for _ in range(400)]
    chunks_df = make_df(
        spark,
        CHUNKS_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    small_cell_settings = PackingSettings(capacity=300, cell_items=12, fan_in=3)
    packed_rows = collect_sorted_rows(pack_pieces(chunks_df, small_cell_settings))
    assert [row[2] for row in packed_rows] == lengths
    num_sequences = brute_force.assert_contiguous(
        [(*row[3:], row[2]) for row in packed_rows], 300
    )
    assert num_sequences <= math.ceil(sum(lengths) / 300) + 2
    assert (
        collect_sorted_rows(pack_pieces(chunks_df.repartition(7), small_cell_settings))
        == packed_rows
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(PythonException, match="piece lengths"):
        pack_pieces(make_df(spark, CHUNKS_SCHEMA, [(1, 0, 5), (2, 0, length)]))
