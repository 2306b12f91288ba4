"""Test corpus queries and the pipeline against brute force on sample, edge-case and empty data."""

import hashlib
import math
import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from armgauge.llm import queries
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import stored_rows

DATASETS = ("awkward_corpus", "blank_corpus", "empty_corpus", "sample_dir")


def parametrize_datasets(query, datasets=DATASETS):
    return pytest.mark.parametrize(
        ("query", "dataset"), [(query, name) for name in datasets]
    )


@pytest.fixture(scope="module")
def running(request, spark):
    """Run the selected queries concurrently, since small ones mostly wait for the scheduler."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in selected
    ]

    def run_query(query, folder: str):
        return query(spark, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (query, dataset): pool.submit(
            run_query, query, request.getfixturevalue(dataset)
        )
        for query, dataset in dict.fromkeys(cases)
        if dataset != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(request, dataset) -> str:
    return request.getfixturevalue(dataset)


@pytest.fixture
def result(running, query, dataset, folder):
    """Return a function that selects space-separated columns from the query result as row tuples."""
    table = running[query, dataset].result()
    return lambda columns: list(
        zip(*(table[column].to_pylist() for column in columns.split()))
    )


@parametrize_datasets(queries.benchmark_leaks)
def test_benchmark_leaks(result, folder):
    expected = brute_force.find_benchmark_leaks(
        stored_rows(folder), stored_rows(folder, "benchmark")
    )
    assert_same_rows(result("doc_id item_id item_words edits"), expected)


@parametrize_datasets(queries.licence_report)
def test_licence_report(result, folder):
    expected = [
        (doc_id, *brute_force.find_licence_mentions(text))
        for doc_id, text in stored_rows(folder)
    ]
    assert_same_rows(
        result("doc_id n_words n_base first_word last_word base_labels"), expected
    )
    for base_labels, labels, score in result("base_labels labels score"):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.7 <= score <= 1 if labels else score == 0


@parametrize_datasets(queries.shard_layout)
def test_shard_layout(result, folder):
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in stored_rows(folder)
    ]
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "rows", None)
        for doc_id, raw in encoded_docs
    ]
    assert_same_rows(result("doc_id size text_crc32 law grown_shard"), expected)
    assert_same_rows(
        result("shard slot"), [(n % 8, n // 8) for n in range(len(expected))]
    )


@parametrize_datasets(queries.url_verdicts)
def test_url_verdicts(result, folder):
    expected = [
        (page_id, *brute_force.url_verdict(url))
        for page_id, url in stored_rows(folder, "pages")
    ]
    assert_same_rows(result("page_id host path rule verdict"), expected)


@parametrize_datasets(queries.near_duplicate_groups)
def test_near_duplicate_groups(result, folder):
    expected = brute_force.duplicate_groups(stored_rows(folder), 3, 85)
    assert_same_rows(result("doc_id n_shingles component_id kept"), expected)


@parametrize_datasets(queries.secret_report)
def test_secret_report(result, folder):
    expected = [
        (doc_id, *brute_force.count_secrets(text))
        for doc_id, text in stored_rows(folder)
    ]
    assert_same_rows(result("doc_id n_assign n_access n_hex base_sha256"), expected)


@parametrize_datasets(queries.quality_verdicts)
def test_quality_statistics(result, folder):
    expected = [
        (doc_id, *brute_force.compute_text_statistics(text))
        for doc_id, text in stored_rows(folder)
    ]
    columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    )
    assert_same_rows(result(columns), expected)
    assert set(result("base_failed kept")) <= {
        (True, False),
        (False, False),
        (False, True),
    }


@parametrize_datasets(queries.packed_sequences)
def test_packed_sequences(result, folder):
    expected = brute_force.split_into_token_chunks(stored_rows(folder))
    assert_same_rows(result("doc_id piece start length ids_crc32"), expected)
    num_sequences = brute_force.assert_contiguous(
        result("sequence_id offset length"), 2048
    )
    assert (
        num_sequences
        <= 1.005 * math.ceil(sum(chunk[3] for chunk in expected) / 2048) + 1
    )


@parametrize_datasets(queries.repeated_passages)
def test_repeated_passages(result, folder):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force.remove_repeated_spans(
            stored_rows(folder), 200, False
        )
    ]
    assert_same_rows(result("doc_id n_bytes n_removed n_spans kept_sha256"), expected)


@parametrize_datasets(queries.quality_sample)
def test_quality_sample_ranks_every_row(result, folder):
    docs = stored_rows(folder)
    assert_same_rows(result("doc_id"), [(doc_id,) for doc_id, _ in docs])
    sample_size = sum(flag for (flag,) in result("kept"))
    assert_same_rows(
        result("rank kept"), [(n, n < sample_size) for n in range(len(docs))]
    )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.quality_sample])
@pytest.mark.parametrize("dataset", ["sample_dir"])
def test_quality_predictions_match_labels(result, folder):
    labels = dict(stored_rows(folder, "labels"))
    counts = Counter(
        (labels.get(doc_id), is_kept) for doc_id, is_kept in result("doc_id kept")
    )
    assert (
        counts[1, True] > 15 * counts[1, False]
        and counts[0, False] > 9 * counts[0, True]
    )


@parametrize_datasets(corpus_pipeline.run)
def test_pipeline_packs_whole_documents_once(result, folder):
    brute_force.assert_contiguous(result("sequence_id offset length"), 2048)
    chunks = result("doc_id piece ids_crc32 length ids")
    assert len(set(chunks)) == len(chunks)
    assert all(
        (zlib.crc32(ids), len(ids)) == (crc, 4 * n) for _, _, crc, n, ids in chunks
    )
    num_rows = pq.read_table(f"{folder}/documents.parquet").num_rows
    assert num_rows // 2 <= len({chunk[0] for chunk in chunks}) <= num_rows
