"""Test that each pipeline stage, in isolation, applies its changes and leaves other data intact."""

import re

import pytest

import corpus_pipeline
from armgauge.llm.queries import read_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import stored_rows


@pytest.fixture(scope="module")
def docs(spark, awkward_corpus):
    return read_table(spark, awkward_corpus, "documents")


def test_quality_rules_drop_only_low_quality_rows(spark, docs, awkward_corpus):
    filtered_df = corpus_pipeline.quality_rules(spark, docs, awkward_corpus)
    assert filtered_df.dtypes == docs.dtypes
    rows = collect_sorted_rows(filtered_df)
    assert not {row[0] for row in rows} & {*range(9), 12, 25}
    assert [row for row in rows if (row[0] or 0) > 25] == collect_sorted_rows(
        docs.filter("doc_id > 25")
    )
    assert sum(row[0] is None for row in rows) == 1


def test_near_dedup_keeps_one_row_per_group(spark, docs, awkward_corpus):
    rows = collect_sorted_rows(docs)
    groups = brute_force.duplicate_groups([row[:2] for row in rows], 5, 80)
    expected = {row for row, group in zip(rows, groups) if group[-1]}
    deduped_df = corpus_pipeline.near_dedup(spark, docs, awkward_corpus)
    assert deduped_df.dtypes == docs.dtypes and not {row[0] for row in expected} & {
        5,
        11,
        13,
    }
    assert_same_rows(collect_sorted_rows(deduped_df), list(expected))


def test_decontamination_drops_only_benchmark_leaks(spark, docs, awkward_corpus):
    clean_df = corpus_pipeline.decontamination(spark, docs, awkward_corpus)
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs) if row[0] not in range(15, 20)
    ]


def test_secret_scan_changes_only_secrets_and_lengths(spark, docs, awkward_corpus):
    redacted_df = corpus_pipeline.secret_scan(spark, docs, awkward_corpus)
    assert redacted_df.dtypes == docs.dtypes
    changed = [
        pair
        for pair in zip(collect_sorted_rows(docs), collect_sorted_rows(redacted_df))
        if pair[0] != pair[1]
    ]
    assert [before[0] for before, _ in changed] == [7, 23]
    for before, after in changed:
        assert after[1] == re.sub("a{3000}|(0a1b)+|AKIA(Q7)+", "[REDACTED]", before[1])
        assert after[4] == len(after[1])


def test_packing_preserves_all_tokens(spark, docs, awkward_corpus):
    packed = collect_sorted_rows(corpus_pipeline.packing(spark, docs, awkward_corpus))
    expected = brute_force.split_into_token_chunks(stored_rows(awkward_corpus))
    assert_same_rows([row[:5] for row in packed], expected)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_all_null_row(spark, blank_corpus, stage):
    assert (
        stage(spark, read_table(spark, blank_corpus, "documents"), blank_corpus).count()
        == 1
    )
