"""Tests that streams match batch results for any micro-batch split and recover from interruption."""

import pytest

from armgauge.jobs.log_files import read_log_manifest, summarize_log_files
from armgauge.plans import get_reference_sql, streams
from armgauge.sources.files import read_folder_stream
from armgauge.sources.warehouse import Table
from armgauge.streaming import hourly, ingest, sessions
from tests import awkward
from tests.builders import append_rows, at, make_event, write_dataset, write_files
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql


def test_multi_batch_run_with_compaction_matches_reference(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("armgauge.sources.dataset.MAX_BYTES_PER_BATCH", 1)
    monkeypatch.setattr("armgauge.sources.warehouse.MAX_LIVE_COMMITS", 2)
    tables = awkward.generate_tables()
    data_dir = write_dataset(tmp_path / "data", learners=tables["learners"])
    for part in range(4):
        append_rows(tmp_path / "data", "learner_logs", tables["learner_logs"][part::4])
    query = streams.stream_session_metrics
    result = query(spark, data_dir, warehouse.location)
    assert sessions.sessions_table(warehouse).last_label().endswith(".4")
    assert_same_table(result.toArrow(), run_sql(get_reference_sql(query), data_dir))


@pytest.mark.parametrize(
    ("query", "source", "appended"),
    [
        (streams.stream_dedupe_logs, "learner_logs", "clean_logs"),
        (streams.stream_hourly_activity, "learner_logs", "member_hours"),
        (streams.stream_click_attribution, "recommendation_impressions", "shown_items"),
    ],
)
def test_appended_batches_are_compacted(
    spark, tmp_path, warehouse, monkeypatch, query, source, appended
):
    monkeypatch.setattr("armgauge.sources.dataset.MAX_BYTES_PER_BATCH", 1)
    monkeypatch.setattr("armgauge.sources.warehouse.MAX_LIVE_COMMITS", 2)
    tables = awkward.generate_tables()
    data_dir = write_dataset(
        tmp_path / "data", **{**tables, source: tables[source][::3]}
    )
    for part in (1, 2):
        append_rows(tmp_path / "data", source, tables[source][part::3])
    result = query(spark, data_dir, warehouse.location)
    table = warehouse.table(appended)
    assert ".2" in table.last_label() and len(table.locations()) == 2
    assert_same_table(result.toArrow(), run_sql(get_reference_sql(query), data_dir))


def test_deduplicates_across_restarts(spark, tmp_path, warehouse):
    logs = awkward.generate_tables()["learner_logs"]
    data_dir = write_dataset(tmp_path / "data", learner_logs=logs[:1200])
    streams.stream_dedupe_logs(spark, data_dir, warehouse.location)
    append_rows(tmp_path / "data", "learner_logs", logs)
    deduplicated_df = streams.stream_dedupe_logs(spark, data_dir, warehouse.location)
    assert_same_table(
        deduplicated_df.toArrow(),
        run_sql(get_reference_sql(streams.stream_dedupe_logs), data_dir),
    )


def test_late_event_merges_sessions_and_removes_empty_day(spark, tmp_path, warehouse):
    logs = [
        make_event("u", "q", time=at(minutes=-30)),
        make_event("u", "q", time=at(minutes=30)),
    ]
    data_dir = write_dataset(
        tmp_path / "data", learners=[("u", "cf")], learner_logs=logs
    )
    assert (
        streams.stream_session_metrics(spark, data_dir, warehouse.location).count() == 2
    )
    append_rows(
        tmp_path / "data", "learner_logs", [make_event("u", "q", received=at(days=20))]
    )
    merged_df = streams.stream_session_metrics(spark, data_dir, warehouse.location)
    assert collect_sorted_rows(merged_df) == [
        ("cf", at(days=-1).date(), 1, 3, 3600, 3600)
    ]


def test_new_event_extends_multi_day_session(spark, tmp_path, warehouse):
    logs = [make_event("u", "q", time=at(minutes=30 * n)) for n in range(5 * 48)]
    data_dir = write_dataset(
        tmp_path / "data", learners=[("u", "cf")], learner_logs=logs
    )
    streams.stream_session_metrics(spark, data_dir, warehouse.location)
    append_rows(
        tmp_path / "data", "learner_logs", [make_event("u", "q", time=at(days=5))]
    )
    extended_df = streams.stream_session_metrics(spark, data_dir, warehouse.location)
    assert collect_sorted_rows(extended_df) == [
        ("cf", at().date(), 1, 241, 5 * 86400, 5 * 86400)
    ]


def test_late_future_and_undated_events_are_quarantined_with_reason(
    spark, tmp_path, warehouse
):
    logs = [
        make_event("u", "q", log_id=1, received=at(days=1)),
        make_event("u", "q", log_id=2, received=at(days=1, microseconds=1)),
        make_event("u", "q", log_id=3, received=at(microseconds=-1)),
        make_event(None, "q", log_id=4, time=None),
    ]
    data_dir = write_dataset(
        tmp_path / "data", learners=[("u", "cf")], learner_logs=logs
    )
    hourly_df = streams.stream_hourly_activity(spark, data_dir, warehouse.location)
    assert collect_sorted_rows(hourly_df) == [("cf", at(), 1, 0, 0, 1)]
    quarantined_df = (
        hourly.untimely_events_table(warehouse).read().select("log_id", "reason")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (2, "late"),
        (3, "future"),
        (4, "undated"),
    ]


def test_running_stream_ingests_new_files(spark, tmp_path, warehouse):
    content = '[{"learner_id": 17, "value": "1"}, {"learner_id": "17", "value": -1, "value": 1}]'
    inbox_dir = write_files(
        tmp_path / "inbox", {"logs_1.json": content, "notes.txt": "x"}
    )
    stream = ingest.ingest_logs(
        read_folder_stream(spark, inbox_dir), warehouse, interval="1 second"
    )
    try:
        stream.processAllAvailable()
        # Move a synthetic truncated file into place atomically, as a well-behaved uploader would.
        write_files(tmp_path, {"logs_2.json": content[:-5]})
        (tmp_path / "logs_2.json").rename(tmp_path / "inbox" / "logs_2.json")
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert warehouse.table("logs").last_label() == f"{stream.id}.1"
    summary = [row[1:] for row in collect_sorted_rows(summarize_log_files(warehouse))]
    assert summary == [("loaded", 2, 1, 2), ("quarantined", 0, 0, 0)]
    quarantined_df = read_log_manifest(warehouse).filter("content IS NOT NULL")
    assert collect_sorted_rows(quarantined_df.select("reason")) == [("malformed",)]
