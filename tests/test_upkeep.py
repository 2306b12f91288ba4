"""Tests for interleaved imports, uploads, streaming ingestion and erasure on one warehouse."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from armgauge.functions.columns import MissingColumnError
from armgauge.jobs.erasure import erase_learners
from armgauge.jobs.importing import import_folder
from armgauge.jobs.publishing import REPORT_TABLE, publish_report_from_warehouse
from armgauge.jobs.refreshing import refresh_from_folders
from armgauge.plans import get_reference_sql
from armgauge.plans.exports import import_dataset
from armgauge.plans.streams import stream_log_ingest
from armgauge.sources import schemas
from armgauge.sources.warehouse import Table
from tests import golden
from tests.builders import at, make_event, make_df, write_files
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql

UPLOADS = {
    "learners.json": [{"_id": "u6", "recommendation_method": "kb"}],
    "logs_1.json": [{"learner_id": "u6", "activity_id": "launch"}] * 2
    + [{"learner_id": "u1"}],
    # A synthetic truncated file.
    "logs_2.json": '[{"learner_id": "u6"}',
}
EXPECTED_KB_ROW = ("kb", 2, 3, 3, 0, 0, 1, 2)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return write_files(tmp_path / "export", golden.EXPORT_FILES), write_files(
        tmp_path / "inbox", UPLOADS
    )


@pytest.fixture
def deletions(spark):
    """Return updates that delete `u1` and `u2`, then restore `u2` at the same timestamp."""
    updates = [(1, "u1", True), (3, "u2", False), (2, "u2", True), (4, "nobody", True)]
    rows = [(*update, None, None, None, at()) for update in updates]
    return make_df(spark, schemas.LEARNER_UPDATES_SCHEMA, rows)


def inject_failure_before_logs_commit(patcher) -> None:
    original_place = Table._place

    def fail_on_logs_commit(table, staged, commit):
        if "/logs/" in staged.location:
            raise OSError("stopped")
        return original_place(table, staged, commit)

    patcher.setattr(Table, "_place", fail_on_logs_commit)


def test_import_and_ingest_stream_store_each_file_once(spark, awkward_dir, warehouse):
    expected = run_sql(get_reference_sql(stream_log_ingest), awkward_dir)
    for _ in range(2):
        import_dataset(spark, awkward_dir, warehouse.location)
        summary = stream_log_ingest(spark, awkward_dir, warehouse.location)
        assert_same_table(summary.toArrow(), expected)


def test_uploads_are_counted_once_across_failures_and_reimports(
    spark, folders, warehouse, monkeypatch
):
    export_dir, inbox_dir = folders
    import_folder(spark, export_dir, warehouse.location)
    for reimport_dir in (None, export_dir):
        with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
            inject_failure_before_logs_commit(patcher)
            refresh_from_folders(spark, reimport_dir, inbox_dir, warehouse.location)
        assert EXPECTED_KB_ROW in collect_sorted_rows(
            refresh_from_folders(spark, None, inbox_dir, warehouse.location)
        )
    assert EXPECTED_KB_ROW in collect_sorted_rows(
        refresh_from_folders(spark, export_dir, inbox_dir, warehouse.location)
    )


def test_erasure_recovers_from_failure_and_purges_rows_from_all_files(
    spark, folders, warehouse, deletions, monkeypatch
):
    refresh_from_folders(spark, *folders, warehouse.location)
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        inject_failure_before_logs_commit(patcher)
        erase_learners(spark, warehouse.location, deletions)
    summary = collect_sorted_rows(erase_learners(spark, warehouse.location, deletions))
    assert summary == [("learners", 0, 0, 10, 10), ("logs", 8, 1, 19, 8)]
    for file in Path(warehouse.location).rglob("*.parquet"):
        assert all(
            "u1" not in row.values() for row in pq.ParquetFile(file).read().to_pylist()
        )

    locations_before = warehouse.table("logs").locations()
    erase_learners(spark, warehouse.location, deletions)
    assert EXPECTED_KB_ROW in collect_sorted_rows(
        refresh_from_folders(spark, None, folders[1], warehouse.location)
    )
    assert warehouse.table("logs").locations() == locations_before


def test_erasure_reports_superseded_commits_from_earlier_runs(
    spark, folders, warehouse, deletions, monkeypatch, caplog
):
    import_folder(spark, folders[0], warehouse.location)
    monkeypatch.setattr("armgauge.sources.warehouse._WRITTEN_BY_THIS_RUN", {})
    erase_learners(spark, warehouse.location, deletions)
    assert f"delete {warehouse.location}/logs/_superseded" in caplog.text
    assert (
        "u1"
        not in pq.read_table(f"{warehouse.location}/logs")["learner_id"].to_pylist()
    )


@pytest.mark.parametrize("empty_id_goes", [False, True])
def test_erasure_handles_null_empty_and_duplicate_ids(spark, warehouse, empty_id_goes):
    ids = ["u1", "u1", "u2", "u2", "", None]
    logs = [
        make_event(learner_id, activity_id, "1")
        for learner_id in [*ids, "unknown"]
        for activity_id in ("launch", "q", None)
    ]
    for name, schema, rows in [
        (
            "learners",
            schemas.LEARNERS_SCHEMA,
            [(learner_id, "cf") for learner_id in ids],
        ),
        ("logs", schemas.LOGS_SCHEMA, logs),
        ("recommendation_impressions", schemas.IMPRESSIONS_SCHEMA, []),
        (
            "outcomes",
            schemas.OUTCOMES_SCHEMA,
            [{"outcome_id": o, "assesses": "q"} for o in "ab"],
        ),
    ]:
        warehouse.table(name).replace(make_df(spark, schema, rows))
    update_rows = [
        (1, "u1", True),
        (1, "u1", True),
        (2, None, True),
        (3, "", empty_id_goes),
    ]
    updates_df = make_df(spark, schemas.LEARNER_UPDATES_SCHEMA, update_rows)
    assert collect_sorted_rows(
        erase_learners(spark, warehouse.location, updates_df)
    ) == [
        ("learners", 3, 2, 3, 1) if empty_id_goes else ("learners", 2, 1, 4, 2),
        ("logs", 9, 2, 12, 2) if empty_id_goes else ("logs", 6, 1, 15, 3),
        ("recommendation_impressions", 0, 0, 0, 0),
    ]
    published_rows = collect_sorted_rows(warehouse.table(REPORT_TABLE).read())
    assert published_rows == collect_sorted_rows(
        publish_report_from_warehouse(spark, warehouse.location)
    )


@pytest.mark.parametrize("error", [FileNotFoundError, MissingColumnError])
def test_rows_are_erased_even_if_report_generation_fails(
    spark, warehouse, deletions, error
):
    warehouse.table("learners").replace(
        make_df(spark, schemas.LEARNERS_SCHEMA, [("u1", "cf")])
    )
    warehouse.table("logs").replace(
        make_df(spark, "learner_id string", [("u1",), ("u2",)])
    )
    if error is MissingColumnError:
        warehouse.table("outcomes").replace(make_df(spark, schemas.OUTCOMES_SCHEMA, []))
    with pytest.raises(error):
        erase_learners(spark, warehouse.location, deletions)
    assert collect_sorted_rows(warehouse.table("logs").read()) == [("u2",)]
