"""Test batch jobs with reruns, duplicate and out-of-order input, and partial failures."""

from pathlib import Path

import pytest

from armgauge.functions.columns import MissingColumnError
from armgauge.jobs import publishing
from armgauge.jobs.incremental import IncrementalReport, LoadChangedError
from armgauge.jobs.learner_changes import (
    LearnerStateTable,
    merge_learner_uploads,
    rejected_uploads,
    overwrite_learners_from_files,
)
from armgauge.plans import audits, get_reference_sql, experiment, mastery
from armgauge.plans.learners import upsert_learners
from armgauge.plans.report import incremental_report, metrics_report
from armgauge.sources import schemas
from armgauge.sources.dataset import Dataset
from armgauge.sources.warehouse import Table, Warehouse
from tests import awkward, golden
from tests.builders import append_rows, at, make_event, files, make_df, write_dataset
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    select,
)


def test_latest_report_is_published_to_stable_paths(spark, warehouse):
    learners, logs, outcomes = golden.make_input_dfs(spark)
    json_path = f"{warehouse.location}/{publishing.JSON_FOLDER}"
    parquet_path = f"{warehouse.location}/{publishing.REPORT_TABLE}.parquet"
    for events in (logs.limit(3), logs.limit(9), logs):
        publishing.publish_report(
            learners, events, outcomes, Warehouse(spark, warehouse.location)
        )
    assert sorted(row.CTR for row in spark.read.json(json_path).collect()) == [
        0,
        0,
        0,
        2 / 3,
        2,
    ]
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(parquet_path)), golden.EXPECTED_REPORT
    )

    publishing.publish_report(learners.limit(0), logs, outcomes, warehouse)
    for name in (publishing.REPORT_TABLE, publishing.SNAPSHOT_TABLE):
        assert warehouse.table(name).read().isEmpty()
    assert (
        spark.read.text(json_path).isEmpty()
        and spark.read.parquet(parquet_path).isEmpty()
    )


@pytest.mark.parametrize("writes_done", [0, 1, 2])
def test_load_is_applied_exactly_once_after_partial_failure(
    spark, warehouse, monkeypatch, writes_done
):
    learners, logs, outcomes = golden.make_input_dfs(spark)
    early_logs = logs.filter("activity_id <=> 'q2'")
    allowed_writes = iter(range(writes_done))
    original_stage = Table.stage

    def stage_or_fail(*args, **kwargs):
        if next(allowed_writes, None) is None:
            raise OSError("stopped")
        return original_stage(*args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Table, "stage", stage_or_fail)
        IncrementalReport(learners, outcomes, warehouse).add_load("early", early_logs)

    job = IncrementalReport(learners, outcomes, Warehouse(spark, warehouse.location))
    for _ in range(2):
        job.add_load("late", logs.filter("NOT activity_id <=> 'q2'"))
        job.add_load("early", early_logs)
    assert_same_rows(
        collect_sorted_rows(warehouse.table(publishing.REPORT_TABLE).read()),
        golden.EXPECTED_REPORT,
    )
    assert collect_sorted_rows(job.history().groupBy("load_id").count()) == [
        ("early", 5),
        ("late", 5),
    ]


def test_month_can_be_loaded_in_two_batches(spark, tmp_path, warehouse):
    tables = awkward.generate_tables()
    early_rows = [row for row in tables["learner_logs"] if row[-1] < at(days=7)]
    data_dir = write_dataset(
        tmp_path / "data", **{**tables, "learner_logs": early_rows}
    )
    incremental_report(spark, data_dir, warehouse.location)
    late_rows = [row for row in tables["learner_logs"] if row[-1] >= at(days=7)]
    append_rows(tmp_path / "data", "learner_logs", late_rows)
    history = incremental_report(spark, data_dir, warehouse.location).toArrow()
    assert_same_table(history, run_sql(get_reference_sql(incremental_report), data_dir))

    append_rows(tmp_path / "data", "learner_logs", [make_event("busy0", "launch")])
    with pytest.raises(LoadChangedError, match="2025-03-01"):
        incremental_report(spark, data_dir, warehouse.location)


def test_log_schema_allows_other_types_but_requires_id_columns(
    spark, tmp_path, warehouse
):
    large_id = 2**53 + 1

    def run_report(schema: str, *events: tuple) -> list[tuple]:
        data_dir = tmp_path / str(len(schema))
        tables = {
            "learners": make_df(
                spark, schemas.LEARNERS_SCHEMA, [(str(large_id), "cf")]
            ),
            "outcomes": make_df(
                spark, "outcome_id string, assesses string", [("o", "q")]
            ),
            "learner_logs": make_df(spark, schema, events),
        }
        for name, df in tables.items():
            df.write.parquet(str(data_dir / f"{name}.parquet"))
        return collect_sorted_rows(
            metrics_report(spark, str(data_dir), warehouse.location)
        )

    id_schema = "learner_id bigint, activity_id string"
    assert run_report(id_schema, (large_id, "launch")) == [("cf", 1, 1, 1, 0, 0)]
    typed_report = run_report(
        f"{id_schema}, value double",
        (large_id, "q", 0.0005),
        (large_id - 1, "launch", None),
    )
    assert typed_report == [("cf", 1, 0, 1, 0, 1)]
    with pytest.raises(MissingColumnError, match="learner_id"):
        run_report("activity_id string", ("launch",))
    assert (
        collect_sorted_rows(warehouse.table(publishing.REPORT_TABLE).read())
        == typed_report
    )


def test_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, warehouse
):
    dataset = Dataset(spark, awkward_dir)
    state_table = LearnerStateTable(warehouse)
    is_recent = dataset.updates.changed_at > at(days=3)
    for batch_filter in (is_recent, ~is_recent, is_recent):
        state_table.start_from(dataset.learners)
        state_table.apply(dataset.updates.filter(batch_filter))
    expected = run_sql(get_reference_sql(upsert_learners), awkward_dir)
    assert_same_table(state_table.current().drop("device").toArrow(), expected)


def test_upload_merge_keeps_latest_delivery_and_is_idempotent(spark, warehouse):
    initial_learners = [
        {"_id": 17, "locale": "en"},
        {"_id": "kept", "locale": "en"},
        {},
    ]
    overwrite_learners_from_files(
        files(spark, {"export/learners.json": initial_learners}), warehouse
    )
    uploads = [
        (
            "inbox/learners_a.json",
            '[{"_id": "17", "locale": "de"}, {"_id": 17}, {}]',
            at(days=-1),
        ),
        (
            "inbox/learners_b.json",
            '[{"_id": "17", "locale": "fr"}, {}, {}]',
            at(days=-2),
        ),
        ("inbox/learners_c.json", '[{"_id": "kept"}, {"_i', at(days=1)),
    ]
    for batch in (uploads, uploads[1:]):
        merged_df = merge_learner_uploads(
            make_df(spark, schemas.FILES_SCHEMA, batch), warehouse
        )
        expected = [(None, None)] * 4 + [("17", None), ("kept", "en")]
        assert collect_sorted_rows(merged_df.select("_id", "locale")) == expected
    assert collect_sorted_rows(rejected_uploads(warehouse).read()) == [
        (*uploads[2], "malformed")
    ]


def test_rerun_overwrites_daily_partitions(spark, awkward_dir, warehouse):
    query = experiment.daily_group_metrics
    table = warehouse.table("daily_metrics")
    for _ in range(2):
        columns = query(spark, awkward_dir, warehouse.location).columns
    stored_df = table.read().select(columns)
    assert_same_table(
        stored_df.toArrow(), run_sql(get_reference_sql(query), awkward_dir)
    )
    assert Path(table.locations()[0], "day=2025-03-03").is_dir()


def test_score_matrix_writes_activity_index(spark, awkward_dir, warehouse):
    mastery.score_matrix(spark, awkward_dir, warehouse.location)
    scored_activities = [
        name for (name,) in select("SELECT DISTINCT activity_id FROM best", awkward_dir)
    ]
    assert collect_sorted_rows(
        warehouse.table("score_matrix_activities").read()
    ) == list(enumerate(scored_activities))


def test_quarantine_contains_exactly_the_unattributed_events(
    spark, awkward_dir, warehouse
):
    summary_df = audits.log_attribution_audit(spark, awkward_dir, warehouse.location)
    quarantine_df = warehouse.table("quarantined_events").read()
    unattributed_rows = select(
        "FROM learner_logs ANTI JOIN members USING (learner_id)", awkward_dir
    )
    assert collect_sorted_rows(quarantine_df.drop("fate")) == unattributed_rows
    status_counts_df = (
        summary_df.filter("fate != 'counted'").groupBy("fate").sum("events")
    )
    assert collect_sorted_rows(
        quarantine_df.groupBy("fate").count()
    ) == collect_sorted_rows(status_counts_df)
