"""Test reading and importing export files. All files, including corrupt ones, are synthetic."""

import json

import pytest

from armgauge.jobs.importing import import_files, import_folder
from armgauge.jobs.publishing import (
    REPORT_TABLE,
    SNAPSHOT_TABLE,
    publish_report_from_folder,
)
from armgauge.plans import exports as export_queries
from armgauge.plans.report import retention
from armgauge.sources import exports
from armgauge.sources.exports import ExportValidationError
from armgauge.sources.files import INPUT_PATTERNS, read_folder
from armgauge.sources.records import log_records
from armgauge.sources.warehouse import Table
from tests import golden
from tests.builders import make_file_rows, files, write_dataset, write_files
from tests.comparing import assert_same_rows, collect_sorted_rows

EXPECTED_ROW_COUNTS = [
    ("app_structure", 1),
    ("learners", 11),
    ("logs", 24),
    ("outcomes", 5),
]


def test_publish_report_from_folder_is_idempotent(spark, tmp_path, warehouse):
    folder = write_files(
        tmp_path / "an export+1", {**golden.EXPORT_FILES, "logs_3.json.tmp": "[{"}
    )
    for _ in range(2):
        report_df = publish_report_from_folder(spark, folder, warehouse.location)
    assert [row[0] for row in report_df.collect()] == [
        row[0] for row in golden.EXPECTED_REPORT
    ]
    assert_same_rows(
        collect_sorted_rows(warehouse.table(REPORT_TABLE).read()),
        golden.EXPECTED_REPORT,
    )
    assert [
        (name, warehouse.table(name).read().count()) for name, _ in EXPECTED_ROW_COUNTS
    ] == EXPECTED_ROW_COUNTS
    assert warehouse.table(SNAPSHOT_TABLE).read().count() == 9
    assert collect_sorted_rows(retention(spark, warehouse.location)) == [
        ("cf", 1, 2, 2),
        ("fixed", 2, 3, 1.5),
    ]


def test_import_supports_custom_file_patterns(spark, tmp_path, warehouse):
    renamed = {f"app_{name}": content for name, content in golden.EXPORT_FILES.items()}
    folder = write_files(tmp_path / "export", {**renamed, "appXlogs_3.json": "[{"})
    patterns = {name: f"app_{pattern}" for name, pattern in INPUT_PATTERNS.items()}
    counts_df = import_folder(spark, folder, warehouse.location, patterns=patterns)
    assert collect_sorted_rows(counts_df) == EXPECTED_ROW_COUNTS
    with pytest.raises(FileNotFoundError, match="no files"):
        read_folder(spark, f"{folder}/logs*.json")


def test_first_log_only_skips_other_log_files(spark, tmp_path, warehouse):
    folder = write_files(
        tmp_path / "export", {**golden.EXPORT_FILES, "logs_9.json": "[{"}
    )
    counts_df = import_folder(spark, folder, warehouse.location, first_log_only=True)
    assert dict(collect_sorted_rows(counts_df))["logs"] == 10


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        ({"logs_1.json": None, "logs_2.json": None}, "no logs file"),
        ({"logs_3.json": '[{"value": 1}'}, "malformed: logs_3.json"),
        ({"outcomes.csv": ""}, "malformed: outcomes.csv"),
        ({"app_structure.json": "42"}, "wrong_shape: app_structure.json"),
        (
            {"learners_2.json": [{"_id": 17}, {"_id": "17"}]},
            "duplicate_id: learner '17'",
        ),
    ],
)
def test_invalid_import_reports_reason_and_leaves_tables_unchanged(
    spark, warehouse, change, reason
):
    warehouse.table("learners").replace(spark.range(3))
    contents = {
        name: text
        for name, text in {**golden.EXPORT_FILES, **change}.items()
        if text is not None
    }
    with pytest.raises(ExportValidationError, match=reason):
        import_files(files(spark, contents), warehouse)
    assert warehouse.table("learners").read().count() == 3
    assert not any(
        warehouse.table(name).exists() for name in ("logs", "outcomes", "app_structure")
    )


def test_import_can_be_rerun_after_partial_failure(spark, warehouse, monkeypatch):
    files_df = files(spark, golden.EXPORT_FILES)
    original_replace_by = Table.replace_by

    def fail_on_logs(table, staged, label):
        if "/logs/" in staged.location:
            raise OSError("stopped")
        original_replace_by(table, staged, label)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(Table, "replace_by", fail_on_logs)
        import_files(files_df, warehouse)
    assert collect_sorted_rows(import_files(files_df, warehouse)) == EXPECTED_ROW_COUNTS


def test_query_on_invalid_export_returns_empty_df_with_schema(spark, tmp_path, caplog):
    contents = {"export/logs_1.json": [{"log_id": 1}], "export/logs_2.json": [{}, 2]}
    data_dir = write_dataset(tmp_path, export_files=make_file_rows(contents))
    logs_df = export_queries.read_logs(spark, data_dir)
    assert "value_kind" in logs_df.columns and logs_df.isEmpty()
    assert "wrong_shape: export/logs_2.json" in caplog.text


def test_empty_and_undecodable_files_are_malformed(spark, tmp_path):
    folder = write_files(tmp_path, {"logs 1+%é.json": "[]", "logs 2+%é.json": ""})
    (tmp_path / "logs 3.json").write_bytes(b'[{"value": "\xff"}]')
    validation_results = collect_sorted_rows(
        exports.validate_files(read_folder(spark, folder))
    )
    assert [
        (path.rsplit("/")[-1], status) for path, _, status, _ in validation_results
    ] == [
        ("logs 1+%é.json", "ok"),
        ("logs 2+%é.json", "malformed"),
        ("logs 3.json", "malformed"),
    ]


def test_parsing_unvalidated_malformed_file_raises(spark):
    with pytest.raises(Exception, match="cannot parse logs.json"):
        log_records(files(spark, {"logs.json": "[{"})).count()


def test_preserves_json_types_and_id_precision(spark):
    long_id = "1234567890" * 5
    raw_values = [
        "true",
        '"true"',
        "1e3",
        '"1e3"',
        "10000000000000000.0",
        long_id,
        "1e999",
        '"[\\"]"',
    ]
    content = ",".join(
        f'{{"learner_id": {long_id}, "value": {value}}}' for value in raw_values
    )
    logs_df = exports.read_logs(files(spark, {"logs.json": f"[{content}]"}))
    rows = collect_sorted_rows(logs_df.select("record_no", "learner_id", "value"))
    assert {learner_id for _, learner_id, _ in rows} == {long_id}
    assert [repr(json.loads(row[2])) for row in rows] == [
        repr(json.loads(raw)) for raw in raw_values
    ]


def test_duplicate_json_key_uses_last_value(spark):
    files_df = files(
        spark, {"logs.json": '[{"value": 1, "value": "x", "Value": {"a": 1, "a": 2}}]'}
    )
    assert collect_sorted_rows(exports.read_logs(files_df).select("value")) == [
        ('"x"',)
    ]
    profile = collect_sorted_rows(
        exports.profile_fields(files_df).select("field", "kind", "records")
    )
    assert profile == [("Value", "object", 1), ("value", "string", 1)]


def test_preserves_undeclared_and_mistyped_fields(spark):
    learner = {"_id": "u", "device": "phone", "badges": [{"gold": True}]}
    files_df = files(
        spark,
        {
            "learners.json": [learner],
            "logs.json": [{"log_id": 1, "screen": {"width": 3}, "note": "7"}],
            "outcomes.csv": "Level,OutcomeID,Assesses,Parent\nhard,o1,\n",
        },
    )
    record = exports.read_learners(files_df).first()
    assert record.device is None and json.loads(record.document) == learner
    log = exports.read_logs(files_df).first()
    assert log.other_fields == {"screen": '{"width":3}', "note": '"7"'}
    row = exports.read_outcomes(files_df).first()
    assert (row.outcome_id, row.outcome_id_3, row.assesses, row.parent) == (
        None,
        "o1",
        "",
        None,
    )
    assert row.other_fields == [("Level", "hard")]
