"""Test the CLI end to end, from an export folder to chart series."""

from armgauge.cli import main
from armgauge.sources.warehouse import scan_table
from tests import golden
from tests.builders import write_files
from tests.comparing import collect_sorted_rows


def test_export_to_series_end_to_end(spark, tmp_path, capsys):
    export_dir = write_files(tmp_path / "export", golden.EXPORT_FILES)
    warehouse_dir = str(tmp_path / "warehouse")
    uploads = {
        "learners.json": [{"_id": "u6", "recommendation_method": "kb"}],
        "logs.json": [{"learner_id": "u6", "activity_id": "launch"}] * 6,
    }
    inbox_dir = write_files(tmp_path / "inbox", uploads)
    output_dir = str(tmp_path / "output")
    assert main(["import", export_dir, warehouse_dir]) == 0
    assert main(["merge", inbox_dir, warehouse_dir]) == 0
    assert main(["ingest", inbox_dir, warehouse_dir]) == 0
    assert main(["report", warehouse_dir]) == 0
    assert (
        main(["series", warehouse_dir, "--labels", "KB", "--output", output_dir]) == 0
    )
    assert ("KB", 1, "retention", 5, 7.0) in collect_sorted_rows(
        scan_table(spark, output_dir)
    )
    assert main(["query", "group_size", warehouse_dir]) == 0
    assert "hybrid" in capsys.readouterr().out


def test_validation_error_is_reported_with_nonzero_exit_code(spark, tmp_path, capsys):
    export_dir = write_files(tmp_path / "export", {"learners.json": []})
    assert main(["refresh", export_dir, str(tmp_path / "warehouse")]) == 1
    assert "no logs file" in capsys.readouterr().err


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "launches per launching member" in capsys.readouterr().out
