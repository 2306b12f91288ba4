"""Tests for warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from armgauge.sources import scratch
from armgauge.sources import warehouse as stored
from armgauge.sources.storage import OwnedFolder
from armgauge.sources.warehouse import Table, replace_table, scan_table
from tests.builders import make_df
from tests.comparing import collect_sorted_rows

SCHEMA = "key string, n int"


def test_replace_overwrites_all_rows_even_with_empty_input(spark, tmp_path):
    location = str(tmp_path / "table")
    replace_table(spark.range(3), location)
    replace_table(scan_table(spark, location).filter("id > 0"), location)
    assert collect_sorted_rows(scan_table(spark, location)) == [(1,), (2,)]
    replace_table(spark.range(0), location)
    empty_df = scan_table(spark, location)
    assert empty_df.columns == ["id"] and empty_df.isEmpty()


def test_plain_parquet_can_be_scanned(spark, sample_dir):
    assert "assesses" in scan_table(spark, f"{sample_dir}/outcomes.parquet").columns


def test_partitioned_table_can_be_replaced_and_cleared(spark, warehouse):
    table = warehouse.table("t")
    df = make_df(spark, SCHEMA, [("a", 1), ("b", 2)])
    for _ in range(2):
        assert collect_sorted_rows(table.replace(df, partition_by=["key"])) == [
            ("a", 1),
            ("b", 2),
        ]
    assert Path(table.locations()[0], "key=a").is_dir()
    table.replace(df.filter("n > 2"), partition_by=["key"])
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(2), "first")
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_df, "second")
    assert table.read().count() == 2 and table.labels() == ["first"]
    for _ in range(2):
        table.append(spark.range(8), "second")
    assert table.read().count() == 10


def test_upserts_resolve_to_latest_row_across_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(stored, "MAX_LIVE_COMMITS", 3)
    table = warehouse.table("t", SCHEMA, key=["key"])
    table.upsert(make_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    table.upsert(
        make_df(spark, SCHEMA, [("a", 2)]),
        removed=make_df(spark, SCHEMA, [("a",), ("b",)]),
    )
    table.upsert(make_df(spark, SCHEMA, [("c", None)]), "once")
    table.upsert(make_df(spark, SCHEMA, [("c", 9)]), "once")
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", None)]
    table.upsert(make_df(spark, SCHEMA, [("b", 3)]))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3), ("c", None)]
    assert len(table.locations()) == 2
    assert collect_sorted_rows(
        scan_table(spark, f"{warehouse.location}/t")
    ) == collect_sorted_rows(table.read())


def test_small_upserts_do_not_rewrite_base_commit(spark, warehouse, monkeypatch):
    monkeypatch.setattr(stored, "MAX_LIVE_COMMITS", 3)
    table = warehouse.table("t", SCHEMA, key=["key"])
    table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS n"))
    [base_location] = table.locations()
    for n in range(4):
        table.upsert(
            make_df(spark, SCHEMA, [("new", n)]),
            removed=make_df(spark, SCHEMA, [(str(n),)]),
        )
    assert table.locations()[0] == base_location and len(table.locations()) == 3
    assert table.read().count() == 19_997


def test_append_compaction_keeps_each_row_once_and_skips_base_commit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_COMMITS", 3)
    table = warehouse.table("t")
    table.append(spark.range(5, 20_000, numPartitions=1), "bulk")
    [base_location] = table.locations()
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        new_df = spark.range(batch_id + 1, numPartitions=1).join(
            table.read(), "id", "anti"
        )
        assert collect_sorted_rows(
            table.append(new_df, f"batch{batch_id}", merge_by="id")
        ) == [(batch_id,)]
    table_dir = Path(warehouse.location, "t")
    assert table.locations()[0] == base_location and len(list(table_dir.iterdir())) == 3
    assert sorted(pq.read_table(table_dir)["id"].to_pylist()) == list(range(20_000))


def test_plain_parquet_readers_see_only_latest_rows(spark, tmp_path):
    for num_rows in (5, 4, 3):
        replace_table(spark.range(num_rows), str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == pq.read_table(tmp_path).num_rows
        == 3
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_run_deletes_only_its_own_superseded_commits(spark, warehouse, monkeypatch):
    table_dir = Path(warehouse.location, "t")
    replace_table(spark.range(7), str(table_dir))
    (table_dir / "notes.txt").write_text("kept")
    monkeypatch.setattr(stored, "_WRITTEN_BY_THIS_RUN", {})
    for num_rows in range(3):
        Table(spark, str(table_dir)).replace(spark.range(num_rows))
    remaining_entries = sorted(path.name.split("-")[0] for path in table_dir.iterdir())
    assert remaining_entries == ["_superseded", "commit=4", "notes.txt"]
    [superseded_location] = warehouse.superseded()
    assert pq.read_table(superseded_location).num_rows == 7
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(table_dir))


def test_rejects_path_traversal_in_commit_label(spark, warehouse):
    with pytest.raises(ValueError, match="label"):
        warehouse.table("t").append(spark.range(1), "../elsewhere")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        inner_path = scratch.materialize(outer_df).inputFiles()[0].removeprefix("file:")
    assert outer_df.count() == 3 and not Path(inner_path).exists()


def test_cluster_requires_configured_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=stub_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
