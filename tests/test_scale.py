"""Tests for physical plans, shuffle volume and skew handling when one learner dominates the log."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armgauge.jobs.erasure import erase_learners
from armgauge.models.knowledge_fit import fit_rates
from armgauge.operators import joins
from armgauge.operators.assignments import activity_by_arm_at_event_time
from armgauge.operators.attribution import credit_clicks
from armgauge.operators.ranges import SAMPLES_PER_RANGE, build_range_bucketizer
from armgauge.operators.timeline import Timeline
from armgauge.plans import get_reference_sql, get_named_queries
from armgauge.sources.dataset import Dataset
from armgauge.sources.files import read_folder
from armgauge.sources.records import outcome_records
from tests import golden
from tests.builders import (
    append_rows,
    at,
    make_event,
    make_df,
    write_dataset,
    write_files,
)
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.shuffles import assert_no_shuffle_skew, iter_shuffle_sizes

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory) -> str:
    """Write a skewed dataset and return its directory.

    One learner has half the events and updates; duplicates of one event are a third of the log.
    """
    data = Dataset(spark, str(data_root / "sf0.1"))
    output_dir = tmp_path_factory.mktemp("skewed")
    hot_learner_id = data.learners.first()["_id"]

    def add_learner_skew(df: DataFrame, id_col: str) -> DataFrame:
        learner_id = F.when(F.hash(id_col) > 0, hot_learner_id).otherwise(
            F.col("learner_id")
        )
        return df.withColumn("learner_id", learner_id)

    logs = add_learner_skew(
        data.logs.where(F.col("received_at") < at(days=35)), "log_id"
    )
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(logs.count() // 2)))
    duplicates_df = (
        logs.where("value = '1'").limit(1).withColumn("copy", copy_index).drop("copy")
    )
    tables = {
        "learners": data.learners,
        "learner_logs": logs.union(duplicates_df).repartition(4),
        "learner_updates": add_learner_skew(data.updates, "update_id"),
        "recommendation_impressions": add_learner_skew(
            data.impressions, "impression_id"
        ),
        "outcomes": data.outcomes,
        "app_structure": data.app_structure,
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "activity_by_arm_at_event_time",
        "activity_transitions",
        "click_follow_through",
        "deduplicated_report",
        "learner_sessions",
        "learning_curve",
        "metric_trajectories",
        "promotion_effect",
        "true_click_through_rate",
    ],
)
def test_no_shuffle_has_a_hot_partition(spark, skewed_dir, as_on_a_cluster, name):
    result = QUERIES[name](spark, skewed_dir)
    result.toArrow()
    assert_no_shuffle_skew(result)


def test_report_avoids_skew_without_broadcast(
    spark, skewed_dir, as_on_a_cluster, monkeypatch
):
    expected = QUERIES["merged_label_report"](spark, skewed_dir).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 500)
    result = QUERIES["merged_label_report"](spark, skewed_dir)
    assert_same_table(result.toArrow(), expected)
    assert "SortMergeJoin [passed_activity" in get_executed_plan(result)
    assert_no_shuffle_skew(result)


def test_identical_timestamps_do_not_cause_skew(spark, tmp_path, as_on_a_cluster):
    logs = [make_event("stuck", f"a{n * n % 11}", log_id=n) for n in range(30_000)]
    data_dir = write_dataset(tmp_path, learners=[("stuck", "cf")], learner_logs=logs)
    query = QUERIES["activity_transitions"]
    result = query(spark, data_dir)
    assert_same_table(result.toArrow(), run_sql(get_reference_sql(query), data_dir))
    assert_no_shuffle_skew(result)


def test_report_scans_logs_once_with_column_pruning_and_no_python_udfs(
    spark, sample_dir
):
    plan = get_executed_plan(QUERIES["merged_label_report"](spark, sample_dir))
    log_scans = re.findall(r"ReadSchema: struct<(.*activity_id.*)>", plan)
    assert log_scans == ["learner_id:string,activity_id:string,value:string"]
    assert not re.search("Python|Arrow|Pandas", plan)


def test_launch_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(activity_id,launch)" in get_executed_plan(
        QUERIES["retention"](spark, sample_dir)
    )


def test_archive_read_pushes_down_path_prefix_filter(spark, sample_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    pushed_filters = re.findall(
        "PushedFilters: .*",
        get_executed_plan(QUERIES["read_outcomes"](spark, sample_dir)),
    )
    assert (
        len(pushed_filters) == 1
        and "StringStartsWith(file_path,export/outcomes.csv)" in pushed_filters[0]
    )


def test_folder_read_skips_unrelated_files(spark, tmp_path):
    files = read_folder(spark, write_files(tmp_path, golden.EXPORT_FILES))
    (tmp_path / "logs_1.json").unlink()
    assert len(collect_sorted_rows(outcome_records(files))) == 5


def test_lookup_above_broadcast_limit_is_shuffled(
    spark, sample_dir, as_on_a_cluster, monkeypatch
):
    broadcast_df = QUERIES["mastery_rate"](spark, sample_dir)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    shuffled_df = QUERIES["mastery_rate"](spark, sample_dir)
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)


def test_pushdown_filter_keeps_all_rows_above_value_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 3)
    filters = [
        joins.build_pushdown_filter("id", spark.range(num_values))
        for num_values in (0, 3, 4)
    ]
    assert [spark.range(9).where(predicate).count() for predicate in filters] == [
        0,
        3,
        9,
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_splits_hot_keys_and_matches_plain_join(
    spark, as_on_a_cluster, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 500)
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("key")
    df = spark.range(90_000).select(join_key, F.hash("id").alias("payload"))
    lookup_df = spark.range(0, 90_000, 7).select(
        F.col("id").alias("key"), F.hash("id").alias("found")
    )
    salted_df = joins.salted_join(df, lookup_df, "key", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    partition_sizes = max(
        iter_shuffle_sizes(salted_df._jdf.queryExecution().executedPlan()), key=sum
    )
    assert max(partition_sizes) < 1.6 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_composite_key_lookup_is_broadcast_or_salted(
    spark, as_on_a_cluster, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 500)
    df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, 0, id) a", "nullif(id % 3, 1) b", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id div 3 a", "id % 3 b", "hash(id) found")
    joined_df = joins.lookup_join(df, lookup_df, ["a", "b"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, ["a", "b"], "left")
    )
    assert ("slice_no" in get_executed_plan(joined_df)) == (limit == 0)


@pytest.mark.parametrize("limit, busy", [(5, 20), (10, 0)])
def test_skew_split_isolates_all_rows_of_hot_keys_including_nulls(
    spark, monkeypatch, limit, busy
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", limit)
    df = spark.range(30).selectExpr(
        "id", "nullif(id div 10, 0) a", "if(id < 20, 0, id) b"
    )
    regular_df, skewed_df = joins.split_by_key_skew(df, "a", "b")
    assert (collect_sorted_rows(skewed_df), collect_sorted_rows(regular_df)) == (
        collect_sorted_rows(df)[:busy],
        collect_sorted_rows(df)[busy:],
    )


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("sampled", [0.0, 1.0])
def test_timeline_matches_plain_window_functions(
    spark, monkeypatch, backwards, sampled
):
    monkeypatch.setattr("armgauge.operators.ranges.SAMPLED_SHARE", sampled)
    times = [
        None,
        None,
        *(at(minutes=m) for m in (-(10**8), -1, 0, 0, 14, 15, 16, 500)),
    ]
    rows = [(key, time, n) for key in "ab" for n, time in enumerate(times)] + [
        ("c", at(), 5)
    ]
    df = make_df(spark, "key string, time timestamp, n long", rows)
    timeline = Timeline(["key"], "time", ["n"], backwards)
    lagged_df = timeline.with_previous(df, "n", "last")
    actual_df = timeline.with_running_sums(lagged_df, {"sum": F.col("n")})
    window = Window.partitionBy("key").orderBy(
        *map(F.desc if backwards else F.asc, ["time", "n"])
    )
    expected_df = df.select(
        "*",
        F.lag("n").over(window).alias("last"),
        (F.sum("n").over(window) - F.col("n")).alias("sum_before"),
        F.sum("n").over(Window.partitionBy("key")).alias("sum_total"),
    )
    assert collect_sorted_rows(
        actual_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("cuts", [0, 1, 7, 8, 100])
def test_range_bucketizer_assigns_buckets_without_higher_order_functions(
    spark, monkeypatch, cuts
):
    monkeypatch.setattr("armgauge.operators.ranges.SAMPLED_SHARE", 1.0)
    num_rows = cuts * SAMPLES_PER_RANGE
    sort_key = F.struct("id")
    bucketed_df = build_range_bucketizer(spark.range(num_rows), sort_key)(
        spark.range(-1, num_rows + 9), "range", sort_key
    )
    expected = [
        (n, min(n // SAMPLES_PER_RANGE + 1, cuts)) for n in range(-1, num_rows + 9)
    ]
    assert sorted(bucketed_df.collect()) == expected
    assert "lambdafunction" not in get_executed_plan(bucketed_df)


def get_recent_stages(spark) -> list:
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    status_filter = spark._jvm.java.util.ArrayList()
    quantiles = sc._gateway.new_array(spark._jvm.double, 0)
    stages = (
        sc._jsc.sc()
        .statusStore()
        .stageList(status_filter, False, False, quantiles, status_filter)
    )
    return [stages.apply(n) for n in range(min(stages.size(), 300))]


def get_rows_written_by_stage(spark) -> dict[int, int]:
    """Return the number of shuffle and output rows written by each recent stage, by stage ID."""
    return {
        s.stageId(): s.shuffleWriteRecords() + s.outputRecords()
        for s in get_recent_stages(spark)
    }


def test_erasure_scans_logs_once_to_count_and_once_to_rewrite(
    spark, tmp_path, warehouse
):
    logs = [make_event(f"u{n % 10}", "launch") for n in range(5000)]
    tables = {"learners": [("u1", "cf")], "learner_updates": [(1, "u2", True)]}
    data = Dataset(spark, write_dataset(tmp_path / "data", learner_logs=logs, **tables))
    for name in ("learners", "logs", "outcomes"):
        warehouse.table(name).replace(getattr(data, name))
    for expected_scans in (2, 1):
        last_stage_id = max(get_rows_written_by_stage(spark))
        erase_learners(spark, warehouse.location, data.updates)
        rows_read = sum(
            s.inputRecords()
            for s in get_recent_stages(spark)
            if s.stageId() > last_stage_id
        )
        assert round(rows_read / len(logs)) == expected_scans


@pytest.mark.parametrize("copies", [0, 20_000])
def test_click_attribution_shuffles_each_distinct_impression_once(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5000)
    num_impressions, last_id = 20_000, 19_999
    ids_df = spark.range(num_impressions + copies).select(
        F.least("id", F.lit(last_id)).alias("impression_id")
    )
    impressions = ids_df.selectExpr(
        "*",
        "'busy' learner_id",
        "'q' item_id",
        "timestamp_seconds(60 * impression_id) shown_at",
    )
    clicks = impressions.where(f"impression_id = {last_id}").selectExpr(
        "*", "shown_at event_time"
    )
    last_stage_id = max(get_rows_written_by_stage(spark), default=-1)
    attributed_df = credit_clicks(clicks, impressions.withColumn("position", F.lit(1)))
    assert collect_sorted_rows(attributed_df.select("impression_id", "position")) == [
        (last_id, 1)
    ]
    rows_written = sum(
        count
        for stage_id, count in get_rows_written_by_stage(spark).items()
        if stage_id > last_stage_id
    )
    assert 0 < rows_written < 1.1 * num_impressions


@pytest.mark.parametrize("copies", [0, 20_000])
def test_arm_assignment_shuffles_each_distinct_event_once(
    spark, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5000)
    data = Dataset(spark, write_dataset(tmp_path, learners=[("busy", "cf")]))
    num_timestamps = 20_000
    time_expr = f"timestamp_seconds(least(id, {num_timestamps})) event_time"
    logs = spark.range(num_timestamps + copies).selectExpr(
        "'busy' learner_id", "'q' activity_id", time_expr
    )
    last_stage_id = max(get_rows_written_by_stage(spark), default=-1)
    activity_df = activity_by_arm_at_event_time(data.learners, logs, data.updates)
    assert collect_sorted_rows(activity_df) == [
        ("cf", "cf", 1, num_timestamps + copies, 0, 0)
    ]
    rows_written = sum(
        count
        for stage_id, count in get_rows_written_by_stage(spark).items()
        if stage_id > last_stage_id
    )
    assert 0 < rows_written < 1.1 * num_timestamps


def test_knowledge_fit_does_not_shuffle_answers_every_iteration(spark):
    num_attempts = 20_000
    history_exprs = (
        "'o' outcome_id",
        "0 level",
        "'shared' learner_id",
        "1D weight",
        f"{num_attempts}L tries",
    )
    count_exprs = (f"{num_attempts // 3}L passes", "id unaware", "id DIV 3 guessed")
    last_stage_id = max(get_rows_written_by_stage(spark), default=-1)
    assert (
        fit_rates(
            spark.range(num_attempts + 1).selectExpr(*history_exprs, *count_exprs)
        ).count()
        == 1
    )
    assert (
        0
        < sum(
            count
            for stage_id, count in get_rows_written_by_stage(spark).items()
            if stage_id > last_stage_id
        )
        < num_attempts
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_click_attribution",
        "stream_dedupe_logs",
        "stream_hourly_activity",
        "stream_metrics_report",
        "stream_session_metrics",
    ],
)
def test_small_micro_batch_shuffles_and_writes_few_rows(
    spark, tmp_path, warehouse, as_on_a_cluster, name
):
    learners = [(f"u{n}", "cf") for n in range(5000)]
    logs = [
        make_event(learner_id, golden.CLICK_ACTIVITY, '"q"')
        for learner_id, _ in learners
    ]
    impressions = [
        (n, learner_id, "q", 1, at(), at())
        for n, (learner_id, _) in enumerate(learners)
    ]
    tables = {
        "learners": learners,
        "learner_logs": logs,
        "recommendation_impressions": impressions,
    }
    data_dir = write_dataset(tmp_path / "data", **tables)
    QUERIES[name](spark, data_dir, warehouse.location)
    append_rows(
        tmp_path / "data",
        "learner_logs",
        [logs[0], make_event("u1", "launch", log_id=2)],
    )
    last_stage_id = max(get_rows_written_by_stage(spark))
    QUERIES[name](spark, data_dir, warehouse.location)
    assert (
        0
        < sum(
            count
            for stage_id, count in get_rows_written_by_stage(spark).items()
            if stage_id > last_stage_id
        )
        < 100
    )
