"""Test the per-arm metrics report and its operators against hand-calculated results."""

import json
from statistics import fmean

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from armgauge.functions.columns import MissingColumnError
from armgauge.operators import catalogue, charts, events, mastery, scores
from armgauge.operators.learners import get_eligible_learners, group_size
from armgauge.operators.report import (
    REPORT_SCHEMA,
    combine_metrics,
    build_metrics_report,
)
from armgauge.terms import GROUP_COLUMN, METRICS
from tests import golden
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def inputs(spark):
    return golden.make_input_dfs(spark)


@pytest.fixture(scope="module")
def report(spark):
    return make_df(spark, REPORT_SCHEMA, golden.EXPECTED_REPORT)


def test_report_matches_golden_output(inputs):
    assert_same_rows(
        collect_sorted_rows(build_metrics_report(*inputs)), golden.EXPECTED_REPORT
    )


def test_combined_metrics_match_report(inputs):
    learners, logs, outcomes = inputs
    combined_df = combine_metrics(
        group_size(learners),
        events.retention(logs, learners),
        events.engagement(logs, learners),
        events.aggregate_recommendation_clicks(logs, learners).select(
            GROUP_COLUMN, "ctr_clicks"
        ),
        mastery.mastery_rate(logs, learners, outcomes),
    )
    metrics_df = events.ctr(combined_df).select(GROUP_COLUMN, "group_size", *METRICS)
    assert_same_rows(collect_sorted_rows(metrics_df), golden.EXPECTED_REPORT)


def test_eligible_learners(inputs):
    launch_counts = dict(
        collect_sorted_rows(
            get_eligible_learners(inputs[0]).select("_id", "launch_count")
        )
    )
    assert launch_counts == dict(u1=3, u2=2, u3=0, u4=0, u5=-1, u7=0, u8=1, u9=0, u11=2)


def test_mastery_intermediate_results(inputs):
    _, logs, outcomes = inputs
    activities_by_outcome = dict(
        collect_sorted_rows(catalogue.collect_activities_by_outcome(outcomes))
    )
    assert activities_by_outcome == {
        "o1": ["q1", "q2"],
        "o2": ["q2", "q3"],
        "o3": ["q4", "q5"],
    }
    assert scores.filter_scored_events(logs).count() == 9
    expected_pairs = [
        ("ghost", "o1"),
        ("u1", "o1"),
        ("u1", "o2"),
        ("u4", "o2"),
        ("u4", "o3"),
    ]
    assert (
        collect_sorted_rows(mastery.get_mastered_outcomes(logs, outcomes))
        == expected_pairs
    )
    mastered_counts = dict(
        collect_sorted_rows(mastery.compute_learner_mastery(logs, outcomes))
    )
    assert mastered_counts == dict(u1=2, u2=0, u4=2, u9=0, ghost=1)


def test_score_matrix_and_activity_index(inputs):
    best_scores_df = scores.get_best_scores(inputs[1])
    matrix = scores.build_score_matrix(best_scores_df)
    assert collect_sorted_rows(matrix.activities) == list(
        enumerate(["lesson", "q1", "q2", "q3", "q4"])
    )
    rows = dict(collect_sorted_rows(matrix.rows))
    assert (rows["u1"], rows["u4"]) == ([0, 0.5, 1, 0, 0], [0, 0, 0, 0.5, 5])
    assert ("u4", 5.0, 0.0) in collect_sorted_rows(
        scores.pivot_scores(best_scores_df, ["q4", "q1"])
    )
    with pytest.raises(ValueError, match="5 activities"):
        scores.build_score_matrix(best_scores_df, max_width=4)


def test_duplicating_logs_doubles_only_event_count_metrics(inputs):
    learners, logs, outcomes = inputs
    doubled_df = build_metrics_report(
        learners, logs.union(logs).repartition(5), outcomes.union(outcomes)
    )
    expected = [
        (g, n, 2 * r, 2 * e, 2 * c, m) for g, n, r, e, c, m in golden.EXPECTED_REPORT
    ]
    assert_same_rows(collect_sorted_rows(doubled_df), expected)


def brute_force_report(
    groups: dict, log: list[tuple], outcome_rows: list[tuple]
) -> list[tuple]:
    def mean_or_zero(counts: list[int]) -> float:
        return fmean(counts) if counts else 0.0

    def count_mastered(history: list[tuple]) -> int:
        passed = {activity for activity, score in history if score}
        return len(
            {outcome for outcome, activity in outcome_rows if activity in passed}
        )

    report = []
    for label in set(groups.values()) - {None}:
        histories = [
            [e[1:] for e in log if e[0] == learner]
            for learner in groups
            if groups[learner] == label
        ]
        activity_lists = [
            [activity for activity, _ in history] for history in histories
        ]
        metrics = (
            mean_or_zero(
                [names.count("launch") for names in activity_lists if "launch" in names]
            ),
            mean_or_zero([len(names) for names in activity_lists if names]),
            mean_or_zero(
                [names.count(golden.CLICK_ACTIVITY) for names in activity_lists]
            ),
            mean_or_zero(
                [
                    count_mastered(h)
                    for h in histories
                    if any(None not in event for event in h)
                ]
            ),
        )
        report.append((label, len(histories), *metrics))
    return report


quizzes = st.sampled_from(["q1", "q2", "q3"])
log_rows = st.tuples(
    st.sampled_from([*"abcde", "ghost", None]),
    quizzes | st.sampled_from(["launch", golden.CLICK_ACTIVITY, None]),
    st.sampled_from([None, 0, 1]),
)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    groups=st.fixed_dictionaries(
        dict.fromkeys("abcdef", st.sampled_from(["cf", "CF", None]))
    ),
    log=st.lists(log_rows, min_size=30, max_size=60),
    links=st.lists(st.tuples(st.sampled_from("xyz"), quizzes), min_size=3, max_size=8),
)
def test_report_matches_brute_force(spark, groups, log, links):
    actual_df = build_metrics_report(
        make_df(spark, f"_id string, {GROUP_COLUMN} string", groups.items()),
        make_df(spark, "learner_id string, activity_id string, value int", log),
        make_df(spark, "OutcomeID string, Assesses string", links),
    )
    assert_same_rows(
        collect_sorted_rows(actual_df), brute_force_report(groups, log, links)
    )


def test_supports_custom_group_column_and_activity_names(inputs):
    learners, logs, outcomes = inputs
    report_df = build_metrics_report(
        learners.withColumnRenamed(GROUP_COLUMN, "layout"),
        logs.replace({"launch": "open", golden.CLICK_ACTIVITY: "tap"}),
        outcomes,
        group="layout",
        launch="open",
        click="tap",
    )
    assert report_df.columns[0] == "layout"
    assert_same_rows(collect_sorted_rows(report_df), golden.EXPECTED_REPORT)


def test_variant_columns_produce_same_report(inputs):
    learners, logs, outcomes = inputs
    learners = learners.withColumn("selected", F.parse_json("selected"))
    logs = logs.withColumn("value", F.parse_json("value"))
    assert_same_rows(
        collect_sorted_rows(build_metrics_report(learners, logs, outcomes)),
        golden.EXPECTED_REPORT,
    )


def test_handles_integer_ids_numeric_values_and_null_ids(spark, inputs):
    learners = make_df(
        spark,
        f"_id bigint, {GROUP_COLUMN} string",
        [(17, "cf"), (None, "cf"), (None, "cf")],
    )
    rows = [("17", "q1", 0.0005), ("17", "q4", float("nan")), (None, "launch", None)]
    logs = make_df(spark, "learner_id string, activity_id string, value double", rows)
    assert collect_sorted_rows(build_metrics_report(learners, logs, inputs[2])) == [
        ("cf", 3, 0, 2, 0, 1)
    ]


def test_handles_missing_optional_columns(inputs):
    learners, logs, outcomes = inputs
    minimal_learners = learners.drop("selected", "launch_count")
    report_df = build_metrics_report(minimal_learners, logs.drop("value"), outcomes)
    expected = [
        ("CF", 1, 0),
        ("cf", 3, 0),
        ("fixed", 3, 0),
        ("hybrid", 1, 0),
        ("kb", 2, 0),
    ]
    assert (
        collect_sorted_rows(
            report_df.select(GROUP_COLUMN, "group_size", "mastery_rate")
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            get_eligible_learners(minimal_learners).select("launch_count")
        )
        == [(0,)] * 11
    )


def test_missing_group_column_raises(inputs):
    learners, logs, outcomes = inputs
    with pytest.raises(MissingColumnError, match=GROUP_COLUMN):
        build_metrics_report(learners.drop(GROUP_COLUMN), logs, outcomes)


def test_dedupe_groups_keeps_last_group_per_label(report):
    deduped_rows = collect_sorted_rows(
        charts.dedupe_groups(report).select("group_label", GROUP_COLUMN)
    )
    assert deduped_rows == [
        ("CF", "cf"),
        ("Fixed", "fixed"),
        ("KB", "kb"),
        ("hybrid", "hybrid"),
    ]


def test_metric_series_include_only_active_labels(report):
    assert charts.build_metric_series(report).count() == 3 * 17
    assert charts.build_metric_series(report, active=[]).count() == 0
    series_df = charts.build_metric_series(report, active=["hybrid", "Fixed"], points=2)
    assert collect_sorted_rows(
        series_df.filter("metric = 'mastery_trajectory'").drop("metric")
    ) == [
        ("Fixed", 2, 1, 2.0),
        ("Fixed", 2, 2, 2.0),
        ("hybrid", 1, 1, 0.0),
        ("hybrid", 1, 2, 0.0),
    ]


def test_serializes_report_to_json_records(report):
    keys = (
        GROUP_COLUMN,
        "group_size",
        "retention",
        "engagement",
        "CTR",
        "mastery_rate",
    )
    parsed = [
        (group, json.loads(text))
        for group, text in collect_sorted_rows(charts.serialize_metrics_json(report))
    ]
    assert parsed == [(row[0], dict(zip(keys, row))) for row in golden.EXPECTED_REPORT]
