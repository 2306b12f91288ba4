"""Test sketch, bootstrap and sequential estimates against exact values or simulated effects."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from armgauge.operators.sequential import run_sequential_arm_test
from armgauge.operators.trends import estimate_active_members_between
from armgauge.plans import experiment
from tests.builders import at, make_df
from tests.comparing import collect_sorted_rows, select


@pytest.mark.parametrize("dataset", ["awkward_dir", "sample_dir"])
def test_sketches_estimate_active_members(request, spark, warehouse, dataset):
    data_dir = request.getfixturevalue(dataset)
    sql = "SELECT DISTINCT recommendation_method, received_day, learner_id FROM member_events"
    visits = select(sql, data_dir)

    def expected_active_count(group: str, end_date: date, days: int):
        exact_count = len(
            {
                learner_id
                for g, day, learner_id in visits
                if g == group and 0 <= (end_date - day).days < days
            }
        )
        return pytest.approx(exact_count, rel=0.05, abs=2)

    estimates = collect_sorted_rows(
        experiment.approx_active_learners(spark, data_dir, warehouse.location)
    )
    assert [row[:2] for row in estimates] == sorted({visit[:2] for visit in visits})
    for group, day, *counts in estimates:
        assert counts == [
            expected_active_count(group, day, days) for days in (1, 7, 28)
        ]

    sketches_df = warehouse.table("member_sketches").read()
    end_date = date(2025, 4, 30)
    for group, count in collect_sorted_rows(
        estimate_active_members_between(sketches_df, date(2025, 3, 1), end_date)
    ):
        assert count == expected_active_count(group, end_date, 61)


@pytest.mark.parametrize("dataset", ["awkward_dir", "sample_dir"])
def test_bootstrap_matches_analytic_standard_error(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    metric_values = defaultdict(list)
    for group, metric, value in select("FROM metric_values", data_dir):
        metric_values[group, metric].append(value)
    intervals = collect_sorted_rows(experiment.bootstrap_intervals(spark, data_dir))
    assert [row[:2] for row in intervals] == sorted(metric_values)
    for group, metric, n, mean, std_error, low, high in intervals:
        counts = np.array(metric_values[group, metric])
        assert (n, mean) == (len(counts), pytest.approx(counts.mean()))
        assert counts.min() <= low <= high <= counts.max()
        if n >= 30:
            expected = counts.std() / np.sqrt(n)
            assert std_error == pytest.approx(expected, rel=0.2)
            assert all(
                0.5 * expected <= margin <= 4 * expected
                for margin in (mean - low, high - mean)
            )
    assert (
        collect_sorted_rows(experiment.bootstrap_intervals(spark, data_dir))
        == intervals
    )


def test_sequential_intervals_cover_true_effect_every_day(spark):
    rng = np.random.default_rng(0)
    activity_rates = {"cf": 0.3, "fixed": 0.3, "kb": 0.33}
    rows = [
        (arm, at(days=day).date(), int(active_days))
        for day in range(200)
        for arm, rate in activity_rates.items()
        for active_days in rng.binomial(7, rate, 20)
    ]
    first_weeks_df = make_df(spark, "arm string, day date, active_days long", rows)
    daily_results = collect_sorted_rows(run_sequential_arm_test(first_weeks_df))
    assert all(
        low < 7 * (activity_rates[arm] - 0.3) < high
        for arm, *_, low, high, _ in daily_results
    )
    assert {row[0]: row[-1] for row in daily_results} == {"cf": False, "kb": True}
