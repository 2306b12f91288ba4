"""Test activity by arm on synthetic edge-case rows at several skew thresholds."""

import pytest

from armgauge.operators import joins
from armgauge.plans.learners import activity_by_arm_at_event_time
from armgauge.terms import CLICK_ACTIVITY, LAUNCH_ACTIVITY
from tests.builders import at, make_event, write_dataset
from tests.comparing import collect_sorted_rows

TABLES = {
    "learners": [("a", "cf"), ("b", "fixed"), ("b", "fixed"), (None, "kb")],
    "learner_updates": [
        (1, "a", False, "fixed", "0", None, at(minutes=5)),
        *[(2, "a", False, "kb", "0", None, at(minutes=5))] * 2,
        (3, "a", True, "kb", "0", None, at(days=2)),
        (4, "new", False, "cf", "0", None, at(minutes=15)),
    ],
    "learner_logs": [
        make_event("a", LAUNCH_ACTIVITY, time=at(minutes=5, microseconds=-1)),
        *[make_event("a", CLICK_ACTIVITY, time=at(minutes=5))] * 3,
        make_event("a", None, time=at(days=1)),
        make_event("a", LAUNCH_ACTIVITY, time=at(days=2)),
        make_event("a", LAUNCH_ACTIVITY, time=None),
        *[make_event("b", None)] * 2,
        make_event("new", LAUNCH_ACTIVITY, time=at(minutes=14)),
        make_event("new", LAUNCH_ACTIVITY, time=at(minutes=15)),
        make_event("unknown", LAUNCH_ACTIVITY),
        make_event(None, LAUNCH_ACTIVITY),
    ],
}


@pytest.mark.parametrize("crowded_above", [0.5, 3, 100])
def test_handles_boundaries_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, crowded_above
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", crowded_above)
    assert collect_sorted_rows(
        activity_by_arm_at_event_time(spark, write_dataset(tmp_path, **TABLES))
    ) == [
        (None, "cf", 1, 1, 1, 0),
        ("cf", "cf", 1, 1, 1, 0),
        ("cf", "kb", 1, 4, 0, 3),
        ("fixed", "fixed", 2, 4, 0, 0),
    ]
