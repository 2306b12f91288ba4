"""Test click attribution on synthetic edge-case rows at several skew thresholds."""

import pytest

from armgauge.operators import joins
from armgauge.operators.attribution import credit_clicks, true_click_through_rate
from armgauge.operators.clicks import get_item_clicks
from armgauge.sources import schemas
from armgauge.terms import CLICK_ACTIVITY
from tests.builders import at, make_event, make_df
from tests.comparing import collect_sorted_rows

LEARNERS = [("a", "cf"), ("b", "kb"), ("b", "kb"), (None, "fixed")]
IMPRESSIONS = [
    (2, "a", "q", 2, at(minutes=29)),
    *[(-1, "a", "q", 1, at(minutes=29))] * 2,
    # Impression IDs reused at a different time and for a different learner.
    (2, "a", "r", None, at(days=1)),
    (2, "b", "q", 3, at()),
    (None, "a", "s", 4, at(days=2)),
    (3, "a", None, 1, at()),
    (4, "a", "q", 1, None),
    (5, None, "q", 1, at()),
]
CLICKS = [
    ("a", '"q"', at(minutes=28)),
    *[("a", '"q"', at(minutes=29))] * 2,
    ("a", '"q"', at(minutes=59)),
    ("a", '"q"', at(minutes=59, microseconds=1)),
    ("a", '"r"', at(days=1)),
    ("a", '"s"', at(days=2)),
    ("b", '"q"', at(minutes=30)),
    ("a", '"q"', None),
    ("a", None, at()),
    (None, '"q"', at()),
]
LOGS = [
    make_event(learner, CLICK_ACTIVITY, value, time) for learner, value, time in CLICKS
]


@pytest.mark.parametrize("crowded_above", [0.5, 3, 100])
def test_handles_ties_boundaries_nulls_and_duplicate_ids(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", crowded_above)
    logs_df = make_df(spark, schemas.LOGS_SCHEMA, LOGS)
    impressions_df = make_df(spark, schemas.IMPRESSIONS_SCHEMA, IMPRESSIONS)
    assert collect_sorted_rows(
        credit_clicks(get_item_clicks(logs_df), impressions_df)
    ) == [
        ("a", "q", at(minutes=29), -1, 1),
        ("a", "q", at(minutes=59), -1, 1),
        ("a", "r", at(days=1), 2, None),
        ("a", "s", at(days=2), None, 4),
        ("b", "q", at(minutes=30), 2, 3),
    ]
    rates_df = true_click_through_rate(
        make_df(spark, schemas.LEARNERS_SCHEMA, LEARNERS), logs_df, impressions_df
    )
    assert collect_sorted_rows(rates_df) == [
        ("cf", 5, 9, 1.8, 3, 0.6),
        ("fixed", 0, 0, 0.0, 0, 0.0),
        ("kb", 2, 2, 1.0, 2, 1.0),
    ]


def test_counts_clicks_without_impressions(spark):
    learners_df = make_df(spark, schemas.LEARNERS_SCHEMA, LEARNERS[:1])
    logs_df = make_df(spark, schemas.LOGS_SCHEMA, LOGS)
    rates_df = true_click_through_rate(
        learners_df, logs_df, make_df(spark, schemas.IMPRESSIONS_SCHEMA, [])
    )
    assert collect_sorted_rows(rates_df) == [("cf", 0, 9, 0.0, 0, 0.0)]
