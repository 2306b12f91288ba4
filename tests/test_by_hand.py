"""Test queries against hand-computed results for six synthetic learners.

    learner  group  signed up  platform  events  launches  best q1, q2  masters
    a        cf     week 1     web       6       2         1, 1         base, top
    b        cf     week 1     web       2       1         1            base
    c        cf     week 2     ios       4       0         0, 0
    x        fixed  week 1     web       1       1
    y        fixed  week 1     ios       3       1         4, 0         base
    z        fixed  week 2     ios       2       0

Events per member have mean 4 and variance 4 in `cf`, and mean 2 and variance 1 in the control.
"""

from math import ceil, exp, sqrt

import pytest

from armgauge.plans import get_named_queries
from tests.builders import at, make_event, write_dataset
from tests.comparing import assert_same_rows, collect_sorted_rows

WEEK_1, WEEK_2 = at().date(), at(days=7).date()
ERROR = sqrt(4 / 3 + 1 / 3)
# Sum of the z-scores for a 5% significance level and 80% power.
MDE_MULTIPLIER = 1.96 + 0.8416

EXPECTED_ENGAGEMENT = {
    "arm_comparison": [
        ("cf", 3, 3, 2.0, 1.0, ERROR, 2 - 1.96 * ERROR, 2 + 1.96 * ERROR)
    ],
    # 6 and 4 exceed all three control values; 2 exceeds one and ties with one (the only tie).
    "arm_rank_test": [("cf", 3, 3, 7.5, 7.5 / 9, 3 / sqrt(9 / 12 * (7 - 6 / 30)))],
    "detectable_effects": [
        (
            "cf",
            3,
            3,
            MDE_MULTIPLIER * ERROR,
            MDE_MULTIPLIER * ERROR / 2,
            ceil(MDE_MULTIPLIER**2 * 500),
        )
    ],
    "member_influence": [
        ("cf", 3, 4.0, "a", 0.5, 3.0),
        ("fixed", 3, 2.0, "y", 0.5, 1.5),
    ],
    # Only week 1 has two members in each arm: 6 and 2 versus 1 and 3.
    "stratified_comparison": [("cf", 1, 2, 2, 2.0, sqrt(8 / 2 + 2 / 2))],
}

EXPECTED_RESULTS = {
    "sample_ratio_check": [
        (WEEK_1, 2, 2, 0, 2.0, exp(-1), False),
        (WEEK_2, 1, 1, 0, 1.0, exp(-0.5), False),
    ],
    "time_to_first_mastery": [
        ("cf", 0, 3, 1, 0, 2 / 3),
        ("cf", 2, 2, 1, 1, 1 / 3),
        ("fixed", 1, 3, 1, 0, 2 / 3),
        ("fixed", 2, 2, 0, 1, 2 / 3),
        ("fixed", 9, 1, 0, 1, 2 / 3),
    ],
    "cohort_retention": [
        ("cf", WEEK_1, 0, 2, 2, 1.0),
        ("cf", WEEK_1, 1, 2, 1, 0.5),
        ("fixed", WEEK_1, 0, 2, 1, 0.5),
    ],
    # The pass indicators for a, c and y are 1, 0, 1 on q1 and 1, 0, 0 on q2.
    "assessment_item_stats": [("q1", 4, 0.75, 1.5, 0.5), ("q2", 3, 1 / 3, 1 / 3, 0.5)],
    "outcome_ancestors": [
        ("base", "lost", 1, False),
        ("ring", "ring", 1, True),
        ("top", "base", 1, True),
        ("top", "lost", 2, False),
    ],
    "mastery_rollup": [
        ("cf", "base", 2, 3, 2, 1, 0.5),
        ("cf", "top", 1, 1, 1, 1, 1 / 3),
        ("fixed", "base", 2, 1, 1, 0, 1 / 6),
        ("fixed", "top", 1, 0, 0, 0, 0.0),
    ],
    "next_outcomes": [
        *((learner_id, 1, "top", 1) for learner_id in "by"),
        *((learner_id, 1, "base", 3) for learner_id in "cxz"),
    ],
    "arm_assignment_history": [
        ("a", 1, "cf", None, at(days=2)),
        ("a", 2, "kb", at(days=2), at(days=3)),
        ("a", 3, "kb", at(days=4), None),
        *((learner_id, 1, "cf", None, None) for learner_id in "bc"),
        *((learner_id, 1, "fixed", None, None) for learner_id in "xyz"),
    ],
    "clock_audit": [("ios", "1", 3, 1, 9, 0, 1, 1), ("web", "1", 3, 1, 9, 1, 0, 0)],
    "covariate_balance": [
        ("cf", "platform", "web", 2 / 3, 1 / 3, sqrt(0.5), True),
        ("cf", "platform", "ios", 1 / 3, 2 / 3, -sqrt(0.5), True),
        ("cf", "app_version", "1", 1.0, 1.0, None, False),
        ("cf", "locale", "en", 1.0, 1.0, None, False),
    ],
    "true_click_through_rate": [
        ("cf", 4, 2, 0.5, 1, 0.25),
        ("fixed", 0, 0, 0.0, 0, 0.0),
    ],
    "stream_click_attribution": [(1, "a", at(minutes=30), "q1", 2, 2)],
}


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory) -> str:
    def make_learner(learner_id: str, group: str, day: int, platform: str) -> tuple:
        return (
            learner_id,
            group,
            "0",
            "0",
            at(days=day),
            "en",
            {"platform": platform, "app_version": "1"},
        )

    def make_update(update_id: int, day: int, group: str | None) -> tuple:
        return (
            update_id,
            "a",
            group is None,
            group,
            "0",
            "0",
            at(days=day),
            at(days=day),
        )

    impressions = [
        (1, 1, at(seconds=-1)),
        (2, 2, at()),
        (2, 2, at()),
        (3, 1, at()),
        (4, 1, at(hours=1)),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("small"),
        learners=[
            make_learner("a", "cf", 0, "web"),
            make_learner("b", "cf", 0, "web"),
            make_learner("c", "cf", 7, "ios"),
            make_learner("x", "fixed", 0, "web"),
            make_learner("y", "fixed", 0, "ios"),
            make_learner("z", "fixed", 7, "ios"),
        ],
        learner_logs=[
            *(make_event(learner_id, "launch") for learner_id in "aby"),
            make_event("a", "launch", time=at(days=9)),
            make_event("x", "launch", time=None),
            *[make_event("a", "recommended_item_selected", '"q1"', at(minutes=30))] * 2,
            *(make_event("a", quiz, "1") for quiz in ("q1", "q2")),
            make_event("b", "q1", "1", at(days=2)),
            *(
                make_event("c", quiz, "0", at(days=7))
                for quiz in ("q1", "q1", "q2", "q2")
            ),
            make_event("y", "q1", "4", at(days=1)),
            make_event("y", "q2", "0", at(days=1)),
            *(
                make_event("z", "read", time=at(days=day), received=at(days=9))
                for day in (7, 10)
            ),
        ],
        recommendation_impressions=[
            (n, "a", "q1", position, time, at()) for n, position, time in impressions
        ],
        learner_updates=map(
            make_update, range(5), [1, 2, 2, 3, 4], ["cf", "fixed", "kb", None, "kb"]
        ),
        outcomes=[
            {"outcome_id": "base", "parent": "lost", "assesses": "q1"},
            {"outcome_id": "top", "parent": "base", "assesses": "q2"},
            {"outcome_id": "ring", "parent": "ring"},
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_ENGAGEMENT)
def test_engagement_comparisons_match_expected(spark, small_dir, name):
    result_df = get_named_queries()[name](spark, small_dir).filter(
        "metric = 'engagement'"
    )
    assert_same_rows(
        collect_sorted_rows(result_df.drop("metric")), EXPECTED_ENGAGEMENT[name]
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_results_match_expected(spark, small_dir, name):
    assert_same_rows(
        collect_sorted_rows(get_named_queries()[name](spark, small_dir)),
        EXPECTED_RESULTS[name],
    )


def test_winsorization_caps_top_one_percent(spark, tmp_path):
    counts = [1] * 98 + [2, 50]
    learners = [(str(n), "cf") for n in range(100)]
    logs = [
        make_event(str(n), "read")
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    data_dir = write_dataset(tmp_path, learners=learners, learner_logs=logs)
    winsorized_df = get_named_queries()["winsorized_engagement"](spark, data_dir)
    assert_same_rows(collect_sorted_rows(winsorized_df), [("cf", 100, 2, 1, 1.5, 1.02)])
