"""Test models against brute-force references, synthetic ground truth and held-out members."""

from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from armgauge.models import dropout, knowledge, recommender, segments, uplift
from armgauge.models.activity_rank import compute_activity_pagerank
from armgauge.models.similarity import count_shared_users
from armgauge.plans import behaviour, get_reference_sql, models
from armgauge.sources import schemas
from armgauge.terms import GROUP_COLUMN
from tests.builders import at, make_event, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql, select

EXPERIMENT_RESULTS_SCHEMA = (
    "learner_id string, assigned_arm string, locale string, platform string, "
    "app_version string, launches long, mastered long"
)

parametrize_both_datasets = pytest.mark.parametrize(
    "dataset", ["awkward_dir", "sample_dir"]
)


def compute_stationary_distributions(edges: list[tuple], damping: float = 0.85) -> dict:
    ranks = {}
    for group in {edge[0] for edge in edges}:
        group_edges = [edge[1:] for edge in edges if edge[0] == group]
        node_index = {
            name: i
            for i, name in enumerate(
                {node for edge in group_edges for node in edge[:2]}
            )
        }
        size = len(node_index)
        transition_matrix = np.zeros((size, size))
        for source, target, probability in group_edges:
            transition_matrix[node_index[source], node_index[target]] = probability
        transition_matrix[transition_matrix.sum(axis=1) == 0] = 1 / size
        stationary = np.linalg.solve(
            np.eye(size) - damping * transition_matrix.T,
            np.full(size, 1 - damping) / size,
        )
        ranks.update({(group, name): stationary[i] for name, i in node_index.items()})
    return ranks


@parametrize_both_datasets
def test_pagerank_matches_stationary_distribution(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    transitions = run_sql(get_reference_sql(behaviour.activity_transitions), data_dir)
    edges = [
        tuple(row.values())
        for row in transitions.drop_columns("transitions").to_pylist()
    ]
    ranks = {
        row[:2]: row[2]
        for row in collect_sorted_rows(models.activity_rank(spark, data_dir))
    }
    assert ranks == pytest.approx(compute_stationary_distributions(edges), rel=1e-4)


def test_pagerank_handles_sources_self_loops_and_dangling_nodes(spark):
    edges = [
        ("large", "source", "a", 1.0),
        ("large", "a", "a", 0.25),
        ("large", "a", "b", 0.75),
        ("large", "b", "a", 0.1),
        ("large", "b", "dead end", 0.9),
        ("small", "a", "", 1.0),
    ]
    schema = (
        f"{GROUP_COLUMN} string, from_activity string, to_activity string, share double"
    )
    ranked_df = compute_activity_pagerank(make_df(spark, schema, edges))
    ranks = {row[:2]: row[2] for row in collect_sorted_rows(ranked_df)}
    assert ranks == pytest.approx(compute_stationary_distributions(edges), rel=1e-4)


def test_shared_user_counts_are_independent_of_tiling(spark):
    rng = np.random.default_rng(0)
    baskets = [
        rng.choice(list("abcdefgh"), rng.integers(1, 6), False).tolist()
        for _ in range(60)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in product(basket, basket)
    )
    df = make_df(spark, "activities array<string>", [(basket,) for basket in baskets])
    assert collect_sorted_rows(count_shared_users(df, tile_width=3)) == sorted(
        (*p, n) for p, n in pair_counts.items()
    )


@parametrize_both_datasets
def test_recommendations_are_complete_and_beat_popularity_baseline(
    request, spark, warehouse, dataset
):
    data_dir = request.getfixturevalue(dataset)
    interactions = select(
        "SELECT learner_id, min(received_at), activity_id "
        "FROM member_events JOIN listed USING (activity_id) GROUP BY ALL",
        data_dir,
    )
    histories = defaultdict(list)
    recs_by_learner = defaultdict(list)
    for learner, _, activity in interactions:
        histories[learner].append(activity)
    held_out = {
        learner: history.pop()
        for learner, history in histories.items()
        if len(history) >= 5
    }
    usage_counts = Counter(
        activity for history in histories.values() for activity in history
    )
    popular = sorted(
        usage_counts, key=lambda activity: (-usage_counts[activity], activity)
    )
    candidates = {
        learner: [a for a in popular if a not in history]
        for learner, history in histories.items()
    }
    for learner, *rec in collect_sorted_rows(
        models.cf_recommendations(spark, data_dir, warehouse.location)
    ):
        recs_by_learner[learner].append(rec)

    assert set(recs_by_learner) == {
        learner for learner in histories if candidates[learner]
    }
    for learner, recs in recs_by_learner.items():
        ranks, activities, scores = map(list, zip(*recs))
        assert ranks == list(range(1, min(10, len(candidates[learner])) + 1))
        assert len(set(activities) & set(candidates[learner])) == len(ranks)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    hit_rate = np.mean(
        [
            any(r[1] == target for r in recs_by_learner[learner])
            for learner, target in held_out.items()
        ]
    )
    baseline_hit_rate = np.mean(
        [target in candidates[learner][:10] for learner, target in held_out.items()]
    )
    reported_metrics = collect_sorted_rows(
        warehouse.table("recommendation_quality").read()
    )
    assert reported_metrics == [
        pytest.approx((len(held_out), hit_rate, baseline_hit_rate))
    ]
    assert dataset == "awkward_dir" or hit_rate > baseline_hit_rate + 0.15


def test_recommendation_scores_use_full_history_regardless_of_tiling(spark):
    rng = np.random.default_rng(0)
    histories = [
        rng.choice(list("abcdefghijkl"), n % 10 + 1, False).tolist() for n in range(40)
    ]
    usage_counts = Counter(a for history in histories for a in history)
    affinity = Counter()
    for history in histories:
        for (i, source), (j, target) in combinations(enumerate(history), 2):
            affinity[source, target] += 0.8 ** (j - i - 1) / (usage_counts[source] + 5)
    expected = {
        (str(n), a): sum(
            0.8**age * affinity[source, a] for age, source in enumerate(history[::-1])
        )
        for n, history in enumerate(histories)
        for a in usage_counts.keys() - history
    }
    schema = "learner_id string, trail array<string>, held_out string"
    histories_df = make_df(
        spark, schema, [(str(n), history) for n, history in enumerate(histories)]
    )
    ranked_df = recommender.recommend(
        histories_df, limit=12, decay=0.8, tile_entries=60
    ).ranked
    scores = {
        (learner, activity): score
        for learner, _, activity, score in collect_sorted_rows(ranked_df)
    }
    assert scores == pytest.approx(expected, abs=1e-5)


@parametrize_both_datasets
def test_position_bias_converges_to_fixed_point(request, spark, warehouse, dataset):
    data_dir = request.getfixturevalue(dataset)
    click_stats = select(
        f"""SELECT dense_rank() OVER (ORDER BY {GROUP_COLUMN}, item_id) - 1, position - 1, count(*),
            count(*) FILTER (impression_id IN (SELECT impression_id FROM credited_clicks))
        FROM impressions JOIN members USING (learner_id)
        WHERE item_id IS NOT NULL AND shown_at IS NOT NULL AND position >= 1
        GROUP BY {GROUP_COLUMN}, item_id, position""",
        data_dir,
    )
    group_item, position, impressions, clicks = map(np.array, zip(*click_stats))
    baseline_clicks = impressions * clicks.sum() / impressions.sum()
    examination = np.ones(position.max() + 1)
    for _ in range(5000):
        expected_by_item = np.bincount(
            group_item, baseline_clicks * examination[position]
        )
        attractiveness = (np.bincount(group_item, clicks) + 1) / (expected_by_item + 1)
        expected_by_position = np.bincount(
            position, baseline_clicks * attractiveness[group_item]
        )
        examination = (np.bincount(position, clicks) + 1) / (expected_by_position + 1)
    fitted = np.array(
        collect_sorted_rows(
            models.position_bias_model(spark, data_dir, warehouse.location)
        )
    )
    assert (
        fitted[:, 1:3].T
        == [np.bincount(position, impressions), np.bincount(position, clicks)]
    ).all()
    assert fitted[:, 3] == pytest.approx(examination / examination[0], rel=0.003)
    fitted_attractiveness = [
        row[2] for row in collect_sorted_rows(warehouse.table("item_appeals").read())
    ]
    assert fitted_attractiveness == pytest.approx(attractiveness, rel=0.003)


def compute_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_dropout_labels_and_holdout_metrics(spark, data_root, warehouse):
    data_dir = str(data_root / "sf0.1")
    expected = select(
        """SELECT _id, if(_id[-1] IN ('0', '1', '2', '3'), 'test', 'train'),
            0 = count(*) FILTER (received_at >= created_at + INTERVAL 7 DAY
                                 AND received_at < created_at + INTERVAL 28 DAY),
            count(*) FILTER (received_at < created_at + INTERVAL 7 DAY)
        FROM learners LEFT JOIN learner_logs ON learner_id = _id
        WHERE _id IN (SELECT learner_id FROM members)
            AND created_at + INTERVAL 28 DAY <= (SELECT max(received_at) FROM learner_logs)
        GROUP BY _id""",
        data_dir,
    )
    predictions = collect_sorted_rows(
        models.dropout_model(spark, data_dir, warehouse.location)
    )
    assert [row[:3] for row in predictions] == [row[:3] for row in expected]

    _, split, labels, probability = map(np.array, zip(*predictions))
    is_test = split == "test"
    event_counts = np.array([row[3] for row in expected])
    auc = compute_roc_auc(probability[is_test], labels[is_test])
    baseline_auc = compute_roc_auc(-event_counts[is_test], labels[is_test])
    mse = np.mean((probability[is_test] - labels[is_test]) ** 2)
    baseline_mse = np.mean((labels[~is_test].mean() - labels[is_test]) ** 2)
    assert auc > baseline_auc - 0.01 and mse < baseline_mse
    metrics = (is_test.sum(), mse, baseline_mse, auc, baseline_auc)
    assert collect_sorted_rows(warehouse.table("dropout_quality").read()) == [
        pytest.approx(metrics, abs=1e-3)
    ]


def test_future_test_set_events_do_not_leak_into_dropout_model(spark):
    learners = [
        (f"{n}{suffix}", "cf", None, None, at()) for n in range(6) for suffix in "0f"
    ]
    logs = [
        make_event(row[0], "launch") for row in learners for _ in range(int(row[0][0]))
    ]
    logs += [
        make_event(learner, "q", time=at(days=7)) for learner in ("2f", "4f", "5f")
    ]
    logs += [make_event("0f", "q", time=at(days=28))]

    def fit_predict(events: list) -> dict:
        input_dfs = make_df(spark, schemas.LEARNERS_SCHEMA, learners), make_df(
            spark, schemas.LOGS_SCHEMA, events
        )
        predictions_df = dropout.fit_dropout(
            dropout.build_dropout_examples(*input_dfs)
        ).predictions
        return {
            learner: (label, prob)
            for learner, _, label, prob in collect_sorted_rows(predictions_df)
        }

    before = fit_predict(logs)
    after = fit_predict(logs + [make_event("00", "q", time=at(days=8))] * 9)
    assert {learner for learner in before if not before[learner][0]} == {
        "2f",
        "4f",
        "5f",
    }
    assert before["00"][0] and not after["00"][0]
    assert [row[1] for row in after.values()] == pytest.approx(
        [row[1] for row in before.values()]
    )


def test_segmentation_converges_to_compact_clusters(spark, sample_dir, warehouse):
    rows = collect_sorted_rows(
        models.learner_segments(spark, sample_dir, warehouse.location)
    )
    columns = f"learner_id, {GROUP_COLUMN}, events, launches, clicks, mastered"
    expected = select(
        f"SELECT {columns} FROM member_counts WHERE events > 0", sample_dir
    )
    assert [row[:6] for row in rows] == expected
    features = np.log1p([row[2:6] for row in rows])
    segment_ids = np.array([row[6] for row in rows])
    centroids = np.array([features[segment_ids == n].mean(axis=0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment_ids).mean() >= 0.97
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.35 * len(
        features
    ) * features.var(axis=0).sum()
    stored_centroids = collect_sorted_rows(warehouse.table("segment_centres").read())
    assert np.allclose([row[2:] for row in stored_centroids], centroids)


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    feature_schema = ", ".join(f"{name} long" for name in segments.COUNT_FEATURES)
    schema = f"learner_id string, {GROUP_COLUMN} string, {feature_schema}"
    totals = [("a", "cf", 1, 0, 0, 0), ("b", "kb", 1, 0, 0, 0), ("c", "cf", 9, 2, 1, 1)]
    assignments_df = segments.segment_members(make_df(spark, schema, totals)).members
    assert collect_sorted_rows(assignments_df.select("_id", "segment")) == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


@parametrize_both_datasets
def test_item_difficulties_match_full_newton_fit(request, spark, warehouse, dataset):
    data_dir = request.getfixturevalue(dataset)
    observed = select("FROM best SEMI JOIN assessments USING (activity_id)", data_dir)
    learners, activities = (
        sorted({row[col_idx] for row in observed}) for col_idx in (0, 1)
    )
    design = np.zeros((len(observed), len(learners) + len(activities)))
    for i, (learner, activity, _) in enumerate(observed):
        design[i, learners.index(learner)] = 1
        design[i, len(learners) + activities.index(activity)] = -1
    passed = np.array([row[2] > 0 for row in observed])
    coefficients = np.zeros(design.shape[1])
    for _ in range(10):
        p_pass = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * (p_pass * (1 - p_pass))) @ design + np.eye(
            len(coefficients)
        )
        coefficients -= np.linalg.solve(
            hessian, design.T @ (p_pass - passed) + coefficients
        )

    difficulties = collect_sorted_rows(
        models.item_difficulty_model(spark, data_dir, warehouse.location)
    )
    attempted = -design[:, len(learners) :]
    assert [row[:3] for row in difficulties] == list(
        zip(activities, attempted.sum(axis=0), passed @ attempted)
    )
    abilities = collect_sorted_rows(warehouse.table("learner_abilities").read())
    assert [row[-1] for row in abilities + difficulties] == pytest.approx(
        coefficients, abs=0.015
    )


def simulate_answers(params: dict, lengths: list[int]) -> dict[str, list[bool]]:
    rng = np.random.default_rng(0)
    histories = defaultdict(list)
    for learner, length in enumerate(lengths):
        knows_skill = rng.random() < params["prior"]
        for _ in range(length):
            p_pass = 1 - params["slip"] if knows_skill else params["guess"]
            histories[f"u{learner}"].append(rng.random() < p_pass)
            knows_skill = knows_skill or rng.random() < params["learn"]
    return histories


def test_knowledge_tracing_recovers_true_params_and_matches_forward_filter(spark):
    true_params = {"prior": 0.25, "learn": 0.12, "guess": 0.3, "slip": 0.05}
    histories = simulate_answers(true_params, [1, 4, 9, 30] * 400 + [5000])
    histories["relapsed"] = [True] * 900 + [False] * 900
    logs = [
        make_event(learner, "quiz", str(int(passed)), at(minutes=n // 2), log_id=n)
        for learner, answers in histories.items()
        for n, passed in enumerate(answers)
    ]
    histories["undated"] = [False, True]
    logs += [make_event("undated", "quiz", "1", time=None, received=at(days=1))]
    logs += [make_event("undated", "quiz", "0"), *logs[:50]]
    logs += [
        make_event("u0", "quiz", "true"),
        make_event(None, "quiz", "1"),
        make_event("u0", "x", "1"),
    ]
    outcomes = make_df(
        spark, "outcome_id string, assesses string", [("o", "quiz, quiz")]
    )
    answers = knowledge.build_answer_histories(
        make_df(spark, schemas.LOGS_SCHEMA, logs), outcomes
    )
    model = knowledge.fit_knowledge_tracing(answers)

    [(_, _, prior, learn, guess, slip)] = model.parameters.collect()
    assert [prior, learn, guess, slip] == pytest.approx(
        list(true_params.values()), abs=0.03
    )
    estimates = collect_sorted_rows(model.knowledge)
    assert [row[0] for row in estimates] == sorted(histories)
    last_errors = {}
    for learner, _, _, attempts, passes, mastered, p_known, p_next_pass in estimates:
        belief = prior
        for passed in histories[learner]:
            last_errors[learner] = (
                belief * (1 - slip) + (1 - belief) * guess - passed
            ) ** 2
            p_obs_known, p_obs_unknown = (
                (1 - slip, guess) if passed else (slip, 1 - guess)
            )
            belief = (
                belief
                * p_obs_known
                / (belief * p_obs_known + (1 - belief) * p_obs_unknown)
            )
            belief = min(belief + (1 - belief) * learn, 1 - 1e-12)
        assert (attempts, passes) == (len(histories[learner]), sum(histories[learner]))
        assert mastered == any(histories[learner])
        assert p_known == pytest.approx(belief, abs=1e-6)
        assert p_next_pass == pytest.approx(
            belief * (1 - slip) + (1 - belief) * guess, abs=1e-6
        )

    holdout_errors = [
        e
        for learner, e in last_errors.items()
        if learner[-1] in "0123" and len(histories[learner]) > 1
    ]
    holdout_count, mse, one_pass_mse = model.quality.first()
    assert (holdout_count, mse) == (
        len(holdout_errors),
        pytest.approx(np.mean(holdout_errors)),
    )
    assert mse < one_pass_mse


def test_held_out_answer_does_not_leak_into_levels_or_parameters(spark):
    outcome_rows = [("a", "one, both"), ("b", "both")]
    outcomes = make_df(spark, "outcome_id string, assesses string", outcome_rows)

    def fit_model(held_out_score: str) -> tuple[list, list]:
        logs = [
            make_event("tested0", "one", "1"),
            make_event("tested0", "both", held_out_score, at(hours=1)),
        ]
        logs += [make_event("other", "both", "1")]
        answers = knowledge.build_answer_histories(
            make_df(spark, schemas.LOGS_SCHEMA, logs), outcomes
        )
        model = knowledge.fit_knowledge_tracing(answers)
        return [
            row[:3] for row in collect_sorted_rows(model.knowledge)
        ], collect_sorted_rows(model.parameters)

    for rows_if_failed, rows_if_passed in zip(fit_model("0"), fit_model("1")):
        assert_same_rows(rows_if_failed, rows_if_passed)


def test_knowledge_tracing_beats_one_pass_baseline(spark, data_root, warehouse):
    models.knowledge_tracing(spark, str(data_root / "sf0.1"), warehouse.location)
    quality = warehouse.table("knowledge_quality").read().first()
    assert quality.mean_squared_error < quality.one_pass_mean_squared_error


@parametrize_both_datasets
def test_knowledge_tracing_covers_every_attempted_outcome(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    attempted_outcomes = select(
        "SELECT learner_id, outcome_id, max(score) > 0 "
        "FROM attempts JOIN assessments USING (activity_id) GROUP BY ALL",
        data_dir,
    )
    knowledge_df = models.knowledge_tracing(spark, data_dir)
    rows = collect_sorted_rows(
        knowledge_df.select("learner_id", "outcome_id", "mastered", "p_known")
    )
    assert [row[:3] for row in rows] == attempted_outcomes
    assert all(0 < row[3] <= 1 for row in rows)


def test_uplift_recommends_best_arm_per_platform(spark):
    rng = np.random.default_rng(0)
    best_arms = {"phone": "cf", "web": "kb"}
    results = []
    for n in range(3000):
        arm, platform = str(rng.choice(["cf", "fixed", "kb"])), str(
            rng.choice(list(best_arms))
        )
        targets = rng.poisson(8 if best_arms[platform] == arm else 4, 2).tolist()
        results.append((f"{platform}-{n:x}", arm, None, platform, "1", *targets))
    results.append(("phone-shared", "fixed", None, "phone", "1", 10**6, 90))
    model = uplift.fit_uplift(make_df(spark, EXPERIMENT_RESULTS_SCHEMA, results))
    recommended_df = model.prospects.filter("recommended")
    rows = collect_sorted_rows(
        recommended_df.select("learner_id", "arm", "launches_uplift")
    )
    assert len(rows) == len(results)
    assert all(
        arm == best_arms[learner.split("-")[0]] and 3 < effect < 5
        for learner, arm, effect in rows
    )
    launches_by_policy = dict(
        collect_sorted_rows(model.policies.select("policy", "typical_launches"))
    )
    assert launches_by_policy.pop("model") > max(launches_by_policy.values()) + 1


def test_uplift_recommends_overall_best_arm_when_features_are_noise(spark):
    rng, results = np.random.default_rng(0), []
    for n in range(6000):
        arm = str(rng.choice(["cf", "fixed", "kb"]))
        features = map(str, rng.integers(0, 15, 3))
        targets = rng.poisson(4.5 if arm == "kb" else 4, 2).tolist()
        results.append((f"{n:x}", arm, *features, *targets))
    predictions_df = uplift.fit_uplift(
        make_df(spark, EXPERIMENT_RESULTS_SCHEMA, results)
    ).prospects
    assert predictions_df.filter("recommended AND arm = 'kb'").count() > 0.99 * len(
        results
    )


def test_uplift_covers_every_member_in_every_arm(spark, awkward_dir):
    predictions_df = models.arm_uplift_model(spark, awkward_dir)
    rows = collect_sorted_rows(
        predictions_df.select("learner_id", "arm", "recommended", "launches_uplift")
    )
    member_ids = [
        learner for learner, in select("SELECT learner_id FROM members", awkward_dir)
    ]
    assert [row[:2] for row in rows] == list(product(member_ids, ["cf", "fixed", "kb"]))
    assert [row[0] for row in rows if row[2]] == member_ids
    assert {row[3] for row in rows if row[1] == "fixed"} == {0}
