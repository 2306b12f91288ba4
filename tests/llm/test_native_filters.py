"""Tests for licence detection and URL filtering, which use only built-in Spark functions."""

import random
from importlib import resources

import duckdb
import pytest

from armgauge.llm import licences, queries, url_filter
from armgauge.llm.licences import LicenceTemplate, find_licences
from armgauge.llm.url_filter import apply_url_rules
from armgauge.sources.scratch import materialize
from tests.builders import make_df
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import SCHEMAS, documents

RULES_SCHEMA = "host string, path string, verdict string"


def test_licence_match_requires_key_phrases_and_min_score(spark):
    # A fictional licence.
    template = LicenceTemplate(
        "pond", "You may copy the Étang works for the newts", ("Étang works",)
    )
    texts = [
        "So: YOU may copy the Étang works, for the newts",
        "you may copy a Étang works for a newts",
        "you may sell the Étang works for the toads",
        "you may copy the étang works for the newts",
        "may copy the Étang works for the newts",
        *["you may do the rest for us"] * 30,
    ]
    rows = collect_sorted_rows(find_licences(documents(spark, texts), [template]))
    matches = {
        doc_id: (m["start"], m["score"])
        for doc_id, _, doc_matches in rows
        for m in doc_matches
    }
    assert matches.keys() == {0, 1, 4} and matches[0] == (1, 1.0)
    assert matches[4][0] == -1 and 0.95 < matches[1][1] < 1


def test_each_template_matches_its_own_text(spark):
    docs_df = documents(
        spark, [f"see {template.text}." for template in licences.TEMPLATES]
    )
    for doc_id, _, matches in collect_sorted_rows(find_licences(docs_df)):
        assert (1, doc_id, licences.TEMPLATES[doc_id].label, 1.0) in [
            (*m.values(),) for m in matches
        ]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        find_licences(
            documents(spark, []), [LicenceTemplate("odd", "some words", ("other",))]
        )


def test_url_verdicts_match_reference_sql(spark, awkward_corpus):
    statement = (
        resources.files(queries)
        .joinpath("url_verdicts.sql")
        .read_text(encoding="utf-8")
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{awkward_corpus}/pages.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, awkward_corpus).toArrow(), expected)


def test_handles_deeply_nested_rules_and_hot_url(spark):
    rng = random.Random(0)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return rng.choice(["", "/" + "".join(rng.choices("a/.", k=rng.randrange(5)))])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(250)
    ]
    rules = [rule for rule in rules if rule[:2] != ("a", "")]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(2000)] + [
        "http://a.ab/a"
    ] * 1000
    pages_df = make_df(spark, SCHEMAS["pages"], enumerate(urls))
    expected = [
        (page_id, *brute_force.url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, rules))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([], (None, "review")),
        (
            [(None, "/", "block"), ("org", "x", "block"), ("org", "/", None)],
            (None, "review"),
        ),
        ([("X.ORG", None, "allow"), ("x.org", "", "block")], ("x.org", "block")),
    ],
)
def test_handles_empty_invalid_and_conflicting_rules(spark, rules, expected):
    pages_df = make_df(spark, SCHEMAS["pages"], [(1, "http://x.org/a")])
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, make_df(spark, RULES_SCHEMA, rules), "review")
        )[0][3:]
        == expected
    )


@pytest.mark.parametrize(
    ("module", "query"),
    [(licences, queries.licence_report), (url_filter, queries.url_verdicts)],
)
def test_physical_plans_have_no_python_udfs(
    spark, awkward_corpus, monkeypatch, capsys, module, query
):
    monkeypatch.setattr(
        module, "materialize", lambda df: df.explain() or materialize(df)
    )
    query(spark, awkward_corpus).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") >= 3
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )
