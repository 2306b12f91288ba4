"""Test the automaton against Python's regular expressions. All credentials here are fake."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from armgauge.llm.automaton import Automaton
from armgauge.llm.queries import secret_report
from armgauge.llm.secret_scan import GENERIC_RULES, RULES, SecretRule, SecretScanner
from tests.llm import brute_force

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[^a]", "[a-c1]", ".", r"\d", "(?i:b)"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})*{}", "({})?({})+", "({}){{1,2}}{}"]),
        inner,
        inner,
    ),
    max_leaves=4,
)
FRAGMENTS = [
    *(
        "token",
        "PassWd",
        "api_Key",
        "apikey",
        "secret",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
    ),
    *("=", ":", " ", " " * 600, '"', "'", "x", "é", "😀", "\n", "\u017fecret"),
]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
GENERIC = SecretScanner(GENERIC_RULES)
FULL = SecretScanner(RULES)


def spans(scanner: SecretScanner, *texts: str | None) -> list[list[tuple]]:
    spans_per_text = scanner.spans(pa.array(texts, pa.string())).to_pylist()
    return [
        [tuple(span.values()) for span in text_spans] for text_spans in spans_per_text
    ]


@settings(deadline=None)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abB1\n", max_size=9))
def test_backward_scan_finds_match_start_positions(patterns, text):
    data = text.encode()
    positions, matched = Automaton(patterns, anchored=False, backwards=True).scan(
        data[::-1]
    )
    for i, pattern in enumerate(patterns):
        starts = [
            n for n in range(len(data)) if re.compile(pattern.encode()).match(data, n)
        ]
        assert sorted(len(data) - 1 - positions[matched[:, i]]) == starts


def test_automaton_is_minimal():
    assert len(Automaton(["(a|b)*abb"], anchored=True).transitions) == 5
    assert len(Automaton(["(aa*|a+a?)b"], anchored=False).transitions) == 3


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_generic_rules_match_regex_reference(texts):
    assert spans(GENERIC, *texts) == list(map(brute_force.secret_spans, texts))


def test_matches_cross_lane_boundaries_but_not_text_boundaries():
    texts = [
        "token" + " " * 5000 + "=" + "f" * 9000,
        "f" * 23,
        "f" * 23,
        "token=",
        "abcdefgh",
    ]
    assert spans(GENERIC, *texts) == list(map(brute_force.secret_spans, texts))


@pytest.mark.parametrize(
    ("kind", "lead", "secret"),
    [
        ("github", "", "ghp_" + "X" * 36),
        ("slack", "", "xoxb-" + "X" * 24),
        ("stripe", "", "sk_live_" + "X" * 24),
        ("google", "", "AIza" + "X" * 35),
        ("jwt", "", ".".join(["eyJ" + "X" * 12] * 3)),
        ("bearer", "Authorization: Bearer ", "X" * 20),
        (
            "private_key",
            "",
            "-----BEGIN EC PRIVATE KEY-----\nXX==\n-----END EC PRIVATE KEY-----",
        ),
    ],
)
def test_detects_known_secret_formats(kind, lead, secret):
    start = len(lead) + 2
    expected = [[(kind, start, start + len(secret))], []]
    assert spans(FULL, f"é {lead}{secret} end", lead + secret[:12]) == expected


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake credentials. The first hex run starts before the keyword and ends inside it.
    text = f"é😀 {'0' * 23}api_key = 'AKIA{'Q' * 16}' passwd=short Token:{'f' * 24}"
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text]}), tmp_path / "documents.parquet"
    )
    expected_spans = "hex:3:27,assign:26:57,access:37:57,assign:72:102,hex:78:102"
    digest = hashlib.sha256(expected_spans.encode()).hexdigest()
    assert secret_report(spark, str(tmp_path)).collect() == [
        (1, 2, 1, 2, digest, expected_spans)
    ]


def test_overlapping_secrets_are_redacted_once():
    texts = pa.array([f"{'a' * 24} token=x{'b' * 24}y é", None, "", "plain"])
    assert FULL.redact(texts, "#").to_pylist() == ["# token=# é", None, "", "plain"]


@pytest.mark.parametrize("pattern", [r"\bkey", "(a)\\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", pattern)])
