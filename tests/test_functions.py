"""Test column expressions against explicit cases and Python's standard library parsers.

The malformed inputs are synthetic.
"""

import csv
import io
import json
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from armgauge.functions import csv_text, json_text, labels, times
from armgauge.functions.columns import (
    MissingColumnError,
    coerce_int,
    conform_columns,
    normalize_keys,
)
from tests.builders import at, make_df

batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, expression, inputs, data_type="string") -> list:
    df = make_df(spark, f"input {data_type}", [(value,) for value in inputs])
    return (
        df.select(expression(F.col("input")).alias("out")).toArrow()["out"].to_pylist()
    )


def assert_cases(spark, expression, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_parses_valid_scores(spark):
    valid = {
        **{
            "0": 0,
            "-0": 0,
            "-0.0": 0,
            "0.0001": 0.0001,
            "5.0E-4": 0.0005,
            "1e3": 1000,
            " 7\n": 7,
        },
        **{
            "10000000000000000": 1e16,
            '"5."': 5,
            '".5"': 0.5,
            '"007"': 7,
            '"0.00001"': 1e-5,
        },
        '"\\u0031\\u002E5"': 1.5,
    }
    invalid = [
        *(
            None,
            "null",
            "",
            "-1",
            "0.00001",
            "1e16",
            "10000000000000000.0",
            "1e999",
            "NaN",
            "true",
        ),
        *(
            '"1e3"',
            '"+1"',
            '"."',
            '""',
            '"1.2.3"',
            '" 1"',
            '"1\\n"',
            '"٣"',
            "[1]",
            "5.",
            "01",
        ),
        '"1"1',
    ]
    assert_cases(spark, json_text.valid_score, {**valid, **dict.fromkeys(invalid)})


def test_coerces_json_values_to_integers(spark):
    nonzero_cases = {
        **{
            "true": 1,
            "-1": -1,
            "-1.5": -1,
            '"1e0"': 1,
            '" +2.9 "': 2,
            '"5."': 5,
            "12.5e1": 125,
        },
        **{
            str(2**63 - 1): 2**63 - 1,
            str(-(2**63)): -(2**63),
            '"\\u0034"': 4,
            '".5e1"': 5,
        },
        **{
            "9007199254740993.5": 9007199254740993,
            "9.007199254740993e15": 9007199254740993,
        },
    }
    zero_inputs = [
        *(
            None,
            "null",
            "false",
            "0.9",
            "-0.9",
            '"true"',
            '"n/a"',
            '"1d"',
            '"3f"',
            '""',
            '"-.5"',
        ),
        *(
            "1e30",
            str(2**63),
            "9.3e18",
            "1e-999999999",
            "1e999999999",
            "NaN",
            '"Infinity"',
            "1 2",
        ),
        "0.99999999999999999999999",
    ]
    assert_cases(
        spark,
        json_text.whole_number,
        {**nonzero_cases, **dict.fromkeys(zero_inputs, 0)},
    )


def test_trailing_text_after_nested_json_is_invalid(spark):
    malformed = [
        "[1]]",
        "[1],2",
        "{}}",
        "{} {}",
        "[1,]",
        "[NaN]",
        "{'a':1}",
        '["\t"]',
        "[",
        "1]",
    ]
    valid = {' {"a":1,"a":2} ': "object", "[[],{}]": "array"}
    assert_cases(
        spark, json_text.kind, {**valid, **dict.fromkeys(malformed, "invalid")}
    )


def parse_with_python(text: str) -> dict:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return {"kind": "invalid", "content": None, "whole": 0, "score": None}
    kind_by_type = {
        bool: "boolean",
        int: "number",
        Decimal: "number",
        str: "string",
        list: "array",
    }
    kind = "none" if value is None else kind_by_type.get(type(value), "object")
    decimal_pattern = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
    is_numeric_string = kind == "string" and re.fullmatch(
        rf" *[+-]?{decimal_pattern}([eE][+-]?[0-9]+)? *", value
    )
    number = (
        Decimal(value)
        if is_numeric_string or kind in ("number", "boolean")
        else Decimal(0)
    )
    is_score = (
        (kind == "string" and re.fullmatch(decimal_pattern, value))
        or (type(value) is int and value >= 0)
        or (
            type(value) is Decimal
            and (float(value) == 0 or 1e-4 <= float(value) < 1e16)
        )
    )
    return {
        "kind": kind,
        "content": value if kind == "string" else None,
        "whole": int(number) if -(2**63) - 1 < number < 2**63 else 0,
        "score": float(number) if is_score else None,
    }


number_like = st.text("0011259.eE+- ", max_size=6)
json_like = st.one_of(
    number_like,
    number_like.map(json.dumps),
    st.text('[]{}",:1 \\n', max_size=8),
    st.one_of(st.floats(), st.integers(), st.text(), st.lists(st.booleans())).map(
        json.dumps
    ),
)


@batch_settings
@given(texts=st.lists(json_like, min_size=150, max_size=150))
def test_json_parsing_matches_python(spark, texts):
    def parse_with_spark(text):
        return F.struct(
            json_text.kind(text).alias("kind"),
            json_text.string_content(text).alias("content"),
            json_text.whole_number(text).alias("whole"),
            json_text.valid_score(text).alias("score"),
        )

    assert_cases(
        spark, parse_with_spark, {text: parse_with_python(text) for text in texts}
    )


csv_fragments = st.lists(
    st.sampled_from(["a", "é", " ", ",", '"', "\n", "\r\n"]), max_size=16
)


@batch_settings
@given(texts=st.lists(csv_fragments.map("".join), min_size=100, max_size=100))
def test_csv_parsing_matches_python(spark, texts):
    expected = {
        text: list(filter(None, csv.reader(io.StringIO(text, "")))) for text in texts
    }
    assert_cases(
        spark,
        lambda text: F.transform(csv_text.records(text), csv_text.fields),
        expected,
    )


def test_long_strings_are_not_truncated(spark):
    content = 'a "b"\n' * 20_000
    assert evaluate(spark, json_text.string_content, [json.dumps(content)]) == [content]
    field = '"' + content.replace('"', '""') + '"'
    assert evaluate(spark, csv_text.fields, [f"{field},x"]) == [[content, "x"]]


def test_parses_iso_timestamps(spark):
    valid = {
        "2025-03-03T00:00:01.250Z": at(seconds=1.25),
        "2025-03-03T02:00:00+02:00": at(),
        "2025-03-03T02:00:00+0200": at(),
        "2025-03-03T02:00+02": at(),
        "2025-03-03T00:30": at(minutes=30),
        "2025-03-03 00:30:00": at(minutes=30),
        "2025-03-03": at(),
        "20250303T001500Z": at(minutes=15),
        "20250303T0215+0200": at(minutes=15),
        "2025-03-03T00:00:01,5Z": at(seconds=1.5),
    }
    invalid = [
        None,
        "",
        "now",
        "2025",
        "2025-02-30T00:00:00Z",
        "2025-03-03T00:00:00 UTC",
    ]
    assert_cases(spark, times.iso_instant, {**valid, **dict.fromkeys(invalid)})


def test_object_count_requires_a_single_valid_array_of_objects(spark):
    counts = {"[]": 0, ' [{"end": [1]}, {}]\n': 2, '[{"a": {"b": [null]}}]': 1}
    # Synthetic inputs that are malformed or are not an array of objects.
    invalid = [
        None,
        "",
        "null",
        "{}",
        '""',
        '[""]',
        "[{}, 1]",
        "[{}, null]",
        "[[{}]]",
        '["{}"]',
    ]
    invalid += [
        "[{}",
        "[{}]]",
        "[{}],[{}]",
        "[{},]",
        '[{"a": NaN}]',
        '[{"a": "\\x"}]',
        "[{}, []]",
    ]
    assert_cases(spark, json_text.object_count, {**counts, **dict.fromkeys(invalid)})


def test_weeks_start_on_utc_mondays(spark):
    week_starts = {
        at(): date(2025, 3, 3),
        at(microseconds=-1): date(2025, 2, 24),
        datetime(1969, 12, 28, 23, 59, 59, 500, timezone.utc): date(1969, 12, 22),
    }
    assert_cases(spark, times.utc_week, week_starts, "timestamp")


def test_formats_labels_and_splits_lists(spark):
    label_cases = {"cF": "CF", "FIXED": "Fixed", "\N{KELVIN SIGN}b": "KB"}
    label_cases |= {label: label for label in ("kb ", "kb\n", "fıxed", "", None)}
    assert_cases(spark, labels.display_label, label_cases)
    list_cases = {
        " a b ,\tc\N{NO-BREAK SPACE}, ,,a b\n": ["a b", "c", "a b"],
        "": [],
        None: None,
    }
    assert_cases(spark, labels.list_entries, list_cases)


def test_coerce_int_handles_variant_and_typed_columns(spark):
    typed_df = spark.sql(
        """SELECT parse_json('true') a, parse_json('"true"') b, -2.9D c, double('NaN') d, true e"""
    )
    assert tuple(coerce_int(typed_df, [*"abcde", "absent"]).first()) == (1, 0, -2, 0, 1)


def test_conform_columns_adds_defaults_and_checks_required_columns(spark):
    df = normalize_keys(
        make_df(spark, "id bigint", [(9100000000000001,)]), ["id", "absent"]
    )
    conformed_df = conform_columns(
        df, required=["id"], defaults={"id": "unused", "count": 0}
    )
    assert conformed_df.first().asDict() == {"id": "9100000000000001", "count": 0}
    with pytest.raises(MissingColumnError, match="label"):
        conform_columns(df, required=["label"])
