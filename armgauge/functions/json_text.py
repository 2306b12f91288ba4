"""Column expressions for string columns that contain a single raw JSON value.

The app sends numbers, strings, booleans and objects in the same field, and the type matters:
`true` excludes a learner from the experiment while `"true"` does not. Scalars are matched by
regex, so the JSON parser only runs on nested values and on strings with escapes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disable the non-standard JSON extensions that Spark's parser accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number with a fraction or an exponent is a valid score if it is zero or in this half-open range.
MIN_FRACTIONAL_SCORE = 1e-4
FRACTIONAL_SCORE_LIMIT = 1e16

_WHITESPACE = r"[ \t\r\n]*+"
_DIGITS = r"(?:0|[1-9][0-9]*+)"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"-?{_DIGITS}(?:\.[0-9]++)?{_EXPONENT}"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_PLAIN_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{_WHITESPACE}(?:{pattern}){_WHITESPACE}\z")


def _unquote_scalar(text: Column) -> Column:
    """Return a JSON string's content or another scalar's raw text, without validating it."""
    unquoted = F.btrim(F.btrim(text, F.lit(" \t\r\n")), F.lit('"'))
    return F.when(text.contains("\\"), F.get_json_object(text, "$")).otherwise(unquoted)


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the first non-whitespace character is `bracket`."""
    return text.rlike(rf"\A{_WHITESPACE}\{bracket}")


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value with no trailing content.

    Spark's parsers stop after the first value. Wrapping the text in an array, followed by its own
    hash as a sentinel, verifies that the entire input was consumed.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get(F.from_json(wrapped, "array<string>", STRICT_JSON), 1).eqNullSafe(
        sentinel
    )


def object_count(text: Column) -> Column:
    """Return the array length if the text is exactly one JSON array of objects, otherwise null.

    Parses once without materializing the values, using a sentinel as in `is_valid_json`.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',[{"end":'), sentinel, F.lit("}]]"))
    parsed = F.from_json(wrapped, "array<array<struct<end: string>>>", STRICT_JSON)

    def count_objects(arrays: Column) -> Column:
        elements = F.get(arrays, 0)
        is_fully_parsed = F.get(F.get(arrays, 1), 0)["end"] == sentinel
        return F.when(
            is_fully_parsed & F.forall(elements, F.isnotnull),
            F.size(elements).cast("long"),
        )

    return F.transform(F.array(parsed), count_objects)[0]


def kind(text: Column) -> Column:
    """Return the JSON type: `none`, `boolean`, `number`, `string`, `array`, `object` or `invalid`."""
    return (
        F.when(text.isNull() | _matches_pattern(text, "null"), "none")
        .when(_matches_pattern(text, _STRING), "string")
        .when(_matches_pattern(text, _NUMBER), "number")
        .when(_matches_pattern(text, "true|false"), "boolean")
        .when(~is_valid_json(text), "invalid")
        .when(starts_with_bracket(text, "["), "array")
        .otherwise("object")
    )


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number as a double, returning null for any other value."""
    return F.when(_matches_pattern(text, _NUMBER), text.try_cast("double"))


def string_content(text: Column) -> Column:
    """Decode a JSON string, returning null for any other value."""
    return F.when(_matches_pattern(text, _STRING), _unquote_scalar(text))


def to_json_string(content: Column) -> Column:
    """Encode a string as a JSON string literal."""
    return F.btrim(F.to_json(F.array(content)), F.lit("[]"))


def whole_number(text: Column) -> Column:
    """Coerce a JSON number or numeric string to an integer, truncating toward zero.

    `true` becomes 1. Any other value, or a result that overflows 64 bits, becomes 0.
    """
    unquoted = _unquote_scalar(text)
    is_decimal = unquoted.rlike(rf"\A *+[+-]?{_PLAIN_DECIMAL}{_EXPONENT} *+\z")
    # Truncate as a string or decimal, because a double loses precision for large longs.
    truncated = F.when(
        ~unquoted.rlike("[eE]"), F.substring_index(unquoted, ".", 1).try_cast("long")
    ).when(
        F.abs(unquoted.try_cast("double")).between(1, 1e19),
        unquoted.try_cast("decimal(38,19)").try_cast("long"),
    )
    number = (
        F.when(text == "0", 0)
        .when(is_decimal & _matches_pattern(text, f"{_NUMBER}|{_STRING}"), truncated)
        .when(_matches_pattern(text, "true"), 1)
    )
    return F.coalesce(number, F.lit(0))


def valid_score(text: Column) -> Column:
    """Parse a logged value as a score, returning null if it is invalid.

    Valid scores are non-negative integers, other numbers that are zero or within the bounds above,
    and strings of ASCII digits with at most one decimal point. For example, `1e3` and `"5."` are
    valid; `"1e3"`, `" 1"`, `-1` and `true` are not.
    """
    content = _unquote_scalar(text)
    number = text.try_cast("double")
    is_numeric_string = content.rlike(rf"\A{_PLAIN_DECIMAL}\z") & _matches_pattern(
        text, _STRING
    )
    in_range = (number >= MIN_FRACTIONAL_SCORE) & (number < FRACTIONAL_SCORE_LIMIT)
    return (
        F.when(
            text.contains('"'), F.when(is_numeric_string, content.try_cast("double"))
        )
        .when(_matches_pattern(text, _DIGITS), number)
        .when(
            _matches_pattern(text, _NUMBER),
            F.when(in_range, number).when(number == 0, 0.0),
        )
    )
