"""Detect and redact credentials, scanning for all rules in a single pass over the bytes.

The rules are reversed and compiled into one automaton that scans the text backwards. It accepts
exactly at match start offsets, so leftmost matches are found without backtracking: each match is
extended as far as possible, and start offsets inside it are skipped. No shuffle is required.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.llm.automaton import SENTINEL_BYTE, Automaton
from armgauge.llm.corpus import text_or_empty
from armgauge.llm.tasks import apply_text_udf
from armgauge.llm.texts import lengths_to_bounds


class SecretRule(NamedTuple):
    """A `secret` pattern with an optional `lead`, a prefix pattern that is not itself sensitive.

    A match whose secret is shorter than `min_length` consumes its input but is not reported.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


GENERIC_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule("github", r"(gh[oprsu]|github_pat)_\w+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[\w-]+", 39),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    SecretRule(
        "bearer",
        lead=r"(?i:authorization: *bearer) +",
        secret=r"[\w.~+/=-]+",
        min_length=16,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_BLOCK_BYTES = 2 * 1024**2


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    with_lead: Collection[str] = (),
) -> DataFrame:
    """Return each row's `doc_id` and `spans`, an array of `(kind, start, end)` in code points.

    Spans of one rule are leftmost-longest and disjoint; spans of different rules may overlap.
    They are sorted by start offset, then by rule order. Null and empty texts have no spans.
    A span covers only the secret, or the full match if its kind is listed in `with_lead`.
    """
    schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    find_spans = partial(_get_scanner(tuple(rules)).spans, with_lead=with_lead)
    spans = apply_text_udf(docs.sparkSession, find_spans, schema, _BLOCK_BYTES)
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous run of secret characters in `text` with `placeholder`.

    Null texts and texts without secrets are unchanged. An int or bigint `n_chars` column, if
    present, is adjusted by the change in length.
    """
    redact = partial(_get_scanner(tuple(rules)).redact, placeholder=placeholder)
    redacted = apply_text_udf(docs.sparkSession, redact, "string", _BLOCK_BYTES)
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return docs.withColumn("text", redacted)
    return (
        docs.withColumn("n_chars", F.col("n_chars") - F.length(text_or_empty()))
        .withColumn("text", redacted)
        .withColumn("n_chars", F.col("n_chars") + F.length(text_or_empty()))
    )


@cache
def _get_scanner(rules: tuple[SecretRule, ...]) -> "SecretScanner":
    return SecretScanner(rules)


class SecretScanner:
    """Scans texts for secrets using automata compiled from a list of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        full_patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        self._starts = Automaton(full_patterns, anchored=False, backwards=True)
        self._leads = [Automaton([rule.lead], anchored=True) for rule in rules]
        self._secrets = [Automaton([rule.secret], anchored=True) for rule in rules]
        if any(automaton.accepts[0, 0] for automaton in self._secrets):
            raise ValueError("a secret pattern must not match the empty text")

    def spans(self, texts: pa.Array, with_lead: Collection[str] = ()) -> pa.Array:
        """Return the secrets in each text as `(kind, start, end)`, with offsets in code points."""
        kinds = [rule.kind for rule in self._rules]
        spans_per_text = []
        for text, matches in self._search(texts, with_lead):
            offsets = sorted(
                {0, *(offset for start, _, end in matches for offset in (start, end))}
            )
            char_offsets = {0: 0}
            for prev, offset in pairwise(offsets):
                char_offsets[offset] = char_offsets[prev] + len(
                    text[prev:offset].decode(errors="replace")
                )
            spans_per_text.append(
                [
                    (kinds[i], char_offsets[start], char_offsets[end])
                    for start, i, end in matches
                ]
            )
        return pa.array(spans_per_text, _SPANS_TYPE)

    def redact(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Replace secrets with `placeholder`, merging overlapping or adjacent spans."""
        redacted = []
        for text, matches in self._search(texts):
            clean_parts, cursor = [], 0
            for start, _, end in matches:
                if start > cursor or not clean_parts:
                    clean_parts.append(text[cursor:start])
                cursor = max(cursor, end)
            redacted.append(placeholder.encode().join([*clean_parts, text[cursor:]]))
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.array(redacted, pa.binary(), mask=null_mask).view(pa.string())

    def _search(
        self, texts: pa.Array, with_lead: Collection[str] = ()
    ) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
        """Return each text's bytes and sorted matches as `(start byte, rule index, end byte)`."""
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = SENTINEL_BYTE.join(contents)
        bounds = lengths_to_bounds([len(content) + 1 for content in contents])
        reverse_offsets, match_mask = self._starts.scan(data[::-1])
        matches = [[] for _ in contents]
        for rule_idx, rule in enumerate(self._rules):
            starts = len(data) - 1 - reverse_offsets[match_mask[:, rule_idx]][::-1]
            for lead_start, secret_start, end in self._leftmost_secrets(
                rule_idx, data, starts
            ):
                start = lead_start if rule.kind in with_lead else secret_start
                text_idx = np.searchsorted(bounds, start, "right") - 1
                matches[text_idx].append(
                    (
                        start - int(bounds[text_idx]),
                        rule_idx,
                        end - int(bounds[text_idx]),
                    )
                )
        return zip(contents, map(sorted, matches))

    def _leftmost_secrets(
        self, rule_idx: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(lead start, secret start, end)` for each leftmost-longest match of a rule."""
        end = 0
        while (idx := np.searchsorted(starts, end)) < len(starts):
            lead_start = int(starts[idx])
            lead_ends = list(self._leads[rule_idx].match_ends(data, lead_start))
            for start in reversed(lead_ends):
                if end := max(
                    self._secrets[rule_idx].match_ends(data, start), default=0
                ):
                    break
            if end - start >= self._rules[rule_idx].min_length:
                yield lead_start, start, end
