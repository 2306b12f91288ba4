"""Compute the text statistics used by quality rules: words, character classes and repetition."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from armgauge.llm.tasks import apply_text_udf
from armgauge.llm.texts import (
    LINE_TOKEN_TABLE,
    WHITESPACE_TOKEN_TABLE,
    WHITE_SPACE,
    Spans,
    TextBlock,
    to_struct_array,
    hash_ngrams,
    bounds_to_segment_ids,
    run_start_mask,
    splitmix64,
    segment_sums,
    window_starts,
)

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3
SYMBOLS = b"#*$%&|<>"

# Every code point has exactly one byte outside this range.
_UTF8_CONTINUATION_BYTES = range(0x80, 0xC0)

_COUNTED_BYTES = {
    "word_chars": set(range(256)).difference(WHITE_SPACE, _UTF8_CONTINUATION_BYTES),
    "n_symbols": set(SYMBOLS),
    "n_marks": set(string.punctuation.encode()).difference(SYMBOLS),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
}
_BYTE_TABLES = {
    name: bytes(byte in byte_set for byte in range(256))
    for name, byte_set in _COUNTED_BYTES.items()
}
STATISTICS = (
    "n_words",
    *_BYTE_TABLES,
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(spark: SparkSession) -> Column:
    """Return the `STATISTICS` of the `text` column as a struct; all are 0 for null or empty text.

    Words are split on ASCII whitespace. `n_repeat_words` counts words covered by an 8-gram that
    occurs more than once in the text. `n_lines` counts non-blank lines, and `n_dup_lines` counts
    those that duplicate an earlier line.
    """
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return apply_text_udf(spark, _compute_statistics, f"struct<{fields}>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    block = TextBlock(texts)
    words = block.tokens(WHITESPACE_TOKEN_TABLE)
    word_hashes = _hash_spans_per_text(block, words)
    lines = _get_nonblank_lines(block, words)
    line_counts = np.diff(lines.bounds)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        **{
            name: segment_sums(block.classes(table), block.bounds)
            for name, table in _BYTE_TABLES.items()
        },
        n_short_words=segment_sums(
            words.ends - words.starts <= SHORT_WORD_BYTES, words.bounds
        ),
        n_distinct_words=_count_distinct_per_text(word_hashes, words.bounds),
        n_repeat_words=segment_sums(
            _repeated_window_mask(word_hashes, words.bounds), words.bounds
        ),
        n_lines=line_counts,
        n_dup_lines=line_counts
        - _count_distinct_per_text(_hash_spans_per_text(block, lines), lines.bounds),
    )


def _hash_spans_per_text(block: TextBlock, spans: Spans) -> np.ndarray:
    """Hash spans salted with their text index, so identical spans match only within a text."""
    return splitmix64(
        block.hashes(spans) + bounds_to_segment_ids(spans.bounds).astype(np.uint64)
    )


def _get_nonblank_lines(block: TextBlock, words: Spans) -> Spans:
    starts, ends, _ = block.tokens(LINE_TOKEN_TABLE)
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    return Spans(
        starts[has_words],
        ends[has_words],
        np.searchsorted(starts[has_words], block.bounds),
    )


def _count_distinct_per_text(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    distinct_mask = np.zeros(len(hashes), bool)
    distinct_mask[order] = run_start_mask(hashes[order])
    return segment_sums(distinct_mask, bounds)


def _repeated_window_mask(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts, _ = window_starts(bounds, REPEAT_WINDOW)
    window_hashes = hash_ngrams(hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_hashes)
    duplicate_idx = np.flatnonzero(~run_start_mask(window_hashes[order]))
    repeated_starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
