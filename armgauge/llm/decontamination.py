"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item of `m` words matches a passage within `k = floor(m * max_error_rate)` word edits. By the
pigeonhole principle, if the item is split into `k + 1` pieces, at least one occurs in the passage
unchanged. Exact piece matches therefore give every candidate location, and each candidate is
verified with Myers' bit-parallel edit distance.

Words are runs of letters, marks and digits, compared case-insensitively. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.llm.corpus import doc_key, anti_join_keys
from armgauge.llm.tasks import apply_text_udf
from armgauge.llm.texts import ALNUM_TOKEN_TABLE, TextBlock, hash_ngrams

_MATCHES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "item_words", "edits")])
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    Items with fewer than `min_words` words are skipped because they match by chance. The benchmark
    is broadcast in blocks of about `block_bytes` of text, and the corpus is scanned once per block.
    """

    max_error_rate: float = 0.2
    min_words: int = 5
    block_bytes: int = 8 * 1024**2

    def __post_init__(self):
        if not (0 <= self.max_error_rate < 1 and self.min_words >= 1):
            raise ValueError(
                "max_error_rate must be in [0, 1) and min_words at least 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and `benchmark(item_id, text)` item that it contains.

    The columns are `doc_id`, `item_id`, `item_words` and `edits`, the minimum word-level edit
    distance between the item and a passage of the document. Null and empty texts on either side
    never match. Benchmark rows are deduplicated; duplicate documents are each reported.
    """
    return _search_benchmark(docs, benchmark, settings).select(
        "doc.doc_id", "item_id", "item_words", "edits"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` finds no match, preserving all columns."""
    return anti_join_keys(docs, _search_benchmark(docs, benchmark, settings))


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> DataFrame:
    spark = docs.sparkSession

    def search_block(items: pa.Table) -> DataFrame:
        index = spark.sparkContext.broadcast(PieceIndex(items, settings))
        schema = "array<struct<item_id: bigint, item_words: bigint, edits: bigint>>"
        matches = apply_text_udf(spark, lambda texts: index.value.search(texts), schema)
        return docs.select(doc_key(), matches.alias("matches")).select(
            "doc", F.inline("matches")
        )

    return reduce(
        DataFrame.union,
        map(search_block, _iter_benchmark_blocks(benchmark, settings.block_bytes)),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    num_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    for block_id in range(num_blocks):
        yield items.where(
            (block_col == block_id) & (F.col("text") != "")
        ).distinct().toArrow()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = TextBlock(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " ")
    )
    words = normalized.tokens(ALNUM_TOKEN_TABLE)
    return normalized.hashes(words), words.bounds


class PieceIndex:
    """An inverted index of a benchmark block's pigeonhole pieces, keyed by word count and hash."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        self._ids = items["item_id"].to_pylist()
        self._words, self._bounds = _hash_words(items["text"].combine_chunks())
        self._lengths = np.diff(self._bounds).tolist()
        self._budgets = [
            int(length * settings.max_error_rate) for length in self._lengths
        ]
        pieces_by_width = defaultdict(list)
        for item_idx, (length, max_edits) in enumerate(
            zip(self._lengths, self._budgets)
        ):
            if length >= settings.min_words:
                for start, end in pairwise(
                    length * n // (max_edits + 1) for n in range(max_edits + 2)
                ):
                    pieces_by_width[end - start].append((item_idx, start))
        self._pieces = {
            width: self._by_hash(width, pieces)
            for width, pieces in pieces_by_width.items()
        }

    def _by_hash(
        self, width: int, pieces: list[tuple[int, int]]
    ) -> tuple[pd.Index, list]:
        ngrams = hash_ngrams(self._words, width)
        postings = defaultdict(list)
        for item_idx, start in pieces:
            postings[ngrams[self._bounds[item_idx] + start]].append((item_idx, start))
        return pd.Index(np.array(list(postings), np.uint64)), list(postings.values())

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items that each text contains within their maximum edit distance."""
        words, bounds = _hash_words(texts)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in self._alignments(words, bounds).items():
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            max_edits = self._budgets[item_idx]
            text_words = words[bounds[text_idx] : bounds[text_idx + 1]]
            edits = min(
                min_substring_edit_distance(pattern, text_words[start:end].tolist())
                for start, end in _get_candidate_ranges(starts, len(pattern), max_edits)
            )
            if edits <= max_edits:
                matches[text_idx].append((self._ids[item_idx], len(pattern), edits))
        return pa.array(matches, _MATCHES_TYPE)

    def _alignments(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the candidate start positions implied by its piece matches."""
        alignments = defaultdict(set)
        for width, (hashes, postings) in self._pieces.items():
            entries = hashes.get_indexer(hash_ngrams(words, width))
            hits = np.flatnonzero(entries >= 0)
            text_indices = np.searchsorted(bounds, hits, "right") - 1
            positions = hits - bounds[text_indices]
            for text_idx, position, entry in zip(
                text_indices.tolist(), positions.tolist(), entries[hits]
            ):
                for item_idx, start in postings[entry]:
                    alignments[text_idx, item_idx].add(position - start)
        return alignments


def _get_candidate_ranges(
    starts: set[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return disjoint word ranges covering every passage within `max_edits` of an alignment."""
    ranges = []
    for start in sorted(starts):
        if ranges and start - max_edits <= ranges[-1][1]:
            ranges[-1][1] = start + length + max_edits
        else:
            ranges.append([max(start - max_edits, 0), start + length + max_edits])
    return ranges


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text`.

    Uses Myers (1999): each column of the distance matrix is encoded as two bit vectors of positive
    and negative vertical deltas, so each text symbol costs only a few integer operations.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = full_mask & diag_zero & horiz_pos << 1
    return min_distance
