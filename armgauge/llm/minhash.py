"""Shingle sets, MinHash signatures, and pairwise comparison within posting-list tiles."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from armgauge.llm.texts import (
    WHITESPACE_TOKEN_TABLE,
    TextBlock,
    to_binary_array,
    to_list_array,
    to_struct_array,
    hash_ngrams,
    index_ranges,
    run_start_mask,
    splitmix64,
    segment_sums,
    lengths_to_bounds,
)

# Chosen so that a set of signature coordinates fits in a 64-bit mask.
NUM_PERMUTATIONS = 64

_PERMUTATIONS = splitmix64(
    np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
) | np.uint64(1)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle sets reach `min_percent` Jaccard similarity.

    `miss_rate` bounds the false-negative probability: the chance that a pair exactly at the
    threshold matches in too few coordinates to be a candidate. It is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.min_percent <= 100
            and self.min_matches >= 1
        ):
            raise ValueError(f"{NUM_PERMUTATIONS} coordinates cannot serve {self}")

    @cached_property
    def min_matches(self) -> int:
        """The most matching coordinates that can be required without exceeding `miss_rate`."""
        p_match = self.min_percent / 100
        binomial_pmf = (
            math.comb(NUM_PERMUTATIONS, count)
            * p_match**count
            * (1 - p_match) ** (NUM_PERMUTATIONS - count)
            for count in range(NUM_PERMUTATIONS)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, and the per-text offsets."""
    block = TextBlock(pc.ascii_lower(texts))
    words = block.tokens(WHITESPACE_TOKEN_TABLE)
    # Pad each text so that one shorter than `width` yields a single shingle of all its words.
    padded = np.insert(block.hashes(words), np.repeat(words.bounds[1:], width - 1), 0)
    text_starts = words.bounds[:-1] + np.arange(len(block)) * (width - 1)
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = splitmix64(hash_ngrams(padded, width)[index_ranges(text_starts, counts)])
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[bounds[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_bounds(
        segment_sums(distinct_mask, bounds)
    )


def compute_sketches(texts: pa.Array, width: int) -> pa.Array:
    """Compute each text's `n_shingles`, 128-bit `set_hash` and MinHash `signature`.

    Each signature entry is a hash of both its coordinate and its value.
    """
    shingles, bounds = compute_shingle_sets(texts, width)
    sizes = np.diff(bounds)
    starts = bounds[:-1][sizes > 0]
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts)
        for multiplier in _PERMUTATIONS
    ]
    signatures = (
        splitmix64(np.column_stack(min_hashes) ^ _PERMUTATIONS).view(np.int64).ravel()
    )
    set_hashes = np.zeros((len(sizes), 2), np.uint64)
    set_hashes[sizes > 0] = np.add.reduceat(
        np.column_stack([shingles, splitmix64(shingles)]), starts
    )
    return to_struct_array(
        n_shingles=sizes,
        set_hash=to_binary_array(set_hashes.ravel(), 2 * np.arange(len(bounds))),
        signature=to_list_array(
            signatures, NUM_PERMUTATIONS * lengths_to_bounds(sizes > 0)
        ),
    )


class PostingTiles:
    """A batch of posting-list entries, sorted by `tile` and `doc`.

    Entries are compared only if they differ in both `component` and `side`.
    """

    def __init__(self, batch: pa.RecordBatch, similarity: SimilaritySettings):
        self._batch = batch
        self._similarity = similarity
        self._tiles, self._sizes, self._components, self._sides = (
            batch[name].to_numpy()
            for name in ("tile", "n_shingles", "component", "side")
        )
        self._signatures = (
            batch["signature"].flatten().to_numpy().reshape(-1, NUM_PERMUTATIONS)
        )
        self._prefixes = batch["prefix"].to_numpy()
        self._short = batch["short"].to_numpy()
        self._posted_under = 1 << batch["coordinate"].to_numpy().astype(np.int64)

    def with_partners(self) -> pa.RecordBatch:
        """Return the entries that form a candidate pair with another entry in the same tile."""
        is_candidate = np.zeros(len(self._tiles), bool)
        tile_ends = np.searchsorted(self._tiles, self._tiles, "right")
        left, offset = np.arange(len(is_candidate)), 1
        while len(left := left[left + offset < tile_ends[left]]):
            for indices in self._retained(left, left + offset):
                is_candidate[indices] = True
            offset += 1
        return self._batch.filter(is_candidate)

    def confirmed_links(self) -> pa.RecordBatch:
        """Verify pairs by exact Jaccard similarity and link each `doc` to its `root`.

        The root is the first document of the connected component within the tile.
        """
        shingle_sets = TextBlock(self._batch["shingles"])
        shingles = np.frombuffer(shingle_sets.raw, np.uint64)
        bounds = shingle_sets.bounds // 8
        roots = np.arange(len(self._tiles))
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(self._tiles)), len(roots)]
        ):
            codes, vocabulary = pd.factorize(shingles[bounds[start] : bounds[end]])
            for i in range(start, end - 1):
                unlinked = i + np.flatnonzero(roots[i:end] != roots[i])
                _, candidates = self._retained(np.full(len(unlinked), i), unlinked)
                if len(candidates):
                    has_shingle = np.zeros(len(vocabulary), bool)
                    has_shingle[
                        codes[bounds[i] - bounds[start] :][: self._sizes[i]]
                    ] = True
                    sizes = self._sizes[candidates]
                    candidate_codes = codes[
                        index_ranges(bounds[candidates] - bounds[start], sizes)
                    ]
                    intersection = segment_sums(
                        has_shingle[candidate_codes], lengths_to_bounds(sizes)
                    )
                    linked = candidates[
                        self._similar(
                            intersection, self._sizes[i] + sizes - intersection
                        )
                    ]
                    roots_to_merge = roots[[i, *linked]]
                    roots[start:end][
                        np.isin(roots[start:end], roots_to_merge)
                    ] = roots_to_merge.min()
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        docs = self._batch["doc"]
        return pa.record_batch(
            {"doc": docs.take(non_roots), "root": docs.take(roots[non_roots])}
        )

    def _similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self._similarity.min_percent * union

    def _retained(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs with enough collisions, each only in the first posting list they share.

        Short lists take priority because two documents may fall in different chunks of a long list.
        """
        sizes = self._sizes[left], self._sizes[right]
        is_eligible = (
            self._similar(np.minimum(*sizes), np.maximum(*sizes))
            & (self._components[left] != self._components[right])
            & (self._sides[left] != self._sides[right])
        )
        left = left[is_eligible]
        right = right[is_eligible]
        matches = self._signatures[left] == self._signatures[right]
        collisions = np.packbits(matches.ravel(), bitorder="little").view("<i8")
        shared_lists = collisions & self._prefixes[left] & self._prefixes[right]
        shared_short_lists = shared_lists & self._short[left]
        preferred_lists = np.where(
            shared_short_lists != 0, shared_short_lists, shared_lists
        )
        is_candidate = (
            np.count_nonzero(matches, axis=1) >= self._similarity.min_matches
        ) & (preferred_lists & -preferred_lists == self._posted_under[left])
        return left[is_candidate], right[is_candidate]
