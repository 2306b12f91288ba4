"""Split texts into segments by minimizer, and build suffix and longest-previous-factor arrays.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the smallest hash of
its shorter substrings, so identical windows have the same anchor regardless of position. A segment
is a run of consecutive windows that share an anchor.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from armgauge.llm.texts import (
    TextBlock,
    to_list_array,
    to_struct_array,
    index_ranges,
    bounds_to_segment_ids,
    run_start_mask,
    splitmix64,
    window_starts,
)

# Only periodic text keeps the same anchor for this many windows. Splitting it caps segment size.
MAX_SEGMENT_WINDOWS = 512

_SUFFIXES_PER_SORT = 8192


def split_into_segments(texts: pa.Array, window_size: int) -> pa.Array:
    """Return each text's segments: `anchor`, `content` hash, `start`, `windows` count, `periodic`.

    A segment is `periodic` if its anchor recurs in it; only then can it contain duplicate windows.
    """
    block = TextBlock(texts)
    hashes, width = _hash_substrings(block, window_size // 3)
    anchors = _sliding_minimum(hashes, window_size - width + 1)
    eligible_texts = np.flatnonzero(np.diff(block.bounds) >= window_size)
    stops = block.bounds[1:] - window_size + 1
    is_boundary = np.append(run_start_mask(anchors), True)
    is_boundary[block.bounds[eligible_texts]] = is_boundary[stops[eligible_texts]] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary)
    for long_run in np.flatnonzero(np.diff(boundaries) > MAX_SEGMENT_WINDOWS):
        is_boundary[
            boundaries[long_run] : boundaries[long_run + 1] : MAX_SEGMENT_WINDOWS
        ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(block.bounds, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_idx]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    text_idx = text_idx[in_bounds]
    anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    segments = to_struct_array(
        anchor=anchors[starts].view(np.int64),
        content=block.digests(starts, ends + window_size - 1).view(np.int64),
        start=(starts - block.bounds[text_idx]).astype(np.int32),
        windows=(ends - starts).astype(np.int32),
        periodic=np.searchsorted(anchor_positions, starts)
        < np.searchsorted(anchor_positions, ends - 1),
    )
    return to_list_array(segments, np.searchsorted(starts, block.bounds))


def _hash_substrings(block: TextBlock, max_width: int) -> tuple[np.ndarray, int]:
    """Return the substring hash at each position and the substring width.

    The width starts at 8 bytes and doubles as long as it does not exceed `max_width`.
    """
    hashes = splitmix64(block.eight_bytes()[:-8].copy())
    width = 8
    while 2 * width <= max_width:
        multiplier = splitmix64(np.array([width], np.uint64)) | np.uint64(1)
        hashes = hashes[:-width] * multiplier + hashes[width:]
        width *= 2
    return hashes, width


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def build_suffix_array(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at `starts` by their first `depth` bytes; return the order and LCP.

    LCP entry `i` is the common prefix length of sorted suffixes `i` and `i + 1`, capped at `depth`.
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[:-1], prefixes[1:], out=mismatches[:-1, :-1])
    return order, mismatches.argmax(axis=1)[:-1]


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each sorted suffix's longest match length at an earlier position.

    Lengths below `min_length` are reported as 0. The match is with the nearest suffix on either
    side in sort order that has a smaller position (Crochemore and Ilie, 2008).
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    left_lengths = _match_with_previous_smaller(positions, lcp)
    right_lengths = _match_with_previous_smaller(positions[::-1], lcp[::-1])[::-1]
    return np.maximum(left_lengths, right_lengths)


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP along the path.
    """
    pointers = np.arange(len(positions)) - 1
    min_lcp = np.append(0, lcp)
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
    return min_lcp


def find_repeated_spans(
    batch: pa.RecordBatch, window_size: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the byte ranges (`doc`, `start`, `end`) covered by repeated windows in the segments.

    The batch must contain complete buckets, each in corpus order. A non-null `owned` is a mask of
    the segment's windows that belong to this bucket.
    """
    segments = TextBlock(batch["bytes"])
    starts, bounds = window_starts(segments.bounds, window_size)
    has_mask = batch["owned"].is_valid().to_numpy(zero_copy_only=False)
    is_owned = np.ones(len(starts), bool)
    masked_idx = index_ranges(bounds[:-1][has_mask], np.diff(bounds)[has_mask])
    is_owned[masked_idx] = batch["owned"].flatten().to_numpy(zero_copy_only=False)
    starts = starts[is_owned]
    row_idx = bounds_to_segment_ids(bounds)[is_owned]

    # Buckets have no windows in common, so several can be sorted together.
    bucket_starts = np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()[row_idx]))
    sort_starts = bucket_starts[run_start_mask(bucket_starts // _SUFFIXES_PER_SORT)]
    is_repeated = np.zeros(len(starts), bool)
    for chunk_start, chunk_end in pairwise([*sort_starts, len(starts)]):
        order, lcp = build_suffix_array(
            segments.raw, starts[chunk_start:chunk_end], window_size
        )
        match_lengths = longest_previous_factors(order, lcp, window_size)
        if not keep_first:
            match_lengths = np.maximum(
                match_lengths, longest_previous_factors(-order, lcp, window_size)
            )
        is_repeated[chunk_start + order] = match_lengths > 0

    starts = starts[is_repeated]
    row_idx = row_idx[is_repeated]
    offsets = (
        starts
        - segments.bounds[row_idx]
        + batch["first"].field("start").to_numpy()[row_idx]
    )
    is_span_start = run_start_mask(row_idx) | (
        np.diff(offsets, prepend=0) > window_size
    )
    return pa.record_batch(
        {
            "doc": batch["first"].field("doc").take(row_idx[is_span_start]),
            "start": offsets[is_span_start],
            "end": offsets[np.roll(is_span_start, -1)] + window_size,
        }
    )
