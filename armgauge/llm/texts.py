"""Array views of a block of texts: their bytes, tokens, token hashes and n-gram hashes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays take tens of bytes per input byte; this keeps them small and cache-friendly.
BLOCK_BYTES = 512 * 1024

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables for `TextBlock.tokens`: class 0 is a delimiter; a run of any other class is a token.
WHITESPACE_TOKEN_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))
LINE_TOKEN_TABLE = bytes(byte != ord("\n") for byte in range(256))
ALNUM_TOKEN_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
WORD_PUNCT_TOKEN_TABLE = bytes(
    alnum or 2 * non_space
    for alnum, non_space in zip(ALNUM_TOKEN_TABLE, WHITESPACE_TOKEN_TABLE)
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_TOKEN_BYTES = 24


class Spans(NamedTuple):
    """Byte ranges in a block; spans `bounds[i]:bounds[i + 1]` belong to text `i`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """Texts concatenated into one UTF-8 buffer; text `i` is `raw[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.raw = data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte to its class using a 256-entry lookup table."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))

    def tokens(self, table: bytes) -> Spans:
        """Split each text into maximal runs of bytes with the same nonzero class."""
        classes = self.classes(table)
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[token_runs]
        return Spans(
            starts, boundaries[token_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes, stable across blocks and machines."""
        starts = spans.starts
        lengths = spans.ends - spans.starts
        chunks = self.eight_bytes()
        first_chunk = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(first_chunk + lengths.astype(np.uint64) * _GOLDEN_RATIO)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_TOKEN_BYTES, 8):
            chunk = (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = self.digests(starts[pending], spans.ends[pending])
        return hashes

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the 64-bit XXH3 hash of each byte range. Best suited to a few long ranges."""
        slices = (
            self.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(starts))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `block_bytes` bytes, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    block_ids = lengths_to_bounds(lengths)[:-1] // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(block_ids)), len(texts)]
    ):
        yield texts[start:end]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` tokens starting at each token, ignoring text boundaries."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    ngram_hashes = hashes.copy()
    for offset in range(1, width):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += padded[offset : offset + len(hashes)]
    return ngram_hashes


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every `width`-element window within a segment, and per-segment bounds."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return index_ranges(bounds[:-1], counts), lengths_to_bounds(counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    nonempty = np.flatnonzero(np.diff(bounds))
    sums[nonempty] = np.add.reduceat(values, bounds[nonempty], dtype=sums.dtype)
    return sums


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, holding its elements' raw bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
