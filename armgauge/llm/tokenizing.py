"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from armgauge.llm.tasks import ship_package
from armgauge.llm.texts import (
    WHITESPACE_TOKEN_TABLE,
    TextBlock,
    to_binary_array,
    iter_text_blocks,
    index_ranges,
    bounds_to_segment_ids,
    lengths_to_bounds,
)

# A worker clears its cache once it exceeds this many token ids (about 70 MB with word entries).
MAX_REMEMBERED_IDS = 8_000_000

_BLOCK_BYTES = 1024**2
_WORDS_PER_CALL = 256
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize `docs` into one row per piece: `doc_id`, 0-based `piece`, `start`, `length`, `ids`.

    `end_id` is appended to every document, so a null or empty text yields one single-token piece.
    Only documents longer than `max_length` are split. `ids` holds little-endian uint32 values.

    Set `word_by_word` only for tokenizers that drop whitespace and never use context across it.
    Each worker then caches ids per distinct word, producing the same ids several times faster.
    """
    spark = docs.sparkSession
    encoder_cls = CachedWordEncoder if word_by_word else TextEncoder
    encoder = spark.sparkContext.broadcast(
        encoder_cls(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                ids, bounds = encoder.value.encode(texts)
                with_end_ids = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                    len(bounds)
                )
                yield _pieces(batch["doc_id"][row_offset:], *with_end_ids, max_length)
                row_offset += len(texts)

    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, length: int
) -> pa.RecordBatch:
    piece_bounds = lengths_to_bounds(-(-np.diff(bounds) // length))
    doc_idx = bounds_to_segment_ids(piece_bounds)
    piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
    id_bounds = np.append(bounds[doc_idx] + piece_idx * length, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * length,
            "length": np.diff(id_bounds),
            "ids": to_binary_array(ids.astype("<u4", copy=False), id_bounds),
        }
    )


class TextEncoder:
    """Encodes texts with a `tokenizers` JSON definition that each worker loads lazily."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text's ids."""
        encode = self._tokenizer.encode
        ids = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_bounds(
            list(map(len, ids))
        )


class CachedWordEncoder(TextEncoder):
    """Encodes whitespace-delimited words, caching each word's token ids by its 64-bit hash."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = self._lengths = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text's ids."""
        if len(self._ids) > MAX_REMEMBERED_IDS:
            self._forget()
        block = TextBlock(texts)
        words = block.tokens(WHITESPACE_TOKEN_TABLE)
        codes, hashes = pd.factorize(block.hashes(words), sort=True)
        unique_idx = np.empty(len(hashes), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        is_miss = self._hashes.searchsorted(hashes) == self._hashes.searchsorted(
            hashes, "right"
        )
        spans = zip(
            words.starts[unique_idx[is_miss]].tolist(),
            words.ends[unique_idx[is_miss]].tolist(),
        )
        self._learn(
            hashes[is_miss],
            [block.raw[start:end].decode(errors="replace") for start, end in spans],
        )
        cache_idx = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_idx][codes]
        lengths = self._lengths[cache_idx][codes]
        return (
            self._ids[index_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _learn(self, sorted_hashes: np.ndarray, words: list[str]) -> None:
        ids = [self._ids]
        lengths = np.empty(len(words), np.int32)
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words[offset : offset + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            word_ids = np.array(encoded.word_ids, np.int64)
            lengths[offset : offset + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        insert_idx = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_idx, sorted_hashes)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + lengths_to_bounds(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, lengths)
        self._ids = np.concatenate(ids)
