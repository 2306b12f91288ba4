"""Exact substring deduplication of a corpus using longest-previous-factor arrays.

A single suffix array would be many times the size of the corpus. However, only matches of a minimum
length matter, and suffixes that match for that length share an anchor (see `suffixes`). The suffix
array can therefore be partitioned into independent buckets:

1. Texts are split into segments, and only their hashes and positions are shuffled. Segments with a
   unique anchor, which make up most of any corpus, contain no repeats and are pruned.
2. Identical segments, identified by two 64-bit hashes, are counted and represented by their first
   occurrence, so the cost of a passage does not depend on its number of copies.
3. The representatives' bytes are grouped by anchor. Each bucket sorts its suffixes and finds the
   longest previous match of each. Skewed anchors are split by a hash of each suffix's window.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.llm.corpus import DOC_TYPE, doc_key, text_or_empty
from armgauge.llm.suffixes import split_into_segments, find_repeated_spans
from armgauge.llm.tasks import per_sorted_groups, apply_text_udf
from armgauge.operators.joins import lookup_join, salted_join
from armgauge.sources.scratch import materialize, release

# Approximate memory used by one bucket's windows during sorting.
BUCKET_BYTES = 24 * 1024**2

_BLOCK_BYTES = 64 * 1024
_ROWS_PER_BATCH = 512
_SEGMENT_KEY = ["anchor", "content", "windows"]
_SEGMENT_SCHEMA = (
    "anchor: bigint, content: bigint, start: int, windows: int, periodic: boolean"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` byte ranges and `kept` bytes.

    A byte is removed if it is in a substring of `min_bytes` bytes that also starts earlier in the
    corpus (ordered by id) or, if `keep_first` is false, anywhere else. Matches may overlap and may
    be in the same document, but never cross documents, and are evaluated on the original input.

    Texts are UTF-8, and a removed range may split a character. Null and short texts are left intact.
    Duplicate rows match each other but none counts as earlier, so `keep_first` preserves them all.
    `bucket_bytes` bounds the memory per task and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    candidates = _find_candidate_segments(docs, min_bytes)
    first_occurrence = F.min(F.struct("doc", "start")).alias("first")
    distinct_segments = materialize(
        candidates.groupBy(_SEGMENT_KEY).agg(
            first_occurrence, F.count("*").alias("copies")
        )
    )
    duplicates = salted_join(
        candidates, distinct_segments.filter(F.col("copies") > 1), _SEGMENT_KEY
    )
    if keep_first:
        duplicates = duplicates.filter(F.struct("doc", "start") != F.col("first"))
    full_spans = duplicates.select(
        "doc", "start", F.col("start") + F.col("windows") + min_bytes - 1
    )

    # Keep both joins with the texts in one query plan so that they reuse the same shuffle.
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    partial_spans = per_sorted_groups(
        _assign_segments_to_buckets(distinct_segments, texts, min_bytes, bucket_bytes),
        "bucket",
        "first",
        lambda batch: find_repeated_spans(batch, min_bytes, keep_first),
        f"doc {DOC_TYPE}, start bigint, end bigint",
    )
    span_list = F.collect_list(F.array("start", "end")).alias("spans")
    spans = partial_spans.union(full_spans).groupBy("doc").agg(span_list)
    texts_with_spans = texts.join(spans, "doc", "left").select(
        "doc.doc_id", "text", "spans"
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_candidate_segments(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the positions of segments whose anchor occurs more than once in the corpus."""
    segments = apply_text_udf(
        docs.sparkSession,
        lambda texts: split_into_segments(texts, min_bytes),
        f"array<struct<{_SEGMENT_SCHEMA}>>",
        _BLOCK_BYTES,
    )
    segmented_docs = materialize(docs.select(doc_key(), segments.alias("segments")))
    positions = segmented_docs.select("doc", F.inline("segments"))
    occurrences = F.sum(1 + F.col("periodic").cast("int")).alias("occurrences")
    repeated_anchors = materialize(
        positions.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
    )
    candidates = materialize(
        salted_join(positions.drop("periodic"), repeated_anchors, "anchor", "left_semi")
    )
    release(segmented_docs, repeated_anchors)
    return candidates


def _assign_segments_to_buckets(
    distinct_segments: DataFrame, texts: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Replicate each distinct segment's `bytes` to every `bucket` that owns one of its windows."""
    n_slices = F.ceil(F.sum("windows") * min_bytes / bucket_bytes).alias("slices")
    skewed_anchors = materialize(
        distinct_segments.groupBy("anchor").agg(n_slices).filter(F.col("slices") > 1)
    )
    segments_by_doc = (
        lookup_join(distinct_segments, skewed_anchors, "anchor", "left")
        .groupBy(F.col("first.doc").alias("doc"))
        .agg(
            F.collect_list(
                F.struct("anchor", "slices", "first.start", "windows")
            ).alias("wanted")
        )
    )
    segments = (
        texts.join(segments_by_doc, "doc")
        .dropDuplicates(["doc"])
        .select("doc", "text", F.inline("wanted"))
        .withColumn(
            "bytes",
            F.substring("text", F.col("start") + 1, F.col("windows") + min_bytes - 1),
        )
    )
    window_slices = F.transform(
        F.sequence(F.lit(1), "windows"),
        lambda start: F.pmod(
            F.xxhash64(F.substring("bytes", start, min_bytes)), F.col("slices")
        ),
    )
    return (
        segments.withColumn("window_slices", F.when(F.col("slices") > 1, window_slices))
        .withColumn("slice", F.explode_outer(F.array_distinct("window_slices")))
        .select(
            F.xxhash64("anchor", "slice").alias("bucket"),
            F.struct("doc", "start").alias("first"),
            "bytes",
            F.transform(
                "window_slices", lambda slice_id: slice_id == F.col("slice")
            ).alias("owned"),
        )
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(offset, _ROWS_PER_BATCH)
            texts = rows["text"].to_pylist()
            removed_spans = [
                _merge_spans(spans or []) for spans in rows["spans"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array(removed_spans, _SPANS_TYPE),
                    "kept": pa.array(
                        map(_get_remaining_bytes, texts, removed_spans), pa.binary()
                    ),
                }
            )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _get_remaining_bytes(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for run in runs for offset in run), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
