"""Queries that run each corpus operator with production settings on a dataset directory.

The tables are `documents(doc_id, text, lang, source)`, `benchmark(item_id, text)`,
`labels(doc_id, quality)` and `pages(page_id, url)`, each stored as `<name>.parquet`. The queries
return digests instead of texts and token ids so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armgauge.llm.corpus import text_or_empty
from armgauge.llm.decontamination import find_leaks
from armgauge.llm.importance import resample
from armgauge.llm.licences import NAMES, NOTICE_TEMPLATES, find_licences
from armgauge.llm.minhash import SimilaritySettings
from armgauge.llm.near_duplicates import find_duplicate_groups
from armgauge.llm.packing import PackingSettings, pack_pieces
from armgauge.llm.quality import score_quality
from armgauge.llm.repeats import remove_repeated_substrings
from armgauge.llm.secret_scan import GENERIC_RULES, find_secrets
from armgauge.llm.sharding import HashRing, assign_shards
from armgauge.llm.tokenizing import tokenize_to_pieces
from armgauge.llm.url_filter import apply_url_rules
from armgauge.operators.joins import broadcast_if_small

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item with at most 20% of its words edited."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where each document mentions one of four common licences, and all licences detected."""
    licence_matches = find_licences(
        read_table(spark, sf_dir, "documents"), NAMES + NOTICE_TEMPLATES
    )
    name_matches = F.filter("matches", lambda match: match["template"] < len(NAMES))

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    return licence_matches.withColumn("named", name_matches).select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        format_labels("named.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    size = (F.octet_length(text_or_empty()) + 1).cast("bigint").alias("size")
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return assign_shards(
        read_table(spark, sf_dir, "documents"), HashRing(8), size, checksum
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and which of the `URL_RULES` matched."""
    return apply_url_rules(read_table(spark, sf_dir, "pages"), spark.sql(URL_RULES))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their three-word shingles."""
    similarity = SimilaritySettings(shingle_words=3, min_percent=85)
    return find_duplicate_groups(read_table(spark, sf_dir, "documents"), similarity)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of the generic rule matches.

    A generic rule's span covers its whole match, so an assignment's span starts at the keyword.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(
        read_table(spark, sf_dir, "documents"), with_lead=generic_kinds
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return score_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces with `ids_crc32`; `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_to_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return their positions."""
    pieces = build_training_pieces(read_table(spark, sf_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), PackingSettings(SEQUENCE_TOKENS))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of repeated 200-byte substrings."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), 200, keep_first=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample documents resembling those labelled high quality, at the rate of positive labels.

    If there are no quality labels, there is no basis for dropping documents, so all are kept.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    is_positive = F.col("quality") == 1
    positive_rate = labels.agg(
        F.coalesce(F.avg(is_positive.cast("double")), F.lit(1.0))
    ).first()[0]
    positive_ids = broadcast_if_small(labels.filter(is_positive).select("doc_id"))
    target_docs = docs.join(positive_ids, "doc_id", "left_semi")
    return resample(docs, target_docs, round(positive_rate * docs.count()))
