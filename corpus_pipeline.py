"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Every
stage except the last preserves its input columns. Empty input produces empty output. See the
operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from armgauge.llm.decontamination import drop_contaminated
from armgauge.llm.near_duplicates import drop_near_duplicates
from armgauge.llm.packing import PackingSettings, pack_pieces
from armgauge.llm.quality import drop_low_quality
from armgauge.llm.queries import SEQUENCE_TOKENS, read_table, build_training_pieces
from armgauge.llm.secret_scan import redact_secrets
from armgauge.sources.scratch import materialize, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per cluster linked by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of an item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, without dropping any documents."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token `ids`."""
    packed = pack_pieces(build_training_pieces(docs), PackingSettings(SEQUENCE_TOKENS))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
