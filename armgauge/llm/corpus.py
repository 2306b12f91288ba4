"""Document keys, and joins that filter the corpus by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.sources.scratch import materialize

DOC_TYPE = "struct<doc_id: bigint, text_hash: int>"

# This many keys take about 60 MB of memory.
MAX_BROADCAST_KEYS = 500_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_key() -> Column:
    """Return the document key as the column `doc`. It is never null and sorts by `doc_id` first."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.hash(text_or_empty()).alias("text_hash")).alias("doc")


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is in `keys.doc`."""
    return _join_on_keys(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in `keys.doc`."""
    return _join_on_keys(docs, keys, "left_anti")


def _join_on_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Materialize and count the keys, and broadcast them if possible to avoid shuffling the texts."""
    key_column = get_unique_column_name(docs, "listed")
    join_keys = materialize(keys.select(F.col("doc").alias(key_column)))
    if join_keys.count() <= MAX_BROADCAST_KEYS:
        join_keys = F.broadcast(join_keys)
    return docs.join(join_keys, doc_key() == F.col(key_column), how)
