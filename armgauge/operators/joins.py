"""Join and ranking helpers that stay distributed regardless of input size or skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.sources.scratch import materialize, release

# Skew handling: the sampling fraction for detecting skewed keys, the maximum number of keys to
# salt, and the target row count per salt bucket. None of these affects the result.
SAMPLED_SHARE = 0.001
MAX_SALTED_KEYS = 100_000
ROWS_PER_SLICE = 250_000

# This is the compressed size; the table may take a few hundred megabytes in memory.
MAX_BROADCAST_BYTES = 16 * 1024**2

# Maximum number of literals in an `isin` filter.
MAX_LISTED_VALUES = 1_000

_GRID_BUCKETS = 32


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the source tables of `lookup` are known to be small enough to broadcast."""
    # Use the plan's leaves: Spark's estimate for the lookup ignores growth from exploded arrays.
    leaves = lookup._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it passes `is_broadcastable`.

    A few activities account for most events, so joins on them should avoid a shuffle. A table that
    is too large, or of unknown size, is still shuffled and relies on adaptive skew handling.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys`, materializing the keys first so a small set can be broadcast."""
    return df.join(
        broadcast_if_small(materialize(keys.distinct())), keys.columns, "semi"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, otherwise fall back to `salted_join`."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, salting skewed keys.

    Rows with a skewed key, including null, are spread over salt buckets handled by different tasks,
    and the matching lookup rows are replicated per bucket. Other keys use one bucket and are not
    replicated. `how` must be `inner`, `left`, `left_semi` or `left_anti`.
    """
    join_keys = [on] if isinstance(on, str) else on
    key = F.struct(*join_keys) if len(join_keys) > 1 else F.col(join_keys[0])
    skewed_keys = _find_skewed_keys(rows, key)
    if skewed_keys.isEmpty():
        release(skewed_keys)
        return rows.join(lookup, join_keys, how)
    num_salts = F.coalesce("busy_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(skewed_keys), key.eqNullSafe(F.col("busy_key")), "left"
        )
        return joined.select(*df.columns, salt.alias("slice_no"))

    # Hashing the partition id spreads exact duplicates and, unlike a random salt, is stable on retry.
    salted = add_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), num_salts)
    )
    replicated = materialize(
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    return salted.join(replicated, [*join_keys, "slice_no"], how).drop("slice_no")


def split_by_key_skew(
    rows: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into `(non_skewed, skewed)`, where a skewed key has too many rows for one task.

    This scans the keys once. If none is skewed, Spark prunes the second DataFrame from any plan.
    """
    key = F.struct(*keys)
    skewed_keys = _find_skewed_keys(rows, key)
    if skewed_keys.isEmpty():
        release(skewed_keys)
        return rows, rows.limit(0)
    broadcast_keys = F.broadcast(skewed_keys)
    is_skewed = key.eqNullSafe(F.col("busy_key"))
    return rows.join(broadcast_keys, is_skewed, "anti"), rows.join(
        broadcast_keys, is_skewed, "semi"
    )


def _find_skewed_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Sample `rows` to find skewed keys (`busy_key`) and their salt bucket counts (`busy_slices`)."""
    return materialize(
        rows.select(key.alias("busy_key"))
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy("busy_key")
        .agg(F.ceil(F.count("*") / SAMPLED_SHARE / ROWS_PER_SLICE).alias("busy_slices"))
        .filter(F.col("busy_slices") > 1)
        .orderBy(F.desc("busy_slices"))
        .limit(MAX_SALTED_KEYS)
    )


def build_pushdown_filter(column: str, values: DataFrame) -> Column:
    """Build a pushdown predicate that keeps at least the rows whose `column` is in `values`.

    `values` must have one column and no nulls. If it has more than `MAX_LISTED_VALUES` distinct
    values, the predicate keeps every row.
    """
    distinct_values = values.distinct().limit(MAX_LISTED_VALUES + 1).collect()
    if len(distinct_values) > MAX_LISTED_VALUES:
        return F.lit(True)
    return F.col(column).isin([value for (value,) in distinct_values])


def cross_join_groups(groups: DataFrame, items: DataFrame) -> DataFrame:
    """Cross join groups and items so that reports include combinations with no activity.

    Items are hashed into buckets and each group is replicated to every bucket, so neither side has
    to fit on a single executor.
    """
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(_GRID_BUCKETS - 1)))
    bucketed = items.withColumn(
        "band", F.pmod(F.hash(*items.columns), F.lit(_GRID_BUCKETS))
    )
    return groups.withColumn("band", all_buckets).join(bucketed, "band").drop("band")


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores before compute-heavy work on a small dataset.

    Spark would otherwise coalesce such a small shuffle into a single task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in each task before the shuffle, so very large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)
