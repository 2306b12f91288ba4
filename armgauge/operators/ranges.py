"""Range bucketing: split rows by sort key into numbered ranges of roughly equal size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from armgauge.sources.scratch import materialize, release

# Range boundaries are estimated from a sample. None of these settings affects results.
SAMPLED_SHARE = 0.01
RANGES_PER_PARTITION = 16
SAMPLES_PER_RANGE = 4


def build_range_bucketizer(
    df: DataFrame, sort_key: Column
) -> Callable[[DataFrame, str, Column], DataFrame]:
    """Return a `withColumn`-style function that maps a struct sort key to its range id in `df`.

    Range ids are non-decreasing in the sort key. Unlike the partition ids of a range shuffle, they
    depend only on the key, so they can be grouped and joined on without materializing the rows.
    Boundaries are embedded in the plan; their count scales with shuffle partitions, not data size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * RANGES_PER_PARTITION * SAMPLES_PER_RANGE
    sampled = materialize(
        df.sample(SAMPLED_SHARE, seed=0).select(sort_key.alias("place"))
    )
    subsampled = sampled.sample(min(sample_size / max(sampled.count(), 1), 1.0), seed=1)
    sorted_keys = (
        subsampled.orderBy("place")
        .limit(2 * sample_size)
        .select(F.to_json("place"))
        .collect()
    )
    boundaries = [key_json for (key_json,) in sorted_keys[::SAMPLES_PER_RANGE]]
    boundaries_type = ArrayType(sampled.schema[0].dataType)
    release(sampled)
    strides = [
        1 << power for power in reversed(range(max(len(boundaries).bit_length(), 1)))
    ]
    tree_levels = [",".join(boundaries[stride - 1 :: 2 * stride]) for stride in strides]

    def with_range_id(table: DataFrame, name: str, search_key: Column) -> DataFrame:
        # Binary search with one projection per step: Spark's codegen covers those, but not lambdas.
        range_id = F.col(name)
        key_column = f"{name}_place"
        table = table.withColumns({name: F.lit(0), key_column: search_key})
        for level in tree_levels:
            boundary = F.get(
                F.from_json(F.lit(f"[{level}]"), boundaries_type), range_id
            )
            table = table.withColumn(
                name,
                2 * range_id + F.when(boundary <= F.col(key_column), 1).otherwise(0),
            )
        # The explode stops downstream filters and joins from inlining the steps into one expression.
        return table.drop(key_column).withColumn(name, F.explode(F.array(range_id)))

    return with_range_id
