"""Run vectorized code in Spark tasks on size-bounded blocks of texts or batches of sorted groups."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armgauge.llm.texts import BLOCK_BYTES, iter_text_blocks, run_start_mask
from armgauge.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_CONTEXTS = WeakSet()
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _SHIP_LOCK:
        # If the package was imported from an archive, it was already submitted with the application.
        if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        zip_path = create_scratch_folder(spark).write_file(
            f"{_PACKAGE_DIR.name}.zip", buffer.getvalue()
        )
        spark.sparkContext.addPyFile(zip_path)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to the `text` column; it takes a block of texts and returns a value per text."""
    ship_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for block in iter_text_blocks(texts, block_bytes)]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in a filter.
    text_udf = F.arrow_udf(process_batch, return_type).asNondeterministic()
    return text_udf(F.col("text").cast("string"))


def per_sorted_groups(
    rows: DataFrame,
    key: str,
    order: str,
    process: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group by the integer `key`, sort by `order` and apply `process` to batches of whole groups.

    Each call handles many groups, which is efficient for millions of small ones. The caller is
    responsible for bounding group size.
    """
    ship_package(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            last_group_start = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
            carryover = [batch[last_group_start:]]
            if last_group_start:
                yield process(batch[:last_group_start])
        yield from map(process, carryover)

    partitioned = rows.repartition(
        get_shuffle_partitions(rows), key
    ).sortWithinPartitions(key, order)
    return partitioned.mapInArrow(process_partition, schema)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
