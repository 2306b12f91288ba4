"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from armgauge.sources.storage import OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="armgauge-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create an empty folder in the checkpoint directory that is deleted on application exit."""
    folder = OwnedFolder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/armgauge-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, truncating its lineage.

    Unlike caching, this survives executor loss, and downstream joins are planned with the actual
    data size.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").parquet(folder.location)
    materialized_df = spark.read.schema(df.schema).parquet(folder.location)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    _SCRATCH_SCOPE.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Do not read them afterwards."""
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every DataFrame that the current thread materialized inside the block."""
    token = _SCRATCH_SCOPE.set(materialized_dfs := [])
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        release(*materialized_dfs)
