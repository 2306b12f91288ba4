"""Load delivered files as `(file_path, content, delivered_at)` rows and validate their format.

A JSON array is not splittable and is accepted or rejected as a whole, so the file is the unit of
parallelism and large exports must be sharded. Rows may come from a folder or an archive table.
"""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armgauge.functions.json_text import (
    is_valid_json,
    object_count,
    starts_with_bracket,
)

# Default file name pattern for each input; `*` is a wildcard.
INPUT_PATTERNS = {
    "learners": "learners*.json",
    "logs": "logs*.json",
    "outcomes": "outcomes.csv",
    "app_structure": "app_structure*.json",
}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read the files in a folder or matching a glob pattern, one row per file."""
    try:
        binary_df = spark.read.format("binaryFile").load(location)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no files at {location}") from None
    files = _decode_binary_files(binary_df)
    # Spark's scan skips zero-byte files, so add them back to detect empty uploads.
    empty_files = (
        _list_input_files(binary_df)
        .select(_decoded_path("uri"))
        .join(files, "file_path", "anti")
    )
    return files.unionByName(
        empty_files.withColumn("content", F.lit("")), allowMissingColumns=True
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df` without transferring the list to Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def read_folder_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the non-empty files arriving in a folder. Move files in only once fully written."""
    return _decode_binary_files(
        spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(location)
    )


def _decode_binary_files(binary_df: DataFrame) -> DataFrame:
    # Invalid UTF-8 results in empty content, so the file is classified as malformed.
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return binary_df.select(
        # Filters on this column, unlike those on `path`, prune files without opening them.
        _decoded_path("_metadata.file_path"),
        F.coalesce(text, F.lit("")).alias("content"),
        F.col("modificationTime").alias("delivered_at"),
    )


def _decoded_path(uri_column: str) -> Column:
    decoded = F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))
    return F.replace(decoded, F.lit(":///"), F.lit(":/")).alias("file_path")


def folder_name() -> Column:
    """Return the parent folder of `file_path` (everything before the last slash)."""
    return F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)


def with_input_name(
    files: DataFrame, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `input_name`, the input whose pattern matches the file name, or null if none does.

    `patterns` overrides the default pattern per input. An existing `input_name` is left unchanged.
    """
    if "input_name" in files.columns:
        return files
    patterns = {**INPUT_PATTERNS, **(patterns or {})}
    matches = [
        F.when(_matches_file_pattern(pattern), name)
        for name, pattern in patterns.items()
    ]
    return files.withColumn("input_name", F.coalesce(*matches))


def _matches_file_pattern(pattern: str) -> Column:
    like_pattern = re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
    return F.substring_index("file_path", "/", -1).like(like_pattern)


def filter_by_inputs(files: DataFrame, *input_names: str) -> DataFrame:
    """Return the files that belong to any of the given inputs."""
    return with_input_name(files).filter(F.col("input_name").isin(*input_names))


def filter_by_folder(archive: DataFrame, folder: str) -> DataFrame:
    """Return the input files directly under `folder` in an archive table, with their `input_name`.

    Each input is a separate union branch whose path prefix filter is pushed down to the Parquet
    scan, so reading the small inputs skips most of the log data.
    """
    branches = (
        archive.filter(
            F.col("file_path").startswith(f"{folder}/{pattern.partition('*')[0]}")
        )
        .filter((folder_name() == folder) & _matches_file_pattern(pattern))
        .withColumn("input_name", F.lit(name))
        for name, pattern in INPUT_PATTERNS.items()
    )
    return reduce(DataFrame.union, branches)


def keep_first_log_file(files: DataFrame) -> DataFrame:
    """Return the first log file by path, along with the files of all other inputs."""
    first_path = filter_by_inputs(files, "logs").agg(F.min("file_path")).first()[0]
    return with_input_name(files).filter(
        (F.col("input_name") != "logs") | (F.col("file_path") == first_path)
    )


def json_content() -> Column:
    """Return the file content, stripping a leading byte order mark (allowed only in log files)."""
    content = F.col("content")
    is_log_with_bom = content.startswith(_BYTE_ORDER_MARK) & (
        F.col("input_name") == "logs"
    )
    return F.when(is_log_with_bom, F.substr(content, F.lit(2))).otherwise(content)


def with_file_status(files: DataFrame) -> DataFrame:
    """Add `input_name`, `status` and `objects` (the object count for JSON of the expected shape).

    The status is `ignored` if the file name matches no input, `malformed` for empty content or
    invalid JSON, `wrong_shape` for JSON that is not an array of objects, and `ok` otherwise. App
    structure files may also contain a single object.
    """
    content = json_content()
    is_single_object = (F.col("input_name") == "app_structure") & starts_with_bracket(
        content, "{"
    )
    num_objects = F.when(~is_single_object, object_count(content)).when(
        is_valid_json(content), 1
    )
    status = (
        F.when(F.col("input_name").isNull(), "ignored")
        .when(F.col("content") == "", "malformed")
        .when((F.col("input_name") == "outcomes") | F.col("objects").isNotNull(), "ok")
        .when(is_valid_json(content), "wrong_shape")
        .otherwise("malformed")
    )
    return (
        with_input_name(files)
        .withColumn("objects", num_objects)
        .withColumn("status", status)
    )


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Return the files whose status is `ok`, with their `input_name`."""
    return (
        with_file_status(files)
        .filter(F.col("status") == "ok")
        .drop("status", "objects")
    )
