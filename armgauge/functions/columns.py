"""Helpers for conforming schemaless source data to an expected schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from armgauge.functions.json_text import whole_number


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def conform_columns(
    df: DataFrame,
    required: Sequence[str] = (),
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Validate that required columns exist and add missing optional columns with their defaults."""
    existing_columns = df.columns
    missing = [name for name in required if name not in existing_columns]
    if missing:
        raise MissingColumnError(f"missing required column: {', '.join(missing)}")
    default_columns = {
        name: F.lit(value)
        for name, value in (defaults or {}).items()
        if name not in existing_columns
    }
    return df.withColumns(default_columns) if default_columns else df


def normalize_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Cast join keys to string so that `17` matches `"17"`, skipping missing columns."""
    casts = {
        name: F.col(name).cast("string")
        for name, data_type in df.dtypes
        if name in key_columns and data_type != "string"
    }
    return df.withColumns(casts) if casts else df


def as_json_text(df: DataFrame, column_name: str) -> Column:
    """Return a column as JSON text, serializing variant and nested types and casting the rest."""
    if isinstance(
        df.schema[column_name].dataType, (VariantType, StructType, ArrayType, MapType)
    ):
        return F.to_json(column_name)
    return F.col(column_name).cast("string")


def coerce_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce loosely typed columns to integers, skipping missing columns."""
    existing_columns = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: whole_number(as_json_text(df, name)) for name in existing_columns}
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )
