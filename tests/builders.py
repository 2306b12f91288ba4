"""Helpers for building small test inputs. All rows and files in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from armgauge.sources import schemas

# A Monday.
START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)

TABLE_SCHEMAS = {
    "learners": schemas.LEARNERS_SCHEMA,
    "learner_logs": schemas.LOGS_SCHEMA,
    "learner_updates": schemas.LEARNER_UPDATES_SCHEMA,
    "recommendation_impressions": schemas.IMPRESSIONS_SCHEMA,
    "outcomes": schemas.OUTCOMES_SCHEMA,
    "app_structure": schemas.APP_STRUCTURE_SCHEMA,
    "export_files": schemas.FILES_SCHEMA,
}


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


@cache
def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_arrow_table(ddl: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing fields default to null."""
    schema = _ddl_to_arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def append_rows(data_dir: Path, table_name: str, rows: Iterable) -> None:
    """Append rows to a table in the dataset as one new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table_name], rows), table_dir / file_name
    )


def write_dataset(data_dir: Path, **tables: Iterable) -> str:
    for table_name in TABLE_SCHEMAS:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_file_rows(contents: Mapping[str, object]) -> list[tuple]:
    """Build one row per file, serializing non-string contents as JSON."""
    return [
        (path, content if isinstance(content, str) else json.dumps(content), START_TIME)
        for path, content in contents.items()
    ]


def files(spark: SparkSession, contents: Mapping[str, object]) -> DataFrame:
    return make_df(spark, schemas.FILES_SCHEMA, make_file_rows(contents))


def write_files(output_dir: Path, contents: Mapping[str, object]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_name, content, _ in make_file_rows(contents):
        (output_dir / file_name).write_bytes(content.encode())
    return str(output_dir)


def make_event(
    learner_id, activity_id, value=None, time=START_TIME, log_id=1, received=None
) -> tuple:
    return (
        log_id,
        learner_id,
        activity_id,
        value,
        time,
        received or time or START_TIME,
    )
