"""Batch and streaming readers for the input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from armgauge.functions.columns import conform_columns
from armgauge.sources import schemas
from armgauge.sources.storage import Folder
from armgauge.sources.warehouse import Table

# Caps the micro-batch size so that a backlog is not processed in one oversized batch.
MAX_BYTES_PER_BATCH = 256 * 1024**3


class Dataset:
    """A folder containing one Parquet file or folder, `<table>.parquet`, per input table.

    Tables are read with the columns declared in `schemas`; missing columns are read as null.
    A warehouse populated by an import can also be used, for the batch inputs it contains.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    @cached_property
    def learners(self) -> DataFrame:
        """One row per learner, read with the table's stored schema."""
        return self._read("learners", schema=None)

    @cached_property
    def logs(self) -> DataFrame:
        """One row per delivered event. IDs may be stored as numbers, and `value` as any type.

        Raises `MissingColumnError` if `learner_id` or `activity_id` is missing.
        """
        raw_logs = self._read("learner_logs", None, imported_as="logs")
        actual = conform_columns(raw_logs, required=schemas.LOG_ID_COLUMNS).schema
        expected = StructType.fromDDL(schemas.LOGS_SCHEMA)
        if actual.names != expected.names:
            fields = [
                actual[field.name] if field.name in actual.names else field
                for field in expected
            ]
            raw_logs = self._read(
                "learner_logs", StructType(fields).toDDL(), imported_as="logs"
            )
        return schemas.conform_logs(raw_logs)

    @cached_property
    def impressions(self) -> DataFrame:
        """One row per recommendation impression; rows with the same ID are duplicates."""
        return self._read("recommendation_impressions", schemas.IMPRESSIONS_SCHEMA)

    @cached_property
    def outcomes(self) -> DataFrame:
        """The catalogue of learning outcomes."""
        return self._read("outcomes", schemas.OUTCOMES_SCHEMA)

    @cached_property
    def app_structure(self) -> DataFrame:
        """The app's nested content, one document per unit."""
        return self._read("app_structure", schemas.APP_STRUCTURE_SCHEMA)

    @cached_property
    def updates(self) -> DataFrame:
        """The learner change feed."""
        return self._read("learner_updates", schemas.LEARNER_UPDATES_SCHEMA)

    @cached_property
    def files(self) -> DataFrame:
        """One row per delivered export file."""
        return self._read("export_files", schemas.FILES_SCHEMA)

    def log_stream(self) -> DataFrame:
        """Read the event log as a stream that picks up new Parquet files."""
        return self._stream("learner_logs", schemas.LOGS_SCHEMA)

    def impression_stream(self) -> DataFrame:
        """Read the impressions as a stream that picks up new Parquet files."""
        return self._stream("recommendation_impressions", schemas.IMPRESSIONS_SCHEMA)

    def file_stream(self) -> DataFrame:
        """Read the delivered export files as a stream."""
        return self._stream("export_files", schemas.FILES_SCHEMA)

    def _read(
        self, name: str, schema: str | None, imported_as: str | None = None
    ) -> DataFrame:
        if self._folder.contains(f"{name}.parquet"):
            return self._spark.read.load(
                self._folder.child(f"{name}.parquet"), "parquet", schema
            )
        table = Table(self._spark, self._folder.child(imported_as or name), schema)
        if not table.exists():
            raise FileNotFoundError(f"no table {name} in {self._folder.location}")
        return table.read()

    def _stream(self, name: str, schema: str) -> DataFrame:
        reader = self._spark.readStream.schema(schema)
        # Use a glob pattern so that the path can be either a single file or a folder.
        pattern = self._folder.child(f"{{{name}.parquet}}")
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(pattern)
