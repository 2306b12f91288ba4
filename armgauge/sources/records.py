"""Parse readable export files into typed records.

Each record keeps its lineage (`file_path`, `delivered_at`, `record_no`) and any fields outside the
declared schema. IDs are read as strings to avoid precision loss. Loosely typed fields are stored
as JSON text, so `1`, `"1"` and `true` remain distinguishable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armgauge.functions import csv_text
from armgauge.functions.json_text import (
    STRICT_JSON,
    starts_with_bracket,
    to_json_string,
)
from armgauge.functions.times import iso_instant
from armgauge.sources import schemas
from armgauge.sources.files import json_content, filter_by_inputs
from armgauge.terms import GROUP_COLUMN

LINEAGE_COLUMNS = ("file_path", "delivered_at", "record_no")


def parse_json_records(files: DataFrame, text_fields: Sequence[str] = ()) -> DataFrame:
    """Return one row per JSON object, with a `document` variant and `text_fields` in struct `text`.

    The variant preserves value types but loses precision on very long numbers; the string fields
    preserve every digit but not the type.
    """
    # Use the last value of a duplicate key instead of failing to parse the file.
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    content = json_content()
    wrapped = F.concat(F.lit("["), content, F.lit("]"))
    json_array = F.when(starts_with_bracket(content, "["), content).otherwise(wrapped)
    arrays = [F.from_json(json_array, "array<variant>", STRICT_JSON).alias("document")]
    if text_fields:
        ddl = ", ".join(f"{name} string" for name in text_fields)
        arrays.append(
            F.from_json(content, f"array<struct<{ddl}>>", STRICT_JSON).alias("text")
        )
    # Raise explicitly, or an unparseable file would silently produce no records.
    parse_error = F.raise_error(F.concat(F.lit("cannot parse "), "file_path"))
    parsed = F.coalesce(F.arrays_zip(*arrays), parse_error)
    exploded = F.posexplode(parsed).alias("record_no", "record")
    return files.select("*", exploded).select(
        "input_name", *LINEAGE_COLUMNS, "record.*"
    )


def document_fields() -> Column:
    """Return the top-level fields of `document` as a map from name to variant."""
    return F.col("document").cast("map<string, variant>")


def _text_field(name: str) -> Column:
    return F.col("text")[name].alias(name)


def _typed_field(name: str, data_type: str) -> Column:
    return F.try_variant_get("document", f"$.{name}", data_type).alias(name)


def _json_text_field(name: str) -> Column:
    text = F.col("text")[name]
    is_string = F.schema_of_variant(_typed_field(name, "variant")) == "STRING"
    return (
        F.when(text.isNull(), None)
        .when(is_string, to_json_string(text))
        # A number that overflows a double is read as a quoted "Infinity" or "-Infinity".
        .when(text == '"Infinity"', "1e999")
        .when(text == '"-Infinity"', "-1e999")
        .otherwise(text)
        .alias(name)
    )


def learner_records(files: DataFrame) -> DataFrame:
    """Parse the learner files; `document` holds the full record as JSON text."""
    fields = (
        "_id",
        GROUP_COLUMN,
        "selected",
        "launch_count",
        "created_at",
        "locale",
        "goal",
    )
    return parse_json_records(filter_by_inputs(files, "learners"), fields).select(
        _text_field("_id"),
        _text_field(GROUP_COLUMN),
        _json_text_field("selected"),
        _json_text_field("launch_count"),
        iso_instant(F.col("text.created_at")).alias("created_at"),
        _text_field("locale"),
        _typed_field("device", schemas.DEVICE_TYPE),
        _text_field("goal"),
        F.to_json("document").alias("document"),
        *LINEAGE_COLUMNS,
    )


def log_records(files: DataFrame) -> DataFrame:
    """Parse the log files, using each file's delivery time as `received_at`.

    Logs are too large to store twice, so `other_fields` holds only the undeclared fields.
    """
    fields = ("log_id", "learner_id", "activity_id", "value", "event_time")
    extra_fields = F.map_filter(document_fields(), lambda name, _: ~name.isin(*fields))
    return parse_json_records(filter_by_inputs(files, "logs"), fields).select(
        F.col("text.log_id").try_cast("long").alias("log_id"),
        _text_field("learner_id"),
        _text_field("activity_id"),
        _json_text_field("value"),
        iso_instant(F.col("text.event_time")).alias("event_time"),
        F.col("delivered_at").alias("received_at"),
        F.transform_values(extra_fields, lambda _, value: F.to_json(value)).alias(
            "other_fields"
        ),
        "file_path",
        "record_no",
    )


def unit_records(files: DataFrame) -> DataFrame:
    """Parse the app structure files; `document` holds the full unit as JSON text."""
    return parse_json_records(
        filter_by_inputs(files, "app_structure"), ("unit_id", "title")
    ).select(
        _text_field("unit_id"),
        _text_field("title"),
        _typed_field("unit_order", "int"),
        _typed_field("topics", schemas.TOPICS_TYPE),
        F.to_json("document").alias("document"),
        *LINEAGE_COLUMNS,
    )


def outcome_records(files: DataFrame) -> DataFrame:
    """Parse the catalogue CSV into string columns; `other_fields` holds undeclared columns."""
    lines = csv_text.records(F.col("content"))
    header, values = F.col("header"), F.col("values")
    rows = (
        filter_by_inputs(files, "outcomes")
        .withColumn("header", csv_text.fields(F.get(lines, 0)))
        .select("*", F.posexplode(lines).alias("line_no", "line"))
        .filter(F.col("line_no") > 0)
        .withColumns(
            {
                "record_no": F.col("line_no") - 1,
                "values": csv_text.fields(F.col("line")),
            }
        )
    )
    pairs = F.arrays_zip(header.alias("heading"), values.alias("value"))
    extra_fields = F.filter(
        pairs, lambda field: ~field["heading"].isin(*schemas.OUTCOME_HEADERS)
    )
    return rows.select(
        *(
            csv_text.get_field_by_header(header_name, header, values).alias(column)
            for header_name, column in schemas.OUTCOME_HEADERS.items()
        ),
        extra_fields.alias("other_fields"),
        *LINEAGE_COLUMNS,
    )
