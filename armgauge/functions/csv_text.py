"""Column expressions for parsing an entire CSV file stored in a string column.

`from_csv` parses a single record with a fixed schema and reads empty fields as null. The catalog
arrives as a whole file with its own header, and empty fields must be distinct from missing ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'


def records(content: Column) -> Column:
    """Split CSV text into records, including the header. Quoted line breaks don't end a record."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD), 1), "")


def fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but otherwise leaving them unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(raw_fields, _unquote_field)


def get_field_by_header(name: str, header: Column, values: Column) -> Column:
    """Return the value of the last column called `name`, or null if the column or value is missing."""
    position_from_end = F.array_position(F.reverse(header), name).cast("int")
    return F.when(
        position_from_end > 0, F.get(values, F.size(header) - position_from_end)
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
