"""Parsing and serialization of wire records: flat JSON objects holding a price and its station's details."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.json_text import json_boolean, json_number, parse_json_objects
from forecourt.functions.numbers import is_finite
from forecourt.schemas import (
    KEY_COLUMNS,
    RECORD_FIELDS,
    Field,
    column_name,
    sql_type,
    wire_name,
)

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse_wire_records(text: Column, fields: Sequence[Field] = RECORD_FIELDS) -> Column:
    """Parse a JSON string into raw records, or return null if it is malformed. Only ``fields`` are extracted."""
    raw_types = {wire_name(field): raw_type(field) for field in fields} or {
        "_unread": "VARIANT"
    }
    ddl = ", ".join(f"`{name}` {data_type}" for name, data_type in raw_types.items())
    return parse_json_objects(
        text,
        ddl,
        [name for name, data_type in raw_types.items() if data_type == "STRING"],
    )


def raw_type(field: Field) -> str:
    """Return the SQL type used to parse a field. The type accepts any JSON value."""
    return "STRING" if sql_type(field) == "STRING" else "VARIANT"


def cast_to_field_type(value: Column, field: Field) -> Column:
    """Cast a parsed value to the field's type and alias it to the field's column name."""
    if sql_type(field) == "DOUBLE":
        value = json_number(value, allow_quoted=field == "price")
    elif sql_type(field) == "BOOLEAN":
        value = json_boolean(value)
    return value.cast(sql_type(field)).alias(column_name(field))


def extract_wire_field(raw_record: Column, field: Field) -> Column:
    """Extract a field from a raw record, applying its declared type and column name."""
    return cast_to_field_type(raw_record[wire_name(field)], field)


def to_wire_columns(fields: Sequence[Field], keep_nan: bool = False) -> list[Column]:
    """Alias the fields' columns to their wire names. NaN and infinities become null unless ``keep_nan`` is set."""

    def to_wire_value(field: Field) -> Column:
        column = F.col(column_name(field))
        return (
            F.when(is_finite(column), column)
            if sql_type(field) == "DOUBLE" and not keep_nan
            else column
        )

    return [to_wire_value(field).alias(wire_name(field)) for field in fields]


def to_wire_json(
    fields: Sequence[Field] = RECORD_FIELDS, keep_nan: bool = False
) -> Column:
    """Serialize the fields' columns as a JSON object with explicit nulls.

    The output is standard JSON by default. ``keep_nan`` instead writes NaN and infinities in the form that
    ``parse_wire_records`` accepts, for message copies that must round-trip to the same values.
    """
    payload = F.to_json(F.struct(*to_wire_columns(fields, keep_nan)), WRITE_OPTIONS)
    if not keep_nan:
        return payload
    numeric_keys = (
        re.escape(wire_name(field)) for field in fields if sql_type(field) == "DOUBLE"
    )
    numeric_key_pattern = '([{,]"(?:' + "|".join(numeric_keys) + ')":)'
    payload = F.regexp_replace(payload, numeric_key_pattern + '"NaN"', "$1NaN")
    return F.regexp_replace(
        payload, numeric_key_pattern + '"(?<sign>-?)Infinity"', "$1${sign}1e999"
    )


def message_key(key_columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """Build a string key that is equal for two rows if and only if all their key columns are equal."""
    return F.to_json(F.array(*key_columns))
