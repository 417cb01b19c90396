"""Strict JSON parsing and serialization.

``from_json`` alone is too permissive for a feed: it ignores trailing content after the first value, and it
treats a type mismatch like a corrupt record. Here a document is either complete with the expected structure,
or malformed. Fields whose type may drift are declared ``VARIANT`` and cast individually afterwards,
so that an invalid price nulls only that field. Whether a document parses therefore never
depends on which fields are selected.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import parse_decimal

_READ_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"}
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_REFORMATTED_NUMBER_PATTERN = (
    r"NaN|-0|-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in a ``VARIANT``, keeping the last value as Spark does for other types.

    Spark would otherwise reject the whole document. This can only be configured at the session level.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_object(text: Column) -> Column:
    """Return true if the text starts like a JSON object, without validating the rest."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def parse_json_objects(
    text: Column, fields_ddl: str, string_fields: Sequence[str] = ()
) -> Column:
    """Parse a JSON object or an array of objects into an array of structs; return null for anything else.

    ``fields_ddl`` is the object schema. Unquoted ``NaN`` is accepted as a number. Numbers in ``string_fields``
    keep their original formatting. With ``VARIANT`` fields, call ``allow_duplicate_json_keys`` first.
    """
    is_single_object = is_json_object(text)
    # Append the text's own hash as a sentinel, since the text cannot contain it. The sentinel is parsed
    # as the second element only if the text was exactly one complete value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.when(is_single_object, '{"parts":[[').otherwise('{"parts":['),
        _quote_numbers(text, string_fields),
        F.when(is_single_object, '],[{"_seal":"').otherwise(',[{"_seal":"'),
        sentinel,
        F.lit('"}]]}'),
    )
    parsed = F.from_json(
        wrapped_json,
        f"parts ARRAY<ARRAY<STRUCT<{fields_ddl}, _seal STRING>>>, damage STRING",
        _READ_OPTIONS,
    )

    def extract_objects(document: Column) -> Column:
        objects = F.get(document["parts"], 0)
        is_valid = document["damage"].isNull() & (
            F.get(F.get(document["parts"], 1), 0)["_seal"] == sentinel
        )
        return F.when(
            is_valid
            & (~is_single_object | (F.size(objects) == 1))
            & ~has_null_element(objects),
            objects,
        )

    return F.when(
        ~_has_bare_infinity(text), F.transform(F.array(parsed), extract_objects)[0]
    )


def _quote_numbers(text: Column, field_names: Sequence[str]) -> Column:
    """Quote numbers in the given fields that the parser would otherwise reformat, e.g. 1.50 to 1.5.

    Both quotes around the field name must be unescaped, so the pattern cannot match inside a string.
    """
    if not field_names:
        return text
    key_pattern = rf'"(?<!\\")(?:{"|".join(map(re.escape, field_names))})"\s*+:\s*+'
    return F.regexp_replace(
        text, rf"({key_pattern})({_REFORMATTED_NUMBER_PATTERN})(?=\s*+[,}}])", '$1"$2"'
    )


def has_null_element(array: Column) -> Column:
    return F.coalesce(F.exists(array, lambda element: element.isNull()), F.lit(False))


def _has_bare_infinity(text: Column) -> Column:
    """Detect unquoted ``Infinity`` and ``+INF``, which Spark accepts along with ``NaN`` but the feed disallows."""
    may_have_infinity = text.contains("Infinity") | text.contains("INF")
    return may_have_infinity & F.regexp_replace(text, _STRING_LITERAL, "").contains("I")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    type_map = F.create_map(
        *(F.lit(name) for pair in type_names.items() for name in pair)
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.when(
        value.isNotNull(),
        F.coalesce(F.try_element_at(type_map, sql_type), F.lit("number")),
    )


def json_number(value: Column, allow_quoted: bool = False) -> Column:
    """Cast a variant to double if it is a number or, with ``allow_quoted``, a quoted decimal number."""
    number = F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
    return (
        number.otherwise(parse_decimal(value.try_cast("string")))
        if allow_quoted
        else number
    )


def json_boolean(value: Column) -> Column:
    """Cast a variant to boolean if it is ``true`` or ``false``."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_member(value: Column, name: str) -> Column:
    """Extract a field from a variant; return null if it is missing or the variant is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def json_array(items: Column) -> Column:
    """Join an array of serialized JSON values into a single JSON array string."""
    return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
