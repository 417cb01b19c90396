"""Column names and schemas shared by all jobs. Schemas are never inferred, so a code like '007' stays a string."""

from collections.abc import Sequence
from dataclasses import dataclass

TOPIC = "fuel/all"
SNAPSHOT = "snapshot"
DELTA = "delta"

KEY_COLUMNS = ("stationcode", "fueltype")
VALUE_COLUMNS = ("price", "lastupdated")
PRICE_FIELDS = (*KEY_COLUMNS, *VALUE_COLUMNS)
STATION_DETAILS = (
    "brandid",
    "stationid",
    "brand",
    "name",
    "address",
    "isadblueavailable",
    "latitude",
    "longitude",
)
RECORD_FIELDS = (*STATION_DETAILS, *PRICE_FIELDS)

# The order in which reports arrived: by poll, then by position in the poll.
ARRIVAL_ORDER = ("poll_id", "pos")

# Columns that are serialized under a different name in JSON and CSV.
WIRE_NAMES = {
    "isadblueavailable": "isAdBlueAvailable",
    "latitude": "location.latitude",
    "longitude": "location.longitude",
}

PRICE_SCHEMA = "stationcode STRING, fueltype STRING, price DOUBLE, lastupdated STRING"
STATION_DETAILS_SCHEMA = (
    "brandid STRING, stationid STRING, brand STRING, name STRING, address STRING, "
    "isadblueavailable BOOLEAN, latitude DOUBLE, longitude DOUBLE"
)
RECORD_SCHEMA = f"{STATION_DETAILS_SCHEMA}, {PRICE_SCHEMA}"

TABLE_SCHEMAS = {
    "feed_responses": (
        "poll_id BIGINT, feed_id BIGINT, kind STRING, requested_at TIMESTAMP_NTZ, "
        "http_status INT, error_text STRING, body STRING"
    ),
    "price_reports": f"poll_id BIGINT, pos BIGINT, received_at TIMESTAMP_NTZ, {PRICE_SCHEMA}",
    "station_records": (
        "record_id BIGINT, received_at TIMESTAMP_NTZ, brandid STRING, stationid STRING, brand STRING, "
        "code STRING, name STRING, address STRING, location STRUCT<latitude: DOUBLE, longitude: DOUBLE>, "
        "isadblueavailable BOOLEAN"
    ),
    "topic_messages": "msg_id BIGINT, topic STRING, received_at TIMESTAMP_NTZ, payload BINARY",
    "saved_prices": f"row_id BIGINT, {RECORD_SCHEMA}",
    "combined_lines": "line_id BIGINT, file_id BIGINT, line_text STRING",
    "state_files": "file_id BIGINT, content STRING",
}


@dataclass(frozen=True)
class ExtraField:
    """An additional field from the feed's ``stations`` or ``prices`` to pass through with each record.

    ``path`` is its dot-separated path in a response, and also its flattened name in messages and JSON files.
    Cleaning and change detection ignore the field.
    """

    section: str
    path: str
    sql_type: str = "STRING"

    def __post_init__(self):
        if self.section not in ("stations", "prices") or self.sql_type not in (
            "STRING",
            "DOUBLE",
            "BOOLEAN",
        ):
            raise ValueError(
                "An extra field belongs to stations or prices, and is a STRING, DOUBLE or BOOLEAN."
            )
        if not self.column.isidentifier() or self.column.lower() in (
            "code",
            *RECORD_FIELDS,
        ):
            raise ValueError(f"{self.path!r} is a standard field, or not a plain name.")

    @property
    def column(self) -> str:
        return self.path.replace(".", "_")


# A standard column name or an extra field definition.
Field = str | ExtraField

_TYPES = dict(entry.split() for entry in RECORD_SCHEMA.split(", "))


def column_name(field: Field) -> str:
    return field if isinstance(field, str) else field.column


def wire_name(field: Field) -> str:
    """Return the field's serialized name in JSON and CSV."""
    return WIRE_NAMES.get(field, field) if isinstance(field, str) else field.path


def sql_type(field: Field) -> str:
    return _TYPES.get(field, "STRING") if isinstance(field, str) else field.sql_type


def build_schema(fields: Sequence[Field]) -> str:
    return ", ".join(f"{column_name(field)} {sql_type(field)}" for field in fields)


def resolve_fields(columns: Sequence[str], extras: Sequence[ExtraField]) -> list[Field]:
    """Replace extra column names with their ``ExtraField`` definitions, leaving other names unchanged."""
    extras_by_column = {extra.column: extra for extra in extras}
    return [extras_by_column.get(name, name) for name in columns]
