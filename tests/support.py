"""Helpers for building small tables and comparing results."""

import json
import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.plans.sql import load_job_sql
from forecourt.schemas import TABLE_SCHEMAS

T1 = "03/04/2025 07:00:00"
T2 = "03/04/2025 08:00:00"
NOON = datetime(2025, 4, 3, 12)
NAN = float("nan")


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            (
                row
                if isinstance(row, dict)
                else dict(zip(arrow_schema.names, row, strict=True))
            )
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark, schema: str, rows):
    """Build a DataFrame, where ``schema`` is a DDL string or the name of an input table."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(folder, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(statement))


def collect_sorted_rows(result, *columns: str) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples. NaN becomes the string 'NaN' so that it compares equal."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    rows = [tuple(map(_normalize_value, row)) for row in zip(*column_values)]

    def sort_key(row):
        exact_values = [
            (type(value).__name__, value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return (
            exact_values,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def _normalize_value(value):
    return (
        repr(value) if isinstance(value, dict) else "NaN" if value != value else value
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding differences in averages."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-11) if both_floats else left == right


def assert_matches_job_sql(result, job: str, data_dir: str) -> None:
    assert_same_rows(result, run_sql(data_dir, load_job_sql(job)))


def station(code, **overrides) -> dict:
    """Build a fully populated station record in the feed response format."""
    return {
        "brandid": "B1",
        "stationid": f"S{code}",
        "brand": "Alpha",
        "code": code,
        "name": f"Alpha {code}",
        "address": f"{code} MAIN ST 2000",
        "location": {"latitude": -33.5, "longitude": 151.25},
        "isAdBlueAvailable": False,
        **overrides,
    }


def price(stationcode, fueltype, amount, lastupdated=T1) -> dict:
    return {
        "stationcode": stationcode,
        "fueltype": fueltype,
        "price": amount,
        "lastupdated": lastupdated,
    }


def response(poll_id, kind, stations=(), prices=(), **overrides) -> dict:
    body = json.dumps({"stations": list(stations), "prices": list(prices)})
    row = {
        "poll_id": poll_id,
        "feed_id": 1,
        "kind": kind,
        "requested_at": NOON,
        "http_status": 200,
        "body": body,
    }
    return {**row, **overrides}


def report(poll_id, pos, *price_fields, received_at=NOON) -> dict:
    return {
        "poll_id": poll_id,
        "pos": pos,
        "received_at": received_at,
        **price(*price_fields),
    }


def message(msg_id, content, topic="fuel/all", received_at=NOON) -> dict:
    payload = (
        content
        if content is None or isinstance(content, bytes)
        else json.dumps(content).encode()
    )
    return {
        "msg_id": msg_id,
        "topic": topic,
        "received_at": received_at,
        "payload": payload,
    }


def parse_strict_json(text):
    """Parse JSON, raising ``ValueError`` on NaN and Infinity literals."""

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
