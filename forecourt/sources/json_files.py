"""Read and write subscriber state as JSON.

State is written in the ``lines`` layout (JSON Lines, one wire record per line), which allows parallel reads and writes.
Legacy state uses the ``array`` layout (one pretty-printed array per file), so each file is read whole.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecourt.functions.json_text import is_json_object
from forecourt.functions.wire import WRITE_OPTIONS, to_wire_columns, parse_wire_records
from forecourt.operators.columns import with_computed_column
from forecourt.operators.messages import decode_records
from forecourt.operators.timeline import number_rows
from forecourt.schemas import (
    RECORD_FIELDS,
    ExtraField,
    Field,
    column_name,
    resolve_fields,
    sql_type,
    wire_name,
)
from forecourt.sources import folders

LAYOUTS = ("auto", "lines", "array")


class SavedState(NamedTuple):
    """Loaded records, with sort keys ``file_id`` and ``item_pos``, and skipped inputs, with ``path`` and ``reason``."""

    records: DataFrame
    skipped: DataFrame


def save_json_lines(
    rows: DataFrame,
    path: str,
    keep_nan: bool = False,
    extras: Sequence[ExtraField] = (),
) -> DataFrame:
    """Overwrite a directory of JSON Lines files and return the data read back from it.

    To keep the JSON valid, NaN is written as null or, with ``keep_nan``, as the string ``"NaN"``, which loads as NaN.
    """
    folders.check_replaceable(rows.sparkSession, path, "json")
    wire_df = rows.select(
        *to_wire_columns(resolve_fields(rows.columns, extras), keep_nan)
    )
    wire_df.write.mode("overwrite").options(**WRITE_OPTIONS).json(path)
    return read_json_lines(rows.sparkSession, path, rows.schema, extras)


def read_json_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    extras: Sequence[ExtraField] = (),
) -> DataFrame:
    """Read files written by ``save_json_lines``, failing on any malformed line."""
    wire_names = map(wire_name, resolve_fields(schema.names, extras))
    wire_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(wire_names, schema)]
    )
    return (
        spark.read.schema(wire_schema)
        .option("mode", "FAILFAST")
        .json(path)
        .toDF(*schema.names)
    )


def load_saved_state(
    spark: SparkSession,
    path: str,
    layout: str = "auto",
    fields: Sequence[Field] = RECORD_FIELDS,
) -> SavedState:
    """Load state from a file or directory, skipping a missing path and any corrupt files or lines.

    The ``lines`` layout is ordered by the exported ``state_pos``, and the ``array`` layout by file modification time.
    ``auto`` selects ``lines`` if any line has a ``state_pos``.
    """
    if layout not in LAYOUTS:
        raise ValueError(
            f"The layout must be one of {', '.join(LAYOUTS)}, not {layout!r}."
        )
    if not folders.exists(spark, path):
        skipped_df = spark.range(1, numPartitions=1).select(
            F.lit(path).alias("path"), F.lit("missing").alias("reason")
        )
        return SavedState(
            parse_state_records(read_state_files(spark, path).drop("path"), fields),
            skipped_df,
        )
    if layout != "array":
        state = _load_lines(spark, path, fields)
        if (
            layout == "lines"
            or not state.records.filter(F.col("item_pos").isNotNull()).isEmpty()
        ):
            return state
    files = read_state_files(spark, path)
    return SavedState(
        parse_state_records(files.drop("path"), fields),
        find_unreadable_files(files).select("path", "reason"),
    )


def read_state_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``file_id`` (by modification time), ``path`` and ``content``. A missing path yields no rows."""
    if not folders.exists(spark, path):
        return spark.createDataFrame([], "file_id BIGINT, path STRING, content STRING")
    files = number_rows(
        spark.read.format("binaryFile").load(path),
        ["modificationTime", "path"],
        "file_id",
    )
    # Use a placeholder for invalid UTF-8 so the file is reported as corrupt rather than missing.
    content = F.coalesce(
        F.try_validate_utf8(F.col("content").cast("string")),
        F.lit("\N{REPLACEMENT CHARACTER}"),
    )
    return files.select("file_id", "path", content.alias("content"))


def parse_state_records(
    state_files: DataFrame, fields: Sequence[Field] = RECORD_FIELDS
) -> DataFrame:
    """Parse records from state files, skipping files that are missing, empty or corrupt."""
    return decode_records(state_files, "content", fields)


def find_unreadable_files(state_files: DataFrame) -> DataFrame:
    """Return the files that ``parse_state_records`` skips, with a ``reason`` of missing, empty or corrupt."""
    content = F.col("content")
    reason = (
        F.when(content.isNull(), "missing")
        .when(content == "", "empty")
        .otherwise("corrupt")
    )
    return state_files.filter(parse_wire_records(content, ()).isNull()).withColumn(
        "reason", reason
    )


def _load_lines(spark: SparkSession, path: str, fields: Sequence[Field]) -> SavedState:
    line = F.col("value")
    lines = (
        spark.read.text(path)
        .select(line, F.col("_metadata.file_path").alias("path"))
        .filter(F.trim(line) != "")
    )
    ddl = ", ".join(f"`{wire_name(field)}` {sql_type(field)}" for field in fields)
    is_valid = is_json_object(line) & parse_wire_records(line, ()).isNotNull()
    parsed_df = with_computed_column(
        lines, "record", F.when(is_valid, F.from_json(line, f"{ddl}, state_pos BIGINT"))
    )
    record = F.col("record")
    records = parsed_df.filter(record.isNotNull()).select(
        F.lit(0).cast("bigint").alias("file_id"),
        record["state_pos"].alias("item_pos"),
        *(record[wire_name(field)].alias(column_name(field)) for field in fields),
    )
    return SavedState(
        records,
        parsed_df.filter(record.isNull()).select(
            "path", F.lit("corrupt line").alias("reason")
        ),
    )
