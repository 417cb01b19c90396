r"""Read and write CSV exports, and parse legacy raw exports.

Files have a header and follow RFC 4180. Null is written as ``\N`` to distinguish it from an empty string.
A literal ``\N`` is escaped with an extra backslash, so every value round-trips unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forecourt.functions.numbers import parse_decimal
from forecourt.operators.columns import with_computed_column
from forecourt.schemas import wire_name
from forecourt.sources.folders import check_replaceable, materialize

# The columns of a raw export, in file order.
COMBINED_COLUMNS = (
    "brandid",
    "stationid",
    "brand",
    "code",
    "name",
    "address",
    "isadblueavailable",
    "latitude",
    "longitude",
    "stationcode",
    "fueltype",
    "price",
    "lastupdated",
)

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Multiline CSV is not splittable, so cap the rows per file to keep each read task small.
_ROWS_PER_FILE = 1_000_000

_IN_QUOTES = '(?:[^"]++|"")*+'
_FIELD = f',((?:"{_IN_QUOTES})?[^,]*+)'


def format_header(columns: Sequence[str]) -> str:
    return ",".join(map(wire_name, columns))


def save_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV directory, using wire names in the header, and return the data read back from it."""
    check_replaceable(rows.sparkSession, path, "csv")
    writer = rows.select(*_format_csv_columns(rows, rows.columns)).write.mode(
        "overwrite"
    )
    writer.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(path, header=True)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_csv_per_group(
    rows: DataFrame, groups: DataFrame, path: str, order_by: str, columns: Sequence[str]
) -> None:
    """Overwrite one CSV file per row of ``groups``, leaving other partitions untouched.

    An empty group gets a header-only file. Each group is written by a single task, so use this
    only for groups of bounded size.
    """
    # Write the header as a data row, because Spark creates no file for an empty group.
    headers = groups.select(
        "*",
        F.lit(None).alias("_order"),
        *(F.lit(wire_name(name)).alias(name) for name in columns),
    )
    data_df = rows.select(
        *groups.columns,
        order_by,
        *(col.cast("string") for col in _format_csv_columns(rows, columns)),
    )
    # Opening files dominates the cost, so use a fixed partition count rather than one based on data size.
    output_df = headers.union(data_df).repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *groups.columns
    )
    writer = (
        output_df.sortWithinPartitions(*groups.columns, "_order")
        .drop("_order")
        .write.partitionBy(*groups.columns)
    )
    writer.mode("overwrite").options(**_DIALECT, partitionOverwriteMode="dynamic").csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by this module, failing if a header or value does not match the schema."""
    wire_schema = StructType(
        [StructField(wire_name(field.name), field.dataType) for field in schema]
    )
    reader = spark.read.schema(wire_schema).options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(path, header=True).withColumnsRenamed(
        {wire_name(name): name for name in schema.names}
    )
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {
            name: _replace_if_backslash_prefixed(F.col(name), r"\A\\(\\+N)\z", "$1")
            for name in string_cols
        }
    )


def _format_csv_columns(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    dtypes = dict(rows.dtypes)

    def format_column(name: str) -> Column:
        if dtypes[name] == "string":
            return _replace_if_backslash_prefixed(F.col(name), r"\A(\\+N)\z", r"\\$1")
        # The CSV writer's default format would truncate timestamps to milliseconds.
        return (
            F.col(name).cast("string")
            if dtypes[name] == "timestamp_ntz"
            else F.col(name)
        )

    return [format_column(name).alias(wire_name(name)) for name in columns]


def _replace_if_backslash_prefixed(
    text: Column, pattern: str, replacement: str
) -> Column:
    return F.when(
        text.startswith("\\"), F.regexp_replace(text, pattern, replacement)
    ).otherwise(text)


def parse_combined_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``line_kind`` (``header``, ``row`` or ``broken``) and the parsed, typed columns.

    Unquoted empty fields and invalid numbers or booleans become null.
    Lines are split with a regex because ``from_csv`` misparses some lines truncated inside a quoted field.
    """
    text = F.col("line_text")
    field_array = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1), _unquote
    )
    line_kind = (
        F.when(text == format_header(COMBINED_COLUMNS), "header")
        .when(F.size("_fields") == len(COMBINED_COLUMNS), "row")
        .otherwise("broken")
    )
    fields = {
        name: F.get("_fields", index) for index, name in enumerate(COMBINED_COLUMNS)
    }
    row = F.struct(line_kind.alias("line_kind"), *_typed(fields))
    return (
        with_computed_column(lines, "_fields", field_array)
        .select("*", F.inline(F.array(row)))
        .drop("line_text", "_fields")
    )


def _typed(string_cols: dict[str, Column]) -> list[Column]:
    flag = F.lower(string_cols["isadblueavailable"])
    numeric_cols = {
        name: parse_decimal(string_cols[name])
        for name in ("latitude", "longitude", "price")
    }
    typed_cols = {
        **string_cols,
        **numeric_cols,
        "isadblueavailable": F.when(flag.isin("true", "false"), flag == "true"),
    }
    return [col.alias(name) for name, col in typed_cols.items()]


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, rf'\A"({_IN_QUOTES})"?', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_combined_rows(lines: DataFrame) -> DataFrame:
    """Parse raw export lines into typed rows, dropping headers and malformed lines."""
    return (
        parse_combined_lines(lines)
        .filter(F.col("line_kind") == "row")
        .drop("line_kind")
    )


def read_combined_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw export files under ``path``, returning the same rows as ``parse_combined_rows``.

    Fields may contain line breaks, so each file is read by a single task, which assigns row IDs in file order.
    """
    schema = ", ".join(f"{name} STRING" for name in (*COMBINED_COLUMNS, "damage"))
    # Use a null sentinel that appears in no export, so only unquoted empty fields are read as null.
    reader = spark.read.schema(schema).options(
        escape='"', nullValue="\ufdd0", columnNameOfCorruptRecord="damage"
    )
    raw_df = reader.csv(path, header=True, multiLine=True)
    id_cols = {
        "line_id": F.monotonically_increasing_id(),
        "file_id": F.xxhash64("_metadata.file_path"),
    }
    indexed_df = materialize(raw_df.withColumns(id_cols))
    is_header = F.concat_ws(",", *COMBINED_COLUMNS) == format_header(COMBINED_COLUMNS)
    valid_df = indexed_df.filter(F.col("damage").isNull() & ~is_header)
    return valid_df.select(
        *id_cols, *_typed({name: F.col(name) for name in COMBINED_COLUMNS})
    )
