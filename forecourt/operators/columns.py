"""Column helpers for flattening structs, casting keys and evaluating expensive expressions only once."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it, which would
    repeat a parse several times. The optimizer cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively replace struct columns with their leaf fields, named ``parent<separator>child``."""

    def iter_leaves(column: Column, name: str, data_type) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield column.alias(name)
            return
        for field in data_type:
            yield from iter_leaves(
                column[field.name], f"{name}{separator}{field.name}", field.dataType
            )

    return df.select(
        *(
            leaf
            for field in df.schema
            for leaf in iter_leaves(
                F.col(f"`{field.name}`"), field.name, field.dataType
            )
        )
    )


def expand_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Copy the fields of a struct column to top-level columns, keeping the struct."""
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    )


def cast_keys_to_string(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cast key columns to strings, so that a join cannot coerce '007' and 7 to the same number."""
    return df.withColumns({name: F.col(name).cast("string") for name in keys})
