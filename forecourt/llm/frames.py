"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.columns import unique_column_name, with_computed_column
from forecourt.operators.joins import lookup
from forecourt.sources.folders import materialize

# monotonically_increasing_id stores the row number in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33

Outputs = Callable[[Column], Mapping[str, Column]]


def null_safe_key(value: Column) -> Column:
    """Wrap a value in a struct so that nulls match when it is used as a join key."""
    return F.struct(value.alias("value"))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts documents by id, nulls last, and distinguishes different texts with the same id."""
    return F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def with_derived_columns(df: DataFrame, expr: Column, outputs: Outputs) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns that ``outputs`` derives from it."""
    temp_col = unique_column_name(df, "derived")
    return (
        with_computed_column(df, temp_col, expr)
        .withColumns(dict(outputs(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    outputs: Outputs,
    join_fn: Callable = lookup,
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``outputs`` derives from the matched row (null if unmatched).

    The first column of ``lookup_df`` is the join key and must be unique.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "match")
    packed_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(key_col),
        F.struct(*lookup_df.columns[1:]).alias(match_col),
    )
    return (
        join_fn(df.withColumn(key_col, key), packed_df, [key_col], "left")
        .withColumns(dict(outputs(F.col(match_col))))
        .drop(key_col, match_col)
    )


def join_unsorted(
    texts: DataFrame, narrow: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow table that scales with them, using a shuffle hash join.

    Only the narrow side is held in memory, and the text rows are never sorted.
    """
    return texts.join(narrow.hint("shuffle_hash"), on, how)


def with_monotonic_id(
    df: DataFrame, order_by: list[Column | str], id_col: str
) -> DataFrame:
    """Add increasing, non-consecutive ids using a distributed sort. The result is materialized to keep them stable."""
    return materialize(
        df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    )


def with_row_index(
    df: DataFrame, order_by: list[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive zero-based index using a distributed sort. Collects one count per partition to the driver."""
    df = with_monotonic_id(df, order_by, index_col)
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return df.withColumn(
        index_col,
        F.get(long_array(offsets), partition_id) + F.col(index_col) % (1 << _ROW_BITS),
    )
