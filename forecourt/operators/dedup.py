"""Deduplication to one row per key, using an explicit ordering.

These functions use aggregations rather than windows: each task partially aggregates before the shuffle, so a
hot key costs no more than any other. Null is treated as a regular key value. Ties in the ordering are
broken by the remaining columns, so the result never depends on the partitioning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire last row per key by ``order_by``. Supports streaming in update or complete mode."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire first row per key by ``order_by``. Supports streaming in update or complete mode."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *other_cols)).alias("_chosen")
    )
    return aggregated.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )
