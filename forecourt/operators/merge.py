"""Upserts and change detection.

The latest row is determined by arrival order, even if its event time is older. A price has changed if its amount
or its ``lastupdated`` string differs. NaN counts as null and comparisons are null-safe, so replays are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import nan_to_null
from forecourt.operators.dedup import keep_latest
from forecourt.operators.timeline import Timeline, last_non_null
from forecourt.schemas import VALUE_COLUMNS

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"


def nullify_nan_prices(df: DataFrame) -> DataFrame:
    return df.withColumn("price", nan_to_null(F.col("price")))


def append(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union both DataFrames by column name and add an ``is_new`` flag. Missing columns are filled with null."""
    return old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def upsert(
    state: DataFrame, delta: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's latest ``delta`` row by ``order_by``, falling back to ``state``. Keys are never deleted."""
    return keep_latest(append(state, delta), keys, ["is_new", *order_by]).drop("is_new")


def diff_states(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two states that have one row per key.

    Returns every key with its ``op`` and ``old_price``, ``old_lastupdated``, ``new_price`` and
    ``new_lastupdated``, which are null on the side where the key is missing.
    """
    joined = old.select(*keys, _price_struct().alias("old")).join(
        new.select(*keys, _price_struct().alias("new")), list(keys), "full"
    )
    value_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in VALUE_COLUMNS
    ]
    return joined.select(
        *keys, _classify_change(F.col("old"), F.col("new")).alias("op"), *value_cols
    )


def detect_changes(
    state: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    include_inserts: bool = False,
) -> DataFrame:
    """Return each key's latest ``delta`` row if it changes the price in ``state``, with ``op`` and the old values."""
    joined = keep_latest(delta, keys, order_by).join(
        state.select(*keys, _price_struct().alias("_old")), list(keys), "left"
    )
    return _with_change_columns(joined).filter(
        F.col("op").isin([UPDATE, INSERT] if include_inserts else [UPDATE])
    )


def track_changes(
    df: DataFrame,
    timeline: Timeline,
    counts: Column | None = None,
    era: Column | None = None,
) -> DataFrame:
    """Compare each row with the previous row for its key, adding ``op``, ``old_price`` and ``old_lastupdated``.

    This replays any number of polls in one pass. To resume from a state, include its rows in ``df``. Rows where
    ``counts`` is false do not update the state, and a key's state resets whenever ``era`` changes.
    """
    counts, era = (
        F.lit(True) if column is None else column for column in (counts, era)
    )
    state_update = F.when(
        counts, F.struct(era.alias("era"), _price_struct().alias("quote"))
    )
    scanned = timeline.scan(df, _previous=last_non_null(state_update, inclusive=False))
    old = F.when(F.col("_previous.era") == era, F.col("_previous.quote"))
    return _with_change_columns(scanned.withColumn("_old", old).drop("_previous"))


def _price_struct() -> Column:
    return F.struct(nan_to_null(F.col("price")).alias("price"), "lastupdated")


def _classify_change(old: Column, new: Column) -> Column:
    return (
        F.when(old.isNull(), INSERT)
        .when(new.isNull(), DELETE)
        .when(old != new, UPDATE)
        .otherwise(UNCHANGED)
    )


def _with_change_columns(df: DataFrame) -> DataFrame:
    old = F.col("_old")
    columns = {
        "op": _classify_change(old, _price_struct()),
        **{f"old_{name}": old[name] for name in VALUE_COLUMNS},
    }
    return df.withColumns(columns).drop("_old")
