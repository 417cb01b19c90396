"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import seconds, time_bucket
from forecourt.operators.columns import unique_column_name
from forecourt.operators.skew import find_hot_keys, fits_broadcast
from forecourt.operators.timeline import Timeline, last_non_null, running_min


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with few rows per key: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    A dimension under the session's broadcast threshold is broadcast. A larger one uses a shuffle join,
    in which fact rows with hot keys are salted and only those keys' dimension rows are replicated.
    Hot key detection recomputes the facts, unless ``like`` supplies a cheaper DataFrame with similar keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup cannot keep unmatched dimension rows, as a {how!r} join would."
        )
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    hot_keys = find_hot_keys(facts if like is None else like, on)
    if hot_keys is None:
        return facts.join(dimension, list(on), how)
    # Unlike a random salt, this one is stable across task retries. The partition ID spreads out identical rows.
    salt = F.when(
        hot_keys.contains,
        F.pmod(
            F.hash(F.spark_partition_id(), *_get_hashable_columns(facts)),
            hot_keys.n_pieces,
        ),
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(
            F.lit(0), F.when(hot_keys.contains, hot_keys.n_pieces - 1).otherwise(0)
        )
    )
    salt_col = unique_column_name(facts, "_salt")
    return (
        facts.withColumn(salt_col, salt)
        .join(dimension.withColumn(salt_col, all_salts), [*on, salt_col], how)
        .drop(salt_col)
    )


def _get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns that contain no map or variant type and have unambiguous names."""
    names = [name.lower() for name in df.columns]
    hashable = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in hashable
        if names.count(name.lower()) == 1
    ]


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    time: str,
    tie_break: str,
    fact_id: Sequence[str],
) -> DataFrame:
    """Join each fact to its key's latest version at or before its ``time``. Unmatched facts get nulls.

    Among versions with equal timestamps, the highest ``tie_break`` wins. ``fact_id`` distinguishes facts with
    equal timestamps. Both sides are unioned into one timeline to avoid joining a fact to every version of its key.
    """
    version_cols = [name for name in versions.columns if name not in (*on, time)]
    changes = versions.dropna(subset=[*on, time]).select(
        *on,
        time,
        F.lit(False).alias("_is_fact"),
        F.col(tie_break).alias("_tie"),
        F.struct(*version_cols).alias("_version"),
    )
    merged = facts.withColumn("_is_fact", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    timeline = Timeline.of(merged, on, [time, "_is_fact", "_tie", *fact_id])
    filled = timeline.scan(merged, _known=last_non_null(F.col("_version")))
    return filled.filter("_is_fact").select(*facts.columns, "_known.*")


def min_over_lookback(
    queries: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    time: str,
    lookback_seconds: int,
    value: str,
) -> DataFrame:
    """Add to each query row the minimum ``value`` of its key's events in the lookback window, bounds inclusive.

    Time is split into buckets as long as the lookback. Each window then covers the end of one bucket and
    the start of the next, so two running minimums give the result without a range join to the events.
    """
    query_times = (
        queries.dropna(subset=[*on, time])
        .select(*on, F.col(time).alias("_asked"))
        .distinct()
    )
    # At equal timestamps, a window's start sorts before the events and its end sorts after them.
    window_bounds = query_times.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    (F.col("_asked") - seconds(lookback_seconds)).alias(time),
                    F.lit(-1).alias("_edge"),
                ),
                F.struct(F.col("_asked").alias(time), F.lit(1).alias("_edge")),
            )
        ),
    )
    event_minimums = (
        events.groupBy(*on, time)
        .agg(F.min(value).alias(value))
        .withColumn("_edge", F.lit(0))
    )
    bucket = time_bucket(F.col(time), lookback_seconds)
    merged = window_bounds.unionByName(
        event_minimums, allowMissingColumns=True
    ).withColumn("_span", bucket)
    scanned = Timeline.of(merged, [*on, "_span"], [time, "_edge"]).scan(
        merged,
        _until=running_min(F.col(value)),
        _onward=running_min(F.col(value), backward=True),
    )
    window_minimums = (
        scanned.filter(F.col("_edge") != 0)
        .groupBy(*on, F.col("_asked").alias(time))
        .agg(
            F.min(
                F.when(F.col("_edge") < 0, F.col("_onward")).otherwise(F.col("_until"))
            ).alias(value)
        )
    )
    return lookup(queries, window_minimums, [*on, time], "left")
