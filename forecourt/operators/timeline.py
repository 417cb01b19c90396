"""Skew-tolerant ordered scans per key, such as lag, running total and forward fill.

A window function sorts all rows of a key in one task. A ``Timeline`` does the same for non-skewed keys,
but splits each hot key into contiguous segments that are scanned in parallel. Each segment is also
aggregated into one summary row, and these summaries carry state across segment boundaries.
The result is the same as with a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.operators.skew import (
    find_hot_keys,
    range_partition_id,
    get_shuffle_partitions,
)
from forecourt.sources.folders import materialize

_SEGMENT_COLUMN = "_stretch"


@dataclass(frozen=True)
class _WindowFrames:
    """Builds window specs for a given partitioning and sort order."""

    keys: Sequence[str]
    order: Sequence[str]

    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def ordered(self, backward: bool = False) -> WindowSpec:
        return self.whole().orderBy(
            *(F.desc(name) if backward else F.asc(name) for name in self.order)
        )

    def passed(self, backward: bool = False, inclusive: bool = False) -> WindowSpec:
        return self.ordered(backward).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )


@dataclass(frozen=True)
class Scan:
    """Defines one output column of ``Timeline.scan``.

    ``within`` computes it locally within a segment, ``summarise`` aggregates a segment given the rows' sort key,
    ``carry`` aggregates the summaries across segments, and ``combine`` merges the local and carried values.
    """

    within: Callable[[_WindowFrames], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, _WindowFrames], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def last_non_null(
    value: Column, backward: bool = False, inclusive: bool = True
) -> Scan:
    """Forward-fill the last non-null value or, with ``backward``, back-fill the next one."""
    agg_func = F.min_by if backward else F.max_by
    return Scan(
        within=lambda frames: F.last(value, ignorenulls=True).over(
            frames.passed(backward, inclusive)
        ),
        summarise=lambda sort_key: agg_func(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, frames: F.last(summary, ignorenulls=True).over(
            frames.passed(backward)
        ),
    )


def previous_row(*columns: Column | str) -> Scan:
    """Get the previous row's values as a struct, or null for a key's first row."""
    row = F.struct(*columns)
    return replace(
        last_non_null(row), within=lambda frames: F.lag(row).over(frames.ordered())
    )


def next_row(*columns: Column | str) -> Scan:
    """Get the next row's values as a struct, or null for a key's last row."""
    row = F.struct(*columns)
    return replace(
        last_non_null(row, backward=True),
        within=lambda frames: F.lead(row).over(frames.ordered()),
    )


def running_sum(value: Column) -> Scan:
    """Compute the running sum, including the current row. ``value`` must not be null."""
    return _running_aggregate(
        F.sum,
        lambda local, carried: local + F.coalesce(carried, F.lit(0)),
        value,
        False,
        True,
    )


def running_count() -> Scan:
    """Compute the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column, inclusive: bool = True) -> Scan:
    """Compute the running maximum up to the current row."""
    return _running_aggregate(F.max, F.greatest, value, False, inclusive)


def running_min(value: Column, backward: bool = False) -> Scan:
    """Compute the running minimum, including the current row. ``backward`` reverses the scan direction."""
    return _running_aggregate(F.min, F.least, value, backward, True)


def aggregate_over_key(agg_func: Callable[[Column], Column], value: Column) -> Scan:
    """Aggregate a value over all rows of each key with ``F.sum``, ``F.min`` or ``F.max``."""
    return Scan(
        within=lambda frames: agg_func(value).over(frames.whole()),
        summarise=lambda _: agg_func(value),
        carry=lambda summary, frames: agg_func(summary).over(frames.whole()),
        combine=lambda local, carried: F.coalesce(carried, local),
    )


def _running_aggregate(
    agg_func: Callable,
    combine: Callable,
    value: Column,
    backward: bool,
    inclusive: bool,
) -> Scan:
    return Scan(
        within=lambda frames: agg_func(value).over(frames.passed(backward, inclusive)),
        summarise=lambda _: agg_func(value),
        carry=lambda summary, frames: agg_func(summary).over(frames.passed(backward)),
        combine=combine,
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and sorted by ``order``, which should be unique within a key.

    Build one with ``Timeline.of``. Construct it directly only when the data is known to have no hot keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None = None
    stretch: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Detect hot keys in ``df`` and compute their segment boundaries.

        The result can scan any DataFrame with these columns, so pass the cheapest one with a similar
        distribution, such as the input before filtering and deduplication.
        """
        hot_keys = find_hot_keys(df, keys, distinct=order_by)
        if hot_keys is None:
            return cls(keys, order_by)
        range_columns = [F.xxhash64(*keys).alias("_key"), *order_by]
        segment_id = range_partition_id(
            df.filter(hot_keys.contains),
            range_columns,
            hot_keys.n_rows,
            hot_keys.n_pieces,
        )
        return cls(
            keys, order_by, hot_keys.contains, F.when(hot_keys.contains, segment_id)
        )

    def chain(
        self, df: DataFrame, *steps: Callable[["Timeline", DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply scan steps in sequence, passing each the timeline to use and the previous step's output.

        ``df`` is computed once. Non-skewed keys use plain windows that share one shuffle. Hot keys are
        processed separately and materialized before each step to avoid recomputing earlier steps.
        """
        if self.stretch is None:
            for step in steps:
                df = step(self, df)
            return df
        df = materialize(df)
        hot_rows = df.filter(self.is_hot).withColumn(_SEGMENT_COLUMN, self.stretch)
        for step in steps:
            hot_rows = step(self, materialize(hot_rows))
        return (
            Timeline(self.keys, self.order)
            .chain(df.filter(~self.is_hot), *steps)
            .unionByName(hot_rows.drop(_SEGMENT_COLUMN))
        )

    def scan(self, df: DataFrame, /, **scans: Scan) -> DataFrame:
        """Add one column per named scan. With hot keys this reads ``df`` twice, so use ``chain`` for consecutive scans."""
        if self.stretch is None:
            frames = _WindowFrames(self.keys, self.order)
            return df.withColumns(
                {name: scan.within(frames) for name, scan in scans.items()}
            )
        if _SEGMENT_COLUMN not in df.columns:
            return self.scan(
                df.withColumn(_SEGMENT_COLUMN, self.stretch), **scans
            ).drop(_SEGMENT_COLUMN)

        segment_keys = [*self.keys, _SEGMENT_COLUMN]
        summaries = (
            scan.summarise(F.struct(*self.order)).alias(name)
            for name, scan in scans.items()
        )
        summary_frames = _WindowFrames(self.keys, [_SEGMENT_COLUMN])
        carry_struct = F.struct(
            *(
                scan.carry(F.col(name), summary_frames).alias(name)
                for name, scan in scans.items()
            )
        )
        join_key = F.when(F.col(_SEGMENT_COLUMN).isNotNull(), F.struct(*segment_keys))
        carry_lookup = (
            df.filter(self.is_hot)
            .groupBy(*segment_keys)
            .agg(*summaries)
            .select(join_key, carry_struct)
        )
        # Safe to broadcast: one row per hot key and per boundary, a small multiple of the shuffle partition count.
        joined = df.join(
            F.broadcast(carry_lookup.toDF("_piece", "_carried")),
            join_key == F.col("_piece"),
            "left",
        )
        local_frames = _WindowFrames(segment_keys, self.order)
        columns = {
            name: scan.combine(scan.within(local_frames), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        return joined.withColumns(columns).drop("_piece", "_carried")

    def runs(
        self, df: DataFrame, equal_in: Sequence[str], marks: Sequence[str]
    ) -> DataFrame:
        """Collapse consecutive rows with the same ``equal_in`` values, keeping the last row of each run.

        Adds ``run_no``, ``run_length``, and structs of the ``marks`` columns from the run's first row (``run_start``)
        and from the next run's first row (``next_start``, null for a key's last run).
        """
        run_value = F.struct(*equal_in)
        marker = F.struct(*marks).alias("mark")

        def find_run_ends(timeline: Timeline, df: DataFrame) -> DataFrame:
            numbered = timeline.scan(
                df,
                _row_no=running_count(),
                _first=running_min(F.struct(*self.order, marker)),
                _next=next_row(run_value.alias("value"), marker),
            )
            return numbered.filter(
                ~F.col("_next.value").eqNullSafe(run_value)
            ).withColumn("next_start", F.col("_next.mark"))

        def number_runs(timeline: Timeline, run_ends: DataFrame) -> DataFrame:
            return timeline.scan(
                run_ends,
                run_no=running_count(),
                _before=previous_row("_row_no", "next_start"),
            )

        return (
            self.chain(df, find_run_ends, number_runs)
            .withColumn("run_start", F.coalesce("_before.next_start", "_first.mark"))
            .withColumn(
                "run_length", F.col("_row_no") - F.coalesce("_before._row_no", F.lit(0))
            )
            .drop("_row_no", "_first", "_next", "_before")
        )


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, total: str | None = None
) -> DataFrame:
    """Add a global 1-based row number in column ``name`` and, optionally, the row count in column ``total``.

    ``order_by`` must be unique. Range partitions are numbered in parallel, each offset by the row count of
    the preceding ones. ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    n_rows = df.count()
    segment_id = range_partition_id(
        df, order_by, n_rows, 4 * get_shuffle_partitions(df.sparkSession)
    )
    segmented = df.withColumn(_SEGMENT_COLUMN, segment_id)
    segment_counts = dict(segmented.groupBy(_SEGMENT_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (
                segment_counts.get(index, 0)
                for index in range(max(segment_counts, default=0))
            ),
            initial=0,
        )
    )
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col(_SEGMENT_COLUMN)]
    numbered = segmented.withColumn(
        name,
        offset
        + F.row_number().over(_WindowFrames([_SEGMENT_COLUMN], order_by).ordered()),
    )
    return (
        numbered.withColumn(total, F.lit(n_rows).cast("bigint")) if total else numbered
    ).drop(_SEGMENT_COLUMN)
