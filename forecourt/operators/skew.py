"""Skew detection and partition sizing for joins and ordered scans.

Samples and size estimates only affect partitioning. Results never depend on them.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.forecourt.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

TASK_BYTES_SETTING = "spark.forecourt.taskBytes"
DEFAULT_TASK_BYTES = "16m"

# JSON and CSV compress well, so even this small an input is enough parsing work for one task.
TEXT_BYTES_PER_TASK = 128 << 10

_SAMPLES_PER_HOT_KEY = 100
_SAMPLES_PER_RANGE = 30
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_SHUFFLE_BYTES_PER_STORED_BYTE = 4
_TASK_LIMITS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task: a membership predicate, their estimated row count and a split count."""

    contains: Column
    n_rows: int
    n_pieces: int


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, without triggering a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """True if the estimated size is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def repartition_if_small(
    rows: DataFrame, partition_column: str, bytes_per_task: int
) -> DataFrame:
    """Repartition a table with too few input splits to use all cores, before expensive per-row work.

    Larger tables are returned unchanged.
    """
    size_bytes = estimate_size_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(n_cores, size_bytes // bytes_per_task)
    return (
        rows.repartition(target_partitions, partition_column)
        if target_partitions >= 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else rows
    )


def limit_task_size(rows: DataFrame) -> None:
    """Cap partition sizes so that a larger table gets more tasks rather than larger ones.

    Narrow rows take about twenty times their Parquet size in a sort or hash table, which Spark's default of 128 MB
    per task does not account for. Spark only exposes these limits as session-wide settings. They are never
    relaxed, and stay unchanged if the table fits within ``spark.forecourt.taskBytes``.
    """
    conf = rows.sparkSession.conf
    size_bytes = estimate_size_bytes(rows)
    max_task_bytes = _parse_byte_size(conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    if size_bytes <= max_task_bytes:
        return
    for config_key in _TASK_LIMITS:
        if _parse_byte_size(conf.get(config_key)) > max_task_bytes:
            conf.set(config_key, max_task_bytes)
    n_partitions = math.ceil(
        _SHUFFLE_BYTES_PER_STORED_BYTE * size_bytes / max_task_bytes
    )
    if n_partitions > int(conf.get("spark.sql.shuffle.partitions")):
        conf.set("spark.sql.shuffle.partitions", n_partitions)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], distinct: Sequence[str] = ()
) -> HotKeys | None:
    """Find keys whose estimated row count exceeds ``spark.forecourt.hotKeyRows``, or return None.

    Rows with the same key and the same values in the ``distinct`` columns count once. The result is limited to the
    largest keys, at most one per shuffle partition, so any omitted key is no larger than an average partition.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    if distinct:
        sample = _sample_values(rows, [*keys, *distinct], fraction)
        sample_count = F.approx_count_distinct(F.xxhash64(*distinct), rsd=0.15)
    else:
        sample = rows.select(*keys).sample(fraction, seed=0)
        sample_count = F.count("*")
    key_hash = F.xxhash64(*keys)
    key_counts = sample.groupBy(key_hash.alias("digest")).agg(
        (sample_count / fraction).alias("n_rows")
    )
    hot_keys = (
        key_counts.filter(F.col("n_rows") > threshold)
        .orderBy(F.desc("n_rows"))
        .limit(n_partitions)
        .collect()
    )
    if not hot_keys:
        return None
    n_rows = int(sum(key.n_rows for key in hot_keys))
    n_splits = 4 * min(n_partitions, math.ceil(n_rows / threshold))
    return HotKeys(key_hash.isin([key.digest for key in hot_keys]), n_rows, n_splits)


def range_partition_id(
    rows: DataFrame, order_by: Sequence[Column | str], n_rows: int, n_ranges: int
) -> Column:
    """Return an expression that assigns rows to range partitions of roughly equal size, numbered in sort order.

    Boundaries are computed eagerly from a bounded sample, so the expression is deterministic
    across tasks and repeated evaluations.
    """
    sort_key = F.struct(*order_by)
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1))
    stride = max(1, int(n_rows * fraction / n_ranges))
    sample = _sample_values(rows, order_by, fraction).select(sort_key.alias("position"))
    sampled_boundaries = F.filter(
        F.sort_array(F.collect_set("position")),
        lambda _, index: (index > 0) & (index % stride == 0),
    )
    boundaries_json, n_boundaries = (
        sample.agg(sampled_boundaries.alias("picked"))
        .select(F.to_json("picked"), F.size("picked"))
        .first()
    )
    sort_key_type = sample.schema["position"].dataType.simpleString()
    boundaries = F.sort_array(
        F.from_json(F.lit(boundaries_json), f"array<{sort_key_type}>")
    )
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(n_boundaries, 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, offset + step - 1) <= target, offset + step
            ).otherwise(offset)

        return F.aggregate(steps, F.lit(0), advance)

    return F.transform(F.array(sort_key), binary_search)[0]


def _sample_values(
    rows: DataFrame, columns: Sequence[Column | str], fraction: float
) -> DataFrame:
    """Sample rows by hash. Unlike a random sample, this filter can be pushed down below a deduplication."""
    return rows.filter(F.hash(*columns) / 2**32 + 0.5 < fraction)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``16m``, to bytes."""
    match = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())
    if not match:
        raise ValueError(f"{size!r} is not a size.")
    return int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b")
