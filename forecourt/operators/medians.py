"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.timeline import Timeline, aggregate_over_key, running_sum
from forecourt.sources.folders import materialize


def describe_groups(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute a column's ``n``, ``least``, ``lower_median``, ``upper_median``, ``mean`` and ``greatest`` per group.

    Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This function
    builds a histogram instead and finds the median from the cumulative counts. Nulls are ignored.
    """
    value = F.col(column)
    count = F.col("count")
    cumulative_count = F.col("passed")
    n = F.col("n")
    histogram = materialize(
        df.filter(value.isNotNull()).groupBy(*group_cols, column).count()
    )
    by_value = Timeline.of(histogram, group_cols, [column])
    ranked = by_value.scan(
        histogram, passed=running_sum(count), n=aggregate_over_key(F.sum, count)
    )
    return ranked.groupBy(*group_cols, "n").agg(
        F.min(value).alias("least"),
        F.min(F.when(2 * cumulative_count >= n, value)).alias("lower_median"),
        F.min(F.when(2 * cumulative_count > n, value)).alias("upper_median"),
        (F.sum(value * count) / n).alias("mean"),
        F.max(value).alias("greatest"),
    )
