"""Sharding by consistent hashing with virtual nodes and bounded loads, using only built-in expressions.

Rows are assigned in ring order, each to the first virtual node clockwise whose shard has spare capacity.
All rows in an arc of the ring probe the same nodes, so the assignment is computed from per-arc row counts.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind, count_leading
from forecourt.llm.frames import long_array
from forecourt.operators.columns import unique_column_name
from forecourt.sources.folders import materialize

# For row numbering, an arc is salted into stripes if it exceeds this row count or this multiple of the mean arc size.
_MAX_STRIPE_ROWS = 200_000
_ARCS_PER_STRIPE = 8


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    row_id: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Without ``slack``, shard sizes differ by at most one row. With it, a shard holds up to ``1 + slack`` times the
    average, and fewer rows move when shards or rows are added. Rows with the same ``key`` hash to the same ring
    position, so they share a shard unless it reaches capacity partway through them. Skewed arcs are salted by
    ``row_id`` to spread them across tasks.

    Null is treated as a regular key. Rows with the same key and id get adjacent positions in arbitrary order;
    otherwise the result is independent of the partitioning. ``df`` is read twice and must be deterministic.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "A ring needs at least one shard and virtual node, and slack must not be negative."
        )
    node_positions, node_shards = zip(
        *build_hash_ring(df.sparkSession, n_shards, virtual_nodes, seed)
    )
    position = ring_position(F.col(key), seed)
    salt = F.xxhash64(row_id)
    arc = _bisect_right(node_positions, position) % len(node_positions)

    hashed = materialize(df.select(arc.alias("arc"), salt.alias("draw")))
    arc_sizes = _compute_histogram(hashed, F.col("arc"), len(node_positions))
    n_rows = sum(arc_sizes)
    rows_per_stripe = min(
        _MAX_STRIPE_ROWS, _ARCS_PER_STRIPE * (n_rows // len(node_positions) + 1)
    )
    n_stripes = [size // rows_per_stripe + 1 for size in arc_sizes]

    def get_stripe_id(arc: Column, salt: Column) -> Column:
        first_stripe = F.get(long_array(accumulate(n_stripes, initial=0)), arc)
        return (first_stripe + F.pmod(salt, F.get(long_array(n_stripes), arc))).cast(
            "int"
        )

    stripe_sizes = _compute_histogram(
        hashed, get_stripe_id(F.col("arc"), F.col("draw")), sum(n_stripes)
    )
    runs = list(
        _assign_runs_to_shards(
            arc_sizes, node_shards, compute_shard_capacities(n_rows, n_shards, slack)
        )
    )
    run_starts, shards, first_slots = zip(*runs) if runs else ((), (), ())

    stripe_col, index_col, run_col = (
        unique_column_name(df, prefix) for prefix in ("stripe", "turn", "run")
    )
    local_index = (
        F.row_number().over(Window.partitionBy(stripe_col).orderBy(position, row_id))
        - 1
    )
    return (
        df.withColumn(stripe_col, arc)
        .withColumn(stripe_col, get_stripe_id(F.col(stripe_col), salt))
        .withColumn(
            index_col,
            F.get(long_array(accumulate(stripe_sizes, initial=0)), F.col(stripe_col))
            + local_index,
        )
        .withColumn(run_col, _bisect_right(run_starts, F.col(index_col)) - 1)
        .withColumn("shard", F.get(long_array(shards), run_col).cast("int"))
        .withColumn(
            "slot",
            F.col(index_col)
            - F.get(long_array(run_starts), run_col)
            + F.get(long_array(first_slots), run_col),
        )
        .drop(stripe_col, index_col, run_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet table, partitioned by shard with files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.mode("errorifexists").partitionBy("shard").parquet(path)


def build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int, seed: int
) -> list[tuple[int, int]]:
    """Return each virtual node's (position, shard) in ring order. A shard's nodes are independent of other shards."""
    shard = F.expr(f"id div {virtual_nodes:d}")
    replica = F.col("id") % virtual_nodes
    nodes = spark.range(n_shards * virtual_nodes).select(
        F.xxhash64(F.lit(seed), shard, replica), shard
    )
    return sorted(map(tuple, nodes.collect()))


def ring_position(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count for each shard."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _assign_runs_to_shards(
    arc_sizes: Sequence[int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (global row offset, shard, first slot) for each run of consecutive rows assigned to one node."""
    loads = [0] * len(capacities)
    row_offset = node = 0
    for arc, remaining in enumerate(arc_sizes):
        # Shard loads only grow, so nodes skipped by an earlier arc never need to be revisited.
        node = max(node, arc)
        while remaining:
            shard = node_shards[node % len(node_shards)]
            run_size = min(remaining, capacities[shard] - loads[shard])
            if not run_size:
                node += 1
                continue
            yield row_offset, shard, loads[shard]
            loads[shard] += run_size
            row_offset += run_size
            remaining -= run_size


def _compute_histogram(df: DataFrame, bucket: Column, n_buckets: int) -> list[int]:
    counts = dict(df.groupBy(bucket.alias("cell")).count().collect())
    return [counts.get(bucket_id, 0) for bucket_id in range(n_buckets)]


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of an ascending sequence that are at most ``value``, using binary search."""
    return bind(
        value,
        lambda target: count_leading(long_array(sorted_values), lambda x: x <= target),
    )
