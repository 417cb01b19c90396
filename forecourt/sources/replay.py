"""Replay an archived table as an ordered stream, for backfills through the streaming jobs."""

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.skew import estimate_size_bytes
from forecourt.sources import folders
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.tables import get_target_batch_bytes

_MIN_ROWS_PER_CORE = 100_000


def split_by_id_range(df: DataFrame, id_col: str, num_ranges: int) -> list[DataFrame]:
    """Split a DataFrame into ascending, equal-width ranges of a non-null integer column."""
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return [df]
    boundaries = [
        min_id + (max_id - min_id + 1) * index // num_ranges
        for index in range(num_ranges + 1)
    ]
    return [
        df.filter(F.col(id_col).between(start, stop - 1))
        for start, stop in pairwise(boundaries)
        if start < stop
    ]


def replay(
    df: DataFrame, id_col: str, log_path: str, instalments: int = 2
) -> Iterator[BatchLog]:
    """Append ``df`` to the batch log at ``log_path`` in ascending ID ranges, yielding the log after each batch.

    ``instalments`` is the minimum number of ranges; larger tables use more to limit the micro-batch size.
    Rows with the same ID go in the same batch. If the log already has data, replay resumes after its highest ID.
    """
    spark = df.sparkSession
    log = BatchLog(spark, log_path, df.schema.toNullable().toDDL())
    if log.batch_ids():
        yield log
        df = df.filter(F.col(id_col) > log.read().agg(F.max(id_col)).first()[0])
    min_id, max_id, num_rows = df.agg(
        F.min(id_col), F.max(id_col), F.count("*")
    ).first()
    if min_id is None:
        return

    num_batches = max(instalments, _estimate_batch_count(df, num_rows))
    batch_index = F.floor(
        (F.col(id_col) - float(min_id)) * (num_batches / (max_id - min_id + 1))
    )
    staging_dir = log.new_staging_folder()
    df.withColumn("instalment", batch_index).write.partitionBy("instalment").parquet(
        staging_dir
    )
    partition_names = [
        name
        for name in folders.list_names(spark, staging_dir)
        if name.startswith("instalment=")
    ]
    for name in sorted(partition_names, key=lambda name: int(name.partition("=")[2])):
        log.adopt(log.next_batch_id(), f"{staging_dir}/{name}")
        yield log


def _estimate_batch_count(df: DataFrame, num_rows: int) -> int:
    """Estimate the batch count from data size, with a row-based cap because Spark treats unknown sizes as huge."""
    spark = df.sparkSession
    max_batches = num_rows / (
        _MIN_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return math.ceil(
        min(estimate_size_bytes(df) / get_target_batch_bytes(spark), max_batches)
    )
