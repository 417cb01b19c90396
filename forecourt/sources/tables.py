"""Read and write Parquet tables. Each input table is a file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.skew import (
    TEXT_BYTES_PER_TASK,
    limit_task_size,
    repartition_if_small,
)
from forecourt.schemas import TABLE_SCHEMAS

BATCH_BYTES_PER_CORE = 1 << 30

_TEXT_TABLES = ("feed_responses", "topic_messages", "combined_lines", "state_files")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    if name in _TEXT_TABLES:
        return repartition_if_small(df, df.columns[0], TEXT_BYTES_PER_TASK)
    limit_task_size(df)
    return df


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the target micro-batch size in bytes for reading archived data on this cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, in micro-batches sized to the cluster and with no ordering guarantee."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", get_target_batch_bytes(spark)
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputing the DataFrame."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
