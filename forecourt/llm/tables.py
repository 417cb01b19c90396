"""Reader for the corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.skew import TEXT_BYTES_PER_TASK, repartition_if_small


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``conversations`` or ``embeddings`` table."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        repartition_if_small(df, "doc_id", TEXT_BYTES_PER_TASK)
        if name == "documents"
        else df
    )
