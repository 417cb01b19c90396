"""Jobs that run each cleaning rule in isolation, to show what it removes or changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import dayfirst_time, standard_time
from forecourt.operators.cleaning import (
    DUPLICATE_KEY,
    all_equal,
    clean_responses,
    drop_if_redundant,
    drop_incomplete_rows,
    drop_missing_keys,
    keep_positive,
)
from forecourt.operators.dedup import keep_earliest
from forecourt.schemas import KEY_COLUMNS
from forecourt.sources.csv_files import parse_combined_rows
from forecourt.sources.folders import materialize
from forecourt.sources.tables import read_table


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop saved rows with a null or NaN in any column. Empty strings are kept."""
    return drop_incomplete_rows(read_table(spark, data_dir, "saved_prices"))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop archived rows with a missing station code or fuel type."""
    return drop_missing_keys(read_table(spark, data_dir, "price_reports"))


def columns_all_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each legacy CSV export, whether ``code`` equals ``stationcode`` in all complete rows."""
    complete_rows = drop_incomplete_rows(
        parse_combined_rows(read_table(spark, data_dir, "combined_lines"))
    )
    return complete_rows.groupBy("file_id").agg(
        all_equal("code", "stationcode").alias("all_equal")
    )


def drop_redundant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows of the legacy CSV exports, dropping ``code`` if it duplicates ``stationcode``."""
    complete_rows = materialize(
        drop_incomplete_rows(
            parse_combined_rows(read_table(spark, data_dir, "combined_lines"))
        )
    )
    return drop_if_redundant(complete_rows, "code", "stationcode")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the saved state, keeping the first occurrence."""
    return keep_earliest(
        read_table(spark, data_dir, "saved_prices"), DUPLICATE_KEY, ["row_id"]
    )


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows with a positive price."""
    return keep_positive(read_table(spark, data_dir, "price_reports"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved row's update timestamp strictly."""
    saved_prices = read_table(spark, data_dir, "saved_prices")
    return saved_prices.select(
        "row_id",
        *KEY_COLUMNS,
        "lastupdated",
        standard_time(F.col("lastupdated")).alias("updated_at")
    )


def parse_timestamp_dayfirst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved row's update timestamp leniently, assuming day-first dates."""
    saved_prices = read_table(spark, data_dir, "saved_prices")
    return saved_prices.select(
        "row_id",
        *KEY_COLUMNS,
        "lastupdated",
        dayfirst_time(F.col("lastupdated")).alias("updated_at")
    )


def clean_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning rules to each usable response, leaving ``lastupdated`` as a string."""
    return clean_responses(read_table(spark, data_dir, "feed_responses"))
