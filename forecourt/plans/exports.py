"""Batch jobs that convert feed responses and saved files into tables and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.caching import cached
from forecourt.operators.cleaning import (
    clean_exports,
    clean_responses,
    with_parsed_time,
)
from forecourt.operators.responses import (
    join_prices_to_stations,
    is_http_success,
    filter_by_mode,
    parse_responses,
    explode_prices,
    explode_stations,
)
from forecourt.schemas import SNAPSHOT
from forecourt.sources.csv_files import parse_combined_rows, save_csv
from forecourt.sources.feed_api import fetch_recorded
from forecourt.sources.folders import resolve_output_folder
from forecourt.sources.json_files import (
    save_json_lines,
    parse_state_records,
    find_unreadable_files,
)
from forecourt.sources.tables import read_table, save_table


def export_clean_prices(
    spark: SparkSession, data_dir: str, output: str | None = None, mode: str = "both"
) -> DataFrame:
    """Export the cleaned prices of every usable response, with station details, as CSV.

    ``mode`` selects ``snapshot`` or ``delta`` responses, or ``both``. Timestamps in a non-standard
    format become null, and their rows are kept. Returns the rows as read back from the export.
    """
    return _export_cleaned_prices(
        filter_by_mode(read_table(spark, data_dir, "feed_responses"), mode), output
    )


def batch_etl(
    spark: SparkSession, data_dir: str, output: str | None = None, mode: str = SNAPSHOT
) -> DataFrame:
    """Fetch, join, clean and export in a single pass, replaying recorded responses instead of calling the live API."""
    return _export_cleaned_prices(
        fetch_recorded(
            filter_by_mode(read_table(spark, data_dir, "feed_responses"), mode)
        ),
        output,
    )


def export_all_prices(
    spark: SparkSession, data_dir: str, output: str | None = None, mode: str = "both"
) -> DataFrame:
    """Export all prices from usable responses as CSV, uncleaned, with station details where available."""
    prices = join_prices_to_stations(
        filter_by_mode(read_table(spark, data_dir, "feed_responses"), mode),
        keep_orphans=True,
    )
    return save_csv(prices, resolve_output_folder(spark, output, "all-prices"))


def split_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the response arrays into ``prices`` and ``stations`` tables, write both, and return the prices.

    No cleaning is applied, and every record keeps its poll ID and array position.
    """
    output_dir = resolve_output_folder(spark, output, "split-responses")
    with cached(
        parse_responses(read_table(spark, data_dir, "feed_responses")).drop("body")
    ) as parsed:
        save_table(explode_stations(parsed), f"{output_dir}/stations")
        return save_table(explode_prices(parsed, "n_stations"), f"{output_dir}/prices")


def clean_combined_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each legacy CSV export, skipping headers and malformed lines and parsing timestamps leniently.

    ``code`` is set to null for any file in which it always equals ``stationcode``.
    """
    return clean_exports(
        parse_combined_rows(read_table(spark, data_dir, "combined_lines"))
    )


def state_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the publisher's state as CSV and read it back, preserving every key and value."""
    return save_csv(
        read_table(spark, data_dir, "saved_prices"),
        resolve_output_folder(spark, output, "state-csv"),
    )


def convert_json_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert state files from pretty-printed JSON arrays to strict JSON Lines, and read the result back.

    Records are written to ``records``. Files that cannot be parsed are listed in the ``unreadable`` table.
    """
    output_dir = resolve_output_folder(spark, output, "json-state")
    state_files = read_table(spark, data_dir, "state_files")
    save_table(find_unreadable_files(state_files), f"{output_dir}/unreadable")
    return save_json_lines(parse_state_records(state_files), f"{output_dir}/records")


def fetch_recorded_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded request through the authenticated client and return metadata for each response."""
    responses = fetch_recorded(read_table(spark, data_dir, "feed_responses"))
    body = F.when(is_http_success(), F.col("body"))
    return responses.select(
        "poll_id",
        "feed_id",
        "endpoint",
        "request_timestamp",
        is_http_success().alias("ok"),
        F.octet_length(body).cast("bigint").alias("body_bytes"),
        F.sha2(body, 256).alias("body_sha256"),
        F.when(~is_http_success(), F.col("error_text")).alias("error_text"),
    )


def _export_cleaned_prices(responses: DataFrame, output: str | None) -> DataFrame:
    cleaned = with_parsed_time(clean_responses(responses))
    return save_csv(
        cleaned, resolve_output_folder(responses.sparkSession, output, "clean-prices")
    )
