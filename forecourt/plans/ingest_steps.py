"""Standalone ingestion steps for tracing a row from the API or a file to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.json_text import json_number, json_type
from forecourt.operators.columns import flatten, cast_keys_to_string, expand_struct
from forecourt.operators.prices import (
    last_reports,
    get_latest_saved_prices,
    with_station_details,
)
from forecourt.operators.responses import (
    POLL_COLUMNS,
    classify_responses,
    join_prices_to_stations,
    is_usable,
    filter_by_mode,
    parse_prices_only,
    parse_responses,
    explode_prices,
    explode_stations,
    extract_usable_prices,
)
from forecourt.schemas import (
    ARRIVAL_ORDER,
    DELTA,
    PRICE_FIELDS,
    SNAPSHOT,
    STATION_DETAILS,
)
from forecourt.sources.csv_files import parse_combined_rows, save_csv
from forecourt.sources.feed_api import fetch_recorded
from forecourt.sources.folders import materialize, resolve_output_folder
from forecourt.sources.json_files import (
    load_saved_state,
    save_json_lines,
    parse_state_records,
)
from forecourt.sources.tables import read_table


def source_rest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded request and return the status and array sizes of its parsed response."""
    responses = classify_responses(
        fetch_recorded(read_table(spark, data_dir, "feed_responses"))
    )
    return responses.select("poll_id", "endpoint", "status", "n_stations", "n_prices")


def source_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prices from usable full snapshots."""
    return extract_usable_prices(
        filter_by_mode(read_table(spark, data_dir, "feed_responses"), SNAPSHOT)
    )


def source_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prices from usable delta responses."""
    return extract_usable_prices(
        filter_by_mode(read_table(spark, data_dir, "feed_responses"), DELTA)
    )


def skip_empty_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the polls eligible for processing: those with both stations and prices."""
    usable_polls = classify_responses(
        read_table(spark, data_dir, "feed_responses")
    ).filter(is_usable())
    return usable_polls.select(*POLL_COLUMNS, "n_stations", "n_prices")


def envelope_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response into one row per station, with its poll and array position."""
    return explode_stations(
        parse_responses(read_table(spark, data_dir, "feed_responses"))
    ).drop("location")


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each price's station code to a string and include its original JSON type."""
    return cast_keys_to_string(
        _read_field_with_json_type(spark, data_dir, "stationcode"), ["stationcode"]
    )


def cast_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each price to a number and include its original JSON type."""
    return _read_field_with_json_type(spark, data_dir, "price").withColumn(
        "price", json_number(F.col("price"), allow_quoted=True)
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join prices to stations on poll and code. Unmatched rows are dropped and duplicate stations fan out."""
    parsed = parse_responses(read_table(spark, data_dir, "feed_responses"))
    parsed = materialize(parsed.select(*POLL_COLUMNS, "stations", "prices"))
    stations = explode_stations(parsed).withColumnRenamed("code", "stationcode")
    # Force a sort-merge join: Spark estimates an exploded array as one row and would broadcast it regardless of size.
    joined = explode_prices(parsed).join(
        stations.hint("merge"), ["poll_id", "stationcode"]
    )
    return joined.select(*ARRIVAL_ORDER, "station_pos", *PRICE_FIELDS, *STATION_DETAILS)


def integrate_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prices in delta responses to their stations, without cleaning."""
    return join_prices_to_stations(
        filter_by_mode(read_table(spark, data_dir, "feed_responses"), DELTA)
    )


def join_keep_all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join archived reports to current station details, leaving nulls where no station matches."""
    reports = read_table(spark, data_dir, "price_reports").drop("received_at")
    station_records = read_table(spark, data_dir, "station_records")
    enriched = with_station_details(
        reports.distinct(), station_records, how="left", like=reports
    )
    return enriched.select(*ARRIVAL_ORDER, *PRICE_FIELDS, *STATION_DETAILS)


def join_lookup_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich saved prices with current station details, broadcasting the station table if it is small enough."""
    saved = read_table(spark, data_dir, "saved_prices").select("row_id", *PRICE_FIELDS)
    return with_station_details(
        saved, read_table(spark, data_dir, "station_records")
    ).select(*saved.columns, *STATION_DETAILS)


def flatten_nested(
    spark: SparkSession, data_dir: str, separator: str = "_"
) -> DataFrame:
    """Flatten the nested location of each station record into top-level columns."""
    return flatten(read_table(spark, data_dir, "station_records"), separator)


def extract_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each station record's coordinates into top-level columns, keeping the ``location`` struct."""
    records = expand_struct(read_table(spark, data_dir, "station_records"), "location")
    return records.select("record_id", "code", "location", "latitude", "longitude")


def source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy CSV exports into typed rows, without cleaning."""
    return parse_combined_rows(read_table(spark, data_dir, "combined_lines"))


def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each key's last report as CSV."""
    reports = last_reports(read_table(spark, data_dir, "price_reports"))
    return save_csv(reports, resolve_output_folder(spark, output, "last-reports"))


def source_json_state(
    spark: SparkSession, data_dir: str, path: str | None = None, layout: str = "auto"
) -> DataFrame:
    """Return the records that a subscriber would restore from its state files.

    If ``path`` is set, read from it instead of the table, using ``layout`` (``lines``, ``array`` or ``auto``).
    """
    if path:
        return load_saved_state(spark, path, layout).records
    return parse_state_records(read_table(spark, data_dir, "state_files"))


def sink_json_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the publisher's saved state as JSON Lines, with one wire-format record per key."""
    state = get_latest_saved_prices(read_table(spark, data_dir, "saved_prices"))
    return save_json_lines(
        state, resolve_output_folder(spark, output, "saved-json"), keep_nan=True
    )


def _read_field_with_json_type(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    parsed = parse_prices_only(
        read_table(spark, data_dir, "feed_responses"), f"STRUCT<{field} VARIANT>"
    )
    values = parsed.select(
        "poll_id", F.posexplode(F.col("prices")[field]).alias("pos", field)
    )
    return values.select(
        "poll_id",
        F.col("pos").cast("bigint"),
        json_type(F.col(field)).alias("sent_as"),
        field,
    )
