"""Cleaning and enrichment of the full report archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics.cleaned_archive import CleanedArchive
from forecourt.functions.times import dayfirst_time, standard_time
from forecourt.operators.cleaning import (
    DUPLICATE_KEY,
    KEPT,
    clean,
    drop_incomplete_rows,
    label_reports,
    with_parsed_time,
)
from forecourt.operators.dedup import keep_latest
from forecourt.operators.joins import as_of_join, lookup
from forecourt.operators.messages import decode_payloads, filter_by_topic
from forecourt.operators.prices import (
    get_current_stations,
    filter_valid_prices,
    with_station_details,
    with_update_time,
)
from forecourt.operators.responses import (
    get_latest_station_listings,
    extract_usable_prices,
)
from forecourt.operators.timeline import Timeline, aggregate_over_key
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS, PRICE_FIELDS, STATION_DETAILS
from forecourt.sources.folders import materialize, resolve_output_folder
from forecourt.sources.json_files import parse_state_records
from forecourt.sources.tables import read_table, save_table


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current valid price of each fuel at each station, with the station's details.

    Every poll is cleaned, and the last report that survives wins. While reports are shuffled, one number
    stands in for the station details that make them duplicates; the details join only the winners.
    """
    reports = read_table(spark, data_dir, "price_reports").select(
        *ARRIVAL_ORDER, *PRICE_FIELDS
    )
    station_records = read_table(spark, data_dir, "station_records")
    site_columns = [name for name in DUPLICATE_KEY if name in STATION_DETAILS]
    complete_stations = drop_incomplete_rows(
        get_current_stations(station_records, "record_id", *STATION_DETAILS)
    )
    sites = Timeline.of(station_records, site_columns, ["record_id"]).scan(
        complete_stations, site=aggregate_over_key(F.min, F.col("record_id"))
    )
    stations = materialize(sites)

    reports_with_site = lookup(
        reports, stations.select("stationcode", "site"), ["stationcode"]
    )
    dedup_key = ["site", *(name for name in DUPLICATE_KEY if name not in site_columns)]
    latest_reports = keep_latest(
        clean(reports_with_site, "poll_id", ["pos"], dedup_key).drop("site"),
        KEY_COLUMNS,
        ARRIVAL_ORDER,
    )
    return with_parsed_time(lookup(latest_reports, stations, ["stationcode"])).select(
        *PRICE_FIELDS, *STATION_DETAILS, *ARRIVAL_ORDER
    )


def clean_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the archive, labelling each report as kept or with the rule that rejected it.

    Both tables are written in one pass: ``table=clean`` with station details, and ``table=rejects``.
    """
    reports = read_table(spark, data_dir, "price_reports").select(
        *ARRIVAL_ORDER, *PRICE_FIELDS
    )
    stations = materialize(
        get_current_stations(
            read_table(spark, data_dir, "station_records"), "code", *STATION_DETAILS
        )
    )
    labelled = label_reports(reports, stations).select(
        *ARRIVAL_ORDER,
        *PRICE_FIELDS,
        *STATION_DETAILS,
        "outcome",
        F.col("duplicate_of.pos").alias("duplicate_of"),
        F.when(F.col("outcome") == KEPT, "clean").otherwise("rejects").alias("table"),
    )
    return save_table(
        labelled, resolve_output_folder(spark, output, "clean-reports"), ["table"]
    ).drop("table", *STATION_DETAILS)


def reprocess_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the archive, apply newer station details from the feed responses, and return the changes.

    ``action`` indicates whether a report was recovered, withdrawn, refreshed with new details, or only reclassified.
    """
    archive = CleanedArchive(
        spark, resolve_output_folder(spark, output, "cleaned-archive")
    )
    archived_stations = get_current_stations(
        read_table(spark, data_dir, "station_records"), "code", *STATION_DETAILS
    )
    archive.build(read_table(spark, data_dir, "price_reports"), archived_stations)
    return archive.correct(
        get_latest_station_listings(read_table(spark, data_dir, "feed_responses"))
    )


def lookup_report_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join uncleaned reports to current station details, dropping reports for unknown stations."""
    reports = read_table(spark, data_dir, "price_reports").select(
        *ARRIVAL_ORDER, *PRICE_FIELDS
    )
    enriched = with_station_details(
        reports.distinct(), read_table(spark, data_dir, "station_records"), like=reports
    )
    return enriched.select(*ARRIVAL_ORDER, *PRICE_FIELDS, *STATION_DETAILS)


def enrich_reports_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report to its station record as of arrival time, with nulls if the station was not yet known."""
    reports = read_table(spark, data_dir, "price_reports").drop("lastupdated")
    station_records = read_table(spark, data_dir, "station_records").selectExpr(
        "code AS stationcode",
        "received_at",
        "record_id",
        "brand",
        "name",
        "address",
        "isadblueavailable",
    )
    return as_of_join(
        reports.distinct(),
        station_records,
        ["stationcode"],
        "received_at",
        "record_id",
        ARRIVAL_ORDER,
    )


def parse_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``lastupdated`` string with its report count and its strict and lenient parse results."""
    raw_timestamp = F.col("lastupdated")
    reports = (
        read_table(spark, data_dir, "price_reports")
        .filter(raw_timestamp.isNotNull())
        .select(*ARRIVAL_ORDER, raw_timestamp)
        .distinct()
    )
    timestamp_counts = reports.groupBy(raw_timestamp).agg(
        F.count("*").alias("n_reports")
    )
    return timestamp_counts.withColumns(
        {
            "strict_time": standard_time(raw_timestamp),
            "dayfirst_time": dayfirst_time(raw_timestamp),
        }
    )


def consolidate_price_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated log of valid prices from all five sources, with each price's record count per source."""
    sources = {
        "n_reports": read_table(spark, data_dir, "price_reports")
        .drop("received_at")
        .distinct(),
        "n_responses": extract_usable_prices(
            read_table(spark, data_dir, "feed_responses")
        ),
        "n_messages": decode_payloads(
            filter_by_topic(read_table(spark, data_dir, "topic_messages")), PRICE_FIELDS
        ),
        "n_saved": read_table(spark, data_dir, "saved_prices"),
        "n_state_files": parse_state_records(
            read_table(spark, data_dir, "state_files"), PRICE_FIELDS
        ),
    }
    tagged_sources = (
        df.select(*PRICE_FIELDS, F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    prices = with_update_time(
        filter_valid_prices(reduce(DataFrame.union, tagged_sources))
    )
    count_exprs = (F.count_if(F.col("source") == name).alias(name) for name in sources)
    price_log = prices.groupBy(*KEY_COLUMNS, "updated_at", "price").agg(*count_exprs)
    return save_table(
        price_log, resolve_output_folder(spark, output, "consolidated-prices")
    )
