"""Data quality reports for the feeds, the archive and the exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.json_text import json_type
from forecourt.functions.numbers import is_valid_price
from forecourt.functions.text import bare_code
from forecourt.functions.times import HOUR_SECONDS, seconds, standard_time
from forecourt.operators.cleaning import KEPT, differs, labelled_pairs
from forecourt.operators.columns import with_computed_column
from forecourt.operators.joins import lookup
from forecourt.operators.medians import describe_groups
from forecourt.operators.responses import (
    classify_responses,
    is_lost,
    is_snapshot,
    is_usable,
    parse_responses,
    parse_typed_responses,
    extract_usable_prices,
)
from forecourt.operators.snapshots import reconcile
from forecourt.operators.timeline import Timeline, last_non_null
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS
from forecourt.sources.csv_files import parse_combined_lines
from forecourt.sources.folders import materialize
from forecourt.sources.tables import read_table

# The JSON type that the service documents for each field of a response.
DECLARED_TYPES = {
    "stations": {
        "brandid": "string",
        "stationid": "string",
        "brand": "string",
        "code": "string",
        "name": "string",
        "address": "string",
        "location": "object",
        "isAdBlueAvailable": "boolean",
    },
    "prices": {
        "stationcode": "string",
        "fueltype": "string",
        "price": "number",
        "lastupdated": "string",
    },
}


def poll_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's status and row counts: received, joined, remaining after each cleaning rule, and saved."""
    responses = parse_typed_responses(read_table(spark, data_dir, "feed_responses"))
    polls = with_computed_column(
        responses, "outcomes", F.coalesce(labelled_pairs()["outcome"], F.array())
    )
    outcomes_by_metric = {
        "n_orphans": ["orphan"],
        "n_joined": ["incomplete", "duplicate", "not_positive", KEPT],
        "n_complete": ["duplicate", "not_positive", KEPT],
        "n_distinct": ["not_positive", KEPT],
        "n_saved": [KEPT],
    }

    def count_outcomes(outcomes: list[str]) -> Column:
        return F.size(
            F.filter("outcomes", lambda outcome: outcome.isin(outcomes))
        ).cast("bigint")

    counts = (
        count_outcomes(outcomes).alias(name)
        for name, outcomes in outcomes_by_metric.items()
    )
    return polls.select(
        "poll_id", "feed_id", "status", "n_stations", "n_prices", *counts
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's outages (consecutive failed or malformed polls) with lost delta counts and resync snapshots."""
    responses = read_table(spark, data_dir, "feed_responses")
    polls = Timeline.of(responses, ["feed_id"], ["poll_id"]).scan(
        classify_responses(responses).select(
            "feed_id", "poll_id", "kind", "requested_at", "status"
        ),
        recovery=last_non_null(
            F.when(~is_lost(), F.struct("poll_id", "requested_at")), backward=True
        ),
        repaired_by=last_non_null(
            F.when(is_snapshot() & is_usable(), F.col("poll_id")), backward=True
        ),
    )
    # Polls in the same outage share a recovery poll, so it serves as the grouping key.
    outages = polls.filter(is_lost()).groupBy("feed_id", "recovery", "repaired_by")
    return outages.agg(
        F.min("poll_id").alias("first_poll_id"),
        F.max("poll_id").alias("last_poll_id"),
        F.count("*").alias("n_polls"),
        F.count_if(~is_snapshot()).alias("n_lost_deltas"),
        F.min_by("requested_at", "poll_id").alias("started_at"),
    ).selectExpr(
        "first_poll_id",
        "feed_id",
        "last_poll_id",
        "n_polls",
        "n_lost_deltas",
        "started_at",
        "recovery.requested_at AS recovered_at",
        "repaired_by",
    )


def reconcile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each snapshot's prices match the previous snapshot with the intervening deltas applied."""
    return reconcile(
        extract_usable_prices(read_table(spark, data_dir, "feed_responses"))
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in each feed. ``declared`` is false for undocumented ones."""
    object_schema = "MAP<STRING, VARIANT>"
    parsed = parse_responses(
        read_table(spark, data_dir, "feed_responses"), object_schema, object_schema
    )
    sections = F.create_map(
        *(part for name in DECLARED_TYPES for part in (F.lit(name), F.col(name)))
    )
    fields = (
        parsed.select(
            "feed_id", "poll_id", F.explode(sections).alias("section", "elements")
        )
        .select("feed_id", "poll_id", "section", F.explode("elements").alias("element"))
        .select(
            "feed_id",
            "poll_id",
            "section",
            F.inline(_deduplicate_json_entries(F.col("element"))),
        )
    )
    typed_fields = fields.withColumns(
        {"field_name": F.col("key"), "json_type": json_type(F.col("value"))}
    )
    grouped = typed_fields.groupBy("feed_id", "section", "field_name", "json_type")
    allowed = [
        f"{section} {allowed_type} {name}"
        for section, types in DECLARED_TYPES.items()
        for name, declared_type in types.items()
        for allowed_type in (declared_type, "null")
    ]
    field_counts = grouped.agg(
        F.count("*").alias("n_values"), F.min("poll_id").alias("first_poll_id")
    )
    return field_counts.withColumn(
        "declared", F.concat_ws(" ", "section", "json_type", "field_name").isin(allowed)
    )


def _deduplicate_json_entries(json_map: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last value for each duplicate key."""
    keys = F.reverse(F.map_keys(json_map))
    entries = F.reverse(F.map_entries(json_map))
    deduplicated = F.filter(
        entries, lambda entry, index: F.array_position(keys, entry["key"]) == index + 1
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def check_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headers, rows and malformed lines per exported file, and check whether ``code`` equals ``stationcode``."""
    lines = parse_combined_lines(read_table(spark, data_dir, "combined_lines"))
    kind = F.col("line_kind")
    file_stats = lines.groupBy("file_id").agg(
        F.count_if(kind == "header").alias("n_headers"),
        F.count_if(kind == "row").alias("n_rows"),
        F.count_if(kind == "broken").alias("n_broken"),
        F.min_by(kind == "header", "line_id").alias("starts_with_header"),
        F.count_if((kind == "row") & differs("code", "stationcode")).alias(
            "n_code_mismatch"
        ),
    )
    return file_stats.withColumn("code_redundant", F.col("n_code_mismatch") == 0)


def unmatched_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station codes that have prices but no station record, or vice versa.

    ``likely_code`` is a known station code that differs only by surrounding spaces or leading zeros.
    """
    reports = read_table(spark, data_dir, "price_reports").selectExpr(
        "stationcode AS code", "received_at", *ARRIVAL_ORDER
    )
    stations = read_table(spark, data_dir, "station_records").select(
        "code", "received_at"
    )
    reports = reports.dropna(subset="code")
    stations = stations.dropna(subset="code")

    def summarize_by_code(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("code").agg(
            F.lit(side).alias("side"),
            F.count("*").alias("n_rows"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )

    normalized_code = bare_code(F.col("code")).alias("bare")
    unmatched_reports = lookup(
        reports, stations.select("code").distinct(), ["code"], "left_anti"
    )
    prices_only = summarize_by_code(unmatched_reports.distinct(), "prices_only")
    candidate_codes = stations.groupBy(normalized_code).agg(
        F.min("code").alias("likely_code")
    )
    stations_only = summarize_by_code(stations, "stations_only").join(
        reports.select("code").distinct(), "code", "left_anti"
    )
    with_candidates = lookup(
        prices_only.select("*", normalized_code), candidate_codes, ["bare"], "left"
    ).drop("bare")
    return with_candidates.unionByName(stations_only, allowMissingColumns=True)


def daily_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, duplicates, null keys, invalid prices and times, and late or future-dated reports by arrival date."""
    raw_reports = read_table(spark, data_dir, "price_reports")
    timestamped = with_computed_column(
        raw_reports, "time", standard_time(F.col("lastupdated"))
    )
    price = F.col("price")
    event_time = F.col("time")
    received_at = F.col("received_at")
    quality_checks = {
        "n_null_key": F.col("stationcode").isNull() | F.col("fueltype").isNull(),
        "n_no_price": price.isNull() | F.isnan(price),
        "n_not_positive": price <= 0,
        "n_bad_time": event_time.isNull(),
        "n_late": event_time < received_at - seconds(HOUR_SECONDS),
        "n_future": event_time > received_at,
    }
    flags = (condition.alias(name) for name, condition in quality_checks.items())
    reports = timestamped.groupBy(
        *ARRIVAL_ORDER, received_at.cast("date").alias("report_date"), *flags
    ).count()
    return reports.groupBy("report_date").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_reports"),
        F.count_distinct("poll_id").alias("n_polls"),
        *(F.count_if(name).alias(name) for name in quality_checks),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive prices below half or above twice the exact median for their fuel type and arrival date."""
    group_keys = ["fueltype", "report_date"]
    price = F.col("price")
    median = F.col("median_price")
    reports = (
        read_table(spark, data_dir, "price_reports")
        .filter(F.col("fueltype").isNotNull() & is_valid_price(price))
        .withColumn("report_date", F.col("received_at").cast("date"))
    )
    group_stats = describe_groups(
        reports.select(*ARRIVAL_ORDER, *group_keys, price).distinct(),
        group_keys,
        "price",
    )
    medians = materialize(
        group_stats.selectExpr(*group_keys, "lower_median AS median_price")
    )
    direction = (
        F.when(price < median / 2, "low")
        .when(price > median * 2, "high")
        .alias("direction")
    )
    classified = lookup(reports, medians, group_keys).select(
        *ARRIVAL_ORDER, *KEY_COLUMNS, "report_date", price, median, direction
    )
    return classified.filter(F.col("direction").isNotNull()).distinct()
