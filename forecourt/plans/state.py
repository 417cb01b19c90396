"""Jobs that build, merge and compare tables of the latest row per key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.times import (
    WEEK_SECONDS,
    seconds,
    week_start,
    interval_to_units,
)
from forecourt.operators.cleaning import drop_missing_keys
from forecourt.operators.dedup import keep_latest
from forecourt.operators.merge import (
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    diff_states,
    upsert,
)
from forecourt.operators.messages import decode_payloads, filter_by_topic
from forecourt.operators.prices import (
    get_current_stations,
    last_reports,
    get_latest_saved_prices,
    get_timestamped_reports,
    with_station_details,
    with_update_time,
)
from forecourt.operators.responses import get_latest_station_listings
from forecourt.operators.timeline import Timeline, aggregate_over_key, running_max
from forecourt.schemas import (
    ARRIVAL_ORDER,
    KEY_COLUMNS,
    PRICE_FIELDS,
    VALUE_COLUMNS,
    RECORD_SCHEMA,
    STATION_DETAILS,
    STATION_DETAILS_SCHEMA,
)
from forecourt.sources.batch_log import SEED_BATCH
from forecourt.sources.folders import materialize, resolve_output_folder
from forecourt.sources.json_files import parse_state_records
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.tables import read_table, save_table


def upsert_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one current row per station: seed from the archive, then upsert the stations from the responses.

    The latest record replaces the entire row, and ``origin`` identifies its source. The upsert is idempotent.
    """
    order_columns = ["poll_id", "station_pos"]
    schema = (
        f"code STRING, {STATION_DETAILS_SCHEMA}, poll_id BIGINT, station_pos BIGINT"
    )
    table = KeyedTable(
        spark,
        resolve_output_folder(spark, output, "stations"),
        schema,
        ["code"],
        order_columns,
    )
    archived = get_current_stations(
        read_table(spark, data_dir, "station_records"), "code", *STATION_DETAILS
    )
    table.upsert(
        SEED_BATCH, archived.withColumns({name: F.lit(None) for name in order_columns})
    )

    table.upsert(
        table.next_batch_id(),
        get_latest_station_listings(read_table(spark, data_dir, "feed_responses")),
    )
    origin = F.when(F.col("poll_id").isNull(), "archive").otherwise("response")
    return table.read().select("code", *STATION_DETAILS, origin.alias("origin"))


def upsert_saved_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert uncleaned reports, enriched with station details, into a table seeded from the saved state.

    ``action`` indicates whether each key was inserted, replaced or kept. The upsert is idempotent.
    """
    schema = f"{RECORD_SCHEMA}, row_id BIGINT, poll_id BIGINT, pos BIGINT"
    table = KeyedTable(
        spark,
        resolve_output_folder(spark, output, "saved-prices"),
        schema,
        KEY_COLUMNS,
        ARRIVAL_ORDER,
    )
    saved_prices = get_latest_saved_prices(read_table(spark, data_dir, "saved_prices"))
    table.upsert(
        SEED_BATCH,
        saved_prices.withColumns({name: F.lit(None) for name in ARRIVAL_ORDER}),
    )

    latest_reports = last_reports(read_table(spark, data_dir, "price_reports"))
    enriched = with_station_details(
        latest_reports, read_table(spark, data_dir, "station_records"), how="left"
    )
    table.upsert(table.next_batch_id(), enriched.withColumn("row_id", F.lit(None)))

    saved_keys = table.upserted(SEED_BATCH).select(
        *KEY_COLUMNS, F.lit(True).alias("was_saved")
    )
    action = (
        F.when(F.col("poll_id").isNull(), "keep")
        .when(F.col("was_saved"), "replace")
        .otherwise("insert")
    )
    merged = table.read().join(saved_keys, list(KEY_COLUMNS), "left")
    return merged.select(
        *PRICE_FIELDS,
        *STATION_DETAILS,
        "row_id",
        *ARRIVAL_ORDER,
        action.alias("action"),
    )


def diff_against_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each key's latest report with the saved state: new, changed, unchanged or not reported."""
    saved_prices = get_latest_saved_prices(
        read_table(spark, data_dir, "saved_prices").select("row_id", *PRICE_FIELDS)
    )
    diff = diff_states(
        saved_prices,
        last_reports(read_table(spark, data_dir, "price_reports")),
        KEY_COLUMNS,
    )
    status_by_op = {INSERT: "new", UPDATE: "changed", DELETE: "not_reported"}
    return diff.replace(status_by_op, subset="op").withColumnRenamed("op", "status")


def subscriber_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that are missing, extra or have different values in the subscriber's state compared with the archive."""
    restored = parse_state_records(
        read_table(spark, data_dir, "state_files"), PRICE_FIELDS
    )
    messages = filter_by_topic(read_table(spark, data_dir, "topic_messages")).select(
        "msg_id", "payload"
    )
    received = decode_payloads(messages, PRICE_FIELDS).drop("form")
    replica = drop_missing_keys(
        upsert(restored, received, KEY_COLUMNS, ["file_id", "msg_id", "item_pos"])
    )
    diff = diff_states(
        last_reports(read_table(spark, data_dir, "price_reports")), replica, KEY_COLUMNS
    )
    drift_by_op = {DELETE: "missing", INSERT: "extra", UPDATE: "different"}
    prefixed_columns = (
        f"{side}_{name}" for side in ("source", "subscriber") for name in VALUE_COLUMNS
    )
    return (
        diff.filter(F.col("op") != UNCHANGED)
        .replace(drift_by_op, subset="op")
        .toDF(*KEY_COLUMNS, "drift", *prefixed_columns)
    )


def weekly_state_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest-price state as of the end of each week that has reports, partitioned by ``as_of``.

    ``carried`` flags a price carried forward from an earlier week.
    """
    reports = read_table(spark, data_dir, "price_reports")
    reports = reports.withColumn(
        "week_end", F.date_add(week_start(F.col("received_at")), 7)
    ).drop("received_at")
    # Safe to collect: the size is bounded by the number of weeks, not the number of reports.
    week_ends = [
        week.week_end
        for week in reports.select(F.col("week_end").cast("string"))
        .distinct()
        .collect()
    ]

    # Deduplicate to one row per key and week, so hot keys do not skew the window.
    weekly_latest = keep_latest(
        drop_missing_keys(reports), [*KEY_COLUMNS, "week_end"], ARRIVAL_ORDER
    )
    key_window = Window.partitionBy(*KEY_COLUMNS).orderBy("week_end")
    validity_intervals = weekly_latest.select(
        *KEY_COLUMNS,
        F.max(F.struct(*ARRIVAL_ORDER, *VALUE_COLUMNS, "week_end"))
        .over(key_window)
        .alias("report"),
        F.col("week_end").alias("since"),
        F.lead("week_end").over(key_window).alias("until"),
    )
    as_of_dates = F.filter(
        F.lit(week_ends).cast("array<date>"),
        lambda week_end: (week_end >= F.col("since"))
        & (F.col("until").isNull() | (week_end < F.col("until"))),
    )
    versions = validity_intervals.select(
        F.explode(as_of_dates).alias("as_of"), *KEY_COLUMNS, "report.*"
    )
    weekly_state = versions.select(
        "as_of",
        *PRICE_FIELDS,
        *ARRIVAL_ORDER,
        (F.col("week_end") < F.col("as_of")).alias("carried"),
    )
    return save_table(
        weekly_state, resolve_output_folder(spark, output, "weekly-state"), ["as_of"]
    )


def latest_by_update_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's latest price by event time and by arrival order, with its count of out-of-order reports."""
    reports = read_table(spark, data_dir, "price_reports")
    event_time = F.col("updated_at")
    with_high_water = Timeline.of(reports, KEY_COLUMNS, ARRIVAL_ORDER).scan(
        get_timestamped_reports(reports).distinct(), high_water=running_max(event_time)
    )
    per_key = with_high_water.groupBy(*KEY_COLUMNS).agg(
        F.max(F.struct(event_time, *ARRIVAL_ORDER, "price")).alias("newest"),
        F.max(F.struct(*ARRIVAL_ORDER, event_time, "price")).alias("arrived"),
        F.count_if(event_time < F.col("high_water")).alias("n_late"),
    )
    return per_key.selectExpr(
        *KEY_COLUMNS,
        "newest.price AS newest_price",
        "newest.updated_at AS newest_time",
        "arrived.price AS arrived_price",
        "arrived.updated_at AS arrived_time",
        "arrived.updated_at < newest.updated_at AS overwritten",
        "n_late",
    )


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys in the archive or saved state that were last updated over a week before the latest report arrived.

    ``station_active`` is true if the station has a fresh price for another fuel, which suggests this one was withdrawn.
    """
    reports = read_table(spark, data_dir, "price_reports")
    as_of_time = reports.agg(F.max("received_at")).scalar()
    saved_prices = read_table(spark, data_dir, "saved_prices")
    combined = reports.select(*KEY_COLUMNS, "lastupdated").union(
        saved_prices.select(*KEY_COLUMNS, "lastupdated")
    )
    updates = with_update_time(drop_missing_keys(combined)).filter(
        F.col("updated_at") <= as_of_time
    )
    latest_updates = materialize(
        updates.groupBy(*KEY_COLUMNS).agg(F.max("updated_at").alias("last_update"))
    )

    age = as_of_time - F.col("last_update")
    with_age = latest_updates.withColumns(
        {
            "age_days": interval_to_units(age, "1 day"),
            "is_stale": age > seconds(WEEK_SECONDS),
        }
    )
    station_timeline = Timeline.of(latest_updates, ["stationcode"], ["fueltype"])
    with_activity = station_timeline.scan(
        with_age, station_active=aggregate_over_key(F.max, ~F.col("is_stale"))
    )
    return with_activity.filter("is_stale").drop("is_stale")
