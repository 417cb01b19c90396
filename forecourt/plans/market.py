"""Current fuel prices by station, brand and postcode, and price trends over time.

A *current price* is the last valid price received for a station and fuel type.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.text import postcode, normalize_brand
from forecourt.functions.times import (
    HOUR_SECONDS,
    WEEK_SECONDS,
    seconds,
    week_start,
    interval_to_units,
)
from forecourt.operators.medians import describe_groups
from forecourt.operators.prices import (
    RISE_FACTOR,
    compute_daily_prices,
    get_latest_valid_prices,
    build_price_series,
    with_station_details,
)
from forecourt.operators.timeline import Timeline, last_non_null, next_row, previous_row
from forecourt.schemas import KEY_COLUMNS
from forecourt.sources.folders import materialize
from forecourt.sources.tables import read_table

MAIN_FUELS = ("R91", "ET10", "P95", "P98", "DSL")
WAVE_GAP_SECONDS = 48 * HOUR_SECONDS


def station_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot current prices for the main fuel types into one row per station, for use as map markers."""
    prices = get_latest_valid_prices(
        read_table(spark, data_dir, "price_reports"), "received_at"
    )
    aggregations = {
        **{
            f"price_{fuel.lower()}": F.max(
                F.when(F.col("fueltype") == fuel, F.col("price"))
            )
            for fuel in MAIN_FUELS
        },
        "n_fuels": F.count("*"),
        "last_received_at": F.max("received_at"),
    }
    pivoted = prices.groupBy("stationcode").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    detail_columns = ("brand", "name", "address", "latitude", "longitude")
    return with_station_details(
        pivoted, read_table(spark, data_dir, "station_records"), *detail_columns
    ).select("stationcode", *detail_columns, *aggregations)


def brand_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current price statistics by fuel type and normalized brand, with an all-brand rollup per fuel type."""
    prices = get_latest_valid_prices(read_table(spark, data_dir, "price_reports"))
    enriched = with_station_details(
        prices, read_table(spark, data_dir, "station_records"), "brand"
    )
    rollup_input = enriched.withColumn(
        "is_total", F.explode(F.lit([False, True]))
    ).withColumn("brand", F.when(~F.col("is_total"), normalize_brand(F.col("brand"))))
    group_keys = ["fueltype", "brand", "is_total"]
    return describe_groups(rollup_input, group_keys, "price").selectExpr(
        *group_keys,
        "n AS n_prices",
        "least AS min_price",
        "lower_median / 2 + upper_median / 2 AS median_price",
        "mean AS mean_price",
        "greatest AS max_price",
    )


def cheapest_by_postcode(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the ``top`` cheapest stations per postcode and fuel type, with each group's total station count."""
    prices = get_latest_valid_prices(read_table(spark, data_dir, "price_reports"))
    enriched = with_station_details(
        prices, read_table(spark, data_dir, "station_records"), "name", "address"
    )
    postcode_prices = enriched.select(
        *KEY_COLUMNS, "price", "name", postcode(F.col("address")).alias("postcode")
    )
    postcode_prices = materialize(postcode_prices.dropna(subset="postcode"))
    market_keys = ["postcode", "fueltype"]
    # Spark applies the rank limit in each task before the shuffle, so a skewed postcode shuffles only its top rows.
    rank = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy("price", "stationcode")
    )
    cheapest = postcode_prices.withColumn("price_rank", rank).filter(
        F.col("price_rank") <= top
    )
    station_counts = postcode_prices.groupBy(*market_keys).agg(
        F.count("*").alias("n_stations")
    )
    return cheapest.join(station_counts, market_keys).select(
        *market_keys,
        F.col("price_rank").cast("bigint"),
        "stationcode",
        "name",
        "price",
        "n_stations",
    )


def daily_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price statistics per fuel type, with a seven-day moving average.

    Each station contributes its latest price once per day, forward-filled for up to a week.
    """
    reports = read_table(spark, data_dir, "price_reports")
    daily_stats = (
        compute_daily_prices(reports)
        .groupBy("fueltype", "price_date")
        .agg(
            F.count("*").alias("n_stations"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
        )
    )
    window_7d = (
        Window.partitionBy("fueltype")
        .orderBy(F.unix_date("price_date"))
        .rangeBetween(-6, 0)
    )
    return daily_stats.withColumn("mean_7d", F.avg("mean_price").over(window_7d))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly time-weighted average price per key, capping each price's duration at one week."""
    price_series, timeline = build_price_series(
        read_table(spark, data_dir, "price_reports")
    )
    start = F.col("updated_at")
    end = F.least(F.col("next.updated_at"), start + seconds(WEEK_SECONDS))
    this_week = week_start(start)
    next_week = F.date_add(this_week, 7)
    boundary = next_week.cast("timestamp_ntz")

    def build_segment(week: Column, duration: Column) -> Column:
        return F.struct(
            week.alias("week_start"),
            interval_to_units(duration, "1 second").alias("seconds"),
        )

    segments = F.array(
        build_segment(this_week, F.least(end, boundary) - start),
        build_segment(next_week, end - boundary),
    )
    durations = (
        timeline.scan(price_series, next=next_row(start))
        .select(*KEY_COLUMNS, "price", F.inline(segments))
        .filter("seconds > 0")
    )
    return durations.groupBy(*KEY_COLUMNS, "week_start").agg(
        F.sum("seconds").alias("seconds_covered"),
        (F.sum(F.col("price") * F.col("seconds")) / F.sum("seconds")).alias(
            "mean_price"
        ),
    )


def price_rise_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves of price rises that span multiple stations, and the first station to rise in each.

    Rises are sessionized into waves per postcode and fuel type, with a maximum gap of two days.
    """
    price_series, key_timeline = build_price_series(
        read_table(spark, data_dir, "price_reports")
    )
    lagged = key_timeline.scan(price_series, before=previous_row("price"))
    rises = materialize(
        lagged.filter(F.col("price") > RISE_FACTOR * F.col("before.price")).select(
            *KEY_COLUMNS, "updated_at"
        )
    )
    enriched = with_station_details(
        rises, read_table(spark, data_dir, "station_records"), "brand", "address"
    )
    enriched = enriched.select(
        *KEY_COLUMNS,
        "updated_at",
        "brand",
        postcode(F.col("address")).alias("postcode"),
    )
    enriched = materialize(enriched.dropna(subset="postcode"))

    market_keys = ["postcode", "fueltype"]
    event_time = F.col("updated_at")
    market_timeline = Timeline.of(enriched, market_keys, ["updated_at", "stationcode"])
    is_same_wave = event_time - F.col("before.updated_at") <= seconds(WAVE_GAP_SECONDS)
    sessionized = market_timeline.chain(
        enriched,
        lambda timeline, df: timeline.scan(df, before=previous_row(event_time)),
        lambda timeline, df: timeline.scan(
            df,
            started_at=last_non_null(F.when(is_same_wave, None).otherwise(event_time)),
        ),
    )
    waves = sessionized.groupBy(*market_keys, "started_at").agg(
        F.max(event_time).alias("ended_at"),
        F.count_distinct("stationcode").alias("n_stations"),
        F.min(F.struct(event_time, "stationcode", "brand")).alias("leader"),
    )
    leader_columns = {
        "leader_code": F.col("leader.stationcode"),
        "leader_brand": F.col("leader.brand"),
    }
    return waves.filter("n_stations >= 2").withColumns(leader_columns).drop("leader")
