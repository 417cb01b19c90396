"""Common views of the report archive, used as inputs by most jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import is_valid_price
from forecourt.functions.times import (
    DAY_SECONDS,
    seconds,
    standard_time,
    parse_time_unchecked,
)
from forecourt.operators.cleaning import drop_missing_keys
from forecourt.operators.columns import expand_struct, with_computed_column
from forecourt.operators.dedup import keep_latest
from forecourt.operators.joins import lookup
from forecourt.operators.timeline import Timeline
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS, PRICE_FIELDS, STATION_DETAILS

# Cents per litre. Prices outside this range are placeholders or were sent in dollars.
PLAUSIBLE_PRICE_RANGE = (50, 500)

# A price that exceeds the previous one by this factor is a jump rather than a daily adjustment.
RISE_FACTOR = 1.05


def get_current_stations(station_records: DataFrame, *detail_cols: str) -> DataFrame:
    """Return each station's latest record, with ``stationcode`` and ``detail_cols`` (all details by default)."""
    records = expand_struct(station_records, "location").withColumn(
        "stationcode", F.col("code")
    )
    output_cols = ["stationcode", *(detail_cols or STATION_DETAILS)]
    projected = records.filter(F.col("code").isNotNull()).select(
        *dict.fromkeys([*output_cols, "record_id"])
    )
    return keep_latest(projected, ["stationcode"], ["record_id"]).select(*output_cols)


def with_station_details(
    prices: DataFrame,
    station_records: DataFrame,
    *detail_cols: str,
    how: str = "inner",
    like: DataFrame | None = None
) -> DataFrame:
    """Join prices to their current station details using ``lookup``. ``how='left'`` keeps unmatched prices."""
    return lookup(
        prices,
        get_current_stations(station_records, *detail_cols),
        ["stationcode"],
        how,
        like,
    )


def last_reports(reports: DataFrame) -> DataFrame:
    """Return the last report to arrive for each non-null key, regardless of its price or update time."""
    return keep_latest(
        drop_missing_keys(reports).select(*ARRIVAL_ORDER, *PRICE_FIELDS),
        KEY_COLUMNS,
        ARRIVAL_ORDER,
    )


def get_latest_saved_prices(saved_prices: DataFrame) -> DataFrame:
    """Return the latest row per key from a saved state."""
    return keep_latest(saved_prices, KEY_COLUMNS, ["row_id"])


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with non-null key columns and a finite, positive price."""
    return drop_missing_keys(prices).filter(is_valid_price(F.col("price")))


def filter_plausible_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with non-null key columns and a price within ``PLAUSIBLE_PRICE_RANGE``."""
    return drop_missing_keys(prices).filter(
        F.col("price").between(*PLAUSIBLE_PRICE_RANGE)
    )


def get_latest_valid_prices(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the last valid price to arrive for each key, with any ``extra_cols`` from the same report."""
    return keep_latest(
        filter_valid_prices(reports).select(
            *KEY_COLUMNS, *ARRIVAL_ORDER, "price", *extra_cols
        ),
        KEY_COLUMNS,
        ARRIVAL_ORDER,
    ).drop(*ARRIVAL_ORDER)


def with_update_time(prices: DataFrame) -> DataFrame:
    """Parse ``lastupdated`` into ``updated_at``, dropping rows where it is not in the standard format."""
    timestamped = with_computed_column(
        prices, "updated_at", standard_time(F.col("lastupdated"))
    )
    return timestamped.filter(F.col("updated_at").isNotNull())


def get_timestamped_reports(reports: DataFrame) -> DataFrame:
    """Return valid reports with a plausible ``updated_at``: at most one day after ``received_at``."""
    timestamped = with_update_time(filter_valid_prices(reports))
    plausible = timestamped.filter(
        F.col("updated_at") <= F.col("received_at") + seconds(DAY_SECONDS)
    )
    return plausible.select(*KEY_COLUMNS, "updated_at", "price", *ARRIVAL_ORDER)


def deduplicate_price_points(timestamped_reports: DataFrame) -> DataFrame:
    """Keep one report per key and ``updated_at``, treating the last to arrive as a correction of the others."""
    return keep_latest(timestamped_reports, ["updated_at", *KEY_COLUMNS], ARRIVAL_ORDER)


def build_price_series(reports: DataFrame) -> tuple[DataFrame, Timeline]:
    """Return the price time series for each key and the ``Timeline`` used to scan it."""
    timeline = Timeline.of(
        reports.withColumn("updated_at", parse_time_unchecked(F.col("lastupdated"))),
        KEY_COLUMNS,
        ["updated_at"],
    )
    return (
        deduplicate_price_points(get_timestamped_reports(reports)).drop(*ARRIVAL_ORDER),
        timeline,
    )


def compute_daily_prices(reports: DataFrame, max_fill_days: int = 6) -> DataFrame:
    """Return each key's closing ``price`` per ``price_date``, up to the date the last report was received.

    Dates with no update are forward-filled from the previous closing price for up to ``max_fill_days``.
    """
    day = F.col("day")
    timestamped = get_timestamped_reports(reports).withColumn(
        "day", F.col("updated_at").cast("date")
    )
    # After this aggregation, even a hot key has only one row per day.
    closing_prices = keep_latest(
        timestamped, [*KEY_COLUMNS, "day"], ["updated_at", *ARRIVAL_ORDER]
    )
    next_close_date = F.lead(day).over(Window.partitionBy(*KEY_COLUMNS).orderBy(day))
    last_date = reports.agg(F.max("received_at").cast("date")).scalar()
    intervals = closing_prices.withColumn(
        "until",
        F.least(
            F.date_sub(next_close_date, 1), F.date_add(day, max_fill_days), last_date
        ),
    )
    day_offsets = F.sequence(F.lit(0), F.datediff("until", day))
    filled = intervals.filter(day <= F.col("until")).withColumn(
        "age", F.explode(day_offsets)
    )
    return filled.select(
        *KEY_COLUMNS, F.date_add(day, F.col("age")).alias("price_date"), "price"
    )
