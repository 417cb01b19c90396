"""Models fitted to the report archive. They use plausible prices only, from 50 to 500 cents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics.cycles import find_cycles
from forecourt.analytics.forecasts import forecast_prices, predict_rises
from forecourt.analytics.geography import MARKET_RADIUS_KM, find_markets
from forecourt.analytics.station_pricing import (
    price_index,
    compute_pricing_behaviour,
    segment_stations,
)
from forecourt.operators.joins import lookup
from forecourt.operators.prices import compute_daily_prices, filter_plausible_prices
from forecourt.sources.folders import materialize
from forecourt.sources.tables import read_table

TRAINING_CUTOFF = "2025-10-13 00:00:00"


def station_price_index(
    spark: SparkSession, data_dir: str, passes: int = 10
) -> DataFrame:
    """Compute a price index per station, controlling for fuel type and report date. 103 means 3% above baseline."""
    return price_index(read_table(spark, data_dir, "price_reports"), passes)


def forecast_next_price(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before ``cutoff`` and forecast later prices, aiming to beat a previous-price baseline."""
    return forecast_prices(read_table(spark, data_dir, "price_reports"), cutoff)


def predict_price_rise(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before ``cutoff`` and predict the probability that the next update is a sharp price rise."""
    return predict_rises(read_table(spark, data_dir, "price_reports"), cutoff)


def cluster_station_pricing(
    spark: SparkSession, data_dir: str, n_segments: int = 4, min_reports: int = 10
) -> DataFrame:
    """Cluster stations by price level, price volatility and number of reporting days."""
    return segment_stations(
        compute_pricing_behaviour(
            read_table(spark, data_dir, "price_reports"), min_reports
        ),
        n_segments,
    )


def detect_price_cycles(
    spark: SparkSession, data_dir: str, radius_km: float = MARKET_RADIUS_KM
) -> DataFrame:
    """Detect price cycles per local market and fuel type: period, peaks, troughs and the next expected trough."""
    markets = find_markets(read_table(spark, data_dir, "station_records"), radius_km)
    markets = materialize(markets.selectExpr("code AS stationcode", "market_code"))
    reports = filter_plausible_prices(read_table(spark, data_dir, "price_reports"))
    series_keys = ["market_code", "fueltype"]
    market_prices = lookup(
        compute_daily_prices(reports), markets, ["stationcode"], like=reports
    )
    return find_cycles(
        market_prices.groupBy(*series_keys, "price_date").agg(
            F.round(F.avg("price"), 6).alias("price")
        ),
        series_keys,
    )
