"""Geospatial analysis of prices and stations. Stations without valid coordinates are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics.geography import (
    MARKET_RADIUS_KM,
    COMPETITOR_RADIUS_KM,
    compare_with_competitors,
    find_markets,
    find_sites,
    get_geolocated_stations,
)
from forecourt.operators.joins import lookup
from forecourt.operators.prices import get_latest_valid_prices
from forecourt.sources.tables import read_table

CELLS_PER_DEGREE = [1, 10]


def nearby_competitors(
    spark: SparkSession, data_dir: str, radius_km: float = COMPETITOR_RADIUS_KM
) -> DataFrame:
    """Compare each current price with nearby prices for the same fuel and identify the cheapest competitor."""
    prices = get_latest_valid_prices(read_table(spark, data_dir, "price_reports"))
    return compare_with_competitors(
        prices, read_table(spark, data_dir, "station_records"), radius_km
    )


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current prices by fuel type into 1-degree and 0.1-degree grid cells for a heat map."""
    stations = get_geolocated_stations(
        read_table(spark, data_dir, "station_records"), "isadblueavailable"
    )
    prices = lookup(
        get_latest_valid_prices(read_table(spark, data_dir, "price_reports")),
        stations,
        ["stationcode"],
    )
    resolution = F.col("cells_per_degree")
    cells = prices.withColumn(
        "cells_per_degree", F.explode(F.lit(CELLS_PER_DEGREE))
    ).groupBy(
        resolution,
        F.floor(F.col("latitude") * resolution).alias("cell_y"),
        F.floor(F.col("longitude") * resolution).alias("cell_x"),
        "fueltype",
    )
    return cells.agg(
        F.count("*").alias("n_stations"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.count_if("isadblueavailable").alias("n_adblue"),
    )


def local_markets(
    spark: SparkSession, data_dir: str, radius_km: float = MARKET_RADIUS_KM
) -> DataFrame:
    """Group stations into local markets: connected components linking stations within ``radius_km`` of each other."""
    return find_markets(read_table(spark, data_dir, "station_records"), radius_km)


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve station codes to physical sites by transitively matching on station ID or address."""
    return find_sites(read_table(spark, data_dir, "station_records"))
