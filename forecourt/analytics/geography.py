"""Station proximity analysis and entity resolution of station codes into sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import is_valid_coordinate
from forecourt.functions.text import tidy_address
from forecourt.operators.components import group_codes_by_component
from forecourt.operators.joins import lookup
from forecourt.operators.neighbours import find_neighbourhoods
from forecourt.operators.prices import get_current_stations
from forecourt.operators.timeline import number_rows
from forecourt.schemas import KEY_COLUMNS
from forecourt.sources.folders import materialize

COMPETITOR_RADIUS_KM = 5.0
MARKET_RADIUS_KM = 2.0


def get_geolocated_stations(station_records: DataFrame, *detail_cols: str) -> DataFrame:
    """Return ``stationcode``, a numeric ``id`` and coordinates for current stations with a valid location."""
    stations = get_current_stations(
        station_records, "record_id", "latitude", "longitude", *detail_cols
    )
    return stations.filter(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    ).withColumnRenamed("record_id", "id")


def compare_with_competitors(
    prices: DataFrame, station_records: DataFrame, radius_km: float
) -> DataFrame:
    """Return the count, mean and minimum of competitor prices within the radius, per geolocated station and fuel."""
    stations = materialize(get_geolocated_stations(station_records))
    neighbourhoods = find_neighbourhoods(stations, radius_km)
    station_prices = materialize(
        lookup(prices, stations.select("stationcode", "id"), ["stationcode"])
    )
    # Encode (price, code) as a single rank so that finding the cheapest is a plain min with no sort.
    station_prices = materialize(
        number_rows(station_prices, ["price", "stationcode"], "rank")
    )

    group_cols = ["patch", "fueltype"]
    patch_prices = lookup(station_prices, neighbourhoods.members, ["id"])
    totals = patch_prices.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.sum("price").alias("total"),
        F.min("rank").alias("first"),
    )
    # The lowest price in a station's home patch may be its own, so also keep the second lowest.
    rank_in_patch = F.row_number().over(Window.partitionBy(*group_cols).orderBy("rank"))
    second_lowest = (
        patch_prices.withColumn("place", rank_in_patch)
        .filter("place = 2")
        .selectExpr(*group_cols, "rank AS second")
    )
    patch_stats = materialize(totals.join(second_lowest, group_cols, "left"))

    nearby_stats = lookup(
        neighbourhoods.reach.join(station_prices, "id"), patch_stats, group_cols
    )
    competitor_stats = nearby_stats.groupBy(*KEY_COLUMNS, "price").agg(
        F.expr("sum(n - if(is_home, 1, 0))").alias("n_rivals"),
        F.expr("sum(total - if(is_home, price, 0))").alias("total"),
        F.expr("min(if(first = rank, second, first))").alias("rank"),
    )
    rank_lookup = station_prices.selectExpr(
        "rank", "stationcode AS cheapest_code", "price AS cheapest_price"
    )
    return lookup(
        materialize(competitor_stats), rank_lookup, ["rank"], "left"
    ).selectExpr(
        *KEY_COLUMNS,
        "price",
        "n_rivals",
        "try_divide(total, n_rivals) AS mean_rival_price",
        "cheapest_code",
        "cheapest_price"
    )


def find_markets(station_records: DataFrame, radius_km: float) -> DataFrame:
    """Group geolocated stations into connected components of neighbours, each identified by its lowest code.

    Each graph node is a small block whose stations are all mutual neighbours, so node degree is
    bounded regardless of station density.
    """
    stations = materialize(get_geolocated_stations(station_records))
    nearby_patches = find_neighbourhoods(stations, radius_km).reach
    block_counts = nearby_patches.groupBy("id", "block", "patch_block").agg(
        F.sum("n_points").alias("n_points")
    )
    adjacency = materialize(
        block_counts.groupBy("id", F.col("block").alias("node")).agg(
            (F.sum("n_points") - 1).alias("n_neighbours"),
            F.collect_set("patch_block").alias("blocks"),
        )
    )
    members = adjacency.drop("blocks").join(
        stations.selectExpr("id", "stationcode AS code"), "id"
    )
    markets = group_codes_by_component(
        members,
        adjacency.selectExpr("node AS a", "explode(blocks) AS b").filter("a < b"),
    )
    return markets.selectExpr(
        "code", "least_code AS market_code", "n_codes AS n_stations", "n_neighbours"
    )


def find_sites(station_records: DataFrame) -> DataFrame:
    """Group codes that have ever shared a station id or an address, directly or transitively."""
    records = station_records.dropna(subset="code")
    values = F.array(F.col("stationid"), tidy_address(F.col("address")))
    match_keys = records.select(
        "code", F.posexplode(values).alias("field", "value")
    ).filter(F.col("value") != "")
    # Link each code to the lowest code with the same match key, connecting them without generating all pairs.
    shared_keys = (
        match_keys.groupBy("field", "value")
        .agg(F.min("code").alias("a"), F.max("code").alias("z"))
        .filter("a < z")
    )
    edges = lookup(match_keys, shared_keys, ["field", "value"]).selectExpr(
        "a", "code AS b"
    )
    members = records.selectExpr("code", "code AS node").distinct()
    return group_codes_by_component(members, edges).selectExpr(
        "code", "least_code AS site_code", "n_codes"
    )
