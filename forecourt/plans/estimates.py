"""Approximate aggregations using sketches, which each task builds in one pass and which have a fixed shuffle size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import is_valid_price
from forecourt.operators.cleaning import drop_missing_keys
from forecourt.sources.tables import read_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 400
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8 percent.
_REGISTER_BITS = 14
# This many top-k counters bound the error in a station's row count to about 0.02 percent of all rows.
_COUNTERS = 10_000
# Heavy-hitter threshold, midway between the shares for required inclusion (0.5 percent) and required exclusion.
_NOISY_SHARE = 0.0045
# Merge sketches in two stages so that no single task has to read all of them.
_MERGE_GROUPS = 256


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p05, p50 and p95 prices per fuel type and arrival date. Rows with a null date cover all dates."""
    prices = (
        read_table(spark, data_dir, "price_reports")
        .filter(F.col("fueltype").isNotNull() & is_valid_price(F.col("price")))
        .withColumn("report_date", F.col("received_at").cast("date"))
    )
    grouped = prices.groupingSets(
        [["fueltype", "report_date"], ["fueltype"]], "fueltype", "report_date"
    )
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return grouped.agg(F.count("*").alias("n_rows"), *quantile_columns)


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct station counts per fuel type.

    Reports are read once into an HLL sketch per fuel type and day; longer windows union the daily sketches.
    """
    reports = drop_missing_keys(read_table(spark, data_dir, "price_reports"))
    # Hash the station codes first because the sketch ignores empty strings.
    daily_sketches = reports.groupBy(
        "fueltype", F.col("received_at").cast("date").alias("report_date")
    ).agg(F.hll_sketch_agg(F.xxhash64("stationcode"), _REGISTER_BITS).alias("sketch"))
    date_window = Window.partitionBy("fueltype").orderBy(F.unix_date("report_date"))
    period_sketches = {
        "stations_1d": F.col("sketch"),
        "stations_7d": F.hll_union_agg("sketch").over(date_window.rangeBetween(-6, 0)),
        "stations_to_date": F.hll_union_agg("sketch").over(
            date_window.rangeBetween(Window.unboundedPreceding, 0)
        ),
    }
    estimates = (
        F.hll_sketch_estimate(sketch).alias(name)
        for name, sketch in period_sketches.items()
    )
    return daily_sketches.select("fueltype", "report_date", *estimates)


def approx_noisy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations that account for about 0.5 percent or more of all rows, with estimated row counts."""
    reports = read_table(spark, data_dir, "price_reports").dropna(subset="stationcode")
    partial_sketches = (
        reports.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(stationcode, {_COUNTERS})").alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    max_candidates = int(2 / _NOISY_SHARE)
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_COUNTERS}), {max_candidates})"
    )
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        top_k.alias("frequent"), F.sum("n_rows").alias("n_total")
    )
    station_counts = merged.select(
        F.inline("frequent").alias("stationcode", "est_rows"), "n_total"
    )
    return station_counts.filter(F.col("est_rows") >= _NOISY_SHARE * F.col("n_total"))
