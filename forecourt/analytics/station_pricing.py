"""Station price indices and segmentation by pricing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.caching import cached
from forecourt.operators.dedup import keep_latest
from forecourt.operators.joins import lookup
from forecourt.operators.prices import filter_plausible_prices
from forecourt.operators.timeline import Timeline, aggregate_over_key
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS
from forecourt.sources.folders import materialize

_FUEL_DAY_KEY = ["fueltype", "day"]
_BEHAVIOUR_FEATURES = ("price_level", "price_swing", "active_days")


def price_index(reports: DataFrame, n_iterations: int) -> DataFrame:
    """Compute each station's price index (baseline 100), controlling for the fuel types and days it reports.

    Log price is modelled as a station fixed effect plus a fuel-day (*cell*) fixed effect. Each iteration
    fits the cell effects given the current station effects, then refits the station effects.

    The observations are partitioned by station and cached. As long as the cell effects are small enough
    to broadcast, each iteration shuffles only partial sums per cell.
    """
    prices = _get_dated_prices(reports)
    closing_prices = keep_latest(prices, [*KEY_COLUMNS, "day"], ARRIVAL_ORDER).select(
        *KEY_COLUMNS, "day", F.log("price").alias("y")
    )
    timeline = Timeline.of(
        prices.select(*KEY_COLUMNS, "day").distinct(), ["stationcode"], _FUEL_DAY_KEY
    )
    residual = F.col("y") - F.col("cell_effect")

    with cached(
        timeline.scan(
            closing_prices, n_observations=aggregate_over_key(F.sum, F.lit(1))
        )
    ) as observations:
        fitted = observations.withColumn("residual_sum", F.lit(0.0))
        station_effect = F.col("residual_sum") / F.col("n_observations")
        for _ in range(n_iterations):
            cell_effects = materialize(
                fitted.groupBy(*_FUEL_DAY_KEY).agg(
                    F.avg(F.col("y") - station_effect).alias("cell_effect")
                )
            )
            fitted = timeline.scan(
                lookup(observations, cell_effects, _FUEL_DAY_KEY),
                residual_sum=aggregate_over_key(F.sum, residual),
            )
        by_station = fitted.groupBy("stationcode", "n_observations")
        return materialize(
            by_station.agg((100 * F.exp(F.max(station_effect))).alias("price_index"))
        )


def compute_pricing_behaviour(reports: DataFrame, min_reports: int) -> DataFrame:
    """Compute price level and spread (relative to each fuel's mean) and active days for stations with enough reports."""
    prices = _get_dated_prices(reports).distinct()
    daily_stats = materialize(
        prices.groupBy(*KEY_COLUMNS, "day").agg(
            F.count("*").alias("n"),
            F.sum("price").alias("total"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    fuel_means = materialize(
        daily_stats.groupBy("fueltype").agg(
            (F.sum("total") / F.sum("n")).alias("usual")
        )
    )
    station_stats = (
        lookup(daily_stats, fuel_means, ["fueltype"])
        .groupBy("stationcode")
        .agg(
            F.expr("sum(total / usual) / sum(n)").alias("price_level"),
            F.expr("max(high / usual) / min(low / usual)").alias("price_swing"),
            F.count_distinct("day").alias("active_days"),
            F.sum("n").alias("n_reports"),
        )
    )
    return station_stats.filter(F.col("n_reports") >= min_reports).drop("n_reports")


def segment_stations(behaviour: DataFrame, n_segments: int) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardised behaviour features."""
    behaviour = materialize(behaviour)
    feature_stats = behaviour.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _BEHAVIOUR_FEATURES)
    ).first()
    scaled_cols = {
        f"scaled_{name}": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_BEHAVIOUR_FEATURES, feature_stats)
        if stddev and stddev > 1e-12 * abs(mean)
    }
    if not scaled_cols:
        return behaviour.withColumn("segment", F.lit(0))
    dataset = VectorAssembler(
        inputCols=list(scaled_cols), outputCol="features"
    ).transform(behaviour.withColumns(scaled_cols))
    model = KMeans(k=n_segments, seed=0, tol=0.05, predictionCol="segment").fit(dataset)
    return model.transform(dataset).select(*behaviour.columns, "segment")


def _get_dated_prices(reports: DataFrame) -> DataFrame:
    return filter_plausible_prices(reports).select(
        *ARRIVAL_ORDER,
        *KEY_COLUMNS,
        F.col("received_at").cast("date").alias("day"),
        "price",
    )
