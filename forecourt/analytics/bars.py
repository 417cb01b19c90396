"""Daily open, high, low and close (OHLC) prices, maintained incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import week_start
from forecourt.operators.prices import deduplicate_price_points, get_timestamped_reports
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS
from forecourt.sources.keyed_table import KeyedTable

_DAY_KEY = (*KEY_COLUMNS, "price_date")
_DAY_SCHEMA = "stationcode STRING, fueltype STRING, price_date DATE"
_POINT_SCHEMA = (
    f"{_DAY_SCHEMA}, updated_at TIMESTAMP_NTZ, price DOUBLE, poll_id BIGINT, pos BIGINT"
)
_BAR_SCHEMA = f"{_DAY_SCHEMA}, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, n_points BIGINT"


class DailyBars:
    """A table with one OHLC bar per station, fuel type and event date.

    A later report can correct a day's high or low, so the price points are stored alongside the
    bars. Each load reads only the affected weekly partitions and recomputes only the affected bars.
    Loads may overlap or arrive out of order. An interrupted load must be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        week = week_start(F.col("price_date"))
        self._points = KeyedTable(
            spark,
            f"{folder}/points",
            _POINT_SCHEMA,
            ["updated_at", *_DAY_KEY],
            ARRIVAL_ORDER,
            week,
        )
        self._bars = KeyedTable(
            spark, f"{folder}/bars", _BAR_SCHEMA, _DAY_KEY, partition=week
        )

    def load(self, reports: DataFrame) -> None:
        batch_id = self._points.next_batch_id()
        points = deduplicate_price_points(get_timestamped_reports(reports))
        self._points.upsert(
            batch_id, points.withColumn("price_date", F.col("updated_at").cast("date"))
        )

        affected_keys = self._points.upserted(batch_id).select(*_DAY_KEY).distinct()
        points_by_day = self._points.read(matching=affected_keys).groupBy(*_DAY_KEY)
        bars = points_by_day.agg(
            F.min_by("price", "updated_at").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "updated_at").alias("close_price"),
            F.count("*").alias("n_points"),
        )
        self._bars.upsert(batch_id, bars)

    def read(self) -> DataFrame:
        return self._bars.read()
