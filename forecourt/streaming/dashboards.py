"""Aggregate tables for live dashboards. Both jobs accept out-of-order input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import is_valid_price
from forecourt.functions.times import hour_start, week_start
from forecourt.operators.dedup import keep_latest
from forecourt.operators.messages import decode_payloads, filter_by_topic
from forecourt.operators.prices import (
    filter_valid_prices,
    with_station_details,
    with_update_time,
)
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS, TOPIC
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.keyed_table import KeyedTable, build_bucket_column
from forecourt.streaming.job import StreamJob

_HOUR_KEY = ("hour_start", "fueltype", "brand")
_COUNTED_SCHEMA = (
    "poll_id BIGINT, pos BIGINT, received_on DATE, "
    "stationcode STRING, fueltype STRING, hour_start TIMESTAMP_NTZ, price DOUBLE"
)
_HOURS_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, fueltype STRING, brand STRING, "
    "n_reports BIGINT, min_price DOUBLE, sum_price DOUBLE, max_price DOUBLE"
)
_LIVE_SCHEMA = (
    "stationcode STRING, fueltype STRING, price DOUBLE, msg_id BIGINT, item_pos BIGINT"
)
_PARTIALS_SCHEMA = (
    "bucket BIGINT, fueltype STRING, n_stations BIGINT, sum_price DOUBLE, max_price DOUBLE, "
    "cheapest STRUCT<price: DOUBLE, stationcode: STRING>"
)
_AVERAGES_SCHEMA = "fueltype STRING, n_stations BIGINT, min_price DOUBLE, mean_price DOUBLE, max_price DOUBLE, cheapest_code STRING"


class HourlyPrices(StreamJob):
    """Aggregates price statistics by fuel type, brand and event-time hour.

    There is no watermark, so late reports always update their hour. ``counted`` stores every report to
    deduplicate redelivered polls; each batch reads only the partitions for its own arrival dates.
    Results do not depend on input order, but per-batch cost stays constant as history grows only in arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str, station_records: DataFrame):
        super().__init__(spark, folder)
        self.station_records = station_records
        day = F.col("received_on")
        week = week_start(F.col("hour_start"))
        self.counted = KeyedTable(
            spark,
            f"{folder}/counted",
            _COUNTED_SCHEMA,
            [*ARRIVAL_ORDER, "received_on"],
            partition=day,
        )
        self.hours = KeyedTable(
            spark, f"{folder}/hours", _HOURS_SCHEMA, _HOUR_KEY, partition=week
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_reports = with_update_time(
            stream.filter(
                F.col("fueltype").isNotNull() & is_valid_price(F.col("price"))
            )
        )
        received_on = F.col("received_at").cast("date").alias("received_on")
        return valid_reports.select(
            *ARRIVAL_ORDER,
            received_on,
            *KEY_COLUMNS,
            hour_start(F.col("updated_at")).alias("hour_start"),
            "price",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        existing_reports = self.counted.read_near(batch, before=batch_id)
        self.counted.upsert(
            batch_id,
            batch.distinct().join(existing_reports, list(ARRIVAL_ORDER), "left_anti"),
        )

        new_reports = self.counted.upserted(batch_id)
        increments = with_station_details(
            new_reports, self.station_records, "brand", how="left"
        ).selectExpr(
            *_HOUR_KEY,
            "1L n_reports",
            "price min_price",
            "price sum_price",
            "price max_price",
        )
        previous_stats = self.hours.read(
            batch_id, matching=new_reports.select("hour_start", "fueltype").distinct()
        )
        grouped = increments.unionByName(previous_stats).groupBy(*_HOUR_KEY)
        self.hours.upsert(
            batch_id,
            grouped.agg(
                F.sum("n_reports").alias("n_reports"),
                F.min("min_price").alias("min_price"),
                F.sum("sum_price").alias("sum_price"),
                F.max("max_price").alias("max_price"),
            ),
        )

    def result(self) -> DataFrame:
        mean_price = (F.col("sum_price") / F.col("n_reports")).alias("mean_price")
        return self.hours.read().select(
            *_HOUR_KEY, "n_reports", "min_price", mean_price, "max_price"
        )


class LiveFuelAverages(StreamJob):
    """Maintains current price statistics per fuel type for a topic, refreshed after every batch.

    An update may replace the minimum price, so the statistics cannot be adjusted incrementally. Instead, partial
    aggregates are stored per bucket of ``live``, and each batch recomputes only the buckets it updates.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str = TOPIC):
        super().__init__(spark, folder)
        self.topic = topic
        bucket = build_bucket_column(spark, folder, KEY_COLUMNS)
        self.live = KeyedTable(
            spark,
            f"{folder}/live",
            _LIVE_SCHEMA,
            KEY_COLUMNS,
            ["msg_id", "item_pos"],
            bucket,
        )
        self.partials = KeyedTable(
            spark, f"{folder}/partials", _PARTIALS_SCHEMA, ["bucket", "fueltype"]
        )
        self.versions = BatchLog(spark, f"{folder}/averages", _AVERAGES_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = decode_payloads(
            filter_by_topic(stream, self.topic).select("msg_id", "payload"),
            [*KEY_COLUMNS, "price"],
        )
        return filter_valid_prices(records).drop("form")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.live.upsert(batch_id, keep_latest(batch, KEY_COLUMNS, self.live.order))
        affected_buckets = self.live.read_near(
            self.live.upserted(batch_id), batch_id + 1
        )
        partials = affected_buckets.groupBy(
            self.live.partition.alias("bucket"), "fueltype"
        ).agg(
            F.count("*").alias("n_stations"),
            F.sum("price").alias("sum_price"),
            F.max("price").alias("max_price"),
            F.min(F.struct("price", "stationcode")).alias("cheapest"),
        )
        self.partials.upsert(batch_id, partials)
        by_fuel_type = self.partials.read(batch_id + 1).groupBy("fueltype")
        averages = by_fuel_type.agg(
            F.sum("n_stations").alias("n_stations"),
            F.min("cheapest")["price"].alias("min_price"),
            (F.sum("sum_price") / F.sum("n_stations")).alias("mean_price"),
            F.max("max_price").alias("max_price"),
            F.min("cheapest")["stationcode"].alias("cheapest_code"),
        )
        self.versions.append(batch_id, averages)

    def result(self) -> DataFrame:
        return self.versions.read_batches(self.versions.batch_ids()[-1:])
