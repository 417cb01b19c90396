"""Streaming jobs that replay archived reports and messages, and stop once all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.times import time_bucket
from forecourt.sources.folders import resolve_output_folder
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.change_feed import ChangeFeed, ReportDeduplicator
from forecourt.streaming.dashboards import HourlyPrices, LiveFuelAverages
from forecourt.streaming.job import StreamJob
from forecourt.streaming.monitors import (
    StationGapMonitor,
    PriceJumpAlerts,
    StationSilences,
    build_latency_events,
)


def stream_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Seed from the saved state, then publish price or timestamp changes to existing keys with the previous values."""
    feed = ChangeFeed(spark, resolve_output_folder(spark, output, "change-feed"))
    feed.seed(read_table(spark, data_dir, "saved_prices"))
    feed.backfill(
        read_table(spark, data_dir, "price_reports").drop("received_at"),
        "poll_id",
        instalments,
    )
    return feed.messages.read().drop("topic", "message_key", "payload")


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Deduplicate price reports, dropping resent and re-ingested rows regardless of how late they arrive."""
    job = ReportDeduplicator(
        spark, resolve_output_folder(spark, output, "resend-filter")
    )
    job.backfill(read_table(spark, data_dir, "price_reports"), "poll_id", instalments)
    return job.passed.read()


def stream_hourly_prices(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Maintain price statistics by hour, fuel type and brand. Late-arriving reports update earlier hours."""
    station_records = read_table(spark, data_dir, "station_records")
    job = HourlyPrices(
        spark, resolve_output_folder(spark, output, "hourly-prices"), station_records
    )
    _backfill_by_time(job, read_table(spark, data_dir, "price_reports"), instalments)
    return job.result()


def stream_live_fuel_averages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the average and minimum current price per fuel type from the topic's messages."""
    job = LiveFuelAverages(spark, resolve_output_folder(spark, output, "live-averages"))
    job.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return job.result()


def stream_price_jump_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Alert when a station's price changes by more than 10%, ignoring late and duplicate reports."""
    job = PriceJumpAlerts(spark, resolve_output_folder(spark, output, "jump-alerts"))
    job.backfill(read_table(spark, data_dir, "price_reports"), "poll_id", instalments)
    return job.alerts.read()


def stream_station_silences(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Detect stations that stop reporting for more than a week, and when they resume."""
    job = StationSilences(spark, resolve_output_folder(spark, output, "silences"))
    reports = read_table(spark, data_dir, "price_reports").select(
        "stationcode", "received_at"
    )
    _backfill_by_time(job, reports, instalments)
    return job.result()


def stream_delivery_latency(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Measure each change's latency from poll to subscriber delivery."""
    job = StationGapMonitor(
        spark, resolve_output_folder(spark, output, "delivery-latency")
    )
    messages, reports = (
        read_table(spark, data_dir, name)
        for name in ("topic_messages", "price_reports")
    )
    _backfill_by_time(job, build_latency_events(messages, reports), instalments)
    return job.result()


def _backfill_by_time(job: StreamJob, archive: DataFrame, instalments: int) -> None:
    job.backfill(
        archive.withColumn("second", time_bucket(F.col("received_at"), 1)),
        "second",
        instalments,
    )
