"""Change logs and SCD Type 2 history tables, rebuilt from archived data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics.bars import DailyBars
from forecourt.operators.cleaning import drop_missing_keys
from forecourt.operators.columns import expand_struct
from forecourt.operators.dedup import keep_latest
from forecourt.operators.merge import UNCHANGED, nullify_nan_prices, track_changes
from forecourt.operators.prices import build_price_series
from forecourt.operators.responses import extract_usable_prices
from forecourt.operators.snapshots import diff_snapshots
from forecourt.operators.timeline import Timeline, running_count
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS, PRICE_FIELDS, STATION_DETAILS
from forecourt.sources.folders import resolve_output_folder
from forecourt.sources.replay import split_by_id_range
from forecourt.sources.tables import read_table, save_table


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insert and update in the archive, with old and new values and a per-key sequence number.

    Only the last report per key and poll is used. Replaying the log yields each key's last price and timestamp.
    """
    reports = drop_missing_keys(read_table(spark, data_dir, "price_reports")).select(
        *PRICE_FIELDS, *ARRIVAL_ORDER
    )
    return Timeline.of(reports, KEY_COLUMNS, ["poll_id"]).chain(
        keep_latest(nullify_nan_prices(reports), ["poll_id", *KEY_COLUMNS], ["pos"]),
        lambda timeline, df: track_changes(df, timeline).filter(
            F.col("op") != UNCHANGED
        ),
        lambda timeline, changes: timeline.scan(changes, change_no=running_count()),
    )


def price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 price history by event time. The last interval for each key is open-ended."""
    price_series, timeline = build_price_series(
        read_table(spark, data_dir, "price_reports")
    )
    intervals = timeline.runs(
        price_series, equal_in=["price"], marks=["updated_at"]
    ).selectExpr(
        *KEY_COLUMNS,
        "run_start.updated_at AS valid_from",
        "next_start.updated_at AS valid_to",
        "price",
        "run_length AS n_points",
    )
    return save_table(intervals, resolve_output_folder(spark, output, "price-history"))


def station_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of station details. Unchanged records do not create a new version."""
    records = drop_missing_keys(
        expand_struct(read_table(spark, data_dir, "station_records"), "location"),
        ["code"],
    )
    runs = Timeline.of(records, ["code"], ["record_id"]).runs(
        records, equal_in=STATION_DETAILS, marks=["received_at"]
    )
    versions = runs.selectExpr(
        "code",
        "run_no AS version_no",
        *STATION_DETAILS,
        "run_start.received_at AS valid_from",
        "next_start.received_at AS valid_to",
        "run_length AS n_records",
    )
    return save_table(versions, resolve_output_folder(spark, output, "station-history"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive usable snapshots of each feed."""
    return diff_snapshots(
        extract_usable_prices(read_table(spark, data_dir, "feed_responses"))
    )


def daily_price_bars(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Build daily price bars in incremental loads ordered by ``poll_id``, each updating the affected days."""
    bars = DailyBars(spark, resolve_output_folder(spark, output, "daily-bars"))
    for batch in split_by_id_range(
        read_table(spark, data_dir, "price_reports"), "poll_id", loads
    ):
        bars.load(batch)
    return bars.read()
