"""Standalone steps for merging the archive into the saved state, as dry runs that leave the state unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.cleaning import drop_missing_keys
from forecourt.operators.joins import lookup
from forecourt.operators.merge import (
    UNCHANGED,
    UPDATE,
    append,
    detect_changes,
    diff_states,
    upsert,
)
from forecourt.operators.prices import (
    last_reports,
    get_latest_saved_prices,
    with_station_details,
)
from forecourt.operators.timeline import number_rows
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS, PRICE_FIELDS, STATION_DETAILS
from forecourt.sources.folders import materialize
from forecourt.sources.tables import read_table

_MERGE_ORDER = (*ARRIVAL_ORDER, "row_id")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the saved and incoming rows by column name."""
    return append(*_read_saved_and_new_prices(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, keeping the last one per key."""
    return last_reports(read_table(spark, data_dir, "price_reports"))


def merged_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state after the upsert: each key's last report, falling back to its saved row."""
    return upsert(
        *_read_saved_and_new_prices(spark, data_dir), KEY_COLUMNS, _MERGE_ORDER
    )


def order_by_last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of the merged state in arrival order, with the most recently updated key last."""
    return number_rows(
        materialize(merged_state(spark, data_dir)), _MERGE_ORDER, "state_pos"
    )


def join_semi_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming rows whose key exists in the saved state."""
    saved, incoming = _read_saved_and_new_prices(spark, data_dir)
    return lookup(
        incoming, saved.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
    )


def join_old_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved price and the last reported price for each key that has both."""
    saved, incoming = _read_saved_and_new_prices(spark, data_dir)
    return (
        diff_states(get_latest_saved_prices(saved), last_reports(incoming), KEY_COLUMNS)
        .filter(F.col("op").isin(UPDATE, UNCHANGED))
        .drop("op")
    )


def filter_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's last report if it changes the saved price or timestamp, along with the previous values."""
    saved, incoming = _read_saved_and_new_prices(spark, data_dir)
    return detect_changes(
        get_latest_saved_prices(saved), incoming, KEY_COLUMNS, ARRIVAL_ORDER
    ).drop("op")


def lookup_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the merge would publish: changed prices enriched with station details."""
    changed = filter_changed(spark, data_dir).select(*PRICE_FIELDS)
    enriched = with_station_details(
        changed, read_table(spark, data_dir, "station_records"), how="left"
    )
    return enriched.select(*PRICE_FIELDS, *STATION_DETAILS)


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that the merge would apply to the saved prices."""
    saved, incoming = _read_saved_and_new_prices(spark, data_dir)
    return detect_changes(
        get_latest_saved_prices(saved),
        incoming,
        KEY_COLUMNS,
        ARRIVAL_ORDER,
        include_inserts=True,
    )


def _read_saved_and_new_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    saved = read_table(spark, data_dir, "saved_prices").select(*PRICE_FIELDS, "row_id")
    return saved, drop_missing_keys(
        read_table(spark, data_dir, "price_reports")
    ).select(*PRICE_FIELDS, *ARRIVAL_ORDER)
