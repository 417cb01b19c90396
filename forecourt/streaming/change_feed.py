"""Change capture and deduplication jobs for price reports. Both expect complete polls in ascending ``poll_id`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.cleaning import drop_missing_keys
from forecourt.operators.dedup import keep_earliest, keep_latest
from forecourt.operators.merge import UPDATE, nullify_nan_prices, track_changes
from forecourt.operators.messages import encode_rows
from forecourt.operators.prices import get_latest_saved_prices
from forecourt.operators.timeline import Timeline
from forecourt.schemas import (
    ARRIVAL_ORDER,
    KEY_COLUMNS,
    PRICE_FIELDS,
    PRICE_SCHEMA,
    TABLE_SCHEMAS,
    TOPIC,
)
from forecourt.sources.batch_log import SEED_BATCH, BatchLog
from forecourt.sources.keyed_table import KeyedTable, build_bucket_column
from forecourt.streaming.job import AggregatingJob, StreamJob, drain

_STATE_SCHEMA = f"poll_id BIGINT, pos BIGINT, {PRICE_SCHEMA}"
_MESSAGE_SCHEMA = f"{_STATE_SCHEMA}, old_price DOUBLE, old_lastupdated STRING, topic STRING, message_key STRING, payload BINARY"


class ChangeFeed(StreamJob):
    """Emits a message when the price or timestamp of an existing key changes. New keys are stored without a message.

    State is stored in a table rather than executor memory, so it can grow to any size and never expires. Each batch
    upserts only its own keys and reads only the buckets that contain them.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str = TOPIC):
        super().__init__(spark, folder)
        self.topic = topic
        self.state = KeyedTable(
            spark,
            f"{folder}/state",
            _STATE_SCHEMA,
            KEY_COLUMNS,
            partition=build_bucket_column(spark, folder, KEY_COLUMNS),
        )
        self.messages = BatchLog(spark, f"{folder}/messages", _MESSAGE_SCHEMA)

    def seed(self, saved_prices: DataFrame) -> None:
        """Initialize the state from saved prices, keeping the row with the highest ``row_id`` per key."""
        latest_prices = get_latest_saved_prices(
            saved_prices.select("row_id", *PRICE_FIELDS)
        )
        self.state.upsert(
            SEED_BATCH,
            latest_prices.withColumns({name: F.lit(None) for name in ARRIVAL_ORDER}),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return nullify_nan_prices(drop_missing_keys(stream)).select(
            *ARRIVAL_ORDER, *PRICE_FIELDS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.state.upsert(batch_id, keep_latest(batch, KEY_COLUMNS, ARRIVAL_ORDER))
        previous_state = self.state.read(
            batch_id, matching=self.state.upserted(batch_id).select(*KEY_COLUMNS)
        )
        rows = keep_latest(batch, ["poll_id", *KEY_COLUMNS], ["pos"]).unionByName(
            previous_state
        )
        updates = track_changes(
            rows, Timeline.of(batch, KEY_COLUMNS, ["poll_id"])
        ).filter(F.col("op") == UPDATE)
        self.messages.append(batch_id, encode_rows(updates, PRICE_FIELDS, self.topic))


class ReportDeduplicator(AggregatingJob):
    """Deduplicates reports with no time limit, appending the first report of each distinct price to ``passed``.

    ``dropDuplicates`` would keep an arbitrary duplicate and shuffle all the others. A stateful aggregation
    keeps the earliest report and combines duplicates before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.passed = BatchLog(
            spark, f"{folder}/passed", TABLE_SCHEMAS["price_reports"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return keep_earliest(
            nullify_nan_prices(drop_missing_keys(stream)), PRICE_FIELDS, ARRIVAL_ORDER
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.passed.has(batch_id):
            return drain(batch)
        # A duplicate makes the aggregation re-emit the original report, so filter out polls that were already written.
        last_poll_id = self._last_poll_passed(batch_id)
        self.passed.append(
            batch_id,
            (
                batch
                if last_poll_id is None
                else batch.filter(F.col("poll_id") > last_poll_id)
            ),
        )

    def _last_poll_passed(self, batch_id: int) -> int | None:
        for previous_batch_id in reversed(self.passed.batch_ids(batch_id)):
            last_poll_id = (
                self.passed.read_batches([previous_batch_id])
                .agg(F.max("poll_id"))
                .first()[0]
            )
            if last_poll_id is not None:
                return last_poll_id
        return None
