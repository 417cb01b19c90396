"""Subscriber that materializes the latest record per station and fuel type from one topic."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.caching import cached
from forecourt.operators.dedup import keep_latest
from forecourt.operators.messages import (
    decode_or_reject,
    decode_payloads,
    filter_by_topic,
)
from forecourt.operators.timeline import number_rows
from forecourt.schemas import (
    KEY_COLUMNS,
    PRICE_FIELDS,
    PRICE_SCHEMA,
    RECORD_FIELDS,
    TOPIC,
    ExtraField,
    column_name,
    build_schema,
)
from forecourt.sources.batch_log import SEED_BATCH, BatchLog
from forecourt.sources.json_files import (
    load_saved_state,
    save_json_lines,
    parse_state_records,
)
from forecourt.sources.keyed_table import KeyedTable, build_bucket_column
from forecourt.streaming.job import AggregatingJob, StreamJob, Timer, drain

_log = logging.getLogger(__name__)

# Record origins. The values sort in the order they are applied, so messages override files.
FROM_FILE, FROM_MESSAGE = "file", "message"


class Subscriber(StreamJob):
    """Upserts the last record for each key in full, regardless of its price or timestamp. Keys are never deleted.

    ``sequence`` names the integer columns that order the messages. They are stored with every record,
    so processing is idempotent and tolerates out-of-order messages. Malformed payloads go to the
    ``rejects`` table. If ``export_seconds`` is set, a batch refreshes the JSON export once that interval has elapsed.
    ``extras`` lists additional record fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str = TOPIC,
        sequence: Sequence[str] = ("msg_id",),
        export_seconds: float | None = None,
        extras: Sequence[ExtraField] = (),
    ):
        super().__init__(spark, folder)
        self.topic = topic
        self.sequence = sequence
        self.extras = extras
        self.fields = (*RECORD_FIELDS, *extras)
        sequence_ddl = ", ".join(f"{name} BIGINT" for name in sequence)
        schema = f"{build_schema(self.fields)}, origin STRING, {sequence_ddl}, item_pos BIGINT"
        order_cols = ["origin", *sequence, "item_pos"]
        self.records = KeyedTable(
            spark,
            f"{folder}/records",
            schema,
            KEY_COLUMNS,
            order_cols,
            build_bucket_column(spark, folder, KEY_COLUMNS),
        )
        self.rejects = BatchLog(
            spark, f"{folder}/rejects", f"{sequence_ddl}, reason STRING, payload BINARY"
        )
        self.skipped = BatchLog(
            spark, f"{folder}/skipped", "path STRING, reason STRING"
        )
        self._export_timer = Timer(export_seconds)

    def restore(self, state_files_df: DataFrame) -> None:
        """Seed the state from a table of saved JSON files, ordered before all messages. Only the first restore applies."""
        self._seed(parse_state_records(state_files_df, self.fields))

    def restore_from(self, path: str, layout: str = "auto") -> None:
        """Seed the state from ``export_json`` output or files of one JSON array each. Only the first restore applies.

        Restored records keep their order and sort before all messages, regardless of message sequence numbers.
        Missing or corrupt input is recorded in the ``skipped`` table.
        """
        if self.records.has(SEED_BATCH):
            return
        state = load_saved_state(self.spark, path, layout, self.fields)
        self.skipped.append(SEED_BATCH, state.skipped)
        if n_skipped := self.skipped.read().count():
            _log.warning(
                "%d files or lines of %s could not be restored. See %s.",
                n_skipped,
                path,
                self.skipped.path,
            )
        self._seed(state.records)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_topic(stream_df, self.topic).select(*self.sequence, "payload")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_or_reject(batch_df, self.fields)) as decoded_df:
            self.rejects.append(batch_id, decoded_df.filter(F.isnotnull("reason")))
            self._keep(batch_id, decoded_df.filter(F.isnull("reason")), FROM_MESSAGE)
        if self._export_timer.is_due():
            self.export_json()

    def export_json(self, path: str | None = None) -> DataFrame:
        """Overwrite the saved JSON state, then read it back and return it.

        ``state_pos`` numbers the records by their most recent arrival, so an updated key moves to the end.
        """
        with cached(self.records.read()) as state_df:
            numbered_df = number_rows(state_df, self.records.order, "state_pos")
            return save_json_lines(
                numbered_df,
                path or f"{self.folder}/state_json",
                keep_nan=True,
                extras=self.extras,
            )

    def _seed(self, records_df: DataFrame) -> None:
        self._keep(
            SEED_BATCH,
            records_df.withColumns({name: F.col("file_id") for name in self.sequence}),
            FROM_FILE,
        )

    def _keep(self, batch_id: int, records_df: DataFrame, origin: str) -> None:
        order_cols = [*self.sequence, "item_pos"]
        latest_df = keep_latest(
            records_df.select(*map(column_name, self.fields), *order_cols),
            KEY_COLUMNS,
            order_cols,
        )
        self.records.upsert(batch_id, latest_df.withColumn("origin", F.lit(origin)))


class LatestPerTopic(AggregatingJob):
    """Tracks the latest price per key and topic in the state store, and upserts it into the ``prices`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"topic STRING, {PRICE_SCHEMA}, msg_id BIGINT, item_pos BIGINT"
        self.prices = KeyedTable(
            spark,
            f"{folder}/prices",
            schema,
            [*KEY_COLUMNS, "topic"],
            (),
            build_bucket_column(spark, folder, KEY_COLUMNS),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records_df = decode_payloads(
            stream_df.select("msg_id", "topic", "payload"), PRICE_FIELDS
        ).drop("form")
        return keep_latest(records_df, self.prices.keys, ["msg_id", "item_pos"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.prices.has(batch_id):
            return drain(batch_df)
        self.prices.upsert(batch_id, batch_df)
