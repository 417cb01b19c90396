"""Incremental publisher that emits a feed's snapshot as array messages, then one message per price change."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.caching import cached
from forecourt.operators.cleaning import KEPT, drop_missing_keys, label_responses
from forecourt.operators.dedup import keep_latest
from forecourt.operators.joins import lookup
from forecourt.operators.merge import INSERT, UPDATE, track_changes
from forecourt.operators.messages import (
    RECORDS_PER_MESSAGE,
    decode_payloads,
    encode_batches,
    encode_rows,
    with_poll_ordinals,
)
from forecourt.operators.prices import get_latest_saved_prices
from forecourt.operators.responses import PAIR_ORDER, is_snapshot
from forecourt.operators.timeline import Timeline, last_non_null, number_rows
from forecourt.schemas import (
    KEY_COLUMNS,
    RECORD_FIELDS,
    SNAPSHOT,
    TABLE_SCHEMAS,
    TOPIC,
    ExtraField,
    Field,
    column_name,
    build_schema,
)
from forecourt.sources.batch_log import SEED_BATCH, BatchLog
from forecourt.sources.csv_files import read_csv, save_csv
from forecourt.sources.keyed_table import KeyedTable, build_bucket_column
from forecourt.streaming.job import StreamJob, Timer
from forecourt.streaming.poll_order import filter_new_polls

# ``ordinal`` is the position of a message's first record among the ``n_records`` published for its poll.
MESSAGE_SCHEMA = (
    "poll_id BIGINT, ordinal BIGINT, feed_id BIGINT, n_records BIGINT, op STRING, "
    "old_price DOUBLE, old_lastupdated STRING, topic STRING, message_key STRING, payload BINARY"
)
MESSAGE_SEQUENCE = ("poll_id", "ordinal", "feed_id")

_ORIGIN_SCHEMA = "feed_id BIGINT, base_poll_id BIGINT, poll_id BIGINT, pos BIGINT"
# The counts are null for a poll that was not applied.
_POLLS_SCHEMA = "feed_id BIGINT, poll_id BIGINT, base_poll_id BIGINT, n_saved BIGINT, n_published BIGINT"


@dataclass(frozen=True)
class PublisherSettings:
    """Publisher configuration.

    By default, only snapshots are cleaned, keys first seen in a delta are saved but not published,
    and snapshots are published with any duplicate keys that remain after cleaning. If ``export_seconds``
    is set, a batch refreshes the CSV state export once that interval has elapsed. ``extras`` lists
    additional feed fields to include in the state and the messages.
    """

    topic: str = TOPIC
    records_per_message: int = RECORDS_PER_MESSAGE
    clean_deltas: bool = False
    publish_inserts: bool = False
    unique_snapshot_keys: bool = False
    export_seconds: float | None = None
    extras: Sequence[ExtraField] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        return (*RECORD_FIELDS, *self.extras)

    @property
    def columns(self) -> list[str]:
        return list(map(column_name, self.fields))


class Publisher(StreamJob):
    """Maintains the latest prices for multiple feeds and writes changes to a message log.

    Expects responses in ascending ``poll_id`` order per feed. A feed starts at its first usable snapshot.
    Each snapshot replaces the feed's state and each delta is upserted into it. Duplicate and unusable responses
    are skipped. Unseen responses older than their feed's latest poll are written to the ``late`` table.

    Each price is tagged with its *base*, the snapshot it builds on. Changes are detected within a base,
    and only prices with the feed's latest base are current. This allows any number of polls to be
    applied in one batch, and a feed's state to be replaced without deleting rows.
    """

    _bucketed_by = ("feed_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: PublisherSettings = PublisherSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.messages = get_message_log(spark, folder)
        self.late = BatchLog(spark, f"{folder}/late", TABLE_SCHEMAS["feed_responses"])
        self.polls = KeyedTable(
            spark, f"{folder}/polls", _POLLS_SCHEMA, ["feed_id"], ["poll_id"]
        )
        schema = f"{_ORIGIN_SCHEMA}, {build_schema(settings.fields)}"
        bucket = build_bucket_column(spark, folder, self._bucketed_by)
        self.prices = KeyedTable(
            spark,
            f"{folder}/prices",
            schema,
            [*KEY_COLUMNS, "feed_id"],
            partition=bucket,
        )
        self._export_timer = Timer(settings.export_seconds)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        responses = filter_new_polls(batch, self.polls, self.late, batch_id)
        with (
            cached(label_responses(responses, self.settings.extras)) as labeled_records,
            cached(self._place(responses, labeled_records, batch_id)) as polls,
            cached(self._compare(labeled_records, polls, batch_id)) as changes,
        ):
            upserts = changes.filter("is_saved").select(
                "feed_id", "base_poll_id", "poll_id", "pos", *self.settings.columns
            )
            self.prices.upsert(
                batch_id, keep_latest(upserts, self.prices.keys, ["poll_id"])
            )
            self.messages.append(batch_id, self._encode(changes.filter("is_published")))
            counts = changes.groupBy("poll_id").agg(
                F.count_if("is_saved").alias("n_saved"),
                F.count_if("is_published").alias("n_published"),
            )
            count_columns = {
                name: F.coalesce(name, F.when(F.col("is_applied"), 0))
                for name in ("n_saved", "n_published")
            }
            # Write this table last: readers treat it as the batch's commit marker.
            self.polls.upsert(
                batch_id,
                polls.join(counts, "poll_id", "left").withColumns(count_columns),
            )
        if self._export_timer.is_due():
            self.export_csv()

    def state(self) -> DataFrame:
        """Return the current price for each feed and key, as of the last committed batch."""
        version = self.polls.next_batch_id()
        current_base_ids = self.polls.read(version).select("base_poll_id")
        return lookup(
            self.prices.read(version), current_base_ids, ["base_poll_id"], "left_semi"
        ).drop("base_poll_id")

    def poll_report(self) -> DataFrame:
        """Return the saved and published row counts for each applied poll."""
        return self.polls.history().filter(F.col("n_saved").isNotNull())

    def export_csv(self, path: str | None = None) -> DataFrame:
        """Overwrite the CSV state export and return a DataFrame read back from it."""
        return save_csv(self._exported(), path or f"{self.folder}/state_csv")

    def _exported(self) -> DataFrame:
        return self.state().select("feed_id", *self.settings.columns)

    def _place(
        self, responses: DataFrame, labeled_records: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return each poll with its base snapshot and an ``is_applied`` flag."""
        usable_polls = labeled_records.select(
            "poll_id", is_snapshot().alias("is_base")
        ).distinct()
        new_polls = responses.select(
            "feed_id", "poll_id", F.lit(True).alias("is_new")
        ).join(usable_polls, "poll_id", "left")
        previous_polls = self.polls.read(batch_id).selectExpr(
            "feed_id", "poll_id", "base_poll_id AS earlier_base"
        )
        polls_with_base = Timeline.of(responses, ["feed_id"], ["poll_id"]).scan(
            new_polls.unionByName(previous_polls, allowMissingColumns=True),
            base_poll_id=last_non_null(
                F.when(F.col("is_base"), F.col("poll_id")).otherwise(
                    F.col("earlier_base")
                )
            ),
        )
        is_applied = F.isnotnull("is_base") & F.isnotnull("base_poll_id")
        return polls_with_base.filter("is_new").select(
            "feed_id", "poll_id", "base_poll_id", is_applied.alias("is_applied")
        )

    def _compare(
        self, labeled_records: DataFrame, polls: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the accepted rows of applied polls with their change type and ``is_saved`` and ``is_published`` flags."""
        is_valid = F.col("outcome") == KEPT
        accepted = drop_missing_keys(labeled_records).filter(
            is_valid if self.settings.clean_deltas else is_valid | ~is_snapshot()
        )
        dedup_window = Window.partitionBy("poll_id", *KEY_COLUMNS).orderBy(
            *map(F.desc, PAIR_ORDER)
        )
        is_last = F.row_number().over(dedup_window) == 1
        applied_polls = polls.filter("is_applied").select("poll_id", "base_poll_id")
        rows = accepted.join(applied_polls, "poll_id").withColumn("is_saved", is_last)

        delta_keys = (
            accepted.filter(~is_snapshot()).select(*self.prices.keys).distinct()
        )
        previous_state = self.prices.read(batch_id, matching=delta_keys).withColumn(
            "is_saved", F.lit(True)
        )
        changes = track_changes(
            rows.unionByName(previous_state, allowMissingColumns=True),
            Timeline.of(accepted, self.prices.keys, ["poll_id", *PAIR_ORDER]),
            counts=F.col("is_saved"),
            era=F.col("base_poll_id"),
        )

        snapshot_filter = (
            F.col("is_saved") if self.settings.unique_snapshot_keys else F.lit(True)
        )
        delta_filter = F.col("is_saved") & F.col("op").isin(
            [UPDATE, INSERT] if self.settings.publish_inserts else [UPDATE]
        )
        is_published = F.when(is_snapshot(), snapshot_filter).otherwise(delta_filter)
        return (
            changes.filter(F.col("kind").isNotNull())
            .withColumn("is_published", is_published)
            .drop("code", "outcome")
        )

    def _encode(self, records: DataFrame) -> DataFrame:
        snapshot_messages = encode_snapshots(
            with_poll_ordinals(records.filter(is_snapshot())), self.settings
        )
        changes = with_poll_ordinals(records.filter(~is_snapshot()))
        change_messages = encode_rows(
            changes, self.settings.fields, self.settings.topic
        )
        return snapshot_messages.unionByName(
            change_messages.select(*snapshot_messages.columns)
        )


class DeltaPublisher(Publisher):
    """A publisher that bootstraps from a saved CSV state and ignores snapshots.

    The CSV has no feed ids, so all feeds share one state and use ``feed_id`` 0 in the tables and messages.
    """

    _bucketed_by = KEY_COLUMNS

    def restore(self, path: str) -> None:
        """Restore state from ``export_csv`` output, keeping the highest ``row_id`` per key. Later calls are no-ops."""
        saved_prices = read_csv(
            self.spark,
            path,
            StructType.fromDDL(f"row_id BIGINT, {build_schema(self.settings.fields)}"),
        )
        # Treat the saved state as a synthetic snapshot that precedes every poll.
        base_id, null = F.lit(-(2**63)), F.lit(None)
        common_columns = {"feed_id": F.lit(0), "base_poll_id": base_id}
        origin_columns = {**common_columns, "poll_id": null, "pos": F.col("row_id")}
        self.prices.upsert(
            SEED_BATCH,
            get_latest_saved_prices(saved_prices).withColumns(origin_columns),
        )
        poll_columns = {
            **common_columns,
            "poll_id": base_id,
            "n_saved": null,
            "n_published": null,
        }
        self.polls.upsert(
            SEED_BATCH, self.spark.range(1, numPartitions=1).withColumns(poll_columns)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.polls.has(SEED_BATCH):
            raise ValueError(
                "Restore a saved state first: without one, no delta could be applied."
            )
        return stream.filter(~is_snapshot()).withColumn(
            "feed_id", F.lit(0).cast("bigint")
        )

    def _exported(self) -> DataFrame:
        return number_rows(self.state(), ["poll_id", "pos"], "row_id").select(
            "row_id", *self.settings.columns
        )


def get_message_log(spark: SparkSession, folder: str) -> BatchLog:
    """Return the message log of the publisher that writes to ``folder``."""
    return BatchLog(spark, f"{folder}/messages", MESSAGE_SCHEMA)


def encode_snapshots(
    numbered_records: DataFrame, settings: PublisherSettings
) -> DataFrame:
    """Encode numbered snapshot records as array messages matching ``MESSAGE_SCHEMA``."""
    messages = encode_batches(
        numbered_records,
        within=["poll_id", "feed_id", "n_records"],
        summaries=[F.min("ordinal").alias("ordinal")],
        fields=settings.fields,
        size=settings.records_per_message,
        topic=settings.topic,
    )
    null_columns = {
        name: F.lit(None) for name in ("old_price", "old_lastupdated", "message_key")
    }
    return messages.drop("batch_no").withColumns(
        {"op": F.lit(SNAPSHOT), **null_columns}
    )


def decode_published_records(
    messages: DataFrame, fields: Sequence[Field] = RECORD_FIELDS
) -> DataFrame:
    """Decode a publisher's messages, assigning each record its own ``ordinal``."""
    records = decode_payloads(messages, fields)
    return records.withColumn("ordinal", F.col("ordinal") + F.col("item_pos")).drop(
        "item_pos"
    )
