"""Streaming jobs that move messages between message logs and an external broker or shared folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.batch_log import BatchLog
from forecourt.sources.brokers import RECEIVED_SCHEMA, Broker, send_lane
from forecourt.streaming.job import StreamJob

PAUSE_SECONDS = 0.1


class Relay(StreamJob):
    """Publishes a message log to a broker with at-least-once delivery.

    Messages are hash-partitioned by ``key`` into ``lanes`` partitions (one per core by default). Each partition is
    sent in the order of the ``sequence`` columns, which preserves per-key ordering. The overall rate limit is one
    message per ``pause_seconds``, divided among the partitions in proportion to their sizes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        broker: Broker,
        key: Column | str,
        pause_seconds: float = PAUSE_SECONDS,
        lanes: int | None = None,
        sequence: Sequence[str] = ("msg_id",),
    ):
        super().__init__(spark, folder)
        self.broker = broker
        self.key = key
        self.pause_seconds = pause_seconds
        self.lanes = lanes or spark.sparkContext.defaultParallelism
        self.sequence = sequence

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Matches the partition ID that ``repartition`` assigns to each key.
        partition_id = F.pmod(F.hash(self.key), F.lit(self.lanes))
        partition_sizes = (
            dict(batch_df.groupBy(partition_id).count().collect())
            if self.pause_seconds
            else {}
        )
        partitioned_df = batch_df.repartition(
            self.lanes, self.key
        ).sortWithinPartitions(*self.sequence)
        send_partition = partial(
            send_lane, self.broker, self.pause_seconds, partition_sizes
        )
        partitioned_df.select(*self.sequence, "topic", "payload").foreachPartition(
            send_partition
        )


def relay_to_folder(
    messages_df: DataFrame, output_path: str, checkpoint_path: str
) -> DataFrame:
    """Write the currently available messages to a Parquet folder exactly once, and return that folder as a stream.

    There is no rate limit, and only ``msg_id`` defines the order, so messages need not be partitioned by key.
    """
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    writer = messages_df.select(
        "msg_id", "topic", now_utc.alias("received_at"), "payload"
    ).writeStream
    writer.trigger(availableNow=True).start(
        output_path, "parquet", checkpointLocation=checkpoint_path
    ).awaitTermination()
    return messages_df.sparkSession.readStream.schema(RECEIVED_SCHEMA).parquet(
        output_path
    )


class TopicRecorder(StreamJob):
    """Persists a subscription to the ``messages`` log so that it can be replayed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.messages = BatchLog(spark, f"{folder}/messages", RECEIVED_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.messages.append(batch_id, batch_df)

    def digests(self) -> DataFrame:
        """Return the size and SHA-256 hash of each stored payload, for reconciliation with the sent messages."""
        payload_size = F.octet_length("payload").cast("bigint").alias("payload_bytes")
        return self.messages.read().select(
            "msg_id",
            "topic",
            payload_size,
            F.sha2("payload", 256).alias("payload_sha256"),
        )
