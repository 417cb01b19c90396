"""Message brokers for publishing a message log and subscribing to it as a stream."""

import queue
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from forecourt.schemas import TABLE_SCHEMAS
from forecourt.shipping import register_module_by_value

register_module_by_value(__name__)

RECEIVED_SCHEMA = TABLE_SCHEMAS["topic_messages"]

_MAX_WAITING_MESSAGES = 10_000


class Broker(Protocol):
    def publish(self, messages: Iterable[Row]) -> None:
        """Publish rows with a ``topic`` and ``payload`` as they arrive, using one connection per Spark task."""

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return a topic's messages as a streaming DataFrame with ``RECEIVED_SCHEMA``."""


def send_lane(
    broker: Broker,
    pause_seconds: float,
    lane_sizes: Mapping[int, int],
    messages: Iterable[Row],
) -> None:
    """Publish one partition at its share of the overall rate. Partition starts are staggered by ``pause_seconds``."""
    partition_id = TaskContext.get().partitionId()
    if partition_id in lane_sizes:
        time.sleep(pause_seconds * sorted(lane_sizes).index(partition_id))
        messages = throttle(
            messages,
            pause_seconds * sum(lane_sizes.values()) / lane_sizes[partition_id],
        )
    broker.publish(messages)


def throttle(items: Iterable, pause_seconds: float) -> Iterator:
    """Yield at most one item every ``pause_seconds``, without bursting to catch up after a stall."""
    for item in items:
        next_yield_at = time.monotonic() + pause_seconds
        yield item
        if (remaining := next_yield_at - time.monotonic()) > 0:
            time.sleep(remaining)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class SpoolFolder:
    """A broker that writes Parquet files to a PyArrow-accessible directory, for consumers on the same storage.

    A message is flushed immediately unless the task wrote a file within the last ``linger_seconds``, in which case
    it is buffered until the next flush. Delivery is at-least-once; ``msg_id`` is preserved for deduplication.
    """

    path: str
    linger_seconds: float = 0.05

    def publish(self, messages: Iterable[Row]) -> None:
        buffer, next_flush_at = [], time.monotonic()
        for message in messages:
            buffer.append((message.msg_id, message.topic, _utc_now(), message.payload))
            if time.monotonic() >= next_flush_at:
                self._deliver(buffer)
                buffer = []
                next_flush_at = time.monotonic() + self.linger_seconds
        if buffer:
            self._deliver(buffer)

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        return (
            spark.readStream.schema(RECEIVED_SCHEMA)
            .parquet(f"{self.path}/*.parquet")
            .filter(F.col("topic") == topic)
        )

    def _deliver(self, messages: list[tuple]) -> None:
        types = {
            "msg_id": pa.int64(),
            "topic": pa.string(),
            "received_at": pa.timestamp("us"),
            "payload": pa.binary(),
        }
        fs, folder = FileSystem.from_uri(self.path)
        stem = f"{folder}/{uuid.uuid4().hex}"
        fs.create_dir(folder)
        pq.write_table(
            pa.table(list(zip(*messages)), schema=pa.schema(types)),
            f"{stem}.part",
            filesystem=fs,
        )
        fs.move(f"{stem}.part", f"{stem}.parquet")


def _paho_client():
    try:
        from paho.mqtt import client as mqtt
    except ImportError as error:
        raise ImportError(
            "MQTT needs the paho-mqtt package, version 2 or later."
        ) from error
    return mqtt.Client(mqtt.CallbackAPIVersion.VERSION2)


@dataclass(frozen=True)
class MqttBroker:
    """An MQTT broker with at-least-once publishing.

    MQTT does not support replay, so a subscription uses a single connection, assigns IDs in arrival order and
    misses any messages published while it is disconnected.
    """

    host: str
    port: int = 1883
    timeout_seconds: float = 60.0
    new_client: Callable = _paho_client

    def publish(self, messages: Iterable[Row]) -> None:
        client = self.new_client()
        client.connect(self.host, self.port)
        client.loop_start()
        try:
            for message in messages:
                message_info = client.publish(message.topic, message.payload, qos=1)
                message_info.wait_for_publish(self.timeout_seconds)
                if not message_info.is_published():
                    raise TimeoutError(f"{self.host} did not acknowledge a message.")
        finally:
            client.disconnect()
            client.loop_stop()

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        broker = self

        class MqttSource(DataSource):
            @classmethod
            def name(cls) -> str:
                return "forecourt_mqtt"

            def schema(self) -> str:
                return RECEIVED_SCHEMA

            def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
                return _Subscription(broker, topic)

        spark.dataSource.register(MqttSource)
        return spark.readStream.format(MqttSource.name()).load()


class _Subscription(SimpleDataSourceStreamReader):
    """A stream reader that returns the MQTT messages received since the last micro-batch."""

    def __init__(self, broker: MqttBroker, topic: str):
        self._broker = broker
        self._topic = topic
        self._inbox = None

    def initialOffset(self) -> dict:
        return {"next_id": 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        if self._inbox is None:
            self._connect()
        first_id = start["next_id"]
        rows = [
            (first_id + index, *self._inbox.get())
            for index in range(self._inbox.qsize())
        ]
        return iter(rows), {"next_id": first_id + len(rows)}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter(())

    def _connect(self) -> None:
        # Backpressure: a full queue blocks the client and stops acknowledgements, so the backlog stays on the broker.
        self._inbox = queue.Queue(_MAX_WAITING_MESSAGES)
        client = self._broker.new_client()
        client.on_connect = lambda *_: client.subscribe(self._topic, qos=1)
        client.on_message = self._receive
        client.connect(self._broker.host, self._broker.port)
        client.loop_start()

    def _receive(self, _client, _user_data, message) -> None:
        self._inbox.put((message.topic, _utc_now(), message.payload))
