"""Tests for relaying messages to brokers, using a file-backed fake MQTT broker with a placeholder address."""

import time
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from forecourt.plans.publishing import relay_backlog, stream_broker_relay
from forecourt.sources.brokers import MqttBroker
from forecourt.streaming.relay import Relay, TopicRecorder
from tests.support import make_df, message, collect_sorted_rows, write_tables

MESSAGES = [
    message(msg_id, f"m{msg_id}".encode(), "other" if msg_id == 3 else "fuel/all")
    for msg_id in (5, 1, 3, 2, 4)
]


@pytest.fixture
def broker(tmp_path):
    """Return a broker whose fake clients log each ``publish`` call, with a timestamp, to the file ``wire``."""
    log_path = str(tmp_path / "wire")

    class FakeMqttClient:
        on_connect = on_message = None

        def connect(self, host, port):
            Path(log_path).touch()

        def loop_start(self):
            if self.on_connect:
                self.on_connect()

        def subscribe(self, topic, qos):
            for _, published_topic, payload in (
                line.split() for line in Path(log_path).read_text().splitlines()
            ):
                if published_topic == topic:
                    self.on_message(
                        self,
                        None,
                        SimpleNamespace(topic=topic, payload=payload.encode()),
                    )

        def publish(self, topic, payload, qos):
            with open(log_path, "a") as file:
                file.write(f"{time.monotonic()} {topic} {payload.decode()}\n")
            return SimpleNamespace(
                wait_for_publish=lambda timeout: None, is_published=lambda: True
            )

        def disconnect(self):
            pass

        loop_stop = disconnect

    return MqttBroker("broker.example", new_client=FakeMqttClient)


def read_published_messages(tmp_path) -> list[tuple[float, str]]:
    return [
        (float(timestamp), payload)
        for timestamp, _, payload in map(
            str.split, (tmp_path / "wire").read_text().splitlines()
        )
    ]


def test_relay_preserves_per_key_order_and_applies_default_rate_limit(
    spark, tmp_path, broker
):
    relay = Relay(spark, str(tmp_path / "relay"), broker, key=F.length("payload"))
    relay.backfill(make_df(spark, "topic_messages", MESSAGES), "msg_id")
    timestamps, payloads = zip(*read_published_messages(tmp_path))
    assert payloads == ("m1", "m2", "m3", "m4", "m5")
    assert all(later - earlier >= 0.09 for earlier, later in pairwise(timestamps))


def test_parallel_publishers_share_rate_limit(spark, tmp_path, broker):
    messages = [
        message(msg_id, f"{msg_id % 5}-{msg_id:02d}".encode())
        for msg_id in reversed(range(40))
    ]
    relay = Relay(
        spark,
        str(tmp_path / "relay"),
        broker,
        F.col("msg_id") % 5,
        pause_seconds=0.05,
        lanes=2,
    )
    relay.backfill(make_df(spark, "topic_messages", messages), "msg_id", instalments=1)
    timestamps, payloads = zip(*read_published_messages(tmp_path))
    assert sorted(payloads, key=lambda payload: payload[0]) == sorted(
        row["payload"].decode() for row in messages
    )
    assert max(timestamps) - min(timestamps) > 0.05 * 35


def test_messages_are_written_to_spool_incrementally(spark, tmp_path):
    received = stream_broker_relay(
        spark, write_tables(tmp_path, topic_messages=MESSAGES), str(tmp_path / "job")
    )
    assert collect_sorted_rows(received, "msg_id") == [(1,), (2,), (4,), (5,)]
    mtimes = sorted(
        file.stat().st_mtime for file in (tmp_path / "job" / "spool").iterdir()
    )
    assert len(mtimes) >= 4 and mtimes[-1] - mtimes[0] >= 0.25


def test_single_key_backlog_write_is_parallel_and_idempotent(spark, tmp_path):
    backlog = make_df(
        spark, "topic_messages", [message(msg_id, b"{}") for msg_id in range(40)]
    )
    backlog.repartition(4).write.parquet(str(tmp_path / "topic_messages.parquet"))
    for _ in range(2):
        received = relay_backlog(spark, str(tmp_path), str(tmp_path / "job"))
        assert collect_sorted_rows(received, "msg_id") == [
            (msg_id,) for msg_id in range(40)
        ]
    delivered_dir = tmp_path / "job" / "delivered"
    assert len({file.name.split("-")[1] for file in delivered_dir.glob("part-*")}) > 1
    assert spark.read.parquet(str(delivered_dir)).count() == 40


def test_messages_round_trip_through_mqtt_client(spark, tmp_path, broker):
    relay = Relay(spark, str(tmp_path / "relay"), broker, "topic", pause_seconds=0)
    relay.backfill(make_df(spark, "topic_messages", MESSAGES), "msg_id")
    recorder = TopicRecorder(spark, str(tmp_path / "recorder"))
    query = recorder.start(broker.subscribe(spark, "fuel/all"), interval_seconds=0.2)
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(recorder.messages.read(), "msg_id", "payload") == [
        (0, b"m1"),
        (1, b"m2"),
        (2, b"m4"),
        (3, b"m5"),
    ]
