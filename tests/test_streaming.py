"""Tests for streaming jobs with varying batch sizes, crashes between writes and out-of-order input."""

import json
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from forecourt.plans.sql import load_job_sql
from forecourt.schemas import TABLE_SCHEMAS
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.feed_api import FeedResponse, credentials_for_replay
from forecourt.sources.tables import read_table
from forecourt.streaming.dashboards import HourlyPrices, LiveFuelAverages
from forecourt.streaming.landing import Poller
from forecourt.streaming.monitors import (
    StationGapMonitor,
    StationSilences,
    build_latency_events,
)
from forecourt.streaming.publisher import Publisher, PublisherSettings
from forecourt.streaming.subscriber import Subscriber
from tests.support import (
    NOON,
    T2,
    assert_matches_job_sql,
    make_df,
    price,
    report,
    response,
    run_sql,
    station,
    parse_strict_json,
    collect_sorted_rows,
)


def make_inbox(spark, tmp_path, table_name):
    return BatchLog(spark, str(tmp_path / table_name), TABLE_SCHEMAS[table_name])


def crash(monkeypatch, when, path_suffix, batch):
    """Simulate a process crash before or after appending `batch` to the log whose path ends with `path_suffix`."""
    original_append = BatchLog.append

    def failing_append(log, batch_id, df):
        should_fail = log.path.endswith(path_suffix) and batch_id == batch
        if not should_fail or when == "after":
            original_append(log, batch_id, df)
        if should_fail:
            raise RuntimeError("crash")

    monkeypatch.setattr(BatchLog, "append", failing_append)


def test_job_with_existing_output_raises_if_checkpoint_is_missing(spark, tmp_path):
    subscriber = Subscriber(spark, str(tmp_path / "job"))
    subscriber.rejects.append(0, subscriber.rejects.read())
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        subscriber.catch_up(make_inbox(spark, tmp_path, "topic_messages").stream())


def test_publisher_exposes_only_committed_batches_and_skips_stale_polls(
    spark, tmp_path, monkeypatch
):
    def make_polls_df(*rows):
        return make_df(
            spark,
            "feed_responses",
            [response(*row[:2], [station("1")], row[2:]) for row in rows],
        )

    publisher = Publisher(
        spark, str(tmp_path), PublisherSettings(records_per_message=2, export_seconds=0)
    )
    snapshot = (
        2,
        "snapshot",
        price("1", "A", 1),
        price("1", "B", 2),
        price("1", "C", 3),
    )
    publisher.process(make_polls_df((1, "delta", price("1", "early", 9)), snapshot), 0)
    second_batch_df = make_polls_df(
        snapshot,
        (3, "delta", price("1", "A", 1), price("1", "B", 2, T2), price("1", "new", 0)),
    )
    with monkeypatch.context() as patch:
        crash(patch, "before", "polls/upserts", batch=1)
        with pytest.raises(RuntimeError):
            publisher.process(second_batch_df, 1)
    assert collect_sorted_rows(publisher.state(), "fueltype", "poll_id") == [
        ("A", 2),
        ("B", 2),
        ("C", 2),
    ]

    publisher.process(second_batch_df, 1)
    assert collect_sorted_rows(publisher.state(), "fueltype", "poll_id") == [
        ("A", 3),
        ("B", 3),
        ("C", 2),
        ("new", 3),
    ]
    assert spark.read.csv(str(tmp_path / "state_csv"), header=True).count() == 4
    first_chunk, second_chunk, change = (
        parse_strict_json(row[-1])
        for row in collect_sorted_rows(
            publisher.messages.read(), "poll_id", "ordinal", "payload"
        )
    )
    assert [
        [record["fueltype"] for record in chunk]
        for chunk in (first_chunk, second_chunk)
    ] == [["A", "B"], ["C"]]
    assert (change["fueltype"], change["lastupdated"]) == ("B", T2)


def test_hourly_prices_handle_late_and_duplicate_reports(spark, awkward_dir, tmp_path):
    reports_df = read_table(spark, awkward_dir, "price_reports")
    inbox = make_inbox(spark, tmp_path, "price_reports")
    hourly_prices = HourlyPrices(
        spark, str(tmp_path / "job"), read_table(spark, awkward_dir, "station_records")
    )
    for batch_id, condition in enumerate(
        ["poll_id > 200", "pos % 2 = 0", "poll_id < 250"]
    ):
        inbox.append(batch_id, reports_df.filter(condition).coalesce(1))
    hourly_prices.catch_up(inbox.follow(max_batches=1))
    assert hourly_prices.counted.next_batch_id() == 3
    assert_matches_job_sql(hourly_prices.result(), "stream_hourly_prices", awkward_dir)


def test_subscribers_handle_out_of_order_messages(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    inbox = make_inbox(spark, tmp_path, "topic_messages")
    for batch_id, condition in enumerate(["msg_id > 200", "msg_id < 300"]):
        inbox.append(batch_id, messages_df.filter(condition).coalesce(1))
    subscriber = Subscriber(spark, str(tmp_path / "subscriber"))
    averages = LiveFuelAverages(spark, str(tmp_path / "averages"))
    for job in (subscriber, averages):
        job.catch_up(inbox.follow(max_batches=1))
    expected = run_sql(awkward_dir, load_job_sql("stream_subscriber_state"))
    assert collect_sorted_rows(
        subscriber.export_json(), *expected.column_names
    ) == collect_sorted_rows(expected)
    assert averages.versions.batch_ids() == [0, 1]
    assert_matches_job_sql(averages.result(), "stream_live_fuel_averages", awkward_dir)


def test_latency_is_independent_of_stream_arrival_order(spark, awkward_dir, tmp_path):
    logs = {
        table: make_inbox(spark, tmp_path, table)
        for table in ("topic_messages", "price_reports")
    }
    latency_monitor = StationGapMonitor(spark, str(tmp_path / "job"))
    batches = [
        ("price_reports", "pos % 2 = 1"),
        ("topic_messages", "true"),
        ("price_reports", "pos % 2 = 0"),
    ]
    for batch_id, (table, condition) in enumerate(batches):
        logs[table].append(
            batch_id, read_table(spark, awkward_dir, table).filter(condition)
        )
        latency_monitor.catch_up(
            build_latency_events(*(log.stream() for log in logs.values()))
        )
    assert_matches_job_sql(
        latency_monitor.result(), "stream_delivery_latency", awkward_dir
    )


def test_reporting_gap_opens_after_threshold_and_closes_on_next_report(spark, tmp_path):
    monitor = StationSilences(spark, str(tmp_path), hours=10)
    batch_results = []
    for batch_id, (code, hours) in enumerate(
        [("1", 0), (None, 10), (None, 11.5), ("1", 13)]
    ):
        reports = [
            report(
                batch_id, 0, code, "R91", 1, received_at=NOON + timedelta(hours=hours)
            )
        ]
        monitor.process(make_df(spark, "price_reports", reports), batch_id)
        batch_results.append(
            collect_sorted_rows(monitor.result(), "resumed_at", "silent_hours")
        )
    assert batch_results == [[], [], [(None, 11)], [(NOON + timedelta(hours=13), 13)]]


def test_poller_requests_snapshot_after_possible_data_loss(
    spark, tmp_path, monkeypatch
):
    class FakeFeedService:
        """Feed service that issues a dummy token and fails only for poll ID 3."""

        repeatable = False
        body = response(0, "delta", [station("1")], [price("1", "R91", 1)])["body"]

        def ask_token(self, headers):
            return FeedResponse(200, json.dumps({"access_token": "made-up"}))

        def ask_prices(self, request, endpoint, headers):
            return (
                FeedResponse(503)
                if request["poll_id"] == 3
                else FeedResponse(200, self.body)
            )

    poller = Poller(
        spark,
        str(tmp_path),
        make_df(spark, "feed_id BIGINT", [(10,), (20,)]),
        FakeFeedService(),
        credentials_for_replay,
    )
    with monkeypatch.context() as patch:
        crash(patch, "before", "responses", batch=3)
        with pytest.raises(StreamingQueryException, match="crash"):
            poller.start(poller.ticks(), interval_seconds=0).awaitTermination()
    query = poller.start(poller.ticks(), interval_seconds=3600)
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    kinds = [
        kind
        for _, _, kind in collect_sorted_rows(
            poller.responses.read(before=4), "feed_id", "poll_id", "kind"
        )
    ]
    assert kinds == ["snapshot", "delta", "snapshot", "snapshot"] + [
        "snapshot",
        "delta",
        "delta",
        "snapshot",
    ]
