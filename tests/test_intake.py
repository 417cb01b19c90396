"""Tests for ingestion rate limits, out-of-order polls, state recovery, and per-batch I/O as history grows."""

import json
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from forecourt.plans import monitoring
from forecourt.plans.message_steps import stream_rate_limit
from forecourt.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from forecourt.session import STATE_STORE_SETTINGS
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.csv_files import save_csv
from forecourt.sources.json_files import load_saved_state
from forecourt.sources.keyed_table import BUCKETS_SETTING, KeyedTable
from forecourt.sources.replay import split_by_id_range
from forecourt.sources.tables import read_table
from forecourt.streaming.change_feed import ChangeFeed, ReportDeduplicator
from forecourt.streaming.landing import Landing
from forecourt.streaming.publisher import DeltaPublisher, Publisher
from forecourt.streaming.relay import TopicRecorder
from forecourt.streaming.subscriber import Subscriber
from tests.support import (
    NAN,
    NOON,
    T2,
    assert_matches_job_sql,
    make_df,
    message,
    price,
    report,
    response,
    station,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def scattered(spark, awkward_dir, tmp_path_factory):
    """Return a log of three batches with increasing poll IDs, each split across several files."""
    log = BatchLog(
        spark,
        str(tmp_path_factory.mktemp("scattered")),
        TABLE_SCHEMAS["feed_responses"],
    )
    for batch_id, polls_df in enumerate(
        split_by_id_range(
            read_table(spark, awkward_dir, "feed_responses"), "poll_id", 3
        )
    ):
        log.append(batch_id, polls_df.repartition(3))
    return log


def test_backlog_is_processed_in_order_within_rate_limit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, topic_messages=[message(msg_id, {}) for msg_id in reversed(range(6))]
    )
    stream_rate_limit(spark, data_dir, str(tmp_path / "job"))
    log = TopicRecorder(spark, str(tmp_path / "job")).messages
    batches = [
        collect_sorted_rows(log.read_batches([batch_id]), "msg_id")
        for batch_id in log.batch_ids()
    ]
    assert batches == [[(0,), (1,)], [(2,), (3,)], [(4,), (5,)]]


@pytest.mark.parametrize("job_type", [Landing, Publisher])
def test_skips_duplicate_polls_and_quarantines_late_polls(
    spark, tmp_path, caplog, job_type
):
    def make_polls(*ids):
        rows = [
            response(
                n,
                "snapshot" if n == 2 else "delta",
                [station("1")],
                [price("1", "A", n)],
            )
            for n in ids
        ]
        return make_df(spark, "feed_responses", rows)

    job = job_type(spark, str(tmp_path))
    job.process(make_polls(1, 2, 4), 0)
    job.process(make_polls(1, 3, 4, 5), 1)
    assert collect_sorted_rows(job.polls.history(), "poll_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert (
        collect_sorted_rows(job.late.read()) == collect_sorted_rows(make_polls(3))
        and "1 polls came after later ones" in caplog.text
    )


def test_restored_state_matches_export_and_is_overridden_by_new_messages(
    spark, tmp_path
):
    old, new = (Subscriber(spark, str(tmp_path / name)) for name in ("old", "new"))
    records = [price("007", "B", NAN), price(None, "", None, None), price("7", "A", 1)]
    old.process(make_df(spark, "topic_messages", [message(50, records)]), 0)
    old.export_json(str(tmp_path / "saved"))
    # The truncated line is synthetic test data.
    (tmp_path / "saved" / "part-9.json").write_text('{"stationcode": "9", "pri\n')

    new.restore_from(str(tmp_path / "saved"))
    assert collect_sorted_rows(
        new.records.read(), *RECORD_FIELDS
    ) == collect_sorted_rows(old.records.read(), *RECORD_FIELDS)
    assert [
        (path[-11:], reason) for path, reason in collect_sorted_rows(new.skipped.read())
    ] == [("part-9.json", "corrupt line")]
    new.process(make_df(spark, "topic_messages", [message(0, price("007", "B", 2))]), 0)
    state = new.export_json().orderBy("state_pos").collect()
    assert [(row.stationcode, row.price, row.origin) for row in state] == [
        (None, None, "file"),
        ("7", 1, "file"),
        ("007", 2, "message"),
    ]


@pytest.mark.parametrize(
    ("layout", "n_records"), [("auto", 2), ("array", 2), ("lines", 0)]
)
def test_load_saved_state_reports_wrong_layout_or_missing_path(
    spark, tmp_path, layout, n_records
):
    (tmp_path / "state.json").write_text(
        json.dumps([price("1", "A", 1), price("2", "A", 2)], indent=2)
    )
    state = load_saved_state(spark, str(tmp_path), layout)
    assert state.records.count() == n_records and state.skipped.isEmpty() == bool(
        n_records
    )
    assert collect_sorted_rows(
        load_saved_state(spark, str(tmp_path / "absent"), layout).skipped, "reason"
    ) == [("missing",)]


def test_new_publisher_resumes_from_previous_csv_export(spark, tmp_path):
    saved = [
        {"row_id": 2, **price("007", "A", 1), "brand": ""},
        {"row_id": 1, **price("007", "A", 9)},
    ]
    save_csv(
        make_df(spark, "saved_prices", [*saved, {"row_id": 3, **price("7", "A", NAN)}]),
        str(tmp_path / "csv"),
    )
    message_counts = []
    for name, prices in (
        ("first", [price("007", "A", 1), price("8", "A", 5)]),
        ("second", [price("8", "A", 5, T2)]),
    ):
        publisher = DeltaPublisher(spark, str(tmp_path / name))
        publisher.restore(str(tmp_path / "csv"))
        polls = [
            response(1, "delta", [station("8")], prices),
            response(2, "snapshot", [station("8")], prices),
        ]
        publisher.backfill(
            make_df(spark, "feed_responses", polls), "poll_id", instalments=1
        )
        message_counts.append(publisher.messages.read().count())
        state_df = publisher.export_csv(str(tmp_path / "csv"))
    assert message_counts == [0, 1]
    assert set(collect_sorted_rows(state_df, "stationcode", "price")) == {
        ("007", 1),
        ("7", "NaN"),
        ("8", 5),
    }


def test_state_store_defaults_to_rocksdb(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    for name in STATE_STORE_SETTINGS:
        session.conf.unset(name)
    monitoring.stream_drop_resends(session, awkward_dir, str(tmp_path), instalments=1)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert all(session.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_backfill_flushes_state_and_live_run_resumes_with_changelog_checkpointing(
    spark, tmp_path
):
    def list_changelogs():
        return {
            path.name
            for path in (tmp_path / "checkpoint" / "state").rglob("*.changelog")
        }

    def make_reports(*prices, start_id):
        rows = [
            report(poll_id, 0, "a", "R91", cents)
            for poll_id, cents in enumerate(prices, start_id)
        ]
        return make_df(spark, "price_reports", rows)

    deduplicator = ReportDeduplicator(spark, str(tmp_path))
    deduplicator.backfill(make_reports(150, 151, start_id=1), "poll_id", instalments=1)
    assert list_changelogs() == set()

    input_log = BatchLog(spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["price_reports"])
    input_log.append(input_log.next_batch_id(), make_reports(150, 152, start_id=3))
    deduplicator.catch_up(input_log.stream())
    deduplicator.backfill(
        make_reports(151, 152, 153, start_id=5), "poll_id", instalments=1
    )
    assert list_changelogs() == {"2.changelog"}
    assert collect_sorted_rows(deduplicator.passed.read(), "poll_id", "price") == [
        (1, 150),
        (2, 151),
        (4, 152),
        (7, 153),
    ]


@pytest.fixture
def rows_opened(monkeypatch):
    """Record the total row count of the input files for each ``KeyedTable`` read."""
    original_read, counts = KeyedTable._rows, []

    def read_and_count(*args):
        df = original_read(*args)
        counts.append(
            sum(
                pq.read_metadata(file.removeprefix("file://")).num_rows
                for file in df.inputFiles()
            )
        )
        return df

    monkeypatch.setattr(KeyedTable, "_rows", read_and_count)
    return counts


def test_single_key_batch_reads_one_state_bucket(spark, tmp_path, rows_opened):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BUCKETS_SETTING, "20")
    feed = ChangeFeed(session, str(tmp_path))
    feed.seed(
        make_df(
            session,
            "saved_prices",
            [{"row_id": n, **price(str(n), "A", 1)} for n in range(1000)],
        )
    )
    feed.process(
        feed.prepare(make_df(session, "price_reports", [report(1, 0, "7", "A", 2)])), 0
    )
    assert collect_sorted_rows(
        feed.messages.read(), "stationcode", "old_price", "price"
    ) == [("7", 1, 2)]
    assert 0 < sum(rows_opened) < 80


@pytest.mark.parametrize(
    "job", [monitoring.stream_hourly_prices, monitoring.stream_delivery_latency]
)
def test_per_batch_io_does_not_grow_with_history(spark, tmp_path, rows_opened, job):
    times = [NOON + timedelta(hours=6 * n) for n in range(200)]
    prices = [price("1", "A", 150, f"{time:%d/%m/%Y %H:%M:%S}") for time in times]
    reports = [
        report(n, 0, *record.values(), received_at=times[n])
        for n, record in enumerate(prices)
    ]
    messages = [
        message(n, record, received_at=times[n] + timedelta(seconds=5))
        for n, record in enumerate(prices)
    ]
    for rows in (reports, messages):
        Random(0).shuffle(rows)
    data_dir = write_tables(tmp_path, price_reports=reports, topic_messages=messages)

    assert_matches_job_sql(
        job(spark, data_dir, str(tmp_path / "job"), instalments=5),
        job.__name__,
        data_dir,
    )
    batch_dirs = [
        path
        for name in ("hours", "latencies")
        for path in tmp_path.glob(f"job/{name}/upserts/batch_*")
    ]
    assert [pq.read_table(batch_dir).num_rows for batch_dir in batch_dirs] == [40] * 5
    # Each batch has 40 reports and 40 messages. Exclude the last read, which loads the full result.
    assert max(rows_opened[:-1]) <= 90
