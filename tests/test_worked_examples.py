"""Test job outputs against manually calculated expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from forecourt.plans import (
    cleaning_steps,
    history,
    ingest_steps,
    market,
    publishing,
    quality,
    state,
)
from forecourt.plans.sql import load_job_sql
from tests.support import (
    NAN,
    NOON,
    T1,
    T2,
    assert_same_rows,
    message,
    price,
    report,
    response,
    run_sql,
    station,
    write_tables,
)

MONDAY = datetime(2025, 4, 7)
FAILED = {"http_status": 503}


@pytest.fixture
def rows_of(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns its rows as sorted tuples."""

    def run_job(job, *columns, **tables):
        result_df = job(spark, write_tables(tmp_path, **tables))
        result_df = result_df.select(*columns or result_df.columns)
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_job


def make_poll_response(poll_id, kind, *prices, **overrides):
    price_records = prices or [price("1", "A", 1)]
    return response(
        poll_id,
        kind,
        [station("1")],
        price_records,
        requested_at=minutes_after_noon(poll_id),
        **overrides,
    )


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_price_reports(*rows):
    """Build reports from (station, fuel, price, days after Monday) tuples, with received_at set to the event time."""
    timestamps = [MONDAY + timedelta(days=row[3]) for row in rows]
    return [
        report(i, 0, *rows[i][:3], f"{ts:%d/%m/%Y %H:%M:%S}", received_at=ts)
        for i, ts in enumerate(timestamps)
    ]


FEED_WITH_FAILURES = [
    make_poll_response(1, "delta", **FAILED),
    make_poll_response(2, "snapshot"),
    make_poll_response(3, "delta", body="{}"),
    make_poll_response(4, "delta", **FAILED),
    make_poll_response(5, "snapshot", body="<html>"),
    make_poll_response(6, "delta", body="{"),
    make_poll_response(7, "delta"),
    make_poll_response(8, "snapshot"),
    make_poll_response(9, "snapshot", **FAILED),
    make_poll_response(10, "snapshot", feed_id=2),
]


def test_feed_outages(rows_of):
    assert rows_of(quality.feed_outages, feed_responses=FEED_WITH_FAILURES) == [
        (1, 1, 1, 1, 1, minutes_after_noon(1), minutes_after_noon(2), 2),
        (4, 1, 6, 3, 2, minutes_after_noon(4), minutes_after_noon(7), 8),
        (9, 1, 9, 1, 0, minutes_after_noon(9), None, None),
    ]


def test_poller_requests_snapshot_then_deltas_and_resyncs_after_lost_delta(rows_of):
    columns = ("poll_id", "endpoint", "reason", "lost_poll_id", "as_recorded")
    assert rows_of(
        publishing.stream_resync_requests, *columns, feed_responses=FEED_WITH_FAILURES
    ) == [
        (1, "prices", "start", None, False),
        (2, "prices", "start", None, True),
        (3, "prices/new", None, None, True),
        (4, "prices/new", None, None, True),
        (5, "prices", "lost_delta", 4, True),
        (6, "prices", "lost_delta", 4, False),
        (7, "prices", "lost_delta", 4, False),
        (8, "prices", "lost_delta", 4, True),
        (9, "prices/new", None, None, False),
        (10, "prices", "start", None, True),
    ]


TWO_SNAPSHOTS = [
    make_poll_response(
        1,
        "snapshot",
        price("1", "same", NAN),
        price("1", "told", 1),
        price("1", "untold", 1),
        price("1", "gone", 1),
    ),
    make_poll_response(2, "delta", price("1", "told", 9), price("1", "told", 2)),
    make_poll_response(3, "delta", price("1", "untold", 2), **FAILED),
    make_poll_response(
        4,
        "snapshot",
        price("1", "same", None),
        price("1", "told", 2),
        price("1", "untold", 1, T2),
        price("1", "new", 3),
    ),
]


def test_reconcile_snapshots(rows_of):
    assert rows_of(quality.reconcile_snapshots, feed_responses=TWO_SNAPSHOTS) == [
        (4, 1, 1, 1, 2, 1, 1, 1)
    ]


def test_snapshot_diff(rows_of):
    assert rows_of(history.snapshot_diff, feed_responses=TWO_SNAPSHOTS) == [
        (4, 1, 1, "1", "gone", "delete", 1, T1, None, None),
        (4, 1, 1, "1", "new", "insert", None, None, 3, T1),
        (4, 1, 1, "1", "told", "update", 1, T1, 2, T1),
        (4, 1, 1, "1", "untold", "update", 1, T1, 1, T2),
    ]


def test_poll_row_counts(rows_of):
    stations = [station("1"), station("1"), station("2", brand=None)]
    prices = [
        price("1", "A", 1),
        price("1", "B", 0),
        price("2", "A", 1),
        price("9", "A", 1),
        price(None, "A", 1),
    ]
    polls = [
        response(1, "delta", stations, prices),
        response(2, "delta", stations),
        make_poll_response(3, "delta", **FAILED),
    ]
    assert rows_of(quality.poll_row_counts, feed_responses=polls) == [
        (1, 1, "usable", 3, 5, 2, 5, 4, 2, 1),
        (2, 1, "empty", 3, 0, 0, 0, 0, 0, 0),
        (3, 1, "failed", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_daily_market_trend(rows_of):
    reports = make_price_reports(
        ("1", "A", 90, 0), ("1", "A", 100, 0.5), ("2", "A", 200, 6), ("2", "A", 260, 7)
    )
    assert rows_of(market.daily_market_trend, price_reports=reports) == [
        *(("A", date(2025, 4, day), 1, 100, 100, 100, 100) for day in range(7, 13)),
        ("A", date(2025, 4, 13), 2, 100, 150, 200, pytest.approx(750 / 7)),
        ("A", date(2025, 4, 14), 1, 260, 260, 260, 130),
    ]


def test_time_weighted_prices(rows_of):
    assert rows_of(
        market.time_weighted_prices,
        price_reports=make_price_reports(("1", "A", 100, 3), ("1", "A", 200, 6)),
    ) == [
        ("1", "A", date(2025, 4, 7), 4 * 86_400, 125),
        ("1", "A", date(2025, 4, 14), 6 * 86_400, 200),
    ]


def test_price_rise_leaders(rows_of):
    station_records = [
        {**station(code), "record_id": int(code), "received_at": NOON} for code in "123"
    ]
    baseline_prices = [(code, "A", 100, 0) for code in "123"]
    reports = make_price_reports(
        *baseline_prices,
        ("2", "A", 110, 1),
        ("3", "A", 105, 2),
        ("1", "A", 110, 3),
        ("3", "A", 120, 5.5),
    )
    assert rows_of(
        market.price_rise_leaders,
        price_reports=reports,
        station_records=station_records,
    ) == [
        (
            "2000",
            "A",
            MONDAY + timedelta(days=1),
            MONDAY + timedelta(days=3),
            2,
            "2",
            "Alpha",
        )
    ]


def test_stale_prices(rows_of):
    reports = make_price_reports(
        ("1", "old", 1, 0.5), ("1", "on the limit", 1, 2), ("2", "fresh", 1, 9)
    )
    saved_prices = [{"row_id": 1, **price("3", "saved", 0, "01/04/2025 00:00:00")}]
    assert rows_of(
        state.stale_prices, price_reports=reports, saved_prices=saved_prices
    ) == [
        ("1", "old", MONDAY + timedelta(days=0.5), 8, True),
        ("3", "saved", datetime(2025, 4, 1), 15, False),
    ]


# The corrupt state file is synthetic test data.
SUBSCRIBER_INPUT = {
    "state_files": [
        {
            "file_id": 70,
            "content": json.dumps([price("1", "kept", 1), price("1", "replaced", 1)]),
        },
        {
            "file_id": 71,
            "content": '[{"stationcode": "1", "fueltype": "kept", "price": 7}',
        },
    ],
    "topic_messages": [
        message(1, [price("1", "replaced", 3), price("1", "replaced", 2)]),
        message(2, {}, "other"),
    ],
}


def test_subscriber_drift(rows_of):
    reports = [
        report(1, 0, "1", "replaced", 2),
        report(2, 0, "1", "replaced", 4),
        report(2, 1, "1", "lost", NAN),
    ]
    assert rows_of(
        state.subscriber_drift, price_reports=reports, **SUBSCRIBER_INPUT
    ) == [
        ("1", "kept", "extra", None, None, 1, T1),
        ("1", "lost", "missing", None, T1, None, None),
        ("1", "replaced", "different", 4, T1, 2, T1),
    ]


def test_resumed_subscriber_applies_messages_over_saved_state(rows_of):
    columns = ("fueltype", "price", "origin", "origin_id", "item_pos")
    assert rows_of(
        publishing.stream_subscriber_resume, *columns, **SUBSCRIBER_INPUT
    ) == [
        ("kept", 1, "file", 70, 0),
        ("replaced", 2, "message", 1, 1),
    ]


@pytest.mark.parametrize(("code", "stays"), [("007", False), ("7", True), ("", False)])
def test_keeps_code_column_only_if_it_differs_from_stationcode_in_a_complete_row(
    spark, tmp_path, code, stays
):
    lines = [
        f"B,S,Alpha,{row_code},name,1 ST,True,-33.5,151.2,007,R91,150,{T1}"
        for row_code in ("007", code)
    ]
    data_dir = write_tables(
        tmp_path,
        combined_lines=[
            (line_number, 1, line) for line_number, line in enumerate(lines)
        ],
    )
    columns = "*" if stays else "* EXCLUDE (code)"
    expected = run_sql(
        data_dir,
        f"SELECT {columns} FROM ({load_job_sql('source_csv')}) WHERE COLUMNS(*) IS NOT NULL",
    )
    assert_same_rows(cleaning_steps.drop_redundant_column(spark, data_dir), expected)


def test_extracts_coordinates_and_keeps_location_struct(rows_of):
    station_records = [{**station("1"), "record_id": 1}, {"record_id": 2, "code": "2"}]
    assert rows_of(
        ingest_steps.extract_nested_fields, station_records=station_records
    ) == [
        (1, "1", (-33.5, 151.25), -33.5, 151.25),
        (2, "2", None, None, None),
    ]
