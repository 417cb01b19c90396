"""Round-trip tests that decode payloads with Python's JSON parser and compare them with the input rows."""

import math

import pyarrow.parquet as pq
import pytest

from forecourt.operators.dedup import keep_latest
from forecourt.operators.messages import decode_payloads
from forecourt.plans.message_steps import encode_batch_json, encode_row_json
from forecourt.plans.messaging import (
    compact_message_log,
    encode_batch_messages,
    encode_row_messages,
)
from forecourt.plans.sql import load_job_sql
from forecourt.schemas import KEY_COLUMNS, PRICE_FIELDS, RECORD_FIELDS, wire_name
from forecourt.sources.tables import read_table
from tests.support import run_sql, parse_strict_json, collect_sorted_rows


def to_wire_record(row, fields=RECORD_FIELDS):
    return {
        wire_name(name): (
            None
            if isinstance(row[name], float) and not math.isfinite(row[name])
            else row[name]
        )
        for name in fields
    }


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_row_messages_contain_saved_rows_in_order(spark, data_dir, tmp_path):
    saved_rows = run_sql(data_dir, "FROM saved_prices ORDER BY row_id").to_pylist()
    messages = (
        encode_row_messages(spark, data_dir, str(tmp_path / "log"))
        .orderBy("ordinal")
        .collect()
    )
    assert [
        (m.row_id, m.topic, m.ordinal, m.n_messages, parse_strict_json(m.payload))
        for m in messages
    ] == [
        (row["row_id"], "fuel/all", ordinal, len(saved_rows), to_wire_record(row))
        for ordinal, row in enumerate(saved_rows, 1)
    ]
    key_mappings = {
        (message.message_key, row["stationcode"], row["fueltype"])
        for message, row in zip(messages, saved_rows)
    }
    assert (
        len(key_mappings)
        == len({entry[0] for entry in key_mappings})
        == len({entry[1:] for entry in key_mappings})
    )
    logged_payloads = pq.read_table(tmp_path / "log")["payload"].to_pylist()
    assert sorted(logged_payloads) == sorted(
        message.payload.encode() for message in messages
    )


def test_batch_messages_are_consecutive_slices_of_the_archive(spark, data_dir):
    reports = run_sql(
        data_dir, "SELECT DISTINCT * FROM price_reports ORDER BY poll_id, pos"
    ).to_pylist()
    expected_batches = [
        reports[start : start + 70] for start in range(0, len(reports), 70)
    ]
    messages = (
        encode_batch_messages(spark, data_dir, size=70).orderBy("batch_no").collect()
    )
    for batch_no, (message, rows) in enumerate(
        zip(messages, expected_batches, strict=True), 1
    ):
        bounds = (
            rows[0]["poll_id"],
            rows[0]["pos"],
            rows[-1]["poll_id"],
            rows[-1]["pos"],
        )
        assert message[:-1] == (batch_no, "fuel/all", len(rows), *bounds)
        assert parse_strict_json(message.payload) == [
            to_wire_record(row, PRICE_FIELDS) for row in rows
        ]


def test_change_messages_contain_latest_reports_with_station_details(
    spark, awkward_dir
):
    merged_rows = run_sql(awkward_dir, load_job_sql("upsert_saved_prices")).to_pylist()
    expected = {
        (row["poll_id"], row["pos"]): to_wire_record(row)
        for row in merged_rows
        if row["action"] != "keep"
    }
    messages = encode_row_json(spark, awkward_dir).collect()
    assert {
        (message.poll_id, message.pos): parse_strict_json(message.payload)
        for message in messages
    } == expected


def test_log_compaction_preserves_replayed_state_and_order(
    spark, awkward_dir, tmp_path
):
    def replay_log(messages_df):
        records_df = decode_payloads(messages_df.select("msg_id", "topic", "payload"))
        state_df = keep_latest(
            records_df, ["topic", *KEY_COLUMNS], ["msg_id", "item_pos"]
        )
        return [
            row[2:]
            for row in collect_sorted_rows(
                state_df, "msg_id", "item_pos", "topic", "form", *RECORD_FIELDS
            )
        ]

    compact_message_log(spark, awkward_dir, str(tmp_path / "log"))
    original_df = read_table(spark, awkward_dir, "topic_messages")
    assert replay_log(spark.read.parquet(str(tmp_path / "log"))) == replay_log(
        original_df
    )
