"""Tests for parsing and serializing wire records. All malformed inputs are synthetic."""

import json
from random import Random

from pyspark.sql import functions as F

from forecourt.functions.wire import to_wire_json, parse_wire_records
from forecourt.operators.messages import (
    decode_payloads,
    decode_records,
    find_unreadable_messages,
)
from forecourt.operators.responses import (
    classify_responses,
    parse_responses,
    explode_stations,
)
from forecourt.plans.exports import export_all_prices
from forecourt.plans.messaging import decode_messages
from forecourt.plans.publishing import stream_quarantine
from forecourt.plans.quality import poll_row_counts, response_schema_drift
from forecourt.schemas import PRICE_FIELDS, PRICE_SCHEMA
from tests.support import (
    NAN,
    make_df,
    message,
    response,
    station,
    collect_sorted_rows,
    write_tables,
)


def decoded(spark, texts, *fields):
    documents_df = make_df(spark, "id INT, text STRING", list(enumerate(texts)))
    return [
        row[1:]
        for row in collect_sorted_rows(
            decode_records(documents_df, "text"), "id", *fields
        )
    ]


def test_unreadable_payloads_have_expected_reject_reasons(spark):
    expected_reasons = {
        None: "no_payload",
        b"": "no_payload",
        b"\xffA": "not_utf8",
        b'{"name": "\xed\xa0\x80"}': "not_utf8",
        **dict.fromkeys(
            [b" ", b"42", b"null", b"[1, 2]", b"[null]", b"[{}, 3]", b"[[]]", b'""'],
            "malformed",
        ),
        **dict.fromkeys(
            [b"{} {}", b"{},{}", b"{}]", b"[{}],[{}]", b"[{}] x"], "malformed"
        ),
        **dict.fromkeys([b"[{},]", b"\xef\xbb\xbf{}"], "malformed"),
        **dict.fromkeys(
            [
                b"{'a': 1}",
                b'{"a": False}',
                b'{"a": 01}',
                b'{"a": -Infinity}',
                b'{"a": "b',
            ],
            "malformed",
        ),
    }
    valid_payloads = [
        b"{}",
        b"[]",
        b" \n[{}]\t",
        b'{"price": NaN}',
        b'{"name": "Infinity \\" INF"}',
        b'{"_seal": [1]}',
    ]
    messages_df = make_df(
        spark,
        "topic_messages",
        [message(*item) for item in enumerate([*expected_reasons, *valid_payloads])],
    )
    assert collect_sorted_rows(
        find_unreadable_messages(messages_df), "msg_id", "reason"
    ) == list(enumerate(expected_reasons.values()))
    assert decode_payloads(messages_df).count() == len(valid_payloads) - 1


def test_record_counts_match_strict_parser_on_fuzzed_json(spark):
    def reject_infinity(constant):
        return NAN if constant == "NaN" else json.loads("")

    def count_records(text):
        try:
            value = json.loads(text, parse_constant=reject_infinity)
        except ValueError:
            return None
        items = value if isinstance(value, list) else [value]
        return len(items) if all(isinstance(item, dict) for item in items) else None

    rng, texts = Random(0), []
    for _ in range(5000):
        text = rng.choice(
            [
                '[{"price":1.5,"name":"a\\"b"},{"x":[{}],"price":NaN}]',
                '{"fueltype":{"a":[]}}',
                "[{}]",
            ]
        )
        for _ in range(rng.randrange(1, 3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice([*'{}[],:"\\ 0-.e\n', "", "null"])
                + text[offset + rng.randrange(2) :]
            )
        texts.append(text)
    documents_df = make_df(spark, "id INT, text STRING", list(enumerate(texts)))
    counts = dict(
        collect_sorted_rows(
            documents_df.select(
                "text", F.array_size(parse_wire_records(F.col("text"))).alias("n")
            )
        )
    )
    assert counts == {text: count_records(text) for text in texts}


def test_price_parses_from_number_or_quoted_decimal(spark):
    expected_prices = {
        "150": 150.0,
        "1.5e2": 150.0,
        '"+150.5"': 150.5,
        '"1E2"': 100.0,
        "NaN": "NaN",
        "0.30000000000000004": 0.1 + 0.2,
    }
    expected_prices |= dict.fromkeys(
        ['"NaN"', '"x"', '" 1"', '"1d"', '""', "true", "[1]", '{"a": 1}', "null"]
    )
    assert decoded(
        spark, [f'{{"price": {text}}}' for text in expected_prices], "price"
    ) == [(v,) for v in expected_prices.values()]


def test_type_mismatch_does_not_affect_other_fields(spark):
    text = json.dumps(
        {
            "stationcode": 7,
            "name": [1, True],
            "isAdBlueAvailable": "true",
            "location.latitude": "1",
            "FUELTYPE": "x",
            "price": 2,
        }
    )
    fields = (
        "stationcode",
        "name",
        "isadblueavailable",
        "latitude",
        "fueltype",
        "price",
    )
    assert decoded(spark, [text], *fields) == [("7", "[1,true]", None, None, None, 2.0)]


def test_unquoted_nan_in_string_field_parses_as_string(spark):
    assert decoded(spark, ['{"brand": NaN}', '{"brand": "NaN"}'], "brand") == [
        ("NaN",),
        ("NaN",),
    ]


def test_string_field_preserves_strings_and_numeric_literals(spark):
    numbers = ["1.50", "1e2", "-0", "-1.0E-7", "1e999", "12345678901234567890123"]
    strings = ['"NaN"', '{"stationcode": 1.50}', '\\","stationcode":1.50,']
    documents = [
        f'{{"stationcode" :\n{value} , "price": 1.50}}'
        for value in (*numbers, *map(json.dumps, strings))
    ]
    assert decoded(spark, documents, "stationcode", "price") == [
        (value, 1.5) for value in numbers + strings
    ]


def test_duplicate_json_keys_are_accepted_with_default_session_config(spark, tmp_path):
    location = '"location": {"latitude": 1, "latitude": -33.5, "longitude": 151}'
    body = f'{{"stations": [{{"code": 1.50, {location}}}], "prices": [{{"stationcode": "1.50", "price": 2}}]}}'
    payloads = [b'[{"price": {"a": 1, "a": 2}}, {"price": 3}]', b"[{]"]
    data_dir = write_tables(
        tmp_path,
        feed_responses=[response(1, "delta", body=body)],
        topic_messages=[message(*item) for item in enumerate(payloads)],
    )
    assert collect_sorted_rows(
        export_all_prices(spark.newSession(), data_dir), "code", "latitude", "price"
    ) == [("1.50", -33.5, 2)]
    counts_df = poll_row_counts(spark.newSession(), data_dir)
    assert collect_sorted_rows(counts_df, "status", "n_orphans", "n_joined") == [
        ("usable", 0, 1)
    ]
    assert collect_sorted_rows(
        decode_messages(spark.newSession(), data_dir), "msg_id", "item_pos"
    ) == [(0, 0), (0, 1)]
    assert collect_sorted_rows(
        stream_quarantine(spark.newSession(), data_dir), "origin", "origin_id"
    ) == [("message", 1)]


def test_responses_are_classified_by_first_matching_rule(spark):
    usable_body = '{"stations": [{}], "prices": [{}]}'
    cases = [
        (None, usable_body, "failed"),
        (400, usable_body, "failed"),
        (399, usable_body, "usable"),
        (200, None, "malformed"),
        (200, f"[{usable_body}]", "malformed"),
        (200, '{"stations": {}, "prices": [{}]}', "malformed"),
        (200, '{"stations": "", "prices": []}', "malformed"),
        (200, '{"stations": [], "prices": [{}, null]}', "malformed"),
        (200, '{"stations": null, "prices": [{}]}', "empty"),
        (200, "{}", "empty"),
    ]
    rows = [
        response(index, "delta", http_status=code, body=body)
        for index, (code, body, _) in enumerate(cases)
    ]
    statuses = collect_sorted_rows(
        classify_responses(make_df(spark, "feed_responses", rows)), "poll_id", "status"
    )
    assert [status for _, status in statuses] == [status for *_, status in cases]


def test_non_object_location_parses_as_null(spark):
    stations = [
        station("1", location=value)
        for value in ("here", [1, 2], {"latitude": 1, "longitude": "2"})
    ]
    parsed_df = parse_responses(
        make_df(spark, "feed_responses", [response(1, "delta", stations)])
    )
    locations_df = explode_stations(parsed_df).select(
        "station_pos", F.isnull("location"), "latitude", "longitude"
    )
    assert collect_sorted_rows(locations_df) == [
        (0, True, None, None),
        (1, True, None, None),
        (2, False, 1.0, None),
    ]


def test_schema_drift_counts_duplicate_field_once_with_last_type(spark, tmp_path):
    body = '{"prices": [{"price": "1", "unit": null, "price": 2}]}'
    drift_df = response_schema_drift(
        spark, write_tables(tmp_path, feed_responses=[response(1, "delta", body=body)])
    )
    assert collect_sorted_rows(
        drift_df, "field_name", "json_type", "n_values", "declared"
    ) == [
        ("price", "number", 1, True),
        ("unit", "null", 1, False),
    ]


def test_non_finite_numbers_serialize_as_null_unless_keep_nan_is_set(spark):
    json_fragment = ',"price":"NaN"'
    prices_df = make_df(
        spark,
        PRICE_SCHEMA,
        [
            (str(i), json_fragment, x, None)
            for i, x in enumerate([NAN, float("-inf"), 1.5])
        ],
    )
    strict_records = [
        json.loads(text)
        for (text,) in collect_sorted_rows(prices_df.select(to_wire_json(PRICE_FIELDS)))
    ]
    assert [record["price"] for record in strict_records] == [None, None, 1.5]
    assert strict_records[0] == {
        "stationcode": "0",
        "fueltype": json_fragment,
        "price": None,
        "lastupdated": None,
    }
    round_trip_df = decode_records(
        prices_df.select(to_wire_json(PRICE_FIELDS, keep_nan=True).alias("text")),
        "text",
    )
    assert collect_sorted_rows(round_trip_df, *PRICE_FIELDS) == collect_sorted_rows(
        prices_df
    )
