import pytest

from forecourt.operators.cleaning import (
    clean_responses,
    drop_if_redundant,
    label_responses,
    with_parsed_time,
)
from forecourt.operators.responses import join_prices_to_stations
from forecourt.plans.archive import current_prices
from tests.support import (
    NAN,
    NOON,
    T2,
    make_df,
    price,
    report,
    response,
    station,
    collect_sorted_rows,
    write_tables,
)

DUPLICATE_STATION_DETAILS = {"brand": "Beta", "stationid": "", "address": "9 HIGH ST"}
STATIONS = [
    station("1"),
    station("2", address=None),
    station("3", **DUPLICATE_STATION_DETAILS),
    station("4", **DUPLICATE_STATION_DETAILS),
]
OUTCOMES = [
    (price("1", "E10", 150.5), "kept"),
    (price("1", "E10", 151.5), "duplicate"),
    (price("1", "E10", 152.5, T2), "kept"),
    (price("1", "DL", 0), "not_positive"),
    (price("1", "DL", 160.5), "duplicate"),
    (price("2", "E10", 149.5), "incomplete"),
    (price("3", "E10", 140.5), "kept"),
    (price("4", "E10", 141.5), "duplicate"),
    (price("9", "E10", 139.5), "orphan"),
    (price("3", "DL", None), "incomplete"),
    (price("3", "DL", NAN), "incomplete"),
    (price("3", "DL", 170.5), "kept"),
    (price("3", "DL", -1, T2), "not_positive"),
]


@pytest.fixture(scope="module")
def responses(spark):
    return make_df(
        spark,
        "feed_responses",
        [response(1, "snapshot", STATIONS, [row for row, _ in OUTCOMES])],
    )


def test_rows_are_rejected_by_first_failing_rule(responses):
    assert collect_sorted_rows(label_responses(responses), "pos", "outcome") == [
        (pos, case[1]) for pos, case in enumerate(OUTCOMES)
    ]
    assert collect_sorted_rows(clean_responses(responses), "pos") == [
        (0,),
        (2,),
        (6,),
        (11,),
    ]


def test_current_price_is_latest_valid_report(spark, tmp_path):
    reports = [report(1, pos, *row.values()) for pos, (row, _) in enumerate(OUTCOMES)]
    records = [
        {**row, "record_id": index, "received_at": NOON, "isadblueavailable": True}
        for index, row in enumerate(STATIONS)
    ]
    data_dir = write_tables(
        tmp_path, price_reports=reports * 2, station_records=records
    )
    assert collect_sorted_rows(current_prices(spark, data_dir), "pos") == [
        (2,),
        (6,),
        (11,),
    ]


def test_prices_join_only_to_stations_in_same_response(spark):
    first_response = response(
        1,
        "delta",
        [station("7"), station(None), station(7)],
        [price(code, "E10", 1) for code in ("7", None, "007")],
    )
    responses = make_df(
        spark,
        "feed_responses",
        [
            first_response,
            response(2, "delta", [station("007")], [price("7", "E10", 1)]),
        ],
    )
    columns = ("poll_id", "pos", "station_pos")
    assert collect_sorted_rows(join_prices_to_stations(responses), *columns) == [
        (1, 0, 0),
        (1, 0, 2),
    ]
    assert collect_sorted_rows(
        join_prices_to_stations(responses, keep_orphans=True), *columns
    )[2:] == [(1, 1, -1), (1, 2, -1), (2, 0, -1)]


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([("7", "7")], False),
        ([], False),
        ([("7", "7"), ("7", "007")], True),
        ([(None, None)], True),
    ],
)
def test_drops_code_column_only_if_it_duplicates_stationcode(spark, rows, kept):
    result = drop_if_redundant(
        make_df(spark, "code STRING, stationcode STRING", rows), "code", "stationcode"
    )
    assert ("code" in result.columns) == kept


def test_invalid_timestamp_is_null_by_default_and_raises_in_strict_mode(spark):
    df = make_df(spark, "lastupdated STRING", [("soon",)])
    assert collect_sorted_rows(with_parsed_time(df)) == [(None,)]
    with pytest.raises(Exception, match="Not a standard update time: soon"):
        with_parsed_time(df, strict=True).collect()
