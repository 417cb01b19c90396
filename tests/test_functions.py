from datetime import date, datetime
from random import Random

from pyspark.sql import functions as F

from forecourt.functions.arrays import (
    bind,
    count_leading,
    build_hash_index,
    lookup_positions,
)
from forecourt.functions.text import bare_code, postcode, tidy_address
from forecourt.functions.times import (
    dayfirst_time,
    hour_start,
    standard_time,
    week_start,
    interval_to_units,
)
from forecourt.operators.columns import flatten, cast_keys_to_string
from tests.support import make_df, collect_sorted_rows


def apply_to_values(spark, function, values):
    df = make_df(spark, "text STRING", [(value,) for value in values])
    return dict(
        collect_sorted_rows(df.select("text", function(F.col("text")).alias("result")))
    )


def test_strict_and_lenient_timestamp_parsing(strained):
    morning = datetime(2025, 4, 3, 7, 5, 9)
    dst_gap_time = datetime(2025, 10, 5, 2, 30)
    standard = {
        "03/04/2025 07:05:09": morning,
        "05/10/2025 02:30:00": dst_gap_time,
        "29/02/2024 00:00:00": datetime(2024, 2, 29),
    }
    lenient = {
        **dict.fromkeys(["03/04/2025 07: 05:  09", " 3/4/2025 7:05:09 "], morning),
        **dict.fromkeys(["2025-04-03 07:05:09", "2025-04-03T07:05:09"], morning),
        "3/4/2025 7:05": datetime(2025, 4, 3, 7, 5),
        "03/04/2025": datetime(2025, 4, 3),
    }
    out_of_range = [
        "31/09/2025 00:00:00",
        "29/02/2025 00:00:00",
        "03/04/2025 24:00:00",
        "03/04/2025 07:05:60",
        "04/13/2025",
    ]
    malformed = [
        "03/04/2025 07:05:09\n",
        "03/04/25",
        "3/4/2025  7:05",
        "3/4/2025 7:5",
        "2025-04-03",
        "01/01/0000",
        "",
        "now",
    ]
    texts = [*standard, *lenient, *out_of_range, *malformed]
    assert (
        apply_to_values(strained, standard_time, texts)
        == dict.fromkeys(texts) | standard
    )
    assert (
        apply_to_values(strained, dayfirst_time, texts)
        == dict.fromkeys(texts) | standard | lenient
    )


def test_timestamp_arithmetic_ignores_dst_transitions(strained):
    df = make_df(
        strained,
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [(datetime(2025, 10, 4, 2, 30), datetime(2025, 10, 5, 2, 45))],
    )
    end_time = F.col("b")
    result_df = df.select(
        interval_to_units(end_time - F.col("a"), "1 hour"),
        hour_start(end_time),
        week_start(end_time),
    )
    assert collect_sorted_rows(result_df) == [
        (24, datetime(2025, 10, 5, 2), date(2025, 9, 29))
    ]


def test_station_text_normalisation(spark):
    postcodes = {
        "1 MAIN ST 0800  ": "0800",
        "LOT12": "12",
        "12 MAIN ST": None,
        "ST 2000\n": None,
        "": None,
    }
    assert apply_to_values(spark, postcode, postcodes) == postcodes
    assert apply_to_values(spark, bare_code, [" 007 ", "0 7", "700"]) == {
        " 007 ": "7",
        "0 7": " 7",
        "700": "700",
    }
    assert apply_to_values(spark, tidy_address, [" 1  ZÉL St "]) == {
        " 1  ZÉL St ": "1 zél st"
    }


def test_flatten_expands_nested_structs(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, named_struct('x', 2, 'y', named_struct('z', 3)) AS c"
    )
    assert flatten(df).first().asDict() == {"a.b": 1, "c.x": 2, "c.y.z": 3}


def test_cast_keys_to_string_keeps_leading_zeros_significant(spark):
    cast_df = cast_keys_to_string(make_df(spark, "code INT", [(7,)]), ["code"])
    assert collect_sorted_rows(
        make_df(spark, "code STRING", [("7",), ("007",)]).join(cast_df, "code")
    ) == [("7",)]


def test_binary_search_matches_linear_scan_across_array_sizes(spark):
    cases = [
        ([n // 3 * 2 for n in range(size)], target)
        for size in range(18)
        for target in (None, *range(-1, 12))
    ]
    df = make_df(spark, "numbers ARRAY<INT>, wanted INT", cases)
    result_df = df.select(
        count_leading(F.col("numbers"), lambda number: number < F.col("wanted"))
    )
    assert [count for (count,) in result_df.collect()] == [
        sum(target is not None and number < target for number in numbers)
        for numbers, target in cases
    ]


def test_hash_index_matches_linear_scan_across_array_sizes(spark):
    rng, values = Random(0), [None, "", *"abcdefgh"]
    arrays = [None, [None] * 3, *(rng.choices(values, k=size) for size in range(30))]
    cases = [(codes, target) for codes in arrays for target in values]

    def search(items):
        return bind(
            build_hash_index(items, "code"),
            lambda index: lookup_positions(F.col("wanted"), items, "code", index),
        )

    items = F.transform("codes", lambda code: F.struct(code.alias("code")))
    result_df = make_df(spark, "codes ARRAY<STRING>, wanted STRING", cases).select(
        bind(items, search)
    )
    assert [positions for (positions,) in result_df.collect()] == [
        codes
        and [
            position
            for position, code in enumerate(codes)
            if target is not None and code == target
        ]
        for codes, target in cases
    ]
