"""Tests for file I/O and job output files. The malformed lines and files are synthetic test data."""

import csv
import json
import os
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from forecourt.plans.archive import clean_reports
from forecourt.plans.exports import (
    convert_json_state,
    export_clean_prices,
    split_responses,
)
from forecourt.plans.state import weekly_state_versions
from forecourt.sources.csv_files import (
    parse_combined_lines,
    read_csv,
    save_csv,
    write_csv_per_group,
)
from forecourt.sources.json_files import (
    read_state_files,
    save_json_lines,
    parse_state_records,
    find_unreadable_files,
)
from tests.support import (
    NAN,
    make_df,
    price,
    response,
    station,
    parse_strict_json,
    collect_sorted_rows,
    write_tables,
)

SCHEMA = "name STRING, id BIGINT, price DOUBLE, time TIMESTAMP_NTZ, isadblueavailable BOOLEAN, address STRING"


@pytest.fixture(scope="module")
def hard_values(spark):
    rng = Random(0)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        "N",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "é",
        "🚗",
        "\0",
        "\ufeff",
        "\u2028",
        "007",
        "null",
    ]
    texts = [None, "\\N", "\\\\N", "x" * 30_000]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)]
    prices = [None, NAN, float("inf"), 0.1 + 0.2, 1e-300, -1.0]
    timestamps = [
        None,
        datetime(2025, 10, 5, 2, 30),
        datetime(1, 1, 1),
        datetime(2025, 1, 1, 0, 0, 0, 123456),
    ]
    rows = [
        (
            text,
            index,
            rng.choice(prices),
            rng.choice(timestamps),
            rng.choice([True, None]),
            rng.choice(texts),
        )
        for index, text in enumerate(texts)
    ]
    return make_df(spark, SCHEMA, rows)


def test_csv_round_trip_preserves_values(hard_values, tmp_path):
    assert collect_sorted_rows(
        save_csv(hard_values, str(tmp_path / "out"))
    ) == collect_sorted_rows(hard_values)


def test_json_lines_round_trip_preserves_values(hard_values, tmp_path):
    assert collect_sorted_rows(
        save_json_lines(hard_values, str(tmp_path / "out"), keep_nan=True)
    ) == collect_sorted_rows(hard_values)


def test_csv_per_group_overwrites_only_specified_partitions(
    spark, hard_values, tmp_path
):
    path = str(tmp_path / "out")
    df = hard_values.selectExpr("*", "id % 3 AS feed_id")
    write_csv_per_group(
        df, df.select("feed_id").distinct(), path, "id", hard_values.columns
    )
    write_csv_per_group(
        df.filter("id = 1"),
        make_df(spark, "feed_id BIGINT", [(1,), (2,)]),
        path,
        "id",
        hard_values.columns,
    )
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == collect_sorted_rows(
        df.filter("feed_id = 0 OR id = 1")
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "other.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("a STRING, b STRING")
        ).collect()


def test_parse_combined_lines_handles_quoted_fields(spark):
    prefix = 'B,"",,007," a ""b"", c\\",1 ST,TRUE,1e1,north,7,R91,NaN,'
    lines = [
        prefix + "t",
        prefix + '"cut, of',
        prefix + '"',
        prefix + "t,",
        prefix[:-1],
        "",
    ]
    parsed_df = parse_combined_lines(
        make_df(
            spark,
            "combined_lines",
            [(index, 1, line) for index, line in enumerate(lines)],
        )
    )
    assert [
        kind for _, kind in collect_sorted_rows(parsed_df, "line_id", "line_kind")
    ] == ["row"] * 3 + ["broken"] * 3
    fields = (
        "B",
        "",
        None,
        "007",
        ' a "b", c\\',
        "1 ST",
        True,
        10.0,
        None,
        "7",
        "R91",
        None,
    )
    valid_df = parsed_df.filter("line_kind = 'row'").drop(
        "line_id", "file_id", "line_kind"
    )
    assert collect_sorted_rows(valid_df) == [
        (*fields, last_field) for last_field in ("", "cut, of", "t")
    ]


def test_export_overwrites_previous_export(spark, tmp_path):
    responses = [
        response(1, "snapshot", [station("007")], [price("007", "R91", 150.5)]),
        response(2, "delta", [station("7")], [price("7", "R91", 160.5)]),
    ]
    data_dir = write_tables(tmp_path, feed_responses=responses)
    output = tmp_path / "export"
    export_clean_prices(spark, data_dir, str(output))
    export_clean_prices(spark, data_dir, str(output), mode="snapshot")
    rows = [
        row
        for file in output.glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [
        (row["stationcode"], row["location.latitude"], row["isAdBlueAvailable"])
        for row in rows
    ] == [("007", "-33.5", "false")]
    with pytest.raises(ValueError, match="mode"):
        export_clean_prices(spark, data_dir, str(output), mode="False")


def test_export_does_not_overwrite_unrelated_files(hard_values, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    for save in (save_csv, save_json_lines):
        for target in (tmp_path, tmp_path / "notes.csv"):
            with pytest.raises(FileExistsError):
                save(hard_values, str(target))
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_split_responses_preserves_nested_station_location(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_responses=[response(4, "delta", [station("1"), station("2")])]
    )
    split_responses(spark, data_dir, str(tmp_path / "split"))
    second_station = pq.read_table(tmp_path / "split" / "stations").to_pylist()[1]
    assert (
        second_station["poll_id"],
        second_station["station_pos"],
        second_station["latitude"],
    ) == (4, 1, -33.5)
    assert second_station["location"] == {"latitude": -33.5, "longitude": 151.25}


def test_convert_json_state_writes_strict_json_and_reports_skipped_files(
    spark, tmp_path
):
    files = [
        (1, json.dumps([price("1", "R91", NAN)], indent=2)),
        (2, None),
        (3, ""),
        (4, '[{"price": 1}, {"pri'),
    ]
    convert_json_state(
        spark, write_tables(tmp_path, state_files=files), str(tmp_path / "new")
    )
    lines = [
        line
        for file in (tmp_path / "new" / "records").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert [
        (parse_strict_json(line)["stationcode"], parse_strict_json(line)["price"])
        for line in lines
    ] == [("1", None)]
    skipped = pq.read_table(tmp_path / "new" / "unreadable")
    assert collect_sorted_rows(skipped, "file_id", "reason") == [
        (2, "missing"),
        (3, "empty"),
        (4, "corrupt"),
    ]


def test_state_files_are_ordered_by_modification_time(spark, tmp_path):
    contents = {
        "z": json.dumps([price("1", "R91", 1)], indent=2),
        "m": "[{",
        "a": json.dumps(price("1", "R91", 2)),
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    files_df = read_state_files(spark, str(tmp_path))
    assert collect_sorted_rows(parse_state_records(files_df), "file_id", "price") == [
        (1, 1.0),
        (3, 2.0),
    ]
    assert collect_sorted_rows(find_unreadable_files(files_df), "file_id") == [(2,)]
    assert read_state_files(spark, str(tmp_path / "absent")).isEmpty()


def test_cleaned_and_rejected_reports_are_written_to_separate_tables(
    spark, awkward_dir, tmp_path
):
    result_df = clean_reports(spark, awkward_dir, str(tmp_path / "out"))
    clean, rejects = (
        pq.read_table(tmp_path / "out" / f"table={name}")
        for name in ("clean", "rejects")
    )
    assert (
        set(clean["outcome"].to_pylist()) == {"kept"}
        and clean["address"].null_count == 0
    )
    assert set(rejects["outcome"].to_pylist()) == {
        "orphan",
        "incomplete",
        "duplicate",
        "not_positive",
    }
    assert clean.num_rows + rejects.num_rows == result_df.count()


def test_weekly_partition_can_be_read_independently(spark, awkward_dir, tmp_path):
    versions_df = weekly_state_versions(spark, awkward_dir, str(tmp_path / "out"))
    partition_df = spark.read.parquet(str(tmp_path / "out" / "as_of=2025-10-06"))
    assert (
        collect_sorted_rows(partition_df)
        == collect_sorted_rows(versions_df.filter("as_of = '2025-10-06'").drop("as_of"))
        != []
    )
