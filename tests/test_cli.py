import csv
import json

import pyarrow.parquet as pq
import pytest

from forecourt.cli import main
from forecourt.sources.csv_files import COMBINED_COLUMNS, format_header
from forecourt.streaming.landing import Landing
from tests.support import T2, make_df, price, response, station


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert "current_prices: The current valid price" in capsys.readouterr().out


def test_run_passes_typed_settings_and_writes_result(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "cheapest_by_postcode",
            "--data",
            sample_dir,
            "--set",
            "top=2",
            "--result",
            str(tmp_path / "out"),
        ]
    )
    assert set(pq.read_table(tmp_path / "out")["price_rank"].to_pylist()) == {1, 2}
    with pytest.raises(SystemExit, match="It has: top"):
        main(["run", "cheapest_by_postcode", "--data", sample_dir, "--set", "bottom=2"])


def test_clean_parses_each_export_file_separately(spark, tmp_path):
    def make_line(code, amount):
        return f'B,"",Alpha,{code},"two\nlines",1 ST,True,-33.5,151.2,007,R91,{amount},3/4/2025 7: 05'

    # The truncated line is synthetic test data.
    header = format_header(COMBINED_COLUMNS)
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.csv").write_text(
        "\n".join(
            [
                header,
                "B,cut",
                make_line("007", ""),
                make_line("007", 2),
                header,
                make_line("007", 1),
            ]
        )
    )
    (tmp_path / "old" / "b.csv").write_text(
        "\r\n".join([header, make_line("7", 3), ""])
    )
    main(["clean", "--input", str(tmp_path / "old"), "--output", str(tmp_path / "new")])
    files = (tmp_path / "new").glob("*.csv")
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]
    assert sorted((row["price"], row["code"]) for row in rows) == [
        ("2.0", "\\N"),
        ("3.0", "7"),
    ]
    assert {(row["name"], row["lastupdated"]) for row in rows} == {
        ("two\nlines", "2025-04-03 07:05:00")
    }


def test_price_change_propagates_from_landing_to_subscriber_export(spark, tmp_path):
    poller, publisher, subscriber, state_path = (
        str(tmp_path / name)
        for name in ("poller", "publisher", "subscriber", "old.json")
    )
    responses = [
        response(1, "snapshot", [station("007")], [price("007", "R91", 150.5)]),
        response(2, "delta", [station("007")], [price("007", "R91", 155.5, T2)]),
    ]
    Landing(spark, poller).responses.append(
        0, make_df(spark, "feed_responses", responses)
    )
    (tmp_path / "old.json").write_text(
        json.dumps([price("007", "R91", 1), price("9", "DSL", 2)], indent=2)
    )

    main(["publish", "--poller", poller, "--folder", publisher, "--once"])
    main(
        [
            "subscribe",
            "--publisher",
            publisher,
            "--folder",
            subscriber,
            "--restore",
            state_path,
            "--once",
        ]
    )
    files = (tmp_path / "subscriber" / "state_json").glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(
        (row["state_pos"], row["stationcode"], row["price"]) for row in records
    ) == [
        (1, "9", 2),
        (2, "007", 155.5),
    ]


def test_new_subscriber_restores_previous_export_with_extra_fields(spark, tmp_path):
    def run_services(name, poll_id, prices, *restore_args):
        poller, publisher, subscriber = (
            str(tmp_path / name / part)
            for part in ("poller", "publisher", "subscriber")
        )
        snapshot = response(
            poll_id, "snapshot", [station("007", hours={"open": 6})], prices
        )
        Landing(spark, poller).responses.append(
            0, make_df(spark, "feed_responses", [snapshot])
        )
        options = ["--once", "--extra", "stations:hours.open:DOUBLE"]
        main(["publish", "--poller", poller, "--folder", publisher, *options])
        main(
            [
                "subscribe",
                "--publisher",
                publisher,
                "--folder",
                subscriber,
                *options,
                *restore_args,
            ]
        )
        files = (tmp_path / name / "subscriber" / "state_json").glob("*.json")
        records = (
            json.loads(line) for file in files for line in file.read_text().splitlines()
        )
        return sorted(
            (row["state_pos"], row["fueltype"], row["price"], row["hours.open"])
            for row in records
        )

    old = run_services("old", 50, [price("007", fuel, 1) for fuel in "CAB"])
    assert old == [(1, "C", 1, 6), (2, "A", 1, 6), (3, "B", 1, 6)]
    new = run_services(
        "new",
        0,
        [price("007", "A", 2)],
        "--restore",
        str(tmp_path / "old" / "subscriber" / "state_json"),
    )
    assert new == [(1, "C", 1, 6), (2, "B", 1, 6), (3, "A", 2, 6)]
