"""Small synthetic input tables with many ties, duplicates and malformed values."""

import json
from datetime import datetime, timedelta
from random import Random

from forecourt.sources.csv_files import COMBINED_COLUMNS, format_header
from tests.support import NAN

# Clocks in Sydney skip from 02:00 to 03:00 on this day.
DST_GAP_TIME = datetime(2025, 10, 5, 2, 30)

CODES = ["1"] * 8 + ["2", "3", "4", "5", "6", "7", "007", " 7", "", "é", None]
FUELS = ["R91"] * 5 + ["DSL", "DSL", "P98", "r91", "", None]
PRICES = [150.5, 150.5, 151.5, 160.0, 175.9, 199.9] * 3 + [
    0.0,
    -1.0,
    1.5,
    999.9,
    NAN,
    None,
]
TEXTS = [
    "Alpha",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "\\N",
    "Ünï 🚗",
    "",
    "NaN",
]
COORDINATES = [
    (-33.5, 151.2),
    (-33.51, 151.21),
    (-33.52, 151.22),
    (-33.54, 151.2),
    (10.0, 179.995),
    (10.0, -179.995),
] * 2
COORDINATES += [
    (90.0, 0.0),
    (89.995, 120.0),
    (0.0, 0.0),
    (95.0, 10.0),
    (NAN, 1.0),
    (None, 2.0),
]
EDGE_CASE_TIMESTAMPS = [
    "05/10/2025 02: 30: 00",
    "5/10/2025 2:30",
    "2025-10-05T02:30:00",
    "31/09/2025 01:00:00",
    "",
    None,
]
BROKEN_JSON = [
    "",
    "null",
    "42",
    '"text"',
    "[1]",
    "[null]",
    "[{}, 2]",
    '{"a": False}',
    "{} {}",
    "<html>",
    '{"prices": [{',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    reports = generator.reports()
    return {
        "price_reports": reports,
        "station_records": generator.station_records(),
        "feed_responses": generator.responses(),
        "topic_messages": generator.messages(reports),
        "saved_prices": generator.saved_prices(),
        "combined_lines": generator.combined_lines(),
        "state_files": generator.state_files(),
    }


class _TableGenerator(Random):
    def time_text(self, base_time: datetime) -> str | None:
        if self.random() < 0.12:
            return self.choice(EDGE_CASE_TIMESTAMPS)
        shifted = base_time.replace(minute=30, second=0) + timedelta(
            hours=self.choice([-200, -30, -1, -1, 0, 0, 0, 23, 25])
        )
        return f"{DST_GAP_TIME if self.random() < 0.05 else shifted:%d/%m/%Y %H:%M:%S}"

    def price(self, base_time: datetime = DST_GAP_TIME) -> dict:
        code = self.choice(CODES)
        fuel = self.choice(FUELS)
        amount = self.choice(PRICES)
        return {
            "stationcode": code,
            "fueltype": fuel,
            "price": amount,
            "lastupdated": self.time_text(base_time),
        }

    def station(self) -> dict:
        latitude, longitude = self.choice(COORDINATES)
        return {
            "brandid": self.choice(["B1", ""]),
            "stationid": self.choice(["", "", "", "", f"S{self.randrange(30)}"]),
            "brand": self.choice(
                ["Alpha"] * 12 + [" ALPHA ", "Éclair", "éCLAIR", None]
            ),
            "name": self.choice(TEXTS),
            "address": self.choice(
                ["1 MAIN ST 2000"] * 9
                + [" 1  main st 2000 ", "9 HIGH ST 0800", "NO CODE", "", None]
            ),
            "isadblueavailable": self.choice([True, False] * 6 + [None]),
            "latitude": latitude,
            "longitude": longitude,
        }

    def nested_station(self) -> dict:
        station = self.station()
        location = {name: station.pop(name) for name in ("latitude", "longitude")}
        return {
            **station,
            "code": self.choice(CODES[5:]),
            "location": None if self.random() < 0.05 else location,
        }

    def drifted(self, record: dict) -> dict:
        """Return the record with its JSON field names and occasional schema drift: mistyped, missing or unknown fields."""
        json_names = {
            "isadblueavailable": "isAdBlueAvailable",
            "latitude": "location.latitude",
            "longitude": "location.longitude",
        }
        record = {json_names.get(name, name): value for name, value in record.items()}
        if self.random() < 0.15:
            record[self.choice(list(record))] = self.choice(
                [7, "150.5", "true", "NaN", True, [1], {"a": 1}]
            )
        if self.random() < 0.05:
            record["PRICE"] = record.pop(self.choice(list(record)))
        return record

    def wire_text(self, indent: int | None = None) -> str:
        records = [
            self.drifted(self.station() | self.price())
            for _ in range(self.randrange(6))
        ]
        return (
            self.choice([*BROKEN_JSON, "{}"])
            if self.random() < 0.2
            else json.dumps(records, indent=indent)
        )

    def reports(self) -> list[dict]:
        rows = []
        poll_time = DST_GAP_TIME - timedelta(days=14)
        for poll_id in range(10, 310, 3):
            poll_time += timedelta(
                hours=self.choice([0, 0, 1, 1, 1, 2, 5, 12, 24] * 3 + [168, 169])
            )
            received_at = (
                poll_time - timedelta(days=9) if self.random() < 0.05 else poll_time
            )
            for pos in range(self.choice([1, 2, 3, 5, 25])):
                row = {
                    "poll_id": poll_id,
                    "pos": pos,
                    "received_at": received_at,
                    **self.price(received_at),
                }
                rows += [row] * self.choice([1] * 30 + [2, 2, 15])
        self.shuffle(rows)
        return rows

    def station_records(self) -> list[dict]:
        rows = []
        for record_id in range(0, 120, 2):
            station = (
                self.choice(rows)
                if rows and self.random() < 0.3
                else self.nested_station()
            )
            received_at = DST_GAP_TIME + timedelta(days=self.randrange(-15, 20))
            code = {" 7": "unpriced", "6": "06"}.get(station["code"], station["code"])
            rows.append(
                {
                    **station,
                    "code": code,
                    "record_id": record_id,
                    "received_at": received_at,
                }
            )
        return rows

    def responses(self) -> list[dict]:
        rows = []
        for poll_id in range(5, 365, 3):
            stations = [
                self.drifted(self.nested_station())
                for _ in range(self.choice([0, 1, 8, 8, 8, 12, 12]))
            ]
            prices = [
                self.drifted(self.price())
                for _ in range(self.choice([0, 1, 5, 5, 14, 14, 14]))
            ]
            for index, record in enumerate(stations[::2]):
                record["hours"] = [
                    {"open": 6, "close": poll_id / 20},
                    {"open": "six"},
                    "always",
                ][(poll_id + index) % 3]
            for index, record in enumerate(prices[::2]):
                record["unit"] = ["litre", 5, None][(poll_id + index) % 3]
            malformed_body = self.choice(
                [
                    *BROKEN_JSON,
                    None,
                    "{}",
                    "[]",
                    '{"stations": {}}',
                    '{"prices": [null]}',
                ]
            )
            status = self.choice([200] * 15 + [304, 400, 503, None])
            rows.append(
                {
                    "poll_id": poll_id,
                    "feed_id": self.choice([1, 1, 1, 2, 3, self.randrange(4, 20)]),
                    "kind": self.choice(
                        [
                            "snapshot",
                            "snapshot",
                            "delta",
                            "delta",
                            "delta",
                            "delta",
                            "Snapshot",
                        ]
                    ),
                    "requested_at": DST_GAP_TIME
                    + timedelta(minutes=5 * (poll_id - 50)),
                    "http_status": status,
                    "error_text": None if status == 200 else "trouble",
                    "body": (
                        malformed_body
                        if self.random() < 0.12
                        else json.dumps({"stations": stations, "prices": prices})
                    ),
                }
            )
        return rows

    def messages(self, reports: list[dict]) -> list[dict]:
        rows = []
        for msg_id in range(1, 500, 2):
            report = self.choice(reports)
            change_json = json.dumps(
                self.drifted(
                    self.station() | {name: report[name] for name in self.price()}
                )
            )
            payload = self.choice(
                [change_json.encode()] * 12
                + [self.wire_text().encode()] * 6
                + [None, b"\xffA"]
            )
            delay = timedelta(
                seconds=self.choice([-1, 0, 0.0019, 45.5, 599.9, 600, 600.000001, 3600])
            )
            topic = self.choice(["fuel/all"] * 6 + ["Fuel/All"])
            rows.append(
                {
                    "msg_id": msg_id,
                    "topic": topic,
                    "received_at": report["received_at"] + delay,
                    "payload": payload,
                }
            )
        return rows

    def saved_prices(self) -> list[dict]:
        rows = [
            {"row_id": row_id, **self.station(), **self.price()}
            for row_id in range(3, 243, 3)
        ]
        return [
            row
            for row in rows
            if row["stationcode"] is not None and row["fueltype"] is not None
        ]

    def combined_lines(self) -> list[dict]:
        def format_csv_field(value) -> str:
            if isinstance(value, str) and (
                not value or any(char in value for char in ',"\r\n')
            ):
                return '"' + value.replace('"', '""') + '"'
            return "" if value is None else str(value)

        rows = []
        for line_id in range(300):
            file_id, record = (
                self.choice([1, 1, 2, 3, self.randrange(4, 40)]),
                self.station() | self.price(),
            )
            record["code"] = (
                self.choice(CODES) if file_id == 2 else record["stationcode"]
            )
            line = ",".join(format_csv_field(record[name]) for name in COMBINED_COLUMNS)
            variants = [line] * 12 + [
                format_header(COMBINED_COLUMNS),
                "",
                line + ",",
                line[: self.randrange(len(line))],
            ]
            rows.append(
                {
                    "line_id": line_id,
                    "file_id": file_id,
                    "line_text": self.choice(variants),
                }
            )
        return rows

    def state_files(self) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "content": self.wire_text(indent=2) if file_id else None,
            }
            for file_id in range(25)
        ]
