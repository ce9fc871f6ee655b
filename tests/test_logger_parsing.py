"""Fuzz the parser against Python's CSV, number and date parsing on thousands of random files.

The files are synthetic, and many are intentionally malformed.
"""

import csv
import math
from datetime import datetime
from random import Random

import pandas as pd

from stationcast.operators.logger_parsing import (
    unpivot_measurements,
    parse_files,
    explode_valid_lines,
)
from stationcast.settings import MISSING_TOKENS
from tests.awkward_fleet import make_df
from tests.comparing import assert_same_rows

TIME, TEMPERATURE, RADIATION = REQUIRED = ("TIMESTAMP", "AirTC_2_Avg", "SWUpper_Avg")
NUMBERS = ["0", "-0.0", "+12", "3.", ".25", "1e3", "-2.5E-2", "007", "1e-999"]
INVALID_NUMBERS = [
    "x",
    "1 2",
    "1,5",
    '"1"',
    'a, "b"',
    "--1",
    "1e",
    "e5",
    "1e999",
    "inf",
    "nAn",
    "$1\\",
    "°",
]
TIMES = ["2024-02-29 23:59:59", "2025-03-30 02:30:00", "1969-12-31 00:00:00"]
INVALID_TIMES = [
    "2025-02-29 00:00:00",
    "2025-01-01 00:00",
    "2025-01-01 00:00:00Z",
    "",
    "NAN",
]


def random_file(rng: Random) -> str:
    def format_csv_line(values: list[str]) -> str:
        fields = []
        for text in values:
            padded = rng.choice(["", "", " ", "\t"]) + text + rng.choice(["", "", "  "])
            quoted = '"' + padded.replace('"', '""') + '"'
            fields.append(
                quoted if set(text) & set(',"') else rng.choice([padded, quoted])
            )
        return ",".join(fields)

    def generate_value(column: str) -> str:
        if column == TIME:
            return rng.choice(INVALID_TIMES if rng.random() < 0.03 else TIMES)
        is_invalid = rng.random() < (0.03 if column in REQUIRED else 0.5)
        return rng.choice(
            INVALID_NUMBERS if is_invalid else [*NUMBERS, *NUMBERS, *MISSING_TOKENS]
        )

    columns = [column for column in REQUIRED if rng.random() < 0.97]
    columns += rng.sample(
        ["NOTE", "RECORD", "Wind, 10 m", 'Soil "B"', "RH"], rng.randint(1, 5)
    )
    rng.shuffle(columns)
    field_counts = rng.choices(
        [len(columns), len(columns) - 1, 0], [10, 1, 1], k=rng.randint(0, 6)
    )
    lines = [
        format_csv_line([generate_value(column) for column in columns[:n]])
        for n in field_counts
    ]
    newline = rng.choice(["\n", "\r\n"])
    return newline.join(
        ["logger", format_csv_line(columns), "", "", *lines]
    ) + rng.choice(["", newline])


def as_number(text: str) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def try_parse_timestamp(text: str) -> datetime | None:
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def reference_parse_file(
    content: str,
) -> tuple[str, int | None, dict[int, dict[str, str]]]:
    """Return the file's status, first invalid line number, and records keyed by line number."""
    lines = content.split("\n")
    rows = [[field.strip() for field in row] for row in csv.reader(lines)]
    records = {
        line_no: dict.fromkeys(rows[1], "") | dict(zip(rows[1], row))
        for line_no, (line, row) in enumerate(zip(lines, rows), 1)
        if line_no > 4 and line.strip()
    }
    if not set(REQUIRED) <= set(rows[1]):
        return "missing_column", None, records
    for line_no, fields in records.items():
        if try_parse_timestamp(fields[TIME]) is None:
            return "bad_timestamp", line_no, records
    for line_no, fields in records.items():
        non_missing_values = {fields[TEMPERATURE], fields[RADIATION]} - set(
            MISSING_TOKENS
        )
        if None in map(as_number, non_missing_values):
            return "bad_number", line_no, records
    return "ok", None, records


def test_parser_matches_reference_on_random_files(spark):
    rng = Random(0)
    files = []
    validation_rows = []
    readings = []
    measurements = []
    for station in range(3000):
        files.append((station, "file", None, random_file(rng)))
        status, first_bad_line, records = reference_parse_file(files[-1][-1])
        validation_rows.append((station, len(records), status, first_bad_line))
        for line_no, fields in records.items() if status == "ok" else ():
            ts, values = try_parse_timestamp(fields[TIME]), {
                name: as_number(text) for name, text in fields.items()
            }
            readings.append(
                (station, "file", line_no, ts, values[TEMPERATURE], values[RADIATION])
            )
            measurement_cols = values.keys() - {"NOTE", "RECORD"}
            measurements += [
                (station, ts, name, values[name])
                for name in measurement_cols
                if values[name] is not None
            ]
    assert len({row[2] for row in validation_rows}) == 4
    parsed_df = parse_files(make_df(spark, "logger_files", files), with_text=True)
    results = (
        parsed_df.select("station_id", "data_lines", "status", "first_bad_line"),
        explode_valid_lines(parsed_df),
        unpivot_measurements(
            explode_valid_lines(parsed_df, values=["text"], also=["names"])
        ),
    )
    for result, expected in zip(results, (validation_rows, readings, measurements)):
        assert_same_rows(
            result, pd.DataFrame(expected, columns=result.columns), tolerance=0
        )
