"""Edge-case test data for a small fleet of stations.

All stations, files and values are synthetic, including the malformed text.
"""

from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

HOUR = timedelta(hours=1)
NAN = float("nan")
LOGGER_HEADER = '"TIMESTAMP","AirTC_2_Avg","SWUpper_Avg"'

_ID = pa.int64()
_TIME = pa.timestamp("us")
_DOUBLE = pa.float64()
_TEXT = pa.string()
_VECTOR = pa.list_(_DOUBLE)
_MATRIX = pa.list_(pa.list_(_DOUBLE))
_MODEL_COLUMNS = (
    {"saved_at": _TIME}
    | dict.fromkeys(["temp_lo", "temp_hi", "rad_lo", "rad_hi"], _DOUBLE)
    | {
        "w1": _MATRIX,
        "b1": _VECTOR,
        "w2": _MATRIX,
        "b2": _VECTOR,
        "w3": _MATRIX,
        "b3": _VECTOR,
    }
)
SCHEMAS = {
    "stations": {"station_id": _ID, "provider": _TEXT},
    "logger_files": {
        "station_id": _ID,
        "path": _TEXT,
        "delivered_at": _TIME,
        "content": _TEXT,
    },
    "readings": {
        "reading_id": _ID,
        "station_id": _ID,
        "ts": _TIME,
        "received_at": _TIME,
    }
    | dict.fromkeys(
        ["air_temp", "radiation", "humidity", "wind_speed", "pressure"], _DOUBLE
    ),
    "station_hours": {
        "station_id": _ID,
        "ts": _TIME,
        "air_temp": _DOUBLE,
        "radiation": _DOUBLE,
    },
    "serviced_hours": {
        "station_id": _ID,
        "ts": _TIME,
        "air_temp": _DOUBLE,
        "radiation": _DOUBLE,
    },
    "forecasts": {"station_id": _ID, "forecaster": _TEXT, "ts": _TIME}
    | {"prediction": _DOUBLE, "logged_at": _TIME},
    "shared_models": {"model_name": _TEXT} | _MODEL_COLUMNS,
    "station_models": {"model_id": _ID, "station_id": _ID} | _MODEL_COLUMNS,
    "batch_losses": {
        "run_id": _ID,
        "epoch": pa.int32(),
        "batch_no": pa.int32(),
        "loss": _DOUBLE,
    },
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to `data_dir` as Parquet in shuffled row order. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        table = _to_arrow_table(table_name, tables.get(table_name, []))
        shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
        pq.write_table(shuffled, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples using the named table's schema."""
    table = _to_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_hours_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (station_id, ts, air_temp, radiation) tuples."""
    return make_df(spark, "station_hours", rows)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows, keyed by table name."""
    hours = _make_station_hours()
    return {
        "stations": [
            (1, " Météo ÉST "),
            (2, "météo ést"),
            (3, ""),
            (4, None),
            (5, "Unknown"),
        ],
        "logger_files": _make_logger_files(),
        "readings": _make_readings(),
        "station_hours": hours,
        "forecasts": _make_forecasts(hours),
        "shared_models": shared_models(),
        "station_models": [
            (7, 1, *model(10, saved=datetime(2026, 1, 1))),
            (9, 1, *model(11, saved=datetime(2026, 1, 1))),
            (12, 1, *model(12, saved=datetime(2025, 1, 1))),
            (3, 3, *model(13, bounds=(4.0, 4.0, 0.0, 0.0))),
            (4, 404, *model(14)),
        ],
        "batch_losses": [
            *[
                (1, epoch, batch, 1 / (epoch + batch))
                for epoch in range(1, 22)
                for batch in range(3)
            ],
            *[
                (1, 10, 0, 0.1),
                (1, 30, 0, None),
                (2, 50, 0, 0.5),
                (2, 50, 1, 0.5),
                (2, 50, 2, None),
            ],
        ],
    }


def make_weather_rows(
    station_id: int, start: datetime, count: int, step: timedelta = HOUR
) -> list[tuple]:
    """Generate a learnable series where temperature depends on lagged temperature and radiation."""
    rng = np.random.default_rng([abs(station_id), start.toordinal()])
    rows, temperature, radiation = [], 10.0, 0.0
    for index in range(count):
        ts = start + index * step
        temperature += 0.15 * (6 - temperature) + radiation / 200 + rng.normal(0, 0.1)
        radiation = max(0.0, np.sin((ts.hour - 6) / 12 * np.pi)) * rng.uniform(200, 800)
        rows.append(
            (
                station_id,
                ts,
                float(np.around(temperature, 3)),
                float(np.around(radiation, 1)),
            )
        )
    return rows


def model(
    seed: int,
    bounds: tuple = (-5.0, 30.0, 0.0, 900.0),
    saved: datetime = datetime(2025, 6, 1),
) -> tuple:
    """Return the column values of a stored model with random weights."""
    rng, layers = np.random.default_rng(seed), []
    for fan_in, fan_out in pairwise((48, 64, 32, 1)):
        layers.append((rng.normal(size=(fan_out, fan_in)) / fan_in**0.5).tolist())
        layers.append(rng.normal(0, 0.1, fan_out).tolist())
    return (saved, *bounds, *layers)


def shared_models() -> list[tuple]:
    """Return shared model rows, including two identical models and one with a constant channel."""
    return [
        ("current", *model(1)),
        ("previous", *model(1)),
        ("temp_only", *model(2, bounds=(0.0, 20.0, 5.0, 5.0))),
        ("initial", *model(3, bounds=(-10.0, 35.0, 0.0, 1000.0))),
    ]


def make_logger_text(
    *lines: str, names: str = LOGGER_HEADER, units: str = '"TS","°C"', end: str = "\n"
) -> str:
    """Build the contents of a logger file from the given data lines."""
    return end.join(['"logger"', names, units, '""', *lines]) + end


def _to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _make_station_hours() -> list[tuple]:
    def make_spring_rows(station_id: int, count: int) -> list[tuple]:
        return [
            r
            for y in (2024, 2025, 2026)
            for r in make_weather_rows(station_id, datetime(y, 3, 27), count)
        ]

    year_boundary_rows = [
        r
        for y in range(2022, 2027)
        for r in make_weather_rows(2, datetime(y, 12, 30), 90)
    ]
    return [
        *[row for index, row in enumerate(make_spring_rows(1, 330)) if index % 97 > 2],
        *year_boundary_rows,
        *[(3, ts, 0.1, 0.7) for _, ts, _, _ in make_spring_rows(3, 40)],
        *[
            (4, ts, np.rint(temp * 2) / 2, 0.0)
            for _, ts, temp, _ in make_spring_rows(4, 70)
        ],
        *make_weather_rows(5, datetime(2026, 10, 24), 60),
        *make_weather_rows(6, datetime(2024, 2, 28), 60),
        *make_weather_rows(7, datetime(2025, 5, 1), 25),
        *make_weather_rows(7, datetime(2026, 5, 1), 25),
        *make_weather_rows(8, datetime(2025, 5, 1), 24),
        *make_weather_rows(8, datetime(2026, 5, 1), 24),
        *make_weather_rows(-9, datetime(2026, 3, 29, 2), 1),
        *make_weather_rows(2**62, datetime(1969, 12, 30), 100),
        *make_weather_rows(11, datetime(2019, 1, 1), 80, step=timedelta(days=36)),
    ]


def _make_forecasts(hours: list[tuple]) -> list[tuple]:
    rng, rows = np.random.default_rng(5), []
    for station_id, ts, temperature, _ in [
        *hours,
        (77, datetime(2026, 4, 1), 5.0, 0.0),
    ]:
        for forecaster, coverage in (("live", 0.9), ("shadow", 0.5), ("noised", 0.3)):
            if rng.random() < coverage:
                error = (
                    3.0 if ts.day == 2 else rng.choice([0, 0.25, -0.5, 0.5, 1, -0.1, 2])
                )
                prediction = None if rng.random() < 0.05 else temperature + error
                logged_at = ts + timedelta(days=int(rng.choice([0, 0, 0, 500, -500])))
                rows += [
                    (station_id, forecaster, ts, prediction, logged_at)
                ] * rng.integers(1, 3)
    return [*rows, (1, "live", datetime(2030, 1, 1), 1.0, datetime(2030, 1, 1))]


def _make_readings() -> list[tuple]:
    rng, rows = np.random.default_rng(6), []
    measurements = [
        *make_weather_rows(1, datetime(2024, 3, 30, 20), 200, timedelta(minutes=10)),
        *make_weather_rows(2, datetime(2025, 12, 31, 23), 900, timedelta(seconds=7.5)),
        *make_weather_rows(3, datetime(2023, 12, 1), 90, timedelta(hours=19)),
        *make_weather_rows(
            -4, datetime(1969, 12, 31, 22, 30), 20, timedelta(minutes=10)
        ),
    ]
    reading_ids = iter(rng.permutation(4 * len(measurements)).tolist())
    for station_id, ts, temperature, radiation in measurements:
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            values = [
                temperature + rng.choice([0, 0, 1]),
                radiation - 3,
                55.0,
                0.0,
                None,
            ]
            values = [rng.choice([v, None, NAN], p=[0.86, 0.07, 0.07]) for v in values]
            delay = timedelta(seconds=int(rng.choice([5, 5, 5, -5, 3600, 3601, 9e7])))
            rows += [
                (next(reading_ids), station_id, ts, ts + delay, *values)
            ] * rng.choice([1, 1, 2])
    noon = datetime(2026, 4, 1, 12)
    late_arrival = datetime(2029, 1, 1)
    removed_by_late_message = [
        (-1, 5, noon, noon, 1.0, 2.0),
        (-2, 5, noon, late_arrival, NAN, 2.0),
    ]
    return [*rows, *removed_by_late_message, (-3, 6, noon, noon)]


def _make_logger_files() -> list[tuple]:
    def make_valid_file(start: datetime, count: int) -> str:
        rows = make_weather_rows(3, start, count, timedelta(minutes=30))
        return make_logger_text(
            *[f'"{ts}",{temp},{rad - 2}' for _, ts, temp, rad in rows]
        )

    def make_file_with_line(line: str) -> str:
        return make_logger_text('"2024-04-01 00:00:00",1,1', "", line)

    files = [
        (
            1,
            "data/03/31/b_msgg10m.dat",
            make_logger_text(
                '"2024-03-31 02:30:00",7,"a, ""b""", 4.0 ,-6.0,ERR',
                '  " 2024-03-31 02:40:00 " ,8,,"\t6e0 ",+2.,1e999',
                " \t",
                f'"2024-03-31 03:00:00",9,"{"so, " * 20000}",.5,N/A,"1,5"',
                '"2024-03-31 03:10:00",10,,None,1E+1,3',
                '"2024-03-31 03:10:00",11,,99,99,99',
                '"2024-03-31 04:00:00",12,"",8.0',
                '"2024-03-31 05:00:00",13,5,1,1,0x10',
                names='"TIMESTAMP","RECORD","NOTE"," AirTC_2_Avg ",SWUpper_Avg,"Wind, ""10m"""',
                units='"TS","RN",""," Deg C ","W/m^2","m/s"',
                end="\r\n",
            ),
        ),
        (
            1,
            "data/03/31.5/c 100%+x=y_msgg10m.dat",
            make_logger_text(
                '3,"2024-03-31 04:10:00",NULL',
                '5,"2024-03-31 06:00:00",-0.0',
                names="SWUpper_Avg,TIMESTAMP,AirTC_2_Avg",
            ).rstrip(),
        ),
        (2, "data/04/01/msgg10m.dat", ""),
        (2, "data/04/01/one_line_msgg10m.dat", '"logger"'),
        (2, "data/04/01/two_lines_msgg10m.dat", f'"logger"\n{LOGGER_HEADER}'),
        (2, "data/04/01/blank_names_msgg10m.dat", make_logger_text("1,2,3", names=" ")),
        (2, "data/04/01/header_msgg10m.dat", make_logger_text()),
        (
            2,
            "data/04/01/case_msgg10m.dat",
            make_logger_text("x,y,z", names=LOGGER_HEADER.lower()),
        ),
        *[
            (2, f"data/04/02/{index}_msgg10m.dat", make_file_with_line(line))
            for index, line in enumerate(
                [
                    '"2023-02-29 00:00:00",1,1',
                    '"2024-04-01 24:00:00",1,1',
                    '"2024-04-01 00:00:60",1,1',
                    '"2024-04-01T01:00:00",1,1',
                    '"2024-4-1 01:00:00",1,1',
                    '"2024-04-01",1,1',
                    "NAN,1,1",
                    ",,",
                    '"2024-04-01 01:00:00.5",1,1',
                    '"2024-04-01 01:00:00",x,1\n"never",1,1',
                    *[
                        f'"2024-04-01 01:00:00",1,{invalid_value}'
                        for invalid_value in (
                            "inf",
                            "Infinity",
                            "1e999",
                            "1d",
                            "1f",
                            "-",
                            ".",
                            "1.2.3",
                            '"1,5"',
                            '"""5"""',
                            "Nan",
                        )
                    ],
                ]
            )
        ],
        *[
            (2, path, make_file_with_line(""))
            for path in (
                "data/04/x_msgg10m.dat",
                "data/04/03/old/x_msgg10m.dat",
                "Data/04/03/x_msgg10m.dat",
                "data/04/03/x_msgg10m.dat.bak",
                "data/04/03/x_MSGG10M.dat",
                "data/04/03/x_msgg10mxdat",
                "old/data/04/03/x_msgg10m.dat",
            )
        ],
        (
            3,
            "data/05/01/20250501_msgg10m.dat",
            make_valid_file(datetime(2025, 5, 1), 200),
        ),
        (
            3,
            "data/05/01/20260501_msgg10m.dat",
            make_valid_file(datetime(2026, 5, 1), 80),
        ),
        (
            -4,
            "data/05/01/20260501_msgg10m.dat",
            make_valid_file(datetime(2026, 5, 1), 60),
        ),
        (
            1,
            "data/03/31/B_msgg10m.dat",
            make_logger_text(
                '"2024-03-31 05:00:00",NAN,1', '"2024-03-31 02:40:00",8,2'
            ),
        ),
    ]
    first_delivery = datetime(2026, 6, 1)
    return [
        (s, path, first_delivery + n * HOUR, text)
        for n, (s, path, text) in enumerate(files)
    ]
