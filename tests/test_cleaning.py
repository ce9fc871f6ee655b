"""Tests for preprocessing raw files and readings into hourly means, using hand-computed cases."""

from datetime import datetime

import pandas as pd
import pytest
from pyspark.errors import PythonException

from stationcast.jobs.preprocessing import (
    land_logger_folders,
    preprocess_feed,
    preprocess_logger_folders,
)
from stationcast.operators.cleaning import clip_channel, resample_mean
from stationcast.operators.logger_parsing import (
    NoDataFilesError,
    parse_files,
    explode_valid_lines,
)
from stationcast.operators.statistics import describe_scaled
from stationcast.sources.hourly_csv import read_series_csv
from stationcast.sources.logger_folders import write_logger_files
from stationcast.sources.tables import SchemaError
from tests.awkward_fleet import NAN, make_df, make_hours_df, make_logger_text
from tests.comparing import to_sorted_pandas

NOON = datetime(2024, 3, 1, 12)

# Synthetic logger files; the last two are deliberately malformed.
FILES = {
    "data/03/01/20240301_msgg10m.dat": make_logger_text(
        '"2024-03-01 00:00:00",0,4.0,-6.0',
        '" 2024-03-01 00:10:00 ",1,6.0,2.0',
        '"2024-03-01 01:00:00",2,"NAN",10.0',
        '"2024-03-01 01:50:00",3,8.0,',
        '"2024-03-01 02:00:00",4,9.0,"nan"',
        '"2024-03-02 00:00:00",5,1.0,"NAN"',
        names='"TIMESTAMP","RECORD"," AirTC_2_Avg ","SWUpper_Avg"',
        end="\r\n",
    ),
    "data/03/02/20240302_msgg10m.dat": make_logger_text(
        '"2024-03-02 00:00:00",500.0,"duplicate, loses",99.0',
        '"2024-03-02 00:10:00",40.0,"",3.0',
        names='"TIMESTAMP","SWUpper_Avg","NOTE","AirTC_2_Avg"',
    ),
    "data/03/03/20240303_msgg10m.dat": make_logger_text(
        '"2024-03-03 00:00:00",1,1', '"soon",1,1'
    ),
    "data/03/04/20240304_msgg10m.dat": "",
}


@pytest.fixture
def stations(tmp_path):
    for path, text in FILES.items():
        file = tmp_path / "the stations" / "17" / path
        file.parent.mkdir(parents=True)
        file.write_bytes(text.encode())
    return str(tmp_path / "the stations")


def test_preprocessing_writes_sorted_csv_quarantine_and_report(
    spark, stations, tmp_path
):
    hourly_df = preprocess_logger_folders(spark, stations, str(tmp_path))
    (csv,) = (tmp_path / "hourly/station_id=17").glob("*.csv")
    assert csv.read_text().splitlines() == [
        "TIMESTAMP,AirTC_2_Avg,SWUpper_Avg",
        "2024-03-01 00:00:00,5.0,0.0",
        "2024-03-01 01:00:00,8.0,10.0",
        "2024-03-02 00:00:00,2.0,40.0",
    ]
    quarantine = pd.read_parquet(tmp_path / "quarantine").sort_values("path")
    assert list(zip(quarantine.path, quarantine.content)) == list(FILES.items())[2:]
    assert list(quarantine.status) == ["bad_timestamp", "missing_column"]
    (extent,) = pd.read_parquet(tmp_path / "extent").itertuples(index=False)
    assert extent == (17, 3, datetime(2024, 3, 1), datetime(2024, 3, 2), 2, 8, 0, 40)
    temperature, radiation = (
        to_sorted_pandas(describe_scaled(hourly_df)).iloc[:, 2:].to_numpy()
    )
    assert temperature == pytest.approx([3, 0.5, 0.5, 0, 0.25, 0.5, 0.75, 1])
    assert radiation == pytest.approx(
        [3, 0.416667, 0.520416, 0, 0.125, 0.25, 0.625, 1], abs=1e-6
    )


def test_landed_readings_are_partitioned_by_month_and_keep_duplicates(
    spark, stations, tmp_path
):
    assert land_logger_folders(spark, stations, str(tmp_path)).count() == 8
    assert len(pd.read_parquet(tmp_path / "readings/year=2024/month=3")) == 8
    assert len(pd.read_parquet(tmp_path / "quarantine")) == 2


def test_station_id_defaults_to_zero_for_single_station_folder_and_csv(
    spark, stations, tmp_path
):
    hourly_pdf = to_sorted_pandas(
        preprocess_logger_folders(spark, f"{stations}/17", str(tmp_path))
    )
    assert list(zip(hourly_pdf.station_id, hourly_pdf.air_temp)) == [
        (0, 5),
        (0, 8),
        (0, 2),
    ]
    assert len(pd.read_parquet(tmp_path / "quarantine")) == 2
    (csv,) = (tmp_path / "hourly/station_id=0").glob("*.csv")
    (tmp_path / "plain.csv").write_text(csv.read_text())
    assert to_sorted_pandas(read_series_csv(spark, str(tmp_path / "plain.csv"))).equals(
        hourly_pdf
    )


def test_folder_without_data_files_raises(spark, stations, tmp_path):
    with pytest.raises(NoDataFilesError):
        preprocess_logger_folders(spark, f"{stations}/17/data", str(tmp_path))


def test_write_logger_files_rejects_path_traversal(spark, tmp_path):
    files = make_df(spark, "logger_files", [(1, "data/../../../outside", NOON, "")])
    with pytest.raises(PythonException, match="leaves the folder"):
        write_logger_files(files, str(tmp_path / "stations"))


def test_fields_with_thousands_of_quotes_are_parsed(spark):
    note = '"' + '""a,' * 50000 + '"'
    text = make_logger_text(
        f'{note},"{NOON}",1,2', names="NOTE,TIMESTAMP,AirTC_2_Avg,SWUpper_Avg"
    )
    lines = to_sorted_pandas(
        explode_valid_lines(
            parse_files(make_df(spark, "logger_files", [(1, "a", NOON, text)]))
        )
    )
    assert list(lines.itertuples(index=False)) == [(1, "a", 5, NOON, 1, 2)]


def test_deduplication_keeps_entire_first_message_and_hour_end_is_exclusive(
    spark, tmp_path
):
    last_microsecond = NOON.replace(minute=59, second=59, microsecond=999999)
    next_hour = NOON.replace(hour=13)
    messages = [
        (2, 1, NOON, NOON, 50.0, 50.0),
        (1, 1, NOON, NOON, NAN, -6.0),
        (3, 1, last_microsecond, NOON, 4.0, 2.0),
        (4, 1, next_hour, NOON, 9.0, None),
    ]
    hourly_pdf = to_sorted_pandas(
        preprocess_feed(make_df(spark, "readings", messages), str(tmp_path))
    )
    assert list(hourly_pdf.itertuples(index=False)) == [(1, NOON, 4, 0)]


def test_rejects_feed_with_missing_or_mistyped_columns(spark, tmp_path):
    feed = make_df(spark, "readings", []).drop("radiation")
    feed = feed.withColumn("ts", feed.ts.cast("string"))
    with pytest.raises(
        SchemaError, match="ts must be timestamp_ntz but is string; radiation .* absent"
    ):
        preprocess_feed(feed, str(tmp_path))


def test_clipping_preserves_nulls(spark):
    df = make_hours_df(
        spark, [(n, NOON, 0.0, v) for n, v in enumerate([-1.0, 0.5, 2.0, None])]
    )
    clipped = clip_channel(df, "radiation", 0, 1).sort("station_id").collect()
    assert [row.radiation for row in clipped] == [0, 0.5, 1, None]


def test_resampling_supports_custom_interval(spark):
    df = make_hours_df(
        spark, [(1, NOON.replace(minute=m), float(m), 0.0) for m in (0, 10, 20)]
    )
    means = to_sorted_pandas(resample_mean(df, ["air_temp"], every="20 minutes"))
    assert list(zip(means.ts.dt.minute, means.air_temp)) == [(0, 5), (20, 20)]
