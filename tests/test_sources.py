"""Tests for hourly CSV I/O, keyed tables and shared directories."""

from datetime import date, datetime
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationcast.jobs.preprocessing import preprocess_logger_folders
from stationcast.jobs.publishing import publish_forecasts, published_table
from stationcast.learning.models import read_serving_model
from stationcast.sources.folders import new_scratch_path, store_by_month
from stationcast.sources.hourly_csv import (
    read_series_csv,
    write_fleet_csv,
    write_series_csv,
)
from stationcast.sources.keyed_table import KeyedTable
from stationcast.sources.logger_folders import read_listed_files
from stationcast.sources.tables import declared_schema, read_table
from tests.awkward_fleet import make_hours_df, make_logger_text, make_weather_rows
from tests.comparing import assert_same_rows, configured, to_sorted_pandas

HEADER = "TIMESTAMP,AirTC_2_Avg,SWUpper_Avg"
MARCH = datetime(2024, 3, 31, 2)
APRIL = datetime(2024, 4, 1)


@pytest.mark.parametrize("write", [write_series_csv, write_fleet_csv])
def test_csv_write_is_lossless_and_overwrites_existing_output(spark, tmp_path, write):
    write_series_csv(make_hours_df(spark, [(9, MARCH, 1.0, 1.0)]), str(tmp_path))
    hours = make_hours_df(
        spark, [(-1, MARCH, 0.1 + 0.2, 5e-324), (2**62, APRIL, -1 / 3, 1.7e308)]
    )
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write(hours, str(tmp_path))
    assert_same_rows(read_series_csv(spark, str(tmp_path)), hours, tolerance=0)


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    write_series_csv(
        make_hours_df(spark, make_weather_rows(1, MARCH, 500)[::-1]), str(tmp_path)
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = to_sorted_pandas(
            read_series_csv(spark, str(tmp_path), line_numbers=True)
        )
    assert list(lines.line_no) == list(range(2, 502))


# Synthetic CSV files, each with a single defect.
@pytest.mark.parametrize(
    "text",
    [
        f"{HEADER}\n2024-03-01 00:00:00,warm,1",
        f"{HEADER}\n2024-03-01 00:00:00,,1",
        f"{HEADER}\n2024-03-01 00:00:00,1,NaN",
        f"{HEADER}\n2024-03-01 00:00:00,1",
        f"{HEADER}\n2024-03-01 00:00:00,1,1,1",
        f"{HEADER}\nyesterday,1,1",
        f"{HEADER}\n,1,1",
        "TIMESTAMP,SWUpper_Avg,AirTC_2_Avg\n2024-03-01 00:00:00,1,1",
    ],
)
def test_malformed_csv_fails(spark, tmp_path, text):
    (tmp_path / "station_id=1").mkdir()
    (tmp_path / "station_id=1/hours.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|lacks a value"):
        read_series_csv(spark, str(tmp_path)).collect()


def test_store_by_month_overwrites_all_existing_partitions(spark, tmp_path):
    store_by_month(make_hours_df(spark, [(1, MARCH, 1.0, 1.0)]), str(tmp_path))
    april_df = make_hours_df(spark, [(1, APRIL, 2.0, 2.0)])
    assert_same_rows(store_by_month(april_df, str(tmp_path)), april_df)


def test_non_table_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for write in (store_by_month, write_series_csv):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(make_hours_df(spark, []), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    schema = declared_schema("station_hours")
    table = KeyedTable(
        spark, str(tmp_path), schema, ["station_id", "ts"], "ts", fan_in=2
    )

    def read_temperatures(**filters) -> list[float]:
        return list(to_sorted_pandas(table.read(**filters)).air_temp)

    assert read_temperatures() == []
    table.upsert(
        make_hours_df(
            spark, [(1, MARCH, 1.0, 0.0), (1, APRIL, 2.0, 0.0), (2, MARCH, 3.0, 0.0)]
        )
    )
    changes = make_hours_df(
        spark, [(1, APRIL, 4.0, None), (2, MARCH, None, 0.0), (3, APRIL, 5.0, 0.0)]
    )
    table.upsert(changes, deleted=F.col("air_temp").isNull())
    table.upsert(make_hours_df(spark, [(1, MARCH, 99.0, 0.0)]), version=1)
    assert read_temperatures() == [1, 4, 5] and read_temperatures(
        days=[date(2024, 3, 31)]
    ) == [1]
    assert list(to_sorted_pandas(table.read_with_action(since=1)).action) == [
        "keep",
        "update",
        "insert",
    ]
    assert list(to_sorted_pandas(table.read()).radiation.isna()) == [False, True, False]
    assert table.read_all_versions().count() == 3
    table.upsert(make_hours_df(spark, [(1, MARCH, 6.0, 0.0)]))
    assert read_temperatures() == [6, 4, 5] and read_temperatures(before=1) == [1, 2, 3]
    assert read_temperatures(days=[]) == []
    with pytest.raises(ValueError, match="0 cannot follow"):
        table.upsert(changes, version=0)


def test_keyed_table_without_time_column_auto_compacts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), declared_schema("station_hours"), ["station_id"]
    )
    for version in (30, 31):
        table.upsert(make_hours_df(spark, [(1, MARCH, float(version), 0.0)]), version)
    assert [row.air_temp for row in table.read_all_versions().collect()] == [31]


def test_compaction_bounds_number_of_directories_scanned(spark, tmp_path):
    schema = declared_schema("station_hours")
    expected = {}
    table = KeyedTable(
        spark, str(tmp_path), schema, ["station_id", "ts"], "ts", fan_in=4
    )
    for step, version in enumerate(range(200, 300)):
        ts = datetime(2024, 1 + step // 10, 1 + step % 3)
        # The last three February updates delete all rows for that month.
        expected[ts] = None if 17 <= step < 20 else float(step)
        update_df = make_hours_df(spark, [(1, ts, expected[ts], 0.0)])
        table.upsert(update_df, version, deleted=F.col("air_temp").isNull())
    actual = {row.ts: row.air_temp for row in table.read().collect()}
    assert actual == {ts: value for ts, value in expected.items() if value is not None}
    scanned_dirs = {
        path.rpartition("/")[0] for path in table.read([date(2024, 1, 2)]).inputFiles()
    }
    assert len(scanned_dirs) == 1
    last_compaction_dir = tmp_path / "merges/era=1/version=299"
    assert len(list(last_compaction_dir.glob("month=*"))) == 1


def test_publishing_is_idempotent_and_reports_short_series(
    spark, awkward_dir, tmp_path
):
    hours, station_models = (
        read_table(spark, awkward_dir, name)
        for name in ("station_hours", "station_models")
    )
    args = (
        hours,
        station_models,
        read_serving_model(spark, awkward_dir),
        str(tmp_path),
    )
    first_result = publish_forecasts(*args).toArrow()
    assert_same_rows(publish_forecasts(*args), first_result, tolerance=0)
    assert published_table(spark, str(tmp_path)).read_all_versions().count() == len(
        first_result
    )
    assert pd.read_parquet(tmp_path / "short_series").to_numpy().tolist() == [[-9, 1]]


def test_publishing_returns_only_forecasts_for_current_input(
    spark, awkward_dir, tmp_path
):
    hours, station_models = (
        read_table(spark, awkward_dir, name)
        for name in ("station_hours", "station_models")
    )
    for station_id in (1, 3):
        station_df = hours.where(f"station_id = {station_id}")
        published = to_sorted_pandas(
            publish_forecasts(station_df, station_models, None, str(tmp_path))
        )
        assert list(published.station_id) == [station_id]
    assert list(
        to_sorted_pandas(published_table(spark, str(tmp_path)).read()).station_id
    ) == [1, 3]


def test_files_with_nonstandard_paths_are_read_or_quarantined(spark, tmp_path):
    text = make_logger_text('"2024-04-01 00:00:00",1,1')
    paths = ["7/data/04/01/00:10_msgg10m.dat", "roof/data/04/01/msgg10m.dat"]
    paths += ["data/04/01/msgg10m.dat"]
    paths += [
        "7/data/04/01/.half_written_msgg10m.dat",
        "7/notes.txt",
        "8/data/04/01/msgg10m.dat",
    ]
    for path in paths:
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_text("" if path.startswith("8") else text)
    hours = preprocess_logger_folders(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert list(to_sorted_pandas(hours).station_id) == [0, 7]
    quarantine = pd.read_parquet(tmp_path / "out/quarantine")
    assert dict(zip(quarantine.path, quarantine.status)) == {
        "roof/data/04/01/msgg10m.dat": "unknown_station",
        "data/04/01/msgg10m.dat": "missing_column",
    }


def test_scan_partitions_scale_with_input_size(spark, tmp_path):
    def count_logger_partitions(num_files: int) -> int:
        columns = (
            "id AS station_id",
            "'' AS path",
            "'' AS location",
            "1000000 AS size",
        )
        manifest = spark.range(num_files).selectExpr(*columns)
        return read_listed_files(manifest, str(tmp_path)).rdd.getNumPartitions()

    def count_csv_partitions(num_rows: int) -> int:
        write_fleet_csv(
            make_hours_df(spark, make_weather_rows(1, MARCH, num_rows)).coalesce(1),
            str(tmp_path),
        )
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            return read_series_csv(spark, str(tmp_path)).rdd.getNumPartitions()

    assert count_logger_partitions(64_000) > 9 * count_logger_partitions(6_400) > 800
    assert count_csv_partitions(5_000) > 9 * count_csv_partitions(500) > 100


def test_scratch_paths_are_unique_and_require_shared_storage_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    first_path = new_scratch_path(mock_spark, "job")
    second_path = new_scratch_path(mock_spark, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path
    mock_spark.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "job")
