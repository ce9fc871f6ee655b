"""Test that logger ingestion gives the same results for any file system or file splitting.

All test files are synthetic, and some are intentionally malformed.
"""

import uuid
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationcast.jobs.incremental import file_store
from stationcast.jobs.preprocessing import (
    land_logger_folders,
    preprocess_logger_folders,
)
from stationcast.operators.logger_parsing import (
    select_invalid_files,
    parse_files,
    explode_valid_lines,
)
from stationcast.plans import logger_files_sql
from stationcast.settings import LoggerFormat
from stationcast.sources import logger_folders, spark_files
from stationcast.sources.folders import store
from stationcast.sources.logger_folders import (
    list_logger_files,
    parse_listed_files,
    write_logger_files,
)
from stationcast.sources.tables import read_table
from stationcast.streaming import ingest
from stationcast.streaming.replay import run_available_now
from tests.awkward_fleet import make_df, make_logger_text, make_weather_rows
from tests.comparing import assert_same_rows, configured, to_sorted_pandas, run_sql
from tests.test_logger_parsing import random_file

ALWAYS_SPLIT = LoggerFormat(split_bytes=0)


def mount_folder(spark, folder: Path) -> str:
    """Mount the folder with ViewFS and return a URI that requires this session's config."""
    mount_table = f"fleet{uuid.uuid4().hex}"
    spark.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./raw data", folder.as_uri()
    )
    return f"viewfs://{mount_table}/raw data"


def write_text_files(root: Path, contents: dict[str, str]) -> None:
    for relative_path, text in contents.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_text(text)


def test_preprocessing_supports_viewfs_paths(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(spark_files, "FOLDERS_PER_WAVE", 3)
    monkeypatch.setattr(spark_files, "FILES_PER_WAVE", 20)
    write_logger_files(
        read_table(spark, awkward_dir, "logger_files"), str(tmp_path / "in")
    )
    mount_uri = mount_folder(spark, tmp_path)
    hourly_df = preprocess_logger_folders(spark, f"{mount_uri}/in", f"{mount_uri}/out")
    assert_same_rows(
        hourly_df, run_sql(logger_files_sql.PREPROCESS_LOGGER_FILES, awkward_dir)
    )
    validation_sql = logger_files_sql.VALIDATE_LOGGER_FILES
    sql = f"SELECT path, status FROM ({validation_sql}) WHERE status <> 'ok'"
    quarantine_pdf = pd.read_parquet(tmp_path / "out/quarantine")
    assert_same_rows(quarantine_pdf[["path", "status"]], run_sql(sql, awkward_dir))


def test_local_and_viewfs_reads_match_for_special_characters_and_deleted_files(
    spark, tmp_path
):
    names = ["a b", "100%25", "a+b", "[x]{y}*?", "#é", "k=v", "gone", ".hidden", "_k=v"]
    text = make_logger_text('"2024-04-01 00:00:00",1,1')
    contents = {f"7/data/04/01/{name}msgg10m.dat": text for name in names}
    write_text_files(
        tmp_path / "in",
        contents | {"8/data/04/01/msgg10m.dat": "", "_9/data/1/1/msgg10m.dat": text},
    )
    roots = [str(tmp_path / "in"), f"{mount_folder(spark, tmp_path)}/in"]
    manifests = [
        store(list_logger_files(spark, r), f"{tmp_path}/{i}")
        for i, r in enumerate(roots)
    ]
    assert_same_rows(*[manifest_df.drop("modified") for manifest_df in manifests])
    (tmp_path / "in/7/data/04/01/gonemsgg10m.dat").unlink()
    expected = dict.fromkeys(names[:6], "ok") | {
        "gone": "unreadable",
        "": "missing_column",
    }
    for manifest_df, root in zip(manifests, roots):
        for logger_format in (LoggerFormat(), ALWAYS_SPLIT):
            rows = (
                parse_listed_files(manifest_df, root, logger_format)
                .select("path", "status")
                .collect()
            )
            actual = [(path[11:-11], status) for path, status in rows]
            assert sorted(actual) == sorted(expected.items())


def test_listing_skips_broken_symlinks(spark, tmp_path):
    write_text_files(tmp_path, {"7/data/04/01/a_msgg10m.dat": make_logger_text()})
    (tmp_path / "7/data/04/01/b_msgg10m.dat").symlink_to(tmp_path / "nowhere")
    manifest_rows = list_logger_files(spark, str(tmp_path)).collect()
    assert [row.path for row in manifest_rows] == ["data/04/01/a_msgg10m.dat"]


@pytest.mark.parametrize(("range_bytes", "piece_lines"), [(150, 4096), (1 << 20, 3)])
def test_chunked_parsing_matches_whole_file_parsing(
    spark, tmp_path, monkeypatch, range_bytes, piece_lines
):
    monkeypatch.setattr(logger_folders, "PIECE_LINES", piece_lines)
    rng = Random(piece_lines)
    root = str(tmp_path / "in")
    contents = ["only one line", "\n", *(random_file(rng) for _ in range(60))]
    rows = [
        (station, "data/1/1/0:0_msgg10m.dat", None, text)
        for station, text in enumerate(contents)
    ]
    files_df = make_df(spark, "logger_files", rows)
    write_logger_files(files_df, root)
    manifest_df = store(list_logger_files(spark, root), str(tmp_path / "manifest"))
    original_read = spark_files.read_in_pieces

    def read_with_split_size(*args):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": str(range_bytes)}):
            return original_read(*args)

    monkeypatch.setattr(spark_files, "read_in_pieces", read_with_split_size)
    chunked_df = parse_listed_files(manifest_df, root, ALWAYS_SPLIT)
    unsplit_df = parse_files(files_df)
    assert_same_rows(
        explode_valid_lines(chunked_df), explode_valid_lines(unsplit_df), tolerance=0
    )
    assert_same_rows(
        select_invalid_files(chunked_df).drop("content"),
        select_invalid_files(unsplit_df).drop("content"),
    )
    assert_same_rows(
        *[df.groupBy("station_id").sum("data_lines") for df in (chunked_df, unsplit_df)]
    )


def test_large_file_is_split_across_tasks_and_fully_rejected_on_any_invalid_line(
    spark, tmp_path
):
    rows = make_weather_rows(1, datetime(2024, 1, 1), 60_000, timedelta(minutes=1))
    lines = [
        f'"{ts}",{temperature},{radiation}' for _, ts, temperature, radiation in rows
    ]
    corrupted_lines = [
        *lines[:10],
        '"2024-01-01 00:00:00",x,1',
        *lines[11:50_000],
        "never,1,1",
        *lines[:9],
    ]
    contents = {
        1: make_logger_text(*lines[:7], "", *lines[7:], end="\r\n"),
        2: make_logger_text(*corrupted_lines),
    }
    write_text_files(
        tmp_path / "in",
        {f"{station}/data/1/1/msgg10m.dat": contents[station] for station in contents},
    )
    root = str(tmp_path / "in")
    logger_format = LoggerFormat(split_bytes=100_000)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        landed_pdf = to_sorted_pandas(
            land_logger_folders(spark, root, str(tmp_path / "out"), logger_format)
        )
        manifest_df = spark.read.parquet(str(tmp_path / "out/manifest")).where(
            "station_id = 1"
        )
        chunks_df = spark_files.read_in_pieces(manifest_df, f"file:{root}", 4096, 4)
    num_splits, max_chunk_lines = chunks_df.agg(
        F.count_distinct("piece.start"), F.max("length")
    ).first()
    assert num_splits > 5 and max_chunk_lines == 4096
    assert list(landed_pdf.line_no) == [*range(5, 12), *range(13, 60_006)]
    assert (
        list(landed_pdf.drop(columns=["path", "line_no"]).itertuples(index=False))
        == rows
    )
    (quarantined_row,) = pd.read_parquet(tmp_path / "out/quarantine").itertuples(
        index=False
    )
    assert quarantined_row == (2, "data/1/1/msgg10m.dat", "bad_timestamp", 50_005, None)


def test_file_stream_ingests_large_files_from_viewfs(spark, awkward_dir, tmp_path):
    write_logger_files(
        read_table(spark, awkward_dir, "logger_files"), str(tmp_path / "in")
    )
    ingest_args = (spark, f"{mount_folder(spark, tmp_path)}/in", str(tmp_path / "out"))
    ingest.publish_new_file_manifest(*ingest_args)
    run_available_now(
        ingest.ingest_logger_folders(*ingest_args, LoggerFormat(split_bytes=1000))
    )
    expected = run_sql(logger_files_sql.PREPROCESS_LOGGER_FILES, awkward_dir)
    hourly_df = file_store(spark, str(tmp_path / "out")).hours.read()
    assert_same_rows(hourly_df.select(expected.column_names), expected)
