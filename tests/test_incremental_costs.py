"""Update cost scales with the changed data, not with the size or age of the stored tables."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from stationcast.jobs.incremental import select_feed_columns, feed_store
from stationcast.learning.models import read_serving_model
from stationcast.plans import feed as feed_queries
from stationcast.plans import feed_sql, streams_sql
from stationcast.sources.keyed_table import KeyedTable, compacted_version_range
from stationcast.sources.tables import declared_schema, read_table
from stationcast.streaming import live_service
from stationcast.streaming.replay import (
    split_by_arrival,
    run_available_now,
    read_table_stream,
)
from tests.awkward_fleet import (
    HOUR,
    make_df,
    make_hours_df,
    shared_models,
    make_weather_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, configured, get_plan_nodes, run_sql
from tests.test_restarts import stopped_while_writing

START = datetime(2026, 3, 1)


def count_parquet_rows(folder: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet"))


def test_compaction_bounds_read_and_write_amplification_for_a_month_of_five_minute_batches():
    write_counts = [0] * (31 * 24 * 12)
    folders_read = [0]
    for end in range(1, len(write_counts) + 1):
        compacted = compacted_version_range(end, KeyedTable.fan_in)
        for version in {end - 1} if len(compacted) == 1 else [end - 1, *compacted]:
            write_counts[version] += 1
        folders_read.append(1 + folders_read[compacted.start])
    assert max(write_counts) == 4 and max(folders_read) == 3 * 15 + 1


def test_write_amplification_is_bounded_with_late_messages_for_every_day(
    spark, tmp_path
):
    rng, received = Random(0), []
    store = feed_store(spark, str(tmp_path / "out"))
    for day in range(33):
        minutes = [1440 * day + 10 * step for step in range(144)]
        minutes += [1440 * past_day + 5 * rng.randrange(288) for past_day in range(day)]
        timestamps = [START + timedelta(minutes=minute) for minute in minutes]
        batch = [
            (rng.getrandbits(60), 1, ts, ts, rng.random(), 1.0) for ts in timestamps
        ]
        store.merge(select_feed_columns(make_df(spark, "readings", batch)), day)
        received += batch
    assert count_parquet_rows(tmp_path / "out") < 3 * len(received)
    tables = write_tables(tmp_path / "tables", readings=received)
    assert_same_rows(
        store.firsts.read(), run_sql(streams_sql.STREAM_DEDUPE_READINGS, tables)
    )
    assert_same_rows(
        store.hours.read(), run_sql(streams_sql.STREAM_HOURLY_MEANS, tables)
    )


def test_compaction_preserves_deletes_and_history_and_recovers_from_interruption(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), declared_schema("station_hours"), ["ts"], "ts", 2
    )
    rng, snapshots = Random(1), [{}]
    for version in range(8):
        timestamps = [START + 500 * HOUR * step for step in rng.sample(range(5), 2)]
        update = {ts: rng.choice([None, float(version)]) for ts in timestamps}
        update_df = make_hours_df(
            spark, [(1, ts, value, 0.0) for ts, value in update.items()]
        )
        if version == 3:
            with stopped_while_writing("merges/era=0/version=3"):
                table.upsert(update_df, deleted=update_df.air_temp.isNull())
        else:
            table.upsert(update_df, deleted=update_df.air_temp.isNull())
        snapshots.append(
            {ts: v for ts, v in (snapshots[-1] | update).items() if v is not None}
        )
    assert (tmp_path / "merges/era=0/version=3/_SUCCESS").exists()
    for version, snapshot in enumerate(snapshots):
        assert {
            row.ts: row.air_temp for row in table.read(before=version).collect()
        } == snapshot


def test_late_message_shuffles_only_a_few_days_of_the_affected_station(
    spark, awkward_dir, tmp_path, monkeypatch
):
    stored = [
        (9, s, ts, ts, *v)
        for n in range(30)
        for s, ts, *v in make_weather_rows(n, START, 24 * 45)
    ]
    late_row = (1, 17, datetime(2026, 3, 31, 22), datetime(2026, 5, 1), 30.0, 0.0)
    feed = read_table_stream(spark, str(tmp_path), "readings")
    output_dir = str(tmp_path / "out")
    writer = live_service.serve_feed(
        feed, read_serving_model(spark, awkward_dir), output_dir
    )
    make_df(spark, "readings", stored).write.parquet(
        str(tmp_path / "readings"), mode="append"
    )
    run_available_now(writer)

    shuffled_station_ids = []
    original_newest = KeyedTable._newest

    def spy_newest(table, history, **kwargs):
        plan = history._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in next(
            node for node in plan.splitlines() if "Join" in node
        )
        shuffled_station_ids.extend(row.station_id for row in history.collect())
        return original_newest(table, history, **kwargs)

    make_df(spark, "readings", [late_row]).write.parquet(
        str(tmp_path / "readings"), mode="append"
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_newest", spy_newest)
        run_available_now(writer)
    assert set(shuffled_station_ids) == {17} and len(shuffled_station_ids) < 4 * 24

    table = live_service.live_forecast_table(spark, output_dir)
    station_rows = [row for row in stored if row[1] == 17]
    tables = write_tables(
        tmp_path / "tables",
        readings=[*station_rows, late_row],
        shared_models=shared_models(),
    )
    expected = run_sql(streams_sql.STREAM_FEED_TO_FORECASTS, tables)
    assert_same_rows(table.read().filter("station_id = 17"), expected)
    assert table.read_update(1).count() == 24


def test_micro_batch_packs_each_hour_once(spark, awkward_dir, tmp_path, monkeypatch):
    packed_count = spark.sparkContext.accumulator(0)
    original_pack = live_service.pack

    def count_rows(batches):
        for batch in batches:
            packed_count.add(len(batch))
            yield batch

    def spy_pack(hours, *columns):
        return original_pack(hours.mapInArrow(count_rows, hours.schema), *columns)

    monkeypatch.setattr(live_service, "pack", spy_pack)
    messages = [(9, s, ts, ts, *v) for s, ts, *v in make_weather_rows(1, START, 60)]
    feed = read_table_stream(spark, str(tmp_path), "readings")
    output_dir = str(tmp_path / "out")
    make_df(spark, "readings", messages).write.parquet(
        str(tmp_path / "readings"), mode="append"
    )
    run_available_now(
        live_service.serve_feed(
            feed, read_serving_model(spark, awkward_dir), output_dir
        )
    )
    assert live_service.live_forecast_table(spark, output_dir).read().count() == 60 - 23
    assert packed_count.value == 60


def test_split_by_arrival_pushes_filter_down_to_scan(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, "readings")
    batches = split_by_arrival(feed, "received_at")
    assert sum(batch.count() for batch in batches) == feed.count()
    with configured(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        assert any(
            "LessThan(received_at" in text for text, _ in get_plan_nodes(batches[0])
        )


def test_feed_is_not_rescanned_per_delay_bucket(spark, awkward_dir, monkeypatch):
    feed = read_table(spark, awkward_dir, "readings")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_feed = feed.mapInArrow(count_rows, feed.schema)
    monkeypatch.setattr(feed_queries, "read_table", lambda *_: instrumented_feed)
    result = feed_queries.hourly_revisions_by_delay(spark, awkward_dir)
    assert_same_rows(result, run_sql(feed_sql.HOURLY_REVISIONS_BY_DELAY, awkward_dir))
    assert rows_read.value == 2 * feed.count()
