"""Streaming scorecards handle late forecasts and late observations. Test feeds are synthetic."""

from datetime import date, datetime

import pandas as pd
import pytest

from stationcast.cli import main
from stationcast.learning.models import read_serving_model
from stationcast.plans import streams_sql
from stationcast.streaming.forecasts import scorecard_table
from stationcast.streaming.live_scores import live_scorecard_table
from stationcast.streaming.live_service import serve_feed
from stationcast.streaming.replay import run_available_now, read_table_stream
from tests.awkward_fleet import (
    HOUR,
    make_df,
    shared_models,
    make_weather_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tests.test_restarts import stopped_while_writing

# Six days spanning a month boundary, plus the first hour of the seventh day.
START = datetime(2026, 3, 28)
LAST = datetime(2026, 4, 3)
ON_TIME_READINGS = [
    (9, s, ts, ts, *v)
    for n in range(3)
    for s, ts, *v in make_weather_rows(n, START, 6 * 24 + 1)
]
CORRECTION = (1, 1, datetime(2026, 3, 31, 22), datetime(2026, 5, 1), 30.0, 0.0)
DELETION = (1, 2, LAST, datetime(2026, 5, 1), None, 0.0)


@pytest.fixture
def serve(spark, awkward_dir, tmp_path):
    model = read_serving_model(spark, awkward_dir)

    def append_and_serve(messages: list[tuple], threshold: float | None = 0.5) -> None:
        if messages:
            make_df(spark, "readings", messages).write.parquet(
                f"{tmp_path}/readings", mode="append"
            )
        feed = read_table_stream(spark, str(tmp_path), "readings")
        run_available_now(
            serve_feed(feed, model, f"{tmp_path}/out", threshold=threshold)
        )

    return append_and_serve


@pytest.fixture
def scorecards(spark, tmp_path):
    return live_scorecard_table(spark, f"{tmp_path}/out")


@pytest.fixture
def final_scores(tmp_path):
    readings = [*ON_TIME_READINGS, CORRECTION, DELETION]
    tables = write_tables(
        tmp_path / "tables", readings=readings, shared_models=shared_models()
    )
    return run_sql(streams_sql.STREAM_LIVE_SCORECARD, tables)


def test_late_messages_rescore_or_delete_only_affected_days_after_restart(
    serve, scorecards, final_scores
):
    serve(ON_TIME_READINGS)
    with stopped_while_writing("daily_scorecards/updates/era=0/version=1"):
        serve([CORRECTION, DELETION])
    serve([])
    update = scorecards.read_update(1, with_deleted=True).select(
        "station_id", "date", "deleted"
    )
    assert sorted(update.collect()) == [
        (1, date(2026, 3, 31), False),
        (1, date(2026, 4, 1), False),
        (2, LAST.date(), True),
    ]
    assert_same_rows(scorecards.read(), final_scores)


def test_scoring_backfills_after_pause_and_rejects_threshold_change(
    serve, scorecards, final_scores
):
    serve(ON_TIME_READINGS)
    serve([DELETION], threshold=None)
    serve([CORRECTION])
    assert_same_rows(scorecards.read(), final_scores)
    with pytest.raises(ValueError, match="use a new folder"):
        serve([], threshold=1.0)


def test_scores_logged_forecasts_with_custom_keys_and_channels(spark, tmp_path):
    timestamps = [START + step * HOUR for step in range(30)]
    hours = pd.DataFrame(
        {"site": ["a"] * 30 + ["b"] * 30, "ts": timestamps * 2, "wind": 5.0}
    )
    forecasts = hours.assign(forecaster="live", prediction=5.0 + hours.index % 7).drop(
        columns="wind"
    )
    options = "--keys site --channels wind --threshold 3"
    for name, rows in (("forecasts", forecasts), ("station_hours", hours)):
        (tmp_path / name).mkdir(exist_ok=True)
        rows.to_parquet(tmp_path / name / "all.parquet", coerce_timestamps="us")
        main(f"stream scorecard {tmp_path} {tmp_path}/out {options}".split())
    errors = (forecasts.prediction - 5).groupby(
        [forecasts.site, forecasts.ts.dt.date.rename("date")]
    )
    expected = errors.agg(
        mae="mean", good_pred=lambda day: (day < 3).sum()
    ).reset_index()
    result = scorecard_table(spark, f"{tmp_path}/out", "site string").read()
    assert_same_rows(result.select(*expected.columns), expected)
