"""Tests that a drift episode does not reshuffle data already partitioned by earlier episodes."""

from datetime import datetime
from pathlib import Path

import pytest

from stationcast.jobs import drift
from stationcast.settings import TrainingConfig
from stationcast.sources.tables import read_table
from tests.awkward_fleet import model, make_weather_rows, write_tables
from tests.comparing import configured, count_shuffles_with_column


@pytest.fixture(scope="module")
def shuffles(spark, tmp_path_factory) -> dict[tuple[str, str], int]:
    """Count shuffles per (table, column) over two episodes, with a low broadcast join threshold."""
    base_dir = tmp_path_factory.mktemp("drift")
    shuffle_counts = {}
    original_store = drift.store
    hourly_rows = [
        row
        for n in range(60)
        for row in make_weather_rows(n, datetime(2026, 3, 1), 24 * 4)
    ]
    model_rows = [(n, n, *model(n)) for n in range(60)]
    tables_dir = write_tables(
        base_dir / "tables", station_hours=hourly_rows, station_models=model_rows
    )
    inputs = [
        read_table(spark, tables_dir, name)
        for name in ("station_hours", "station_models")
    ]

    def store_spy(df, path, **options):
        for column in ("steps", "w1", "network"):
            shuffle_counts[str(Path(path).relative_to(base_dir)), column] = (
                count_shuffles_with_column(column, df)
            )
        return original_store(df, path, **options)

    always_retrain = drift.DriftPolicy(recent_days=1, min_accuracy=101, trial_days=1)
    with (
        pytest.MonkeyPatch.context() as patch,
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}),
    ):
        patch.setattr(drift, "store", store_spy)
        drift.retrain_drifted(
            *inputs,
            None,
            str(base_dir),
            recipe=TrainingConfig(epochs=1),
            policy=always_retrain,
        )
    return shuffle_counts


def test_episode_does_not_reshuffle_test_period_data(shuffles):
    assert shuffles["episodes/2/daily_scorecards", "steps"] == 0
    assert shuffles["episodes/2/decisions", "steps"] == 0


def test_serving_models_are_not_shuffled_between_episodes(shuffles):
    for table in ("episodes/1/serving", "episodes/2/serving"):
        assert shuffles[table, "w1"] == shuffles[table, "network"] == 0
