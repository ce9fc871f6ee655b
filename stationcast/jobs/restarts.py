"""Settings checks and completion markers for resuming jobs from an existing output directory."""

import json
from collections.abc import Callable
from dataclasses import asdict, is_dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stationcast.settings import TrainingConfig
from stationcast.sources.folders import join_path, is_complete, store


def pin_settings(spark: SparkSession, output_dir: str, **settings: object) -> None:
    """Save a job's settings on its first run, and raise ValueError if they differ on a rerun."""
    path = join_path(output_dir, "settings")
    requested_json = json.dumps(
        settings, default=lambda v: asdict(v) if is_dataclass(v) else str(v)
    )
    if (pinned_json := _read_marker(spark, path)) is None:
        _write_marker(spark, path, requested_json)
    elif pinned_json != requested_json:
        raise ValueError(
            f"{output_dir} was begun with {pinned_json}; use a new folder for {requested_json}"
        )


def load_pinned_settings(spark: SparkSession, output_dir: str) -> dict:
    """Load the settings that a training job saved in `output_dir` as a plain dict."""
    if (pinned_json := _read_marker(spark, join_path(output_dir, "settings"))) is None:
        raise FileNotFoundError(f"{output_dir} is not the output of a training job")
    return json.loads(pinned_json)


def load_pinned_recipe(spark: SparkSession, output_dir: str) -> TrainingConfig:
    """Load the training config from the settings returned by `load_pinned_settings`."""
    fields = load_pinned_settings(spark, output_dir)["recipe"]
    return TrainingConfig(
        **{name: tuple(v) if isinstance(v, list) else v for name, v in fields.items()}
    )


def run_stage(
    spark: SparkSession,
    output_dir: str,
    name: str,
    input_signature: str,
    stage_fn: Callable[[], object],
) -> None:
    """Run a stage, unless its last completed run had the same `input_signature`."""
    path = join_path(output_dir, "stages", name)
    if (previous_signature := _read_marker(spark, path)) == input_signature:
        return
    if previous_signature:
        # Invalidate the marker first, so that output partially overwritten by an interrupted run
        # is not mistaken for the previous complete output.
        _write_marker(spark, path, "")
    stage_fn()
    _write_marker(spark, path, input_signature)


def read_stage_source(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """Return the input signature of a stage's last completed run."""
    return _read_marker(spark, join_path(output_dir, "stages", name))


def _read_marker(spark: SparkSession, path: str) -> str | None:
    if not is_complete(spark, path):
        return None
    return spark.read.schema("note string").parquet(path).first()["note"]


def _write_marker(spark: SparkSession, path: str, value: str) -> None:
    store(spark.range(1, numPartitions=1).select(F.lit(value).alias("note")), path)
