"""Command-line interface for running jobs as subcommands and predefined queries by name."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from functools import cached_property
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from stationcast.jobs import (
    datasets,
    drift,
    evaluation,
    experiments,
    incremental,
    preprocessing,
    publishing,
    study,
    training,
)
from stationcast.jobs.restarts import load_pinned_recipe
from stationcast.learning.models import SharedModel, load_shared_model
from stationcast.operators.statistics import measure_extent
from stationcast.plans.catalog import all_queries
from stationcast.settings import (
    SERVING_MODEL,
    LoggerFormat,
    TrainingConfig,
    ReportingConfig,
    Splits,
    TimeRange,
)
from stationcast.sources.folders import join_path, exists
from stationcast.sources.hourly_csv import read_series_csv
from stationcast.sources.tables import read_table
from stationcast.streaming import forecasts, ingest, live_service, online_learning
from stationcast.streaming.replay import (
    BATCH_BYTES,
    run_available_now,
    read_table_stream,
)


def _parse_period(text: str) -> int | TimeRange:
    if ".." not in text:
        return int(text)
    bounds = zip(TimeRange._fields, text.split("..", 1))
    return TimeRange(
        **{name: datetime.fromisoformat(time) for name, time in bounds if time}
    )


def _parse_extra_channel(text: str) -> tuple[str, ...]:
    channel, _, names = text.partition("=")
    return (channel, *(names or channel).split(","))


_STREAMING_JOBS = (
    "logger-files",
    "feed",
    "scalers",
    "forecasts",
    "live",
    "scorecard",
    "learning",
)
_PERIOD_ARG_SPEC = {
    "type": _parse_period,
    "nargs": "+",
    "help": "years, or ranges: 2025-05-01..2025-06-01",
}
_COLUMN_NAMES_ARG_SPEC = {
    "nargs": "+",
    "help": "accepted column names, the preferred one first",
}

# Argument specs by name; each command selects the ones it accepts. An option named after
# a config field uses that field's default.
_ARGUMENTS = {
    "input_dir": {"help": "folder with one sub-folder of raw logger files per station"},
    "hourly_csv": {"help": "folder of hourly CSV, as written by 'preprocess'"},
    "data_dir": {
        "help": "folder of input tables or, where only hours are needed, of hourly CSV"
    },
    "output_dir": {"help": "folder for the job's results"},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "a name from 'list'",
    },
    "stream": {"choices": _STREAMING_JOBS},
    "inbox": {
        "help": "watched folder: station folders, or one sub-folder of Parquet per table"
    },
    "--data-dir": {"help": "folder of tables with the shared models or the feed"},
    "--every": {
        "type": float,
        "help": "keep running, and look for data every so many seconds",
    },
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "most input for one batch",
    },
    "--save": {"help": "write the result as Parquet to this new folder"},
    "--model": {"default": SERVING_MODEL, "help": "name of the shared model"},
    "--shared-models": {
        "help": "table of shared models, such as the 'model' that 'tune' writes"
    },
    "--models": {
        "help": "use the stations' own models from this output folder of 'train'"
    },
    "--updates": {
        "type": int,
        "default": 50,
        "help": "total number of updates to reach",
    },
    "--pattern": {"help": "data files within a station's folder; ** spans folders"},
    "--time-names": _COLUMN_NAMES_ARG_SPEC,
    "--temperature-names": _COLUMN_NAMES_ARG_SPEC,
    "--radiation-names": _COLUMN_NAMES_ARG_SPEC,
    "--further-channels": {
        "type": _parse_extra_channel,
        "nargs": "+",
        "help": "as humidity=RH_Avg,RH",
    },
    "--keys": {"nargs": "+", "help": "columns that tell one series from another"},
    "--channels": {"nargs": "+", "help": "the inputs, first the one to forecast"},
    "--names-line": {"type": int, "help": "the line, from 1, that names the columns"},
    "--header-lines": {"type": int, "help": "lines before the data"},
    "--missing-tokens": {"nargs": "+", "help": "spellings of a missing value"},
    "--split-bytes": {"type": int, "help": "a larger file is divided among tasks"},
    "--train-years": _PERIOD_ARG_SPEC | {"dest": "train"},
    "--test-years": _PERIOD_ARG_SPEC | {"dest": "test"},
    "--window": {"type": int, "help": "rows of history that a forecast is made from"},
    "--hidden": {"type": int, "nargs": "+", "help": "units of each hidden layer"},
    "--learning-rate": {"type": float},
    "--batch-size": {"type": int},
    "--epochs": {"type": int},
    "--seed": {"type": int},
    "--fit-on": {
        "choices": ("all", "train"),
        "help": "rows that the scaler is fitted on",
    },
    "--contiguous": {
        "action": "store_true",
        "help": "use only windows of consecutive hours",
    },
    "--single-precision": {"action": "store_true", "help": "store 32-bit values"},
    "--threshold": {
        "type": float,
        "help": "smaller errors, in the target's unit, count as good",
    },
    "--recent-days": {
        "type": int,
        "help": "scored days over which accuracy is watched",
    },
    "--min-accuracy": {
        "type": float,
        "help": "a model under this percentage has decayed",
    },
    "--max-drop": {"type": float, "help": "so has one this many points under its best"},
    "--trial-days": {
        "type": int,
        "help": "days on which a retrained model must do better",
    },
    "--min-trial-windows": {
        "type": int,
        "help": "fewer forecasts leave a trial undecided",
    },
    "--day-hours": {
        "type": int,
        "nargs": 2,
        "help": "first and last clock hour of daytime",
    },
    "--preview-rows": {"type": int},
    "--ranked-days": {"type": int, "help": "number of best and of worst days to list"},
    "--noise-seed": {"type": int},
    "--noised-channel": {"help": "the input that the ablation replaces by noise"},
}

# Some jobs infer these from a model or the input files, so commands must list them explicitly.
_SERIES_ARGS = ("--keys", "--channels")
_FILE_CHANNEL_ARGS = ("--further-channels", "--channels")


def _get_option_names(config_cls: type) -> list[str]:
    names = [f"--{field.name.replace('_', '-')}" for field in fields(config_cls)]
    return [
        name
        for name in names
        if name in _ARGUMENTS and name not in _SERIES_ARGS + _FILE_CHANNEL_ARGS
    ]


_TABLE_ARGS = ("data_dir", "output_dir")
_LOGGER_FOLDER_ARGS = ("input_dir", "output_dir", *_get_option_names(LoggerFormat))
_SHARED_MODEL_ARGS = ("--model", "--shared-models")
_SPLIT_ARGS = ("--train-years", "--test-years")
_WINDOWING_ARGS = (*_SPLIT_ARGS, "--window", "--fit-on", "--contiguous")
_TRAINING_ARGS = (*_SPLIT_ARGS, *_get_option_names(TrainingConfig))


class RunContext(argparse.Namespace):
    """Parsed CLI arguments, plus the inputs and configuration derived from them."""

    @cached_property
    def spark(self) -> SparkSession:
        spark = SparkSession.builder.appName("stationcast").getOrCreate()
        # Caches and streaming state keep the default 200 partitions, far too many for local mode.
        if spark.sparkContext.master.startswith("local"):
            conf_key = "spark.sql.shuffle.partitions"
            cores = spark.sparkContext.defaultParallelism
            spark.conf.set(conf_key, spark.conf.get(conf_key, None) or cores)
        return spark

    @property
    def logger(self) -> LoggerFormat:
        return self._settings(LoggerFormat)

    @property
    def splits(self) -> Splits:
        return self._settings(Splits)

    @cached_property
    def recipe(self) -> TrainingConfig:
        models_dir = getattr(self, "models", None)
        return (
            load_pinned_recipe(self.spark, models_dir)
            if models_dir
            else self._settings(TrainingConfig)
        )

    def follow_shared_model(self) -> SharedModel:
        """Return the shared model and set `recipe` so later reads use its channels and window."""
        self.recipe = self.shared.recipe(self.recipe.keys)
        return self.shared

    @property
    def reporting(self) -> ReportingConfig:
        return self._settings(ReportingConfig)

    @property
    def drift_policy(self) -> drift.DriftPolicy:
        return self._settings(drift.DriftPolicy)

    @property
    def hours(self) -> DataFrame:
        if exists(self.spark, join_path(self.data_dir, "station_hours.parquet")):
            return self.table("station_hours")
        return read_series_csv(self.spark, self.data_dir, self.recipe)

    @cached_property
    def shared(self) -> SharedModel:
        return load_shared_model(self._shared_table, self.model, any_channels=True)

    @property
    def _shared_table(self) -> DataFrame:
        if self.shared_models:
            return self.spark.read.parquet(self.shared_models)
        return self.table("shared_models")

    @property
    def own_models(self) -> DataFrame:
        if not self.models:
            return self.table("station_models")
        return training.load_fleet_models(self.spark, self.models, self.recipe)

    @property
    def fallback(self) -> SharedModel | None:
        return self.shared if self.shared_models or not self.models else None

    def table(self, name: str) -> DataFrame:
        if not self.data_dir:
            raise SystemExit(f"--data-dir is needed to read {name}")
        return read_table(self.spark, self.data_dir, name)

    def arriving(self, name: str) -> DataFrame:
        return read_table_stream(
            self.spark, self.inbox, name, self.batch_bytes, self.recipe
        )

    def _settings(self, config_cls: type):
        arg_values = {
            field.name: getattr(self, field.name, None) for field in fields(config_cls)
        }
        kwargs = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in arg_values.items()
        }
        return config_cls(
            **{name: value for name, value in kwargs.items() if value is not None}
        )


Command = Callable[[RunContext], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that takes the named arguments."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@command("preprocess", *_LOGGER_FOLDER_ARGS, *_FILE_CHANNEL_ARGS)
def _preprocess(run: RunContext) -> DataFrame:
    """Convert raw logger folders into one clean hourly CSV per station."""
    job_args = (run.spark, run.input_dir, run.output_dir, run.logger)
    hourly_df = preprocessing.preprocess_logger_folders(*job_args, series=run.recipe)
    return measure_extent(hourly_df, run.recipe)


@command("check", *_LOGGER_FOLDER_ARGS)
def _check(run: RunContext) -> DataFrame:
    """Validate each raw logger file and report its time coverage."""
    return preprocessing.check_logger_folders(
        run.spark, run.input_dir, run.output_dir, run.logger
    )


@command(
    "study",
    "hourly_csv",
    "output_dir",
    *_SERIES_ARGS,
    *_TRAINING_ARGS,
    *_get_option_names(ReportingConfig),
)
def _study(run: RunContext) -> DataFrame:
    """Train per-station models from hourly CSV and write all reports."""
    job_args = (run.splits, run.recipe, run.reporting)
    return study.run_study(run.spark, run.hourly_csv, run.output_dir, *job_args)


@command(
    "site-study",
    *_LOGGER_FOLDER_ARGS,
    *_FILE_CHANNEL_ARGS,
    *_TRAINING_ARGS,
    *_get_option_names(ReportingConfig),
)
def _site_study(run: RunContext) -> DataFrame:
    """Train networks from raw logger folders of any layout and write all reports."""
    job_args = (run.logger, run.splits, run.recipe, run.reporting)
    return study.study_logger_folders(
        run.spark, run.input_dir, run.output_dir, *job_args
    )


@command(
    "source-study",
    *(*_LOGGER_FOLDER_ARGS, "--data-dir", "--keys", *_FILE_CHANNEL_ARGS),
    *_TRAINING_ARGS,
    *_get_option_names(ReportingConfig),
)
def _source_study(run: RunContext) -> DataFrame:
    """Run a combined study of raw logger folders and the live feed, by source, station or both."""
    job_args = (run.logger, run.splits, run.recipe, run.reporting)
    return study.study_sources(
        run.input_dir, run.table("readings"), run.output_dir, *job_args
    )


@command("end-to-end", *_LOGGER_FOLDER_ARGS, *_FILE_CHANNEL_ARGS, *_TRAINING_ARGS)
def _end_to_end(run: RunContext) -> DataFrame:
    """Run the pipeline from raw logger folders to test-year forecasts (resumable)."""
    job_args = (run.logger, run.splits, run.recipe)
    return study.forecast_from_logger_folders(
        run.spark, run.input_dir, run.output_dir, *job_args
    )


@command("land", *_LOGGER_FOLDER_ARGS, "--further-channels")
def _land(run: RunContext) -> DataFrame:
    """Parse raw logger folders into a typed Parquet table."""
    return preprocessing.land_logger_folders(
        run.spark, run.input_dir, run.output_dir, run.logger
    )


@command(
    "load-new-files",
    *_TABLE_ARGS,
    *_get_option_names(LoggerFormat),
    "--further-channels",
)
def _load_new_files(run: RunContext) -> DataFrame:
    """Merge newly archived logger files into the hourly table."""
    return incremental.load_new_files(
        run.table("logger_files"), run.output_dir, run.logger
    )


@command("preprocess-feed", *_TABLE_ARGS, *_SERIES_ARGS)
def _preprocess_feed(run: RunContext) -> DataFrame:
    """Convert the live feed into a clean hourly table."""
    return preprocessing.preprocess_feed(
        run.table("readings"), run.output_dir, run.recipe
    )


@command(
    "windows",
    "hourly_csv",
    "output_dir",
    *_SERIES_ARGS,
    *_WINDOWING_ARGS,
    "--single-precision",
)
def _windows(run: RunContext) -> DataFrame:
    """Store scaled supervised windows and their scalers."""
    job_args = (run.splits, run.recipe, run.single_precision)
    return datasets.store_training_windows(
        run.spark, run.hourly_csv, run.output_dir, *job_args
    )


@command("train", *_TABLE_ARGS, *_SERIES_ARGS, *_TRAINING_ARGS)
def _train(run: RunContext) -> DataFrame:
    """Train one network per series (resumable)."""
    return training.train_fleet(run.hours, run.output_dir, run.splits, run.recipe)


@command(
    "train-replayable",
    *_TABLE_ARGS,
    *_SERIES_ARGS,
    *_TRAINING_ARGS,
    *_SHARED_MODEL_ARGS,
)
def _train_replayable(run: RunContext) -> DataFrame:
    """Train on stored windows and log every batch, optionally warm-starting from a shared model."""
    initial_model = run.shared if run.shared_models else None
    return datasets.train_with_batch_log(
        run.hours, run.output_dir, initial_model, run.splits, run.recipe
    )


@command("train-shared", *_TABLE_ARGS, *_SERIES_ARGS, *_TRAINING_ARGS, "--model")
def _train_shared(run: RunContext) -> DataFrame:
    """Train one network on all series (resumable)."""
    return training.train_shared(
        run.hours, run.output_dir, run.model, run.splits, run.recipe
    )


@command(
    "descend", *_TABLE_ARGS, *_SPLIT_ARGS, *_SHARED_MODEL_ARGS, "--keys", "--updates"
)
def _descend(run: RunContext) -> DataFrame:
    """Continue training a shared model with exact-gradient updates (resumable)."""
    job_args = (run.updates, run.follow_shared_model(), run.splits, run.recipe.keys)
    return training.train_on_exact_gradient(run.hours, run.output_dir, *job_args)


@command("finetune", *_TABLE_ARGS, *_SPLIT_ARGS, *_SHARED_MODEL_ARGS, "--keys")
def _finetune(run: RunContext) -> DataFrame:
    """Fine-tune a shared model for each series."""
    job_args = (run.follow_shared_model(), run.output_dir, run.splits, run.recipe.keys)
    return training.finetune_fleet(run.hours, *job_args)


@command(
    "tune",
    *_TABLE_ARGS,
    *_SERIES_ARGS,
    "--hidden",
    "--batch-size",
    "--epochs",
    "--seed",
)
def _tune(run: RunContext) -> DataFrame:
    """Tune window size and learning rate on a validation year."""
    return experiments.tune(run.hours, run.output_dir, base=run.recipe)


@command(
    "evaluate",
    *_TABLE_ARGS,
    *_SPLIT_ARGS,
    *_SHARED_MODEL_ARGS,
    "--models",
    "--keys",
    *_get_option_names(ReportingConfig),
)
def _evaluate(run: RunContext) -> DataFrame:
    """Write all reports for a shared model, or for the models saved by 'train'."""
    if run.models:
        job_args = (run.output_dir, run.splits, run.recipe, run.reporting)
        return evaluation.evaluate_fleet(run.hours, run.own_models, *job_args)[
            "scorecards"
        ]
    shared_model = run.follow_shared_model()
    job_args = (run.splits, run.reporting, run.recipe.keys)
    return evaluation.evaluate_model(
        run.hours, shared_model, run.output_dir, *job_args
    )["scorecards"]


@command("publish", *_TABLE_ARGS, *_SHARED_MODEL_ARGS, "--models")
def _publish(run: RunContext) -> DataFrame:
    """Publish a next-hour forecast for each station."""
    models = (run.own_models, run.fallback)
    return publishing.publish_forecasts(run.hours, *models, run.output_dir, run.recipe)


@command(
    "retrain-drifted",
    *_TABLE_ARGS,
    *_SPLIT_ARGS,
    *_SHARED_MODEL_ARGS,
    "--models",
    *_get_option_names(drift.DriftPolicy),
)
def _retrain_drifted(run: RunContext) -> DataFrame:
    """Retrain drifted models and promote those that improve."""
    models = (run.own_models, run.fallback)
    job_args = (run.splits, run.recipe, run.drift_policy)
    return drift.retrain_drifted(run.hours, *models, run.output_dir, *job_args)


@command(
    "stream",
    *("stream", "inbox", "output_dir", "--data-dir", "--every", "--batch-bytes"),
    *(
        *_SHARED_MODEL_ARGS,
        "--models",
        *_SERIES_ARGS,
        "--further-channels",
        "--threshold",
    ),
    *_get_option_names(LoggerFormat),
)
def _stream(run: RunContext) -> None:
    """Run a streaming job on the currently available data, or continuously."""
    if run.stream == "logger-files" and (run.keys or run.channels):
        raise SystemExit(f"the stream {run.stream} takes no --keys or --channels")
    if run.models and run.stream != "live":
        raise SystemExit("only the stream live takes --models")
    if run.threshold is not None and run.stream not in ("live", "scorecard"):
        raise SystemExit("only the streams live and scorecard take --threshold")
    if run.channels and run.stream in ("forecasts", "live", "learning"):
        raise SystemExit("the models decide the channels; leave out --channels")

    def poll_new_files() -> None:
        if run.stream == "logger-files":
            ingest.publish_new_file_manifest(
                run.spark, run.inbox, run.output_dir, run.logger
            )

    match run.stream:
        case "logger-files":
            writer = ingest.ingest_logger_folders(
                run.spark, run.inbox, run.output_dir, run.logger
            )
        case "live" if run.models:
            job_args = (
                run.own_models,
                run.fallback,
                run.output_dir,
                run.recipe,
                run.threshold,
            )
            writer = live_service.serve_fleet(run.arriving("readings"), *job_args)
        case "live":
            job_args = (run.follow_shared_model(), run.output_dir, run.recipe.keys)
            writer = live_service.serve_feed(
                run.arriving("readings"), *job_args, run.threshold
            )
        case "feed":
            writer = ingest.ingest_feed(
                run.arriving("readings"), run.output_dir, series=run.recipe
            )
        case "scalers":
            writer = ingest.track_scalers(
                run.arriving("station_hours"), run.output_dir, run.recipe
            )
        case "scorecard":
            streams = (run.arriving("forecasts"), run.arriving("station_hours"))
            job_args = (run.output_dir, run.recipe, run.reporting.threshold)
            writer = forecasts.monitor_forecasts(*streams, *job_args)
        case "forecasts":
            job_args = (run.follow_shared_model(), run.output_dir, run.recipe.keys)
            writer = forecasts.issue_forecasts(run.arriving("station_hours"), *job_args)
        case "learning":
            job_args = (run.follow_shared_model(), run.output_dir)
            hourly_df = run.arriving("station_hours")
            writer = online_learning.learn_online(
                hourly_df, *job_args, keys=run.recipe.keys
            )
    poll_new_files()
    if not run.every:
        run_available_now(writer)
        return
    query = writer.trigger(processingTime=f"{run.every} seconds").start()
    while not query.awaitTermination(run.every):
        poll_new_files()


@command("query", "query", "data_dir", "--save")
def _query(run: RunContext) -> DataFrame | None:
    """Run a predefined query."""
    result = all_queries()[run.query](run.spark, run.data_dir)
    return result.write.parquet(run.save) if run.save else result


@command("list")
def _list(_: RunContext) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result. Spark config comes from the launcher."""
    parser = argparse.ArgumentParser(prog="stationcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    run = parser.parse_args(argv, RunContext())
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    handler, _ = _COMMANDS[run.command]
    result = handler(run)
    if result is not None:
        result.show()
