"""Column names and default configuration shared by all jobs."""

from dataclasses import dataclass
from datetime import datetime
from itertools import product
from typing import NamedTuple

STATION_KEYS = ("station_id",)
STATION_SCHEMA = "station_id bigint"
STATION_FORECASTER_KEYS = ("station_id", "forecaster")

# Default ID for single-station data that has no station ID.
SINGLE_STATION_ID = 0

# Model input channels (forecast target first), and all channels in the live feed.
CHANNELS = ("air_temp", "radiation")
FEED_CHANNELS = (*CHANNELS, "humidity", "wind_speed", "pressure")

# Column names for the timestamp and model channels in hourly CSV and most logger files.
LOGGER_COLUMN_NAMES = {
    "ts": "TIMESTAMP",
    "air_temp": "AirTC_2_Avg",
    "radiation": "SWUpper_Avg",
}

# Missing-value markers written by loggers and the tools that process their files.
MISSING_TOKENS = ("", "NAN", "nan", "NaN", "NA", "N/A", "NULL", "null", "None")

# Lookback window for each forecast, in rows.
WINDOW = 24

# A forecast is accurate if its absolute error, in degrees, is strictly below this.
TOLERANCE = 0.5

# First and last hour of the day (inclusive) that count as daytime.
DAY_HOURS = (7, 19)

# Name of the shared fallback model for stations without their own model.
SERVING_MODEL = "current"

NOISE_SEED = 42


@dataclass(frozen=True)
class Series:
    """Time series schema: the non-null `keys` that identify a series, and its measured `channels`.

    The first channel is the forecast target. All channels are model inputs, in the order given.
    """

    keys: tuple[str, ...] = STATION_KEYS
    channels: tuple[str, ...] = CHANNELS

    def __post_init__(self) -> None:
        names = self.columns
        names_valid = all(name.isascii() and name.isidentifier() for name in names)
        if not (
            self.keys
            and self.channels
            and names_valid
            and len(set(names)) == len(names)
        ):
            raise ValueError(
                f"a series needs keys and channels with distinct, plain names: {self}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The key, timestamp and channel column names."""
        return (*self.keys, "ts", *self.channels)

    @property
    def target(self) -> str:
        """The channel to forecast."""
        return self.channels[0]


@dataclass(frozen=True)
class LoggerFormat:
    """Glob pattern and layout of the data files in a station's directory.

    In `pattern`, `*` matches within one path segment and `**` matches across directories. The
    timestamp and each channel use the first of their aliases present in a file. Line numbers are
    1-based. Files larger than `split_bytes` are split across tasks.

    Each `further_channels` entry is a channel name followed by its column aliases. Absent or
    non-numeric values are treated as missing, so an optional sensor cannot invalidate a file.
    """

    pattern: str = "data/*/*/*msgg10m.dat"
    time_names: tuple[str, ...] = (LOGGER_COLUMN_NAMES["ts"],)
    temperature_names: tuple[str, ...] = (LOGGER_COLUMN_NAMES["air_temp"],)
    radiation_names: tuple[str, ...] = (LOGGER_COLUMN_NAMES["radiation"],)
    further_channels: tuple[tuple[str, ...], ...] = ()
    names_line: int = 2
    header_lines: int = 4
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    split_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not all(self.columns) or not 1 <= self.names_line <= self.header_lines:
            raise ValueError(
                f"every column needs a name, on one of the header lines: {self}"
            )

    @property
    def channels(self) -> tuple[str, ...]:
        """The standard channel names, followed by the optional ones."""
        return (*CHANNELS, *(names[0] for names in self.further_channels))

    @property
    def columns(self) -> tuple[tuple[str, ...], ...]:
        """The accepted column aliases for the timestamp and each of the `channels`."""
        optional_aliases = (names[1:] for names in self.further_channels)
        return (
            self.time_names,
            self.temperature_names,
            self.radiation_names,
            *optional_aliases,
        )


class TimeRange(NamedTuple):
    """Half-open interval [`start`, `end`) of wall-clock time. Either side may be unbounded."""

    start: datetime = datetime.min
    end: datetime = datetime.max

    @classmethod
    def of(cls, period: "int | TimeRange") -> "TimeRange":
        """Build a `TimeRange` from a calendar year or an existing range."""
        if isinstance(period, tuple):
            return cls(*period)
        return cls(datetime(period, 1, 1), datetime(period + 1, 1, 1))


Periods = tuple[int | TimeRange, ...]


@dataclass(frozen=True)
class Splits:
    """Calendar years or time ranges of the train/test split. Other rows belong to neither set."""

    train: Periods = (2024, 2025)
    test: Periods = (2026,)

    def __post_init__(self) -> None:
        pairs = list(
            product(map(TimeRange.of, self.train), map(TimeRange.of, self.test))
        )
        if not pairs or any(a.start < b.end and b.start < a.end for a, b in pairs):
            raise ValueError(
                f"training and test periods must be non-empty and disjoint: {self}"
            )


@dataclass(frozen=True)
class TrainingConfig(Series):
    """Network architecture and hyperparameters for a series. Training uses Adam with MSE loss.

    `fit_on` selects whether the scaler is fitted on 'all' rows or only the 'train' split. If
    `contiguous` is set, training and scoring use only windows of consecutive hours.
    """

    window: int = WINDOW
    hidden: tuple[int, ...] = (64, 32)
    learning_rate: float = 0.001
    batch_size: int = 32
    epochs: int = 50
    seed: int = 23
    fit_on: str = "all"
    contiguous: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if (
            min(
                self.window,
                self.batch_size,
                self.epochs,
                self.learning_rate,
                *self.hidden,
            )
            <= 0
        ):
            raise ValueError(
                f"sizes, epochs and the learning rate must be positive: {self}"
            )
        if self.fit_on not in ("all", "train"):
            raise ValueError(
                f"the scaler is fitted on 'all' rows or those to 'train' on: {self}"
            )

    @property
    def sizes(self) -> tuple[int, ...]:
        """The layer sizes, from input to output."""
        return (self.window * len(self.channels), *self.hidden, 1)


@dataclass(frozen=True)
class ReportingConfig:
    """Error threshold, daytime hours and row limits for reports.

    The ablation replaces `noised_channel` (default: the second channel, or the only one).
    """

    threshold: float = TOLERANCE
    day_hours: tuple[int, int] = DAY_HOURS
    preview_rows: int = 120
    ranked_days: int = 3
    noise_seed: int = NOISE_SEED
    noised_channel: str | None = None


SERIES = Series()
LOGGER_FORMAT = LoggerFormat()
SPLITS = Splits()
TRAINING_CONFIG = TrainingConfig()
REPORTING_CONFIG = ReportingConfig()
