"""Operators on a segmented time series match a single pass over the full series."""

from datetime import datetime, timedelta
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.operators.ordering import with_position, with_previous
from stationcast.operators.scaling import minmax_fit, minmax_inverse, minmax_transform
from stationcast.operators.segments import (
    segment_series,
    interleave_channels,
    pack,
    with_lookback,
    yearly_segments,
)
from stationcast.operators.splits import calendar_split
from stationcast.operators.statistics import describe_channels
from stationcast.operators.windows import input_moments, sliding_windows
from stationcast.settings import STATION_KEYS, TrainingConfig, Splits
from tests.awkward_fleet import make_hours_df
from tests.comparing import assert_same_rows, to_sorted_pandas

COLUMNS = ["station_id", "ts", "air_temp", "radiation"]
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@st.composite
def gappy_series(draw) -> list[tuple]:
    """Generate time-ordered rows for up to two stations, with gaps of up to several years."""
    value_strategy = st.one_of(
        st.sampled_from([0.0, 0.5]), st.floats(-1e4, 1e4, width=32)
    )
    step_strategy = st.tuples(
        st.sampled_from([1, 2]),
        st.sampled_from([1, 1, 2, 5000, 30000]),
        value_strategy,
        value_strategy,
    )
    station_ids, gaps, temperatures, radiations = zip(
        *draw(st.lists(step_strategy, min_size=12, max_size=60))
    )
    timestamps = [
        datetime(2023, 12, 31, 20) + timedelta(hours=hours)
        for hours in accumulate(gaps)
    ]
    return sorted(zip(station_ids, timestamps, temperatures, radiations))


@pytest.fixture
def day_with_gap(spark):
    values_by_hour = {
        0: (0, 0),
        1: (0.1, 0),
        2: (0.2, 0.5),
        3: (0.3, 1),
        10: (0.4, 0.5),
        11: (0.5, 0),
    }
    return make_hours_df(
        spark,
        [(1, datetime(2026, 3, 1, hour), *v) for hour, v in values_by_hour.items()],
    )


def test_windows_are_row_based_and_span_gaps_unless_contiguous(day_with_gap):
    args = (
        pack(day_with_gap, STATION_KEYS),
        STATION_KEYS,
        {"features": interleave_channels()},
        2,
    )
    windows = to_sorted_pandas(sliding_windows(*args))
    assert [(w.ts.hour, list(w.features), w.y) for w in windows.itertuples()] == [
        (2, [0, 0, 0.1, 0], 0.2),
        (3, [0.1, 0, 0.2, 0.5], 0.3),
        (10, [0.2, 0.5, 0.3, 1], 0.4),
        (11, [0.3, 1, 0.4, 0.5], 0.5),
    ]
    assert list(
        to_sorted_pandas(sliding_windows(*args, contiguous=True)).ts.dt.hour
    ) == [2, 3]


def test_input_moments_weight_steps_by_window_count(day_with_gap):
    segments = pack(day_with_gap, STATION_KEYS).join(
        minmax_fit(day_with_gap), "station_id"
    )
    moments = segments.select(input_moments("radiation", window=2)).first()[0]
    assert tuple(moments) == pytest.approx((0.4375, 0.390312), abs=1e-6)


@few_examples
@given(rows=gappy_series(), window=st.integers(1, 5), length=st.integers(1, 7))
def test_segmentation_does_not_drop_or_duplicate_windows(spark, rows, window, length):
    segments = segment_series(
        make_hours_df(spark, rows[::-1]), STATION_KEYS, F.year("ts"), window, length
    )
    result = to_sorted_pandas(
        sliding_windows(
            segments, STATION_KEYS, {"features": interleave_channels()}, window
        )
    )
    expected = [
        (
            *label_row[:2],
            [value for row in rows[end - window : end] for value in row[2:]],
            label_row[2],
        )
        for end, label_row in enumerate(rows)
        if end >= window and rows[end - window][0] == label_row[0]
    ]
    assert [
        (w.station_id, w.ts, list(w.features), w.y) for w in result.itertuples()
    ] == expected
    assert segments.agg(F.max(F.size("steps"))).first()[0] <= window + length


@few_examples
@given(rows=gappy_series(), count=st.integers(1, 6))
def test_lookback_spans_short_and_missing_years(spark, rows, count):
    segments = with_lookback(
        yearly_segments(make_hours_df(spark, rows)), count
    ).collect()
    assert sum(len(segment.steps) for segment in segments) == len(rows)
    for segment in segments:
        preceding_rows = [
            row[1:]
            for row in rows
            if row[0] == segment.station_id and row[1].year < segment.year
        ]
        assert segment.lead_in == preceding_rows[-count:]


@few_examples
@given(rows=gappy_series())
def test_row_numbers_and_lag_values_span_block_boundaries(spark, rows):
    hours = make_hours_df(spark, rows[::-1])
    expected = pd.DataFrame(rows, columns=COLUMNS)
    temps_by_station = expected.groupby("station_id").air_temp
    expected_positions = expected.assign(
        position=temps_by_station.cumcount() + 1,
        group_size=temps_by_station.transform("size"),
    )
    assert_same_rows(
        with_position(hours, STATION_KEYS, F.year("ts"), "ts"), expected_positions
    )
    assert_same_rows(
        with_previous(hours, ["air_temp"]),
        expected.assign(previous_air_temp=temps_by_station.shift()),
    )


@few_examples
@given(rows=gappy_series())
def test_quartiles_from_histograms_are_exact(spark, rows):
    unpivoted = pd.DataFrame(rows, columns=COLUMNS).melt(
        "station_id", COLUMNS[2:], "channel"
    )
    expected = unpivoted.groupby(["station_id", "channel"]).value.describe()
    result = to_sorted_pandas(describe_channels(make_hours_df(spark, rows)))
    np.testing.assert_allclose(result.iloc[:, 2:], expected, atol=1e-9)


@few_examples
@given(rows=gappy_series())
def test_minmax_scaling_round_trips(spark, rows):
    hours = make_hours_df(spark, rows)
    scalers = minmax_fit(hours)
    scaled = minmax_transform(hours, scalers)
    assert to_sorted_pandas(scaled)[COLUMNS[2:]].stack().between(0, 1).all()
    restored = minmax_inverse(
        minmax_inverse(scaled, scalers, ["air_temp"]),
        scalers,
        ["radiation"],
        "radiation",
    )
    assert_same_rows(restored, hours)


def test_calendar_split_supports_non_consecutive_years(spark):
    year_ends = [datetime(year, 12, 31, 23, 59, 59) for year in range(2019, 2024)]
    hours = make_hours_df(spark, [(1, ts, 0.0, 0.0) for ts in year_ends])
    result = to_sorted_pandas(
        calendar_split(hours, Splits(train=(2020, 2022), test=(2021,)))
    )
    split_by_year = dict(zip(result.ts.dt.year, result.split))
    assert split_by_year == {2020: "train", 2021: "test", 2022: "train"}


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Splits, {"test": (2025,)}),
        (TrainingConfig, {"channels": ()}),
        (TrainingConfig, {"epochs": 0}),
    ],
)
def test_invalid_config_is_rejected(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
