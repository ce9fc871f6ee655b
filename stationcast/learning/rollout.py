"""Autoregressive multi-step forecasting with a one-step-ahead network."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.clock import hours_between, in_periods, year_start
from stationcast.learning.arrays import array_udf, labelled_windows
from stationcast.learning.models import SharedModel
from stationcast.operators.partitioning import spread
from stationcast.operators.scaling import unscale_distance
from stationcast.operators.segments import pack
from stationcast.operators.windows import scaled_inputs
from stationcast.settings import STATION_KEYS

_SCORES_TYPE = """array<struct<lead: int, pairs: bigint, mae: double, rmse: double,
    persistence_mae: double>>"""


def score_rollouts(
    hourly_df: DataFrame,
    model: SharedModel,
    years: Sequence[int],
    horizon: int = 24,
    keys: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Compute errors per series and lead time for rollouts from every window in `years`.

    Only the target is forecast; each step copies the other channels from the row leaving the
    window. A forecast is scored if its target hour has an observation, even just after the period
    ends. Errors are aggregated inside the UDF because there are `horizon` of them per input row.
    """
    num_channels = len(model.channels)
    input_size = model.sizes[0]
    window_size = model.window

    def score_segment(
        values: np.ndarray, hours: np.ndarray, in_period: np.ndarray
    ) -> list[tuple]:
        network = model.network()
        steps = values.reshape(-1, num_channels)
        inputs = labelled_windows(steps[in_period].ravel(), num_channels, input_size)[0]
        origin_hours = hours[in_period][window_size - 1 : -1]
        last_observed = inputs[:, -num_channels]
        # Extend each window by the forecast horizon, then slide the input view one step per lead.
        extended = np.empty(
            (len(inputs), input_size + horizon * num_channels), order="F"
        )
        extended[:, :input_size] = inputs
        scores = []
        for lead in range(1, horizon + 1):
            view = extended[
                :, (lead - 1) * num_channels : input_size + lead * num_channels
            ]
            view[:, input_size:] = view[:, :num_channels]
            view[:, input_size] = forecasts = network.output(view[:, :input_size])
            target_indices = np.searchsorted(hours, origin_hours + lead).clip(
                max=len(hours) - 1
            )
            is_observed = hours[target_indices] == origin_hours + lead
            if is_observed.any():
                actual = steps[target_indices[is_observed], 0]
                errors = np.abs(forecasts[is_observed] - actual)
                baseline_errors = np.abs(last_observed[is_observed] - actual)
                scores.append(
                    (
                        lead,
                        len(errors),
                        errors.mean(),
                        np.sqrt(np.mean(errors**2)),
                        baseline_errors.mean(),
                    )
                )
        return scores

    flagged_df = hourly_df.filter(in_periods(years, extra_hours=horizon)).withColumns(
        {
            "hour": hours_between(year_start(1970), F.col("ts")),
            "inside": in_periods(years),
        }
    )
    segments_df = pack(flagged_df, keys, [*model.channels, "hour", "inside"])
    eligible_df = segments_df.filter(
        F.size(F.array_remove("steps.inside", False)) > window_size
    )
    values = scaled_inputs(model.channels)
    scores = array_udf(
        score_segment, _SCORES_TYPE, values, "steps.hour", "steps.inside"
    )
    unscaled_metrics = [
        unscale_distance(F.col(name), model.channels[0]).alias(name)
        for name in ("mae", "rmse", "persistence_mae")
    ]
    return (
        model.with_bounds(spread(eligible_df))
        .select("*", F.inline(scores))
        .select(*keys, "lead", "pairs", *unscaled_metrics)
    )
