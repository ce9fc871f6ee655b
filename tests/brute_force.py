"""Naive reference implementations of the modelling steps, independent of the library code."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

TRAIN, TEST = (2024, 2025), (2026,)
CHANNELS = ["air_temp", "radiation"]


def load(data_dir: str, table_name: str = "station_hours") -> pd.DataFrame:
    """Read a full table into pandas."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def series(hours: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame]]:
    """Iterate over (station_id, rows) groups, with rows sorted by timestamp."""
    return iter(hours.sort_values("ts").groupby("station_id"))


def windows(
    rows: pd.DataFrame, years, size: int = 24
) -> tuple[np.ndarray, pd.DataFrame]:
    """Return one series' inputs [window, step, channel] and label rows for the given years."""
    rows = rows[rows.ts.dt.year.isin(years)]
    values = rows[CHANNELS].to_numpy()
    inputs = np.array([values[end - size : end] for end in range(size, len(rows))])
    labels = rows.assign(
        actual=rows.air_temp, persistence=rows.air_temp.shift(), issued=rows.ts.shift()
    )
    return inputs.reshape(-1, size, 2), labels.iloc[size:].drop(columns=CHANNELS)


def held_out_labels(hours: pd.DataFrame) -> pd.DataFrame:
    """Return the label of every test window, with its station's training window count."""
    station_labels = [
        windows(rows, TEST)[1].assign(train_windows=len(windows(rows, TRAIN)[1]))
        for _, rows in series(hours)
    ]
    return pd.concat(station_labels, ignore_index=True)


def mae(rows: pd.DataFrame, column: str) -> float:
    """Compute the mean absolute error of a forecast column."""
    return (rows[column] - rows.actual).abs().mean()


@dataclass
class Scaler:
    lo: np.ndarray
    hi: np.ndarray

    @classmethod
    def fitted(cls, rows: pd.DataFrame) -> "Scaler":
        return cls(rows[CHANNELS].min().to_numpy(), rows[CHANNELS].max().to_numpy())

    @property
    def range(self) -> np.ndarray:
        return np.where(self.hi == self.lo, 1, self.hi - self.lo)

    def inputs(self, values: np.ndarray) -> np.ndarray:
        return ((values - self.lo) / self.range).reshape(
            len(values), values.shape[1] * 2
        )

    def label(self, temperatures: pd.Series) -> np.ndarray:
        return (temperatures.to_numpy() - self.lo[0]) / self.range[0]

    def degrees(self, output: np.ndarray) -> np.ndarray:
        return output * self.range[0] + self.lo[0]


class Model:
    """Three-layer network loaded from a model row, with Adam implemented exactly as in the paper."""

    def __init__(self, row: dict):
        lo, hi = ([row[f"temp_{bound}"], row[f"rad_{bound}"]] for bound in ("lo", "hi"))
        self.scaler = Scaler(np.array(lo), np.array(hi))
        self.weights = {
            name: np.array(row[name]) for name in ("w1", "b1", "w2", "b2", "w3", "b3")
        }
        self.first, self.second = dict.fromkeys(self.weights, 0), dict.fromkeys(
            self.weights, 0
        )
        self.updates = 0

    @classmethod
    def shared(cls, data_dir: str, name: str = "current") -> "Model":
        rows = pq.read_table(f"{data_dir}/shared_models.parquet").to_pylist()
        return cls(next(row for row in rows if row["model_name"] == name))

    def layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        params = self.weights
        h1 = np.maximum(x @ params["w1"].T + params["b1"], 0)
        h2 = np.maximum(h1 @ params["w2"].T + params["b2"], 0)
        return h1, h2, (h2 @ params["w3"].T + params["b3"])[:, 0]

    def forecast(self, inputs: np.ndarray) -> np.ndarray:
        return self.scaler.degrees(self.layers(self.scaler.inputs(inputs))[2])

    def learn(self, inputs: np.ndarray, actual: pd.Series, rate: float) -> float:
        """Apply one Adam update and return the pre-update loss."""
        x = self.scaler.inputs(inputs)
        y = self.scaler.label(actual)
        h1, h2, output = self.layers(x)
        d3 = (2 * (output - y) / len(y))[:, None]
        d2 = (d3 @ self.weights["w3"]) * (h2 > 0)
        d1 = (d2 @ self.weights["w2"]) * (h1 > 0)
        gradients = {"w1": d1.T @ x, "w2": d2.T @ h1, "w3": d3.T @ h2}
        gradients |= {"b1": d1.sum(0), "b2": d2.sum(0), "b3": d3.sum(0)}
        self.updates += 1
        for name, gradient in gradients.items():
            self.first[name] = 0.9 * self.first[name] + 0.1 * gradient
            self.second[name] = 0.999 * self.second[name] + 0.001 * gradient**2
            m_hat = self.first[name] / (1 - 0.9**self.updates)
            v_hat = self.second[name] / (1 - 0.999**self.updates)
            self.weights[name] = self.weights[name] - rate * m_hat / (
                np.sqrt(v_hat) + 1e-8
            )
        return np.mean((output - y) ** 2)
