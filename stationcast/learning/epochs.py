"""Training loop that runs epochs of shuffled mini-batches inside a Spark task.

For networks this small, call overhead dominates each step. A task therefore trains several as one
vectorized stack, which halves the runtime and gives the same results as training them separately.
Batches are sliced from the series lazily, so memory usage stays close to the size of the series.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from math import ceil

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationcast.learning.batch_order import epoch_order
from stationcast.learning.network import Adam, Network
from stationcast.settings import TrainingConfig

# Schema of the state needed to resume training. `losses` holds the mean batch loss of each
# completed epoch, and `batches` is the number of batches per epoch.
STATE_TYPE = """struct<parameters: array<float>, moments: array<float>, losses: array<double>,
    updates: double, batches: bigint>"""

STACK_SIZE = 8
_PLANNED_STEPS = 2048


class TrainingRun:
    """Data and state for training one network on scaled segments through epoch `until`.

    Resumes from `state` if given. `keys` holds the `window_key` of every window, in segment order.
    Values are stored as float32, and `dtype` sets the network's compute precision.
    """

    def __init__(
        self,
        pieces: Sequence[np.ndarray],
        keys: np.ndarray,
        recipe: TrainingConfig,
        until: int,
        state: dict | None = None,
        dtype: type = np.float32,
    ):
        self.keys = keys
        self.recipe = recipe
        self.dtype = dtype
        self.values = np.concatenate(list(pieces), dtype=np.float32)
        bounds = pairwise(np.cumsum([0, *map(len, pieces)]).tolist())
        width = recipe.sizes[0]
        num_channels = len(recipe.channels)
        self.starts = np.concatenate(
            [np.arange(lo, hi - width, num_channels) for lo, hi in bounds]
        )
        self.state = state or init_training_state(
            Network.untrained(recipe.sizes, recipe.seed).parameters
        )
        self.epochs = range(
            len(self.state["losses"]) + 1, min(until, recipe.epochs) + 1
        )
        self.batches = ceil(len(self.starts) / recipe.batch_size)
        self.steps = len(self.epochs) * self.batches

    def batches_of(self, epoch: int) -> np.ndarray:
        """Return the epoch's window indices, one row per batch, padding the last batch with -1."""
        indices = np.full(self.batches * self.recipe.batch_size, -1, np.int32)
        indices[: len(self.starts)] = epoch_order(self.keys, epoch)
        return indices.reshape(self.batches, -1)

    def schedule(self) -> Iterator[np.ndarray]:
        """Yield the window indices for each remaining training step."""
        for epoch in self.epochs:
            yield from self.batches_of(epoch)

    def batch_numbers(self, epoch: int) -> np.ndarray:
        """Return the batch index of each window in the given epoch."""
        indices = self.batches_of(epoch)
        batch_ids = np.empty(len(self.starts), np.int32)
        batch_ids[indices[indices >= 0]] = np.nonzero(indices >= 0)[0]
        return batch_ids


def init_training_state(parameters: np.ndarray) -> dict:
    """Return the training state before the first update."""
    return {"parameters": parameters, "moments": [], "losses": [], "updates": 0}


def train_networks(runs: Sequence[TrainingRun]) -> list[dict]:
    """Train compatible runs together in stacks and return the final state of each run."""
    run_groups = defaultdict(list)
    for run in sorted(runs, key=lambda run: -run.steps):
        recipe = run.recipe
        group_key = (
            recipe.sizes,
            recipe.batch_size,
            recipe.learning_rate,
            run.state["updates"],
        )
        run_groups[group_key, run.dtype].append(run)
    for group in run_groups.values():
        bounds = np.linspace(
            0, len(group), ceil(len(group) / STACK_SIZE) + 1, dtype=int
        )
        for start, stop in pairwise(bounds):
            _train_stack(group[start:stop])
    return [run.state for run in runs]


def _train_stack(sorted_runs: Sequence[TrainingRun]) -> None:
    longest_run = sorted_runs[0]
    values = np.concatenate([run.values for run in sorted_runs])
    # View each window's inputs and label as one raw-bytes element so they are copied together.
    rows = sliding_window_view(values, longest_run.recipe.sizes[0] + 1)
    windows = rows.view(f"V{rows[0].nbytes}")[:, 0]
    offsets = np.cumsum([0, *[len(run.values) for run in sorted_runs]])
    plans = [
        (run.schedule(), run.starts + offset)
        for run, offset in zip(sorted_runs, offsets)
    ]
    parameters = np.array(
        [run.state["parameters"] for run in sorted_runs], longest_run.dtype
    )
    moments = [run.state["moments"] for run in sorted_runs]
    updates = longest_run.state["updates"]
    losses = np.zeros((len(sorted_runs), longest_run.steps))
    completed_steps = 0
    network = Network(longest_run.recipe.sizes, parameters)
    adam = Adam(network, longest_run.recipe.learning_rate, moments, updates)
    # Runs are sorted longest first. Train until the last one finishes, then drop it and continue.
    for run_idx, run in reversed(list(enumerate(sorted_runs))):
        active = slice(run_idx + 1)
        adam.keep_first(run_idx + 1)
        batches = _iter_batches(
            plans[active], run.steps - completed_steps, longest_run.dtype
        )
        for step, (starts, sample_weights) in enumerate(batches, completed_steps):
            batch = windows[starts].view(np.float32).reshape(*starts.shape, -1)
            loss, gradient = network.squared_error(
                batch[..., :-1], batch[..., -1], sample_weights
            )
            adam.update(gradient)
            losses[active, step] = loss
        completed_steps = run.steps
        losses_by_epoch = losses[run_idx, :completed_steps].reshape(-1, run.batches)
        run.state = {
            "parameters": network.parameters[run_idx],
            "moments": adam.moments[run_idx].copy(),
            "losses": np.append(run.state["losses"], losses_by_epoch.mean(axis=1)),
            "updates": adam.updates,
            "batches": run.batches,
        }


def _iter_batches(
    plans: Sequence[tuple], steps: int, dtype: type
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window start offsets and sample weights for a stack's next `steps` batches."""
    for completed_steps in range(0, steps, _PLANNED_STEPS):
        chunk_size = min(_PLANNED_STEPS, steps - completed_steps)
        indices = [
            np.array(list(islice(schedule, chunk_size))) for schedule, _ in plans
        ]
        batch_starts = np.stack(
            [starts[idx] for idx, (_, starts) in zip(indices, plans)], axis=1
        )
        valid_mask = (np.stack(indices, axis=1) >= 0).astype(dtype)
        yield from zip(batch_starts, valid_mask / valid_mask.sum(2, keepdims=True))
