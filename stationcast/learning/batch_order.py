"""Deterministic per-epoch window ordering that matches `deal_batches`.

Spark assigns each window a key and sorts by the hash of the epoch number seeded with that key.
A trainer can reproduce the sort from the keys alone, which avoids a Spark shuffle of batch lists.
"""

import numpy as np

from stationcast.learning.hashing import hash_longs


def epoch_order(keys: np.ndarray, epoch: int) -> np.ndarray:
    """Return the indices that sort the window keys into training order for `epoch`."""
    return np.argsort(
        hash_longs(np.array([epoch], np.uint64), keys.view(np.uint64)).view(np.int64)
    )
