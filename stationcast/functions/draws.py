"""Deterministic random numbers generated by hashing a seed and row keys.

Spark's built-in generators depend on partitioning, so results vary across clusters and retries.
"""

from collections.abc import Sequence
from math import tau

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_keys(seed: int, keys: Sequence[str], window_size: int) -> Column:
    """Return a 64-bit hash per window in a segment, from its series keys and label timestamp."""
    label_timestamps = F.slice("steps.ts", window_size + 1, F.size("steps"))
    return F.transform(label_timestamps, lambda ts: window_key(seed, keys, ts))


def window_key(
    seed: int, keys: Sequence[str], ts: Column | str, *extra_cols: Column
) -> Column:
    """Return the seeded hash of one window. Each extra column is chained onto the running hash."""
    return F.xxhash64(F.lit(seed), *keys, ts, *extra_cols)


def standard_normal(bits: Column) -> Column:
    """Sample a standard normal by applying Box-Muller to the two halves of 64 random bits."""
    uniform = (F.shiftrightunsigned(bits, 32) + 0.5) / 2.0**32
    angle = bits.bitwiseAND(2**32 - 1) * (tau / 2.0**32)
    return F.sqrt(-2 * F.log(uniform)) * F.cos(angle)
