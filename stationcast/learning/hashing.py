"""NumPy implementation of Spark's `xxhash64`, so tasks can chain hashes computed by Spark.

Values and seeds are uint64 arrays and follow NumPy broadcasting rules.
"""

import numpy as np

# The seed Spark uses to hash the first column.
SPARK_SEED = np.array([42], np.uint64)

# The five XXH64 prime constants.
_PRIME1 = 0x9E3779B185EBCA87
_PRIME2 = 0xC2B2AE3D27D4EB4F
_PRIME3 = 0x165667B19E3779F9
_PRIME4 = 0x85EBCA77C2B2AE63
_PRIME5 = 0x27D4EB2F165667C5


def hash_longs(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash values the way Spark hashes a `bigint` column."""
    lane = _rotate_left(values * _PRIME2, 31) * _PRIME1
    return _avalanche(
        _rotate_left((seeds + (_PRIME5 + 8)) ^ lane, 27) * _PRIME1 + _PRIME4
    )


def hash_ints(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash non-negative values the way Spark hashes an `int` column."""
    return _avalanche(
        _rotate_left((seeds + (_PRIME5 + 4)) ^ (values * _PRIME1), 23) * _PRIME2
        + _PRIME3
    )


def _avalanche(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 33) * _PRIME2
    hashes = (hashes ^ hashes >> 29) * _PRIME3
    return hashes ^ hashes >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
