"""Arrow UDF helpers for processing Spark array columns with NumPy."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_CALL = 64


def array_udf(
    func: Callable, return_ddl: str, *args: Column | str, large_results: bool = False
) -> Column:
    """Apply `func` to each row's values as an Arrow UDF.

    Intended for rows that hold segments or shards, so one call covers hundreds to thousands of
    windows. Arrays are passed as NumPy arrays and structs as dicts; results may use the same types.

    Spark limits the byte size of input batches but not output batches. Set `large_results` when
    results can be much larger than the inputs, so that they are returned in small batches.
    """
    if large_results:
        return batched_array_udf(
            lambda rows: [func(*row) for row in rows], return_ddl, *args
        )
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in numpy_rows(columns)], arrow_type)

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, result_type)(*args)


def batched_array_udf(
    func: Callable[[list[tuple]], list], return_ddl: str, *args: Column | str
) -> Column:
    """Like `array_udf`, but `func` takes a small batch of rows and returns one result per row."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)
    has_single_arg = len(args) == 1

    def apply_to_rows(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = numpy_rows([batch] if has_single_arg else batch)
            while chunk := list(islice(rows, _ROWS_PER_CALL)):
                yield pa.array(func(chunk), arrow_type)

    return F.arrow_udf(apply_to_rows, result_type)(*args)


def ddl_to_arrow_type(ddl: str) -> pa.DataType:
    """Convert Spark DDL to an Arrow type. Call on the driver, as parsing needs a SparkSession."""
    return to_arrow_type(DataType.fromDDL(ddl))


def flatten_windows(values: np.ndarray, num_channels: int, width: int) -> np.ndarray:
    """Return a view of `width` interleaved values per window, including the last unlabelled one."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return sliding_window_view(values, width)[::num_channels]


def labelled_windows(
    values: np.ndarray, num_channels: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inputs and labels of all windows that have a label."""
    return (
        flatten_windows(values, num_channels, width)[:-1],
        values[width::num_channels],
    )


def numpy_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield each row as a tuple, with arrays as NumPy arrays and structs as dicts.

    Rows are converted in chunks to avoid holding a second copy of a large batch in memory.
    """
    for start in range(0, len(columns[0]), _ROWS_PER_CALL):
        chunks = [column.slice(start, _ROWS_PER_CALL) for column in columns]
        yield from zip(*[chunk.to_numpy(zero_copy_only=False) for chunk in chunks])
