"""Column expressions for measured values, and helpers for reshaping results."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since NaN propagates through averages and sorts above all numbers."""
    return F.nanvl(value, F.lit(None).cast("double"))


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to the given bounds. Unlike `greatest`, this preserves nulls."""
    clipped = value
    if lower is not None:
        clipped = F.when(value < lower, float(lower)).otherwise(clipped)
    if upper is not None:
        clipped = F.when(value > upper, float(upper)).otherwise(clipped)
    return clipped


def band(value: Column, edges: Sequence[float]) -> Column:
    """Return a bin label such as '10-50' or '150+'. Each bin includes only its lower edge."""
    bin_labels = [
        F.when(value < high, f"{low:g}-{high:g}") for low, high in pairwise(edges)
    ]
    return F.coalesce(*bin_labels, F.lit(f"{edges[-1]:g}+"))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record of columns or literals.

    Reports aggregate into one wide row first and explode last, which keeps the shuffle small.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
