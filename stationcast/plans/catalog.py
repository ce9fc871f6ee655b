"""Catalog of predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from stationcast.plans import (
    accuracy,
    comparisons,
    feed,
    logger_files,
    scoring,
    series,
    streams,
    training,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    logger_files,
    feed,
    series,
    windows,
    training,
    scoring,
    accuracy,
    comparisons,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
