"""Test helpers for running DuckDB SQL and comparing tables regardless of row order."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Table = DataFrame | pd.DataFrame | pa.Table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, comparing floats within `tolerance`."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name].to_pylist(), expected[name].to_pylist()
        if _is_float_or_float_list(actual[name].type):
            assert [value is None for value in left] == [
                value is None for value in right
            ], name
            left, right = np.array(left, dtype=float), np.array(right, dtype=float)
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            mismatch = next(((a, b) for a, b in zip(left, right) if a != b), None)
            assert mismatch is None, f"{name}: {mismatch}"


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by its scalar columns with floats last."""
    return _sort_table(df).to_pandas()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_plan_nodes(df: DataFrame) -> list[tuple[str, list[str]]]:
    """Return each physical plan node with its output columns, excluding cached subplans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        stack, nodes = [df.select("*")._jdf.queryExecution().executedPlan()], []
    while stack:
        node = stack.pop()
        nodes.append((node.simpleString(1000), list(node.schema().fieldNames())))
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return nodes


def count_shuffles_with_column(column: str, df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan that include `column`."""
    return sum(
        node.startswith("Exchange") and column in columns
        for node, columns in get_plan_nodes(df)
    )


def _is_float_or_float_list(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype.value_type if pa.types.is_list(dtype) else dtype)


def _sort_table(table: Table) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    elif isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
