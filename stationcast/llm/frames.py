"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Mapping

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.operators.partitioning import task_count
from stationcast.sources.folders import new_scratch_path, store

BROADCAST_BYTES = 64 << 20

# Per-row overhead of a broadcast hash table, in bytes.
_ROW_OVERHEAD = 64
_SALTS = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once, into a table below `spark.checkpoint.dir` that outlives any executor.

    Spark keeps a finished job's shuffle files until some later garbage collection, so those of
    successive steps would pile up. For this one write it is told to drop them as soon as it ends.
    """
    spark = rows.sparkSession
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        return store(rows, new_scratch_path(spark, label))
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        return store(rows, new_scratch_path(spark, label))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, False)


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. Otherwise the join shuffles."""
    total_bytes = rows.agg(F.sum(F.lit(row_bytes) + _ROW_OVERHEAD)).first()[0] or 0
    return F.broadcast(rows) if total_bytes <= BROADCAST_BYTES else rows


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object via cloudpickle, so executors need not have its class."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def unpack_row(rows: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and add `extra_columns`, replacing fields with the same names.

    Operators nest the caller's columns in this struct to avoid collisions with internal columns.
    """
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    columns = {name: F.col("row")[name] for name in names} | dict(extra_columns)
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def with_group_aggregates(
    rows: DataFrame,
    keys: list[str],
    aggregates: list[Column],
    spread_by: list[str],
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's `aggregates`, for groups that satisfy `having`.

    A window would send a skewed group to a single task. Instead, rows are salted by `spread_by`,
    each group records its salts in a bitmask, and its aggregates are replicated only to those salts.
    """
    salted = rows.withColumn("salt", F.pmod(F.hash(*spread_by), _SALTS))
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, salt)) AS salts")
    )
    scanned_salts = F.filter(
        F.lit(list(range(_SALTS))), lambda salt: F.getbit("salts", salt) == 1
    )
    # Many groups are pairs. Read their salts from the lowest and highest set bits to skip the scan.
    pair_salts = F.expr(
        "array(bit_count(salts ^ (salts - 1)) - 1, length(bin(salts)) - 1)"
    )
    used_salts = F.when(F.bit_count("salts") == 2, pair_salts).otherwise(scanned_salts)
    replicated = (
        groups.filter(having).withColumn("salt", F.explode(used_salts)).drop("salts")
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def with_offset(
    rows: DataFrame, group_column: str, order: list[str], amount: Column
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `amount` per group. Group keys must be non-null.

    The first `order` column must be a 64-bit hash. Its leading bits range-partition each group.
    Ranges are sorted independently and share only their totals, so large groups use all tasks.
    """
    range_bits = (8 * task_count(rows.sparkSession)).bit_length()
    bucketed = rows.withColumns(
        {"range": F.shiftright(order[0], 64 - range_bits), "amount": amount}
    )

    def sum_preceding(keys: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("amount").over(window) - F.col("amount")

    range_offsets = (
        bucketed.groupBy(group_column, "range")
        .agg(F.sum("amount").alias("amount"))
        .select(
            group_column,
            "range",
            sum_preceding([group_column], ["range"]).alias("range_start"),
        )
    )
    offset = F.col("range_start") + sum_preceding([group_column, "range"], order)
    joined = bucketed.join(range_offsets.hint("shuffle_hash"), [group_column, "range"])
    return joined.select(*rows.columns, offset.alias("offset"))
