"""Repartitioning helpers for CPU-bound steps.

Spark sizes partitions by bytes. By default, it would assign a few megabytes that take minutes to
parse or train on to a single core.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_TASKS_PER_GROUP = 32


def task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and any explicit shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Repartition rows evenly across the cluster (round-robin)."""
    return df.repartition(task_count(df.sparkSession))


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a plain table scan only if it has fewer partitions than the cluster has cores."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores)
        if scan_df.rdd.getNumPartitions() < num_cores
        else scan_df
    )


def assign_tasks(
    work_df: DataFrame, keys: Sequence[str], cost_col: str, num_tasks: int | None = None
) -> DataFrame:
    """Add a `task` ID to balance work items with skewed costs. `keys` must uniquely identify a row.

    Items are sorted by descending cost and split into ranges of roughly equal total cost. Each task
    gets rows of similar cost, so networks that it trains together finish at about the same time.
    """
    num_tasks = num_tasks or task_count(work_df.sparkSession)
    num_groups = ceil(num_tasks / _TASKS_PER_GROUP)
    tasks_per_group = num_tasks // num_groups
    group_id = F.pmod(F.hash(*keys), F.lit(num_groups))
    running_window = Window.partitionBy(group_id).orderBy(F.desc(cost_col), *keys)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cost_midpoint = F.sum(cost_col).over(running_window) - F.col(cost_col) / 2
    task_idx = F.floor(
        F.try_divide(
            cost_midpoint * tasks_per_group, F.sum(cost_col).over(group_window)
        )
    ).cast("int")
    return work_df.withColumn(
        "task", F.least(task_idx, F.lit(tasks_per_group - 1)) * num_groups + group_id
    )


def repartition_by_task(df: DataFrame, cost_col: str) -> DataFrame:
    """Repartition by the `task` from `assign_tasks`, sorting each partition by descending cost."""
    partitioned_df = df.repartitionById(task_count(df.sparkSession), "task")
    return partitioned_df.sortWithinPartitions(F.desc(cost_col))
