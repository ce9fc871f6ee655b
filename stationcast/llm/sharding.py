"""Stable shard assignment using weighted rendezvous hashing (Thaler and Ravishankar 1998).

Each (key, shard) pair gets a pseudo-random score scaled by the shard's weight, and the key goes to
the highest-scoring shard. A score depends only on its key and shard, so adding a shard or raising
its weight only moves records into it, and setting its weight to 0 only moves records out of it.
"""

from collections.abc import Sequence
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.frames import materialize, unpack_row, with_offset
from stationcast.sources.folders import store


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's shard as an index into `weights`. Shards get keys in proportion to weight.

    Keys are cast to strings, so 7 and "7" map to the same shard. Null is a valid key.
    """
    if not all(isfinite(weight) and weight >= 0 for weight in weights) or not any(
        weights
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = F.xxhash64(key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((weight / -F.log(uniform)).alias("bid"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key_column: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot` (the row's index within its shard), replacing columns of those names.

    Slots are consecutive from 0, ordered by a hash of the whole row. Rows with equal keys,
    including nulls, share a shard but get distinct slots. All rows and other columns pass through
    regardless of content, and empty input gives empty output.
    """
    key = F.col(key_column).cast("string")
    row = F.struct("*")
    keyed_df = df.select(key.alias("key"), row.alias("row"))
    return _assign_shard_slots(
        keyed_df.withColumn("order", F.xxhash64(F.col("row").cast("string"))), weights
    )


def assign_salted_shards(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Like `assign_shards`, but for intentionally duplicated rows, such as the epochs of a mix.

    The key is the row's content hash salted with its copy number. Duplicates therefore get
    independent shards and slots, while resharding still moves as few rows as possible.
    """
    row_string = F.col("row").cast("string")
    content_hash = F.concat_ws(
        "/", F.xxhash64(row_string), F.xxhash64(F.lit(1), row_string)
    ).alias("content")
    # Aggregate duplicates into counts before the shuffle, then explode them again afterwards.
    grouped = df.select(F.struct("*").alias("row")).groupBy(content_hash)
    counts_df = grouped.agg(F.first("row").alias("row"), F.count("*").alias("count"))
    keyed_df = counts_df.withColumn(
        "copy", F.expr("explode(sequence(1, count))")
    ).select(F.concat_ws("/", "content", "copy").alias("key"), "row")
    keyed_df = materialize(keyed_df, "copies")
    return _assign_shard_slots(
        keyed_df.withColumn("order", F.xxhash64(F.lit("slot"), "key")), weights
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write `assign_shards` output partitioned as `shard=<n>/part=<n>`, each part sorted by slot.

    Any existing `part` column is replaced by the part number.
    """
    parts_df = sharded_df.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    return store(sorted_df, output_dir, ["shard", "part"])


def _assign_shard_slots(keyed_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    sharded_df = keyed_df.withColumn("shard", rendezvous_shard(F.col("key"), weights))
    indexed_df = with_offset(sharded_df, "shard", ["order", "key"], F.lit(1))
    return unpack_row(indexed_df, {"shard": F.col("shard"), "slot": F.col("offset")})
