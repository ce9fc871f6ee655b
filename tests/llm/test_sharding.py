"""Tests for weighted shard assignment and minimal data movement when resharding."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationcast.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.comparing import configured
from tests.llm.corpora import CLASHING_NAMES, table, with_clashing_columns

NUM_KEYS = 40_000


def count_shard_moves(spark, old_weights, new_weights) -> Counter:
    shard_cols = [
        rendezvous_shard(F.col("id"), weights) for weights in (old_weights, new_weights)
    ]
    return Counter(map(tuple, spark.range(NUM_KEYS).select(*shard_cols).collect()))


def test_key_distribution_is_proportional_to_shard_weights(spark):
    weights = [1, 3, 0, 0.5, 5.5]
    key_counts = count_shard_moves(spark, weights, weights)
    for shard, weight in enumerate(weights):
        assert key_counts[shard, shard] / NUM_KEYS == pytest.approx(
            weight / 10, rel=0.07
        )


def test_adding_shard_moves_only_its_share_of_keys(spark):
    moved = {
        pair: n
        for pair, n in count_shard_moves(spark, [1] * 24, [1] * 25).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in moved} == {24}
    assert sum(moved.values()) / NUM_KEYS == pytest.approx(1 / 25, rel=0.1)


def test_removing_shard_moves_only_its_keys(spark):
    assert {
        old for old, new in count_shard_moves(spark, [1, 1, 2], [1, 0, 2]) if old != new
    } == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [(key, "text") for key in range(500)] + [(7, f"tie {n}") for n in range(200)]
    rows += [(None, None), (None, ""), (1, "text"), (600, "long " * 500_000)]
    documents = with_clashing_columns(table(spark, rows)).withColumn(
        "slot", F.lit("stale")
    )
    sharded_df = assign_shards(documents, [1, 2, 3])
    assert sharded_df.columns == ["doc_id", "text", *CLASHING_NAMES, "shard", "slot"]
    actual = sharded_df.collect()
    slots_by_shard = defaultdict(list)
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {key for key, _ in rows}
    )
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert set(assign_shards(documents.repartition(5), [1, 2, 3]).collect()) == set(
            actual
        )


def test_part_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(table(spark, [(key, "x") for key in range(300)]), [1, 1])
    assert write_shards(sharded_df, f"{tmp_path}/out", rows_per_file=50).count() == 300
    part = pq.read_table(f"{tmp_path}/out/shard=1/part=1")
    assert part["slot"].to_pylist() == list(range(50, 100))


def test_accepts_empty_table_and_rejects_invalid_weights(spark):
    assert assign_shards(table(spark, []), [1]).count() == 0
    for weights in ([], [0], [1, -1], [float("nan")]):
        with pytest.raises(ValueError):
            rendezvous_shard(F.lit(1), weights)
