"""Final stage of a similarity join: verify candidates, count links and find connected components.

A group of n near-duplicates has O(n^2) links, so candidate pairs and links are never materialized
as rows. Probes with the same leader are grouped into blocks. Each block is compared with its
candidates in tiles of bounded size, and each tile is verified as one matrix. A tile emits one row
per member, containing a link count and an edge of a spanning forest.

Counting links requires checking every link. Finding components does not: once a block has been
compared internally, pairs that are already connected can be skipped.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.components import connected_components
from stationcast.llm.frames import materialize, with_group_aggregates

# Takes two payload arrays and returns a boolean matrix marking the pairs that are linked.
Comparison = Callable[[pa.ListArray, pa.ListArray], np.ndarray]

# Approximate number of payload values per side of a tile, including a fixed overhead per member.
TILE_VALUES = 1 << 18
_MEMBER_OVERHEAD = 192

# Up to this many blocks, an all-pairs comparison costs about as much as connecting them first.
_FEW_BLOCKS = 2

_BLOCK = ["leader", "block"]
_TILE = [*_BLOCK, "tile"]
_OUTSIDE = "(leader.settled = root) IS NOT TRUE"


def link_members(
    members: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    compare: Comparison,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Verify candidate pairs and return `node`, `n_links` and `component_id` for linked members.

    - `members`: `node`, the number of `copies` it represents, and an array `payload`.
    - `probes`: one row per probing `node`, with its payload `size`, the `signatures` to look up,
      and its `leader`, the smallest node in any of their posting lists.
    - `postings`: the inverted index, as `signature`, `node` and `size`.

    A link must be found by the member with the longer payload, with ties going to the larger node.
    Only that direction is counted, which prevents double counting.
    """
    blocks = _build_probe_blocks(materialize(probes, "probes"), tile_values)
    candidates = _distinct_block_signatures(blocks).join(postings, "signature")
    matches = _verify(
        _assign_to_tiles(blocks, candidates, tile_values), members, compare
    )
    roots = connected_components(_select_edges(matches))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("n_links"))
    linked = link_counts.join(roots, "node", "left").select(
        "node", "n_links", F.coalesce("root", "node").alias("component_id")
    )
    return materialize(linked, "linked")


def connect_members(
    members: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    compare: Comparison,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Find the same components as `link_members`, mapping each `node` to a smaller `component_id`.

    The cost is linear in the size of a group of mutual near-duplicates. Each of its blocks is first
    compared internally, with its leader, and with an anchor that connects all the blocks. Members
    connected to their anchor are then compared only with candidates outside its component.
    """
    blocks = _build_probe_blocks(materialize(probes, "probes"), tile_values)
    large_groups = blocks.filter(F.col("blocks") > _FEW_BLOCKS)
    if large_groups.isEmpty():
        candidates = _distinct_block_signatures(blocks).join(postings, "signature")
        forest = None
    else:
        block_nodes = F.explode(F.array("node", "leader", "anchor")).alias("node")
        tile_cols = {"tile": F.lit(0), "asks": F.lit(True), "answers": F.lit(True)}
        assignments = (
            large_groups.select(*_BLOCK, block_nodes).distinct().withColumns(tile_cols)
        )
        forest = connected_components(
            _select_edges(_verify(assignments, members, compare))
        )
        blocks, candidates = _split_unconnected_blocks(
            blocks, postings, forest, tile_values
        )
    edges = _select_edges(
        _verify(_assign_to_tiles(blocks, candidates, tile_values), members, compare)
    )
    roots = connected_components(edges if forest is None else edges.union(forest))
    return roots.toDF("node", "component_id")


def propagate_to_duplicates(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """Add each representative node's result to its rows, which have `id`, `node` and `copies`.

    Exact duplicates count as linked to each other. Rows with a null node have no links.
    """
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    return rows.join(linked, "node", "left").withColumns(
        {"n_links": n_links, "component_id": F.coalesce("component_id", "node", "id")}
    )


def _split_unconnected_blocks(
    blocks: DataFrame, postings: DataFrame, forest: DataFrame, tile_values: int
) -> tuple[DataFrame, DataFrame]:
    """Regroup probes by whether they connect to their anchor; return new blocks and candidates."""
    roots = forest.union(forest.select("root", "root").distinct())
    anchors = (
        blocks.select(*_BLOCK, F.col("anchor").alias("node"))
        .distinct()
        .join(roots, "node")
    )
    anchored = blocks.join(
        anchors.select(*_BLOCK, F.col("root").alias("home")), _BLOCK, "left"
    )
    shared_root = F.when(F.col("root") == F.col("home"), F.col("root")).alias("settled")
    probes = anchored.join(roots, "node", "left").withColumn(
        "leader", F.struct("leader", shared_root)
    )
    blocks = _build_probe_blocks(
        probes.select("leader", "node", "size", "signatures"), tile_values
    )

    # Split each posting list by component so a block can skip its own component in one step.
    by_node = postings.groupBy("node", "size").agg(
        F.collect_set("signature").alias("signatures")
    )
    node_keys = F.transform(
        "signatures", lambda sig: F.struct(sig.alias("signature"), "root")
    )
    component_index = by_node.join(roots, "node", "left").withColumn(
        "shelf", F.explode(node_keys)
    )
    component_index = materialize(
        component_index.select("shelf", "node", "size"), "shelves"
    )
    index_keys = component_index.select("shelf").distinct().select("shelf", "shelf.*")
    external_keys = (
        _distinct_block_signatures(blocks)
        .join(index_keys, "signature")
        .filter(_OUTSIDE)
    )
    return blocks, external_keys.select(*_BLOCK, "shelf").join(component_index, "shelf")


def _partition_count(tile_values: int) -> Column:
    return F.ceil(F.sum(F.col("size") + _MEMBER_OVERHEAD) / tile_values).alias("parts")


def _partition_id(name: str) -> Column:
    return F.pmod(F.xxhash64("node"), "parts").alias(name)


def _build_probe_blocks(probes: DataFrame, tile_values: int) -> DataFrame:
    """Partition each leader's probes into blocks and pick a pseudo-random probe as its `anchor`."""
    aggs = [
        _partition_count(tile_values),
        F.min_by("node", F.xxhash64("node")).alias("anchor"),
    ]
    with_stats = with_group_aggregates(probes, ["leader"], aggs, ["node"])
    blocks = with_stats.select("*", _partition_id("block")).withColumnRenamed(
        "parts", "blocks"
    )
    return materialize(blocks, "blocks")


def _distinct_block_signatures(blocks: DataFrame) -> DataFrame:
    return blocks.select(*_BLOCK, F.explode("signatures").alias("signature")).distinct()


def _select_edges(matches: DataFrame) -> DataFrame:
    return matches.filter("root < node").select("node", "root")


def _verify(seats: DataFrame, members: DataFrame, compare: Comparison) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, compare)

    tiles = seats.join(members.select("node", "copies", "payload"), "node").groupBy(
        *_TILE
    )
    return materialize(
        tiles.applyInArrow(verify, "node long, links long, root long"), "links"
    )


def _assign_to_tiles(
    blocks: DataFrame, candidates: DataFrame, tile_values: int
) -> DataFrame:
    """Return a row per tile member, flagged as a probe (`asks`), candidate (`answers`) or both."""
    candidates = materialize(
        candidates.select(*_BLOCK, "node", "size").distinct(), "partners"
    )
    tile_counts = materialize(
        candidates.groupBy(*_BLOCK).agg(_partition_count(tile_values)), "tile-counts"
    )
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("tile")
    probe_side = blocks.join(tile_counts, _BLOCK).select(*_BLOCK, all_tiles, "node")
    index_side = candidates.join(tile_counts, _BLOCK).select(
        *_BLOCK, _partition_id("tile"), "node"
    )
    return (
        probe_side.withColumn("asks", F.lit(True))
        .unionByName(index_side.withColumn("asks", F.lit(False)))
        .groupBy(*_TILE, "node")
        .agg(
            F.bool_or("asks").alias("asks"), F.bool_or(~F.col("asks")).alias("answers")
        )
    )


def _verify_tile(tile: pa.Table, compare: Comparison) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    payloads = tile["payload"].combine_chunks()
    probes, candidates = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("asks", "answers")
    )
    rank = payloads.value_lengths().to_numpy() * np.int64(len(nodes)) + np.arange(
        len(nodes)
    )

    is_match = compare(payloads.take(probes), payloads.take(candidates))
    rows, columns = np.nonzero(is_match & (rank[probes, None] > rank[candidates]))
    left, right = probes[rows], candidates[columns]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[_min_reachable_nodes(len(nodes), left, right)]
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _min_reachable_nodes(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(count)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
