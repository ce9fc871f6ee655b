"""Exact Jaccard similarity self-join on word shingles, using partitioning (Deng et al. 2015).

Two similar sets differ in at most d shingles, where d depends on their sizes. Sets in the same size
band hash their shingles into the same m > d segments, so by the pigeonhole principle at least
m - d segments match. More generally, if each segment gets a probe allowance of 0, 1 or 2 and these
sum to d + 1, some segment differs by less than its allowance. An allowance of 1 is an exact lookup
of the segment's content. An allowance of 2 also probes the one-deletion neighbourhood: the content
with one shingle removed. Each set allocates its allowances to the shortest posting lists, which
avoids hot keys caused by empty segments and passages shared by many documents.

Each pair is processed in the band of its larger set. The smaller set belongs either to the same
band (a `resident`) or to the band below (a `guest`).
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    from_lists,
    splitmix64,
    list_parent_indices,
    list_positions,
    segment_sums,
)
from stationcast.llm.frames import (
    broadcast_if_small,
    materialize,
    with_group_aggregates,
)
from stationcast.llm.linking import (
    TILE_VALUES,
    connect_members,
    link_members,
    propagate_to_duplicates,
)
from stationcast.llm.words import chunk_slices, shingle_sets, text_slices

# Allocate 20% more segments per band than required, so each set can skip its most expensive ones.
_SEGMENT_SLACK_FACTOR = 1.2
_MIN_BAND_RATIO = Fraction(11, 10)
_SHINGLES_PER_PRODUCT = 2048

_FINGERPRINT_COLUMNS = ["fingerprint", "checksum"]
_SET_SCHEMA = "id long, size long, fingerprint long, checksum long"

Batches = Iterator[pa.RecordBatch]


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_values: int = TILE_VALUES,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have Jaccard similarity >= `threshold`.

    Returns one row per integer id, with `n_shingles`, `component_id` (the smallest id in the
    connected component) and `n_rows` (the number of input rows with that id). `count_links` adds
    `n_links`, the number of directly linked documents, which requires O(n^2) comparisons for n
    mutual near-duplicates.

    Text is tokenised on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. Texts are never truncated; a text with fewer than `width` words yields a single shingle.
    Null or blank texts have no shingles and no links. Rows with the same id are treated as one
    document, represented by the text with the most shingles. Rows with a null id are dropped,
    other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    scheme = _PartitionScheme(Fraction(threshold).limit_denominator(10**6), width)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    ).filter("id IS NOT NULL")

    sets = materialize(_fingerprint_sets(texts, scheme), "sets")
    members = materialize(
        _load_members(texts, _filter_candidates(texts, sets, scheme), scheme), "members"
    )
    entries = materialize(_build_inverted_index(members, scheme), "entries")
    postings = entries.select(
        F.struct("content", "shortened").alias("signature"), "node", "size"
    )
    search_args = (
        members,
        _allocate_probes(entries),
        postings,
        scheme.similar,
        tile_values,
    )
    if count_links:
        joined = propagate_to_duplicates(sets, link_members(*search_args))
        count_columns = ["n_links"]
    else:
        joined = sets.join(connect_members(*search_args), "node", "left")
        count_columns = []
    return joined.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "node", "id").alias("component_id"),
        *count_columns,
        "n_rows",
    )


def deduplicate_by_component(
    documents: DataFrame, components: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep one row with the smallest id for each component found by `jaccard_components`.

    All columns are preserved. Rows with a null id belong to no component and are retained.
    """
    members = components.select(F.col(id_column).alias("id"), "component_id", "n_rows")
    duplicates = materialize(
        members.filter("id > component_id OR n_rows > 1"), "duplicates"
    )
    rows = documents.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select("id"), 8), "id", "anti"
    )
    repeated_ids = duplicates.filter("id = component_id").select("id")
    if not repeated_ids.isEmpty():
        repeated_rows = rows.join(broadcast_if_small(repeated_ids, 8), "id", "semi")
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("id").agg(F.min_by("row", F.to_json("row")))
        )
    return deduplicated.select("row.*")


class _Segments(NamedTuple):
    """Parallel arrays of each segment's parent set index, segment number and content hash.

    `of_shingle` maps each shingle to the index of its segment in those arrays.
    """

    owner: np.ndarray
    number: np.ndarray
    content: np.ndarray
    of_shingle: np.ndarray


class _PartitionScheme:
    """Size bands and segments for a similarity threshold, using exact integer arithmetic."""

    def __init__(self, threshold: Fraction, width: int):
        self.width = width
        self.shared, self.whole = threshold.as_integer_ratio()
        upper_bounds = [1]
        growth_factor = max(1 / threshold, _MIN_BAND_RATIO)
        while len(upper_bounds) < 2 or upper_bounds[-2] < 1 << 31:
            upper_bounds.append(
                max(upper_bounds[-1] + 1, int(upper_bounds[-1] * growth_factor))
            )
        self.tops = np.array(upper_bounds)
        min_segments = self.distance(self.tops, self.tops) + 1
        self.segment_counts = np.ceil(_SEGMENT_SLACK_FACTOR * min_segments).astype(
            np.int64
        )

    def distance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two similar sets of the given sizes."""
        return (
            (sizes + other_sizes)
            * (self.whole - self.shared)
            // (self.whole + self.shared)
        )

    def bands(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        return np.searchsorted(self.tops, sizes) + guest

    def reach(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        """Return the `distance` bound between each set and its largest possible match in the band."""
        max_match_sizes = np.minimum(
            self.tops[self.bands(sizes, guest)], sizes * self.whole // self.shared
        )
        return self.distance(sizes, max_match_sizes)

    def segments(
        self, shingles: np.ndarray, sizes: np.ndarray, guest: bool
    ) -> _Segments:
        """Partition sets into segments. Hashes are additive, so deleting a shingle is a subtraction."""
        bands = self.bands(sizes, guest)
        counts = self.segment_counts[bands] * (sizes > 0)
        set_indices = list_parent_indices(counts)
        segment_numbers = list_positions(counts)
        local_indices = (shingles >> 33).view(np.int64) * np.repeat(counts, sizes) >> 31
        segment_indices = (
            np.repeat(sizes_to_offsets(counts)[:-1], sizes) + local_indices
        )
        content_hashes = splitmix64((bands[set_indices] << 40) + segment_numbers)
        np.add.at(content_hashes, segment_indices, shingles)
        return _Segments(set_indices, segment_numbers, content_hashes, segment_indices)

    def similar(self, left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        """Return a boolean matrix of pairs whose exact Jaccard similarity meets the threshold."""
        sides = [from_lists(left), from_lists(right)]
        common = np.intersect1d(sides[0][0], sides[1][0])
        intersection = np.zeros((len(left), len(right)), np.int64)
        for left_matrix, right_matrix in zip(
            *(_iter_incidence_matrices(*side, common) for side in sides)
        ):
            intersection += (left_matrix @ right_matrix.T).astype(np.int32)
        union = sides[0][1][:, None] + sides[1][1] - intersection
        return intersection * self.whole >= union * self.shared


def _iter_incidence_matrices(
    shingles: np.ndarray, sizes: np.ndarray, common: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the binary incidence matrix of sets by common shingles, in blocks of bounded width."""
    is_common = np.isin(shingles, common)
    rows = list_parent_indices(sizes)[is_common]
    blocks, columns = np.divmod(
        np.searchsorted(common, shingles[is_common]), _SHINGLES_PER_PRODUCT
    )
    for block, start in enumerate(range(0, len(common), _SHINGLES_PER_PRODUCT)):
        matrix = np.zeros(
            (len(sizes), min(_SHINGLES_PER_PRODUCT, len(common) - start)), np.float32
        )
        matrix[rows[blocks == block], columns[blocks == block]] = 1
        yield matrix


def _iter_shingle_sets(
    batches: Batches, width: int
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Yield the flattened shingles and `_SET_SCHEMA` columns for each bounded chunk of texts."""
    for batch in batches:
        for rows in text_slices(batch["text"]):
            shingles, sizes = shingle_sets(batch["text"][rows], width)
            offsets = sizes_to_offsets(sizes)
            columns = {
                "id": batch["id"][rows].to_numpy(),
                "size": sizes,
                "fingerprint": (segment_sums(shingles, offsets) >> 1).view(np.int64),
                "checksum": segment_sums(splitmix64(shingles), offsets).view(np.int64),
            }
            yield shingles, columns


def _fingerprint_sets(texts: DataFrame, scheme: _PartitionScheme) -> DataFrame:
    """Fingerprint the shingle sets, returning one row per document.

    Identical sets share a `node`, which is their smallest id. Empty sets have a null `node`.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for _, columns in _iter_shingle_sets(batches, scheme.width):
            columns["resident_reach"] = scheme.reach(columns["size"], guest=False)
            columns["guest_reach"] = scheme.reach(columns["size"], guest=True)
            yield pa.record_batch(columns)

    fingerprints = texts.mapInArrow(
        fingerprint_batches, f"{_SET_SCHEMA}, resident_reach long, guest_reach long"
    )
    sets = fingerprints.groupBy("id").agg(
        F.max(F.struct(*fingerprints.columns[1:])).alias("set"),
        F.count("*").alias("n_rows"),
    )
    sets = materialize(sets.select("id", "set.*", "n_rows"), "fingerprints")
    aggregates = [F.min("id").alias("node"), F.count("*").alias("copies")]
    return with_group_aggregates(
        sets, ["size", *_FINGERPRINT_COLUMNS], aggregates, ["id"], "size > 0", "left"
    )


def _filter_candidates(
    texts: DataFrame, sets: DataFrame, scheme: _PartitionScheme
) -> DataFrame:
    """Return nodes that may have a match in their own band (`resident`) or the next one (`guest`).

    A set cannot match if its unmatched segment count exceeds its distance bound. This prunes most
    documents in one aggregation, before generating the much larger deletion neighbourhoods.
    """

    def hash_segments(batches: Batches) -> Batches:
        for shingles, columns in _iter_shingle_sets(batches, scheme.width):
            # Tag guests with the bitwise complement of their fingerprint, which is negative.
            for guest, set_keys in (
                (False, columns["fingerprint"]),
                (True, ~columns["fingerprint"]),
            ):
                segments = scheme.segments(shingles, columns["size"], guest)
                yield pa.record_batch(
                    {
                        "content": segments.content.view(np.int64),
                        "holder": set_keys[segments.owner],
                    }
                )

    set_key = F.col("holder")
    unmatched_counts = (
        texts.mapInArrow(hash_segments, "content long, holder long")
        .groupBy("content")
        .agg(F.min(set_key).alias("lowest"), F.max(set_key).alias("highest"))
        .filter("lowest = highest OR highest < 0")
        .select(
            F.explode(F.array("lowest", F.nullif("highest", "lowest"))).alias("holder")
        )
        .filter(set_key.isNotNull())
        .groupBy(F.greatest(set_key, F.bitwise_not(set_key)).alias("fingerprint"))
        .agg(
            F.count_if(set_key >= 0).alias("as_resident"),
            F.count_if(set_key < 0).alias("as_guest"),
        )
    )
    role_flags = [
        (F.coalesce(f"as_{role}", F.lit(0)) <= F.col(f"{role}_reach")).alias(role)
        for role in ("resident", "guest")
    ]
    nodes = sets.filter("id = node").join(unmatched_counts, "fingerprint", "left")
    return nodes.select("id", *_FINGERPRINT_COLUMNS, "copies", *role_flags).filter(
        "resident OR guest"
    )


def _load_members(
    texts: DataFrame, candidates: DataFrame, scheme: _PartitionScheme
) -> DataFrame:
    """Return the candidate nodes with their shingles in a `payload` column."""

    def load_shingles(batches: Batches) -> Batches:
        for shingles, columns in _iter_shingle_sets(batches, scheme.width):
            payload = as_lists(shingles.view(np.int64), columns["size"])
            yield pa.record_batch(columns | {"payload": payload})

    candidates = materialize(candidates, "screened")
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id"), 8), "id", "semi"
    ).distinct()
    return (
        candidate_texts.mapInArrow(load_shingles, f"{_SET_SCHEMA}, payload array<long>")
        .join(broadcast_if_small(candidates, 40), ["id", *_FINGERPRINT_COLUMNS])
        .dropDuplicates(["id"])
        .select(F.col("id").alias("node"), "copies", "resident", "guest", "payload")
    )


def _build_inverted_index(members: DataFrame, scheme: _PartitionScheme) -> DataFrame:
    """Index full and one-deletion (`shortened`) segment hashes, with their posting list lengths.

    Posting lists that cannot produce a candidate pair are dropped: each needs at least two entries,
    including one full segment.
    """

    def build_entries(sets: pa.RecordBatch, guest: bool) -> pa.RecordBatch:
        shingles, sizes = from_lists(sets["payload"])
        segments = scheme.segments(shingles.view(np.uint64), sizes, guest)
        full_hashes = segments.content.view(np.int64)
        segment_indices = np.concatenate(
            [np.arange(len(full_hashes)), segments.of_shingle]
        )
        set_indices = segments.owner[segment_indices]
        allowances = 2 * scheme.segment_counts[scheme.bands(sizes, guest)]
        return pa.record_batch(
            {
                "content": np.concatenate(
                    [full_hashes, full_hashes[segments.of_shingle] - shingles]
                ),
                "shortened": np.arange(len(segment_indices)) >= len(full_hashes),
                "segment": segments.number[segment_indices],
                "node": sets["node"].to_numpy()[set_indices],
                "size": sizes[set_indices],
                "guest": np.full(len(segment_indices), guest),
                "spare": (allowances - scheme.distance(sizes, sizes) - 1)[set_indices],
            }
        )

    def index_batches(batches: Batches) -> Batches:
        for batch in batches:
            for role in ("resident", "guest"):
                sets = batch.filter(batch[role])
                for rows in chunk_slices(sets["payload"].value_lengths().to_numpy()):
                    yield build_entries(sets[rows], guest=role == "guest")

    entries = members.mapInArrow(
        index_batches,
        "content long, shortened boolean, segment long, node long, size long, guest boolean, "
        "spare long",
    )
    posting_stats = [
        F.count_if(~F.col("shortened")).alias("n_whole"),
        F.count_if("shortened").alias("n_shortened"),
        F.min("node").alias("leader"),
    ]
    can_pair = "n_whole > 0 AND n_whole + n_shortened > 1"
    return with_group_aggregates(
        entries, ["content"], posting_stats, spread_by=["node"], having=can_pair
    )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Select each resident's index probes, dropping the `spare` most expensive allowances.

    Each segment has two allowances, and the second requires the first. If the second is cheaper,
    both are assigned their mean cost, making the greedy choice optimal except for its last allowance.
    """

    def build_probe(allowance: int, shortened: bool, cost_expr: str):
        return F.struct(
            F.lit(allowance).alias("allowance"),
            F.struct("content", F.lit(shortened).alias("shortened")).alias("signature"),
            F.expr(cost_expr).alias("cost"),
        )

    candidate_probes = F.when(
        F.col("shortened"), F.array(build_probe(2, False, "n_whole"))
    ).otherwise(
        F.array(
            build_probe(1, False, "n_whole - 1"), build_probe(2, True, "n_shortened")
        )
    )
    allowance = F.col("allowance")
    segments = (
        entries.filter("NOT guest")
        .select(
            "node", "size", "spare", "segment", "leader", F.inline(candidate_probes)
        )
        .filter("cost > 0")
        .repartition("node")
        .groupBy("node", "size", "spare", "segment")
        .agg(
            F.sum(F.when(allowance == 1, F.col("cost")).otherwise(0)).alias("first"),
            F.sum(F.when(allowance == 2, F.col("cost")).otherwise(0)).alias("second"),
            F.collect_list(F.struct(allowance, "signature", "leader")).alias("lookups"),
        )
    )
    mean_cost = (F.col("first") + F.col("second")) / 2
    cost = F.when(allowance == 1, F.least("first", mean_cost)).otherwise(
        F.greatest("second", mean_cost)
    )
    cost_window = Window.partitionBy("node").orderBy(
        cost.desc(), "segment", allowance.desc()
    )
    return (
        segments.withColumn("allowance", F.explode(F.lit([1, 2])))
        .withColumn("place", F.row_number().over(cost_window))
        .filter("place > spare")
        .select("node", "size", allowance, F.explode("lookups").alias("lookup"))
        .filter("lookup.allowance = allowance")
        .groupBy("node", "size")
        .agg(
            F.min("lookup.leader").alias("leader"),
            F.collect_list("lookup.signature").alias("signatures"),
        )
    )
