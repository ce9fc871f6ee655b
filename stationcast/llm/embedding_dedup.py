"""Detect near-duplicate embeddings using binary codes and verify them by cosine similarity.

Iterative quantisation (Gong and Lazebnik 2011) centres the vectors, so each bit is set for about
half of them, and learns the rotation that minimises quantisation error. Multi-index hashing
(Norouzi et al. 2012) splits each code into m substrings, one per hash table. Codes at a Hamming
distance below m must collide in at least one table, and slightly more distant codes do so with high
probability. Candidates are verified against the original vectors, so false negatives are possible
but false positives are not.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    as_lists,
    from_lists,
    list_parent_indices,
    list_positions,
)
from stationcast.llm.frames import materialize, with_group_aggregates
from stationcast.llm.linking import TILE_VALUES, link_members, propagate_to_duplicates
from stationcast.llm.words import chunk_slices

# Codes grow in blocks of this many bits, each with its own rotation.
_BLOCK_BITS = 1024


@dataclass(frozen=True)
class CodeSettings:
    """Settings for training the index on up to `sample_size` distinct vectors, sampled by hash.

    Hash table keys are `spare_bits` longer than the bit length of the largest group's size. The
    index uses the fewest tables that achieve `recall` on synthetic pairs exactly at the similarity
    threshold; closer pairs have higher recall. If a `max_bits` code yields too few tables, keys are
    shortened. In the worst case they become empty, and all pairs in a group are compared exactly.
    """

    spare_bits: int = 10
    max_bits: int = 5120
    recall: float = 0.995
    sample_size: int = 4096
    iterations: int = 20
    seed: int = 0


@dataclass(frozen=True)
class Quantiser:
    """Encode unit vectors as binary codes using the signs of `(vector - centre) @ rotation`.

    If the code has more bits than the vector has dimensions, the vector is implicitly zero-padded,
    so only the first rows of the rotation matrix are stored.
    """

    centre: np.ndarray
    rotation: np.ndarray
    substring_bits: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return one integer key per hash table for each vector."""
        bits = (vectors - self.centre) @ self.rotation > 0
        return _split_into_substrings(bits, self.substring_bits) @ (
            1 << np.arange(self.substring_bits)
        )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    group_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: CodeSettings = CodeSettings(),
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Link vectors in each group whose double-precision cosine similarity is at least `threshold`.

    Returns one row per integer id, with `n_links` (number of directly linked vectors),
    `component_id` (smallest id in the connected component) and `kept` (true for that smallest id).

    Only vectors of equal dimension are compared. A vector is never linked if its group is null, or
    if it is null, empty, all zeros or contains a null or non-finite value. Rows are deduplicated by
    id, preferring a valid vector, and rows with a null id are dropped. Other columns are ignored.
    The result is empty if the input is empty.
    """
    is_float32 = embeddings.select(vector_column).dtypes[0][1] == "array<float>"
    vector = F.col(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    group = F.col(group_column) if group_column else F.lit(0)
    is_valid = (
        group.isNotNull()
        & F.forall(vector, lambda value: F.abs(value) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    )
    content = F.when(is_valid, F.struct(group.alias("group"), vector.alias("payload")))
    rows = (
        embeddings.select(
            F.col(id_column).cast("long").alias("id"), content.alias("content")
        )
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("content").alias("content"))
        .withColumn(
            "fingerprint",
            F.array(F.xxhash64("content"), F.xxhash64(F.lit(1), "content")),
        )
    )
    rows = materialize(rows, "vectors")
    members = (
        rows.filter("content IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id"), F.count("*"), F.first("content"))
        .toDF("fingerprint", "node", "copies", "one")
    )
    members = materialize(
        members.select("fingerprint", "node", "copies", "one.*"), "members"
    )

    def is_similar(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
        dimensions = len(left[0])
        return (
            to_unit_vectors(left, dimensions) @ to_unit_vectors(right, dimensions).T
            >= threshold
        )

    postings = materialize(
        _find_candidate_buckets(members, threshold, settings), "substrings"
    )
    probes = (
        postings.filter("node > leader")
        .groupBy("node", "size")
        .agg(
            F.min("leader").alias("leader"),
            F.collect_list("signature").alias("signatures"),
        )
    )
    linked = link_members(
        members, probes, postings.drop("leader"), is_similar, tile_values
    )
    nodes = rows.join(
        members.select("fingerprint", "node", "copies"), "fingerprint", "left"
    )
    return propagate_to_duplicates(nodes, linked).select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def to_unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert non-zero vectors to unit-norm rows, zero-padding short ones and wrapping long ones."""
    values, sizes = from_lists(vectors)
    row_indices = list_parent_indices(sizes)
    max_abs = np.zeros(len(sizes))
    np.maximum.at(max_abs, row_indices, np.abs(values))
    flat_indices = row_indices * dimensions + list_positions(sizes) % dimensions
    flat_matrix = np.bincount(
        flat_indices, values / max_abs[row_indices], len(sizes) * dimensions
    )
    return _normalise_rows(flat_matrix.reshape(-1, dimensions))


def fit_quantiser(
    sample: np.ndarray, threshold: float, max_group_size: int, settings: CodeSettings
) -> Quantiser:
    """Fit balanced binary codes to a sample of unit vectors, with enough bits for the target recall.

    Centring widens angles more for tightly clustered vectors, so those need longer codes.
    """
    rng = np.random.default_rng(settings.seed)
    centre = sample.mean(0)
    anchors = sample[rng.integers(len(sample), size=settings.sample_size)]
    centred = anchors - centre
    perturbed = _perturb_to_cosine(anchors, threshold, rng) - centre
    rotation = np.zeros((len(centre), 0))
    bit_matches = np.zeros((len(anchors), 0), bool)
    key_bits = min(max_group_size.bit_length() + settings.spare_bits, 62)
    while True:
        retrieved = np.logical_or.accumulate(
            _split_into_substrings(bit_matches, key_bits).all(axis=2), axis=1
        )
        if (meets_recall := retrieved.mean(0) >= min(settings.recall, 1)).any():
            return Quantiser(
                centre, rotation[:, : key_bits * (meets_recall.argmax() + 1)], key_bits
            )
        if rotation.shape[1] < settings.max_bits:
            block = learn_rotation(
                sample - centre, _BLOCK_BITS, settings.iterations, rng
            )
            rotation = np.hstack([rotation, block])
            bit_matches = np.hstack(
                [bit_matches, (centred @ block > 0) == (perturbed @ block > 0)]
            )
        else:
            key_bits -= 1


def learn_rotation(
    centred: np.ndarray, num_bits: int, iterations: int, rng: np.random.Generator
) -> np.ndarray:
    """Learn the ITQ rotation by alternately updating the binary codes and the rotation matrix."""
    pca_axes = np.linalg.eigh(centred.T @ centred)[1][:, -num_bits:]
    projected = (centred @ pca_axes).astype(np.float32)
    rotation = _nearest_rotation(
        rng.standard_normal((pca_axes.shape[1], num_bits), np.float32)
    )
    for _ in range(iterations):
        # Add a fraction of the previous rotation to stabilise directions with no sample variance.
        rotation = _nearest_rotation(
            projected.T @ np.sign(projected @ rotation) + 0.1 * rotation
        )
    return pca_axes @ rotation


def _split_into_substrings(bits: np.ndarray, width: int) -> np.ndarray:
    """Split each row into complete `width`-bit substrings. Width 0 gives one empty substring."""
    num_tables = bits.shape[1] // width if width else 1
    return bits[:, : num_tables * width].reshape(len(bits), num_tables, width)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _perturb_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to the given cosine similarity, in a direction in which the data varies."""
    directions = rng.permutation(vectors) - rng.permutation(vectors)
    directions += 0.5 * _normalise_rows(rng.standard_normal(vectors.shape))
    directions = _normalise_rows(
        directions - vectors * (directions * vectors).sum(1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * directions


def _find_candidate_buckets(
    members: DataFrame, threshold: float, settings: CodeSettings
) -> DataFrame:
    """Hash members into buckets, drop singletons, and add each bucket's minimum node as `leader`."""
    sample = (
        members.orderBy("fingerprint")
        .limit(settings.sample_size)
        .select("payload")
        .toArrow()
    )
    vectors = sample["payload"].combine_chunks() if len(sample) else pa.array([[1.0]])
    dimensions = Counter(vectors.value_lengths().to_pylist()).most_common(1)[0][0]
    max_group_size = (
        members.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    )
    quantiser = fit_quantiser(
        to_unit_vectors(vectors, dimensions), threshold, max_group_size, settings
    )

    @F.arrow_udf("array<long>")
    def compute_substrings_udf(batch: pa.Array) -> pa.Array:
        chunks = chunk_slices(
            batch.value_lengths().to_numpy() + quantiser.rotation.shape[1]
        )
        unit_chunks = (
            to_unit_vectors(batch[row_slice], dimensions) for row_slice in chunks
        )
        keys = np.vstack([quantiser.substrings(vectors) for vectors in unit_chunks])
        return as_lists(keys.ravel(), np.full(len(keys), keys.shape[1]))

    postings = members.select(
        "node",
        "group",
        F.size("payload").alias("size"),
        F.posexplode(compute_substrings_udf("payload")).alias("table", "substring"),
    ).select(
        "node",
        "size",
        F.struct("group", "size", "table", "substring").alias("signature"),
    )
    bucket_aggs = [F.min("node").alias("leader"), F.count("*").alias("held")]
    return with_group_aggregates(
        postings, ["signature"], bucket_aggs, ["node"], "held > 1"
    ).drop("held")
