"""Exact batched top-k inner product search over sparse vectors (based on Ram and Gray 2012).

Queries and documents each form a tree whose nodes store the element-wise maximum of their
descendants. All values are non-negative, so the inner product of two nodes is an upper bound on
every score between their leaves. A node pair is pruned if that bound is below the lowest k-th best
score among its queries. All arithmetic uses integers, so pruning never changes the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationcast.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    list_positions,
    concat_ranges,
    mark_run_starts,
    segment_sums,
)
from stationcast.llm.words import chunk_slices

# The children of node n start at index n * FAN_OUT in the level below. Leaves are level 0.
FAN_OUT = 4


class Vectors(NamedTuple):
    """Sparse vectors stored as flat arrays of term indices and values, with a size per vector."""

    terms: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at the given indices."""
        flat_indices = concat_ranges(
            sizes_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return Vectors(
            self.terms[flat_indices], self.values[flat_indices], self.sizes[indices]
        )


class _Pairs(NamedTuple):
    """Query-document node pairs from one level of each tree, with upper bounds on their scores."""

    query_level: int
    document_level: int
    queries: np.ndarray
    documents: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "_Pairs":
        return _Pairs(
            *self[:2],
            self.queries[indices],
            self.documents[indices],
            self.bounds[indices],
        )


class DualTreeSearch:
    """Track the top `count` documents per query across all document blocks added so far.

    `rarity` has one value per term, lowest for the most frequent term. Vectors must be non-empty.
    `floors` gives each query's minimum score and sets the initial pruning thresholds. Scores from
    each block raise the thresholds for the next. `products` counts the inner products computed
    between node pairs, including leaves.
    """

    def __init__(
        self,
        queries: Vectors,
        rarity: np.ndarray,
        count: int,
        floors: np.ndarray | int = 1,
    ):
        self.rarity = rarity
        self.count = count
        self.products = 0
        self._order = _order_by_similarity(queries, rarity)
        self._queries = [queries.take(self._order)]
        while len(self._queries[-1].sizes) > 1:
            self._queries.append(_build_sparse_parents(self._queries[-1]))
        self._starts = [sizes_to_offsets(level.sizes) for level in self._queries]
        self._best: pa.Table | None = None
        self._set_thresholds(np.full(len(self._order), floors, np.int64)[self._order])

    def add(self, ids: pa.Array, documents: Vectors) -> None:
        """Search a block of documents. Builds a dense tree with one value per node and term."""
        order = _order_by_similarity(documents, self.rarity)
        ids = ids.take(order)
        tree = _build_dense_tree(documents.take(order), len(self.rarity))
        root = np.zeros(1, np.int64)
        max_bound = np.array([np.iinfo(np.int64).max])
        stack = [_Pairs(len(self._queries) - 1, len(tree) - 1, root, root, max_bound)]
        while stack:
            # Thresholds may have risen above the parents' bounds since these pairs were pushed.
            pairs = self._promising(self._tightened(self._promising(stack.pop()), tree))
            if not len(pairs.bounds):
                continue
            if pairs.query_level or pairs.document_level:
                stack += self._children(pairs, tree)
            else:
                self._admit(pairs.queries, pairs.bounds, ids.take(pairs.documents))

    def best(self) -> pa.Table | None:
        """Return the top hits (`query` index, `score`, `id`), or None if no score met its floor."""
        if self._best is None:
            return None
        query_indices = self._order[self._best["query"].to_numpy()]
        return self._best.set_column(0, "query", pa.array(query_indices))

    def _promising(self, pairs: _Pairs) -> _Pairs:
        # Keep bounds equal to the threshold, since ties are broken by id.
        thresholds = self._thresholds[pairs.query_level][pairs.queries]
        return pairs.take(np.flatnonzero(pairs.bounds >= thresholds))

    def _tightened(self, pairs: _Pairs, tree: list[np.ndarray]) -> _Pairs:
        """Compute each pair's own upper bound. For two leaves, this is the exact score."""
        queries = self._queries[pairs.query_level]
        maxima = tree[pairs.document_level]
        sizes = queries.sizes[pairs.queries]
        flat_indices = concat_ranges(
            self._starts[pairs.query_level][pairs.queries], sizes
        )
        row_offsets = np.repeat(pairs.documents * maxima.shape[1], sizes)
        doc_values = maxima.take(row_offsets + queries.terms[flat_indices])
        self.products += len(sizes)
        return pairs._replace(
            bounds=segment_sums(
                doc_values * queries.values[flat_indices], sizes_to_offsets(sizes)
            )
        )

    def _children(self, pairs: _Pairs, tree: list[np.ndarray]) -> Iterator[_Pairs]:
        """Expand one node of each pair and return size-limited batches, highest bounds last."""
        repeated = pairs.take(np.repeat(np.argsort(pairs.bounds), FAN_OUT))
        query_level, document_level, queries, documents, bounds = repeated
        child_offsets = np.arange(len(bounds)) % FAN_OUT
        # A query node uses its members' maximum values for its bound but their minimum threshold
        # for pruning, so expand it slightly earlier than a document node.
        if query_level and query_level + 2 > document_level:
            query_level = query_level - 1
            queries = queries * FAN_OUT + child_offsets
        else:
            document_level = document_level - 1
            documents = documents * FAN_OUT + child_offsets
        sizes = self._queries[query_level].sizes
        valid_indices = np.flatnonzero(
            (queries < len(sizes)) & (documents < len(tree[document_level]))
        )
        children = _Pairs(query_level, document_level, queries, documents, bounds).take(
            valid_indices
        )
        return map(children.take, chunk_slices(sizes[children.queries]))

    def _admit(self, queries: np.ndarray, scores: np.ndarray, ids: pa.Array) -> None:
        hits = pa.table({"query": queries, "score": scores, "id": ids})
        if self._best is not None:
            hits = pa.concat_tables([self._best, hits]).combine_chunks()
        hits = hits.sort_by(
            [("query", "ascending"), ("score", "descending"), ("id", "ascending")]
        )
        queries = hits["query"].to_numpy()
        scores = hits["score"].to_numpy()
        ranks = list_positions(np.bincount(queries)) + 1
        self._best = hits.filter(ranks <= self.count)
        thresholds = self._thresholds[0]
        is_kth = ranks == self.count
        thresholds[queries[is_kth]] = scores[is_kth]
        self._set_thresholds(thresholds)

    def _set_thresholds(self, leaf_thresholds: np.ndarray) -> None:
        self._thresholds = [leaf_thresholds]
        while len(level := self._thresholds[-1]) > 1:
            self._thresholds.append(
                np.minimum.reduceat(level, np.arange(0, len(level), FAN_OUT))
            )


def _order_by_similarity(vectors: Vectors, rarity: np.ndarray) -> np.ndarray:
    """Return indices that sort leaves by most frequent term, then size, to keep bounds tight."""
    min_rarity = np.minimum.reduceat(
        rarity[vectors.terms], sizes_to_offsets(vectors.sizes)[:-1]
    )
    return np.lexsort((vectors.sizes, min_rarity))


def _build_sparse_parents(children: Vectors) -> Vectors:
    parents = list_parent_indices(children.sizes) // FAN_OUT
    order = np.lexsort((-children.values, children.terms, parents))
    max_indices = order[mark_run_starts(parents[order], children.terms[order])]
    return Vectors(
        children.terms[max_indices],
        children.values[max_indices],
        np.bincount(parents[max_indices]),
    )


def _build_dense_tree(leaves: Vectors, num_terms: int) -> list[np.ndarray]:
    levels = [np.zeros((len(leaves.sizes), num_terms), leaves.values.dtype)]
    levels[0][list_parent_indices(leaves.sizes), leaves.terms] = leaves.values
    while len(children := levels[-1]) > 1:
        parents = children[::FAN_OUT].copy()
        for child_offset in range(1, FAN_OUT):
            siblings = children[child_offset::FAN_OUT]
            np.maximum(parents[: len(siblings)], siblings, out=parents[: len(siblings)])
        levels.append(parents)
    return levels
