"""Batched threshold retrieval from an inverted index using block-max WAND.

Blocks are ranges of item IDs, so they align across posting lists (Dimopoulos et al. 2013). This
gives three nested upper bounds on a score. Queries whose summed term maxima are below the
threshold are pruned. Blocks whose summed block maxima are below it are skipped without being read.
In the remaining blocks, WAND advances its cursors from pivot to pivot (Broder et al. 2003).
Pruning never drops an item that reaches the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stationcast.llm.arrays import (
    list_parent_indices,
    concat_ranges,
    mark_run_starts,
    segment_sums,
)
from stationcast.llm.words import chunk_slices

# Prevents rounding error in an upper bound from pruning a score that just reaches the threshold.
_ROUNDING_TOLERANCE = 1e-7

_NO_ITEM = np.iinfo(np.int64).max


class Hits(NamedTuple):
    """Matching (query, item) pairs and their scores."""

    queries: np.ndarray
    items: np.ndarray
    scores: np.ndarray


class BlockMaxIndex:
    """Inverted index of (term, item, impact) postings with per-block maximum impacts.

    Item IDs are zero-based. An impact is the term's positive contribution to the item's score.
    A run is the part of one term's posting list that falls in one block.
    """

    def __init__(
        self, terms: np.ndarray, items: np.ndarray, impacts: np.ndarray, block: int = 8
    ):
        order = np.lexsort((items, terms))
        terms = terms[order]
        self.items = items[order]
        self.impacts = impacts[order]
        run_starts = np.flatnonzero(mark_run_starts(terms, self.items // block))
        self.run_bounds = np.append(run_starts, len(terms))
        self.run_blocks = self.items[run_starts] // block
        self.run_maxima = np.maximum.reduceat(self.impacts, run_starts)
        first_runs = np.flatnonzero(mark_run_starts(terms[run_starts]))
        self.vocabulary = terms[run_starts[first_runs]]
        self.first_runs = first_runs
        self.run_counts = np.diff(first_runs, append=len(run_starts))
        self.term_maxima = np.maximum.reduceat(self.run_maxima, first_runs)
        self.blocks = int(self.run_blocks.max()) + 1

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's vocabulary index, or -1 if it is out of vocabulary."""
        indices = np.searchsorted(self.vocabulary, terms)
        return np.where(
            self.vocabulary.take(indices, mode="clip") == terms, indices, -1
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield all hits for queries given as (query ID, term index) pairs, ignoring duplicates."""
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[mark_run_starts(pairs)]
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        is_candidate = (
            np.bincount(queries, self.term_maxima[terms])[queries]
            >= threshold - _ROUNDING_TOLERANCE
        )
        queries = queries[is_candidate]
        terms = terms[is_candidate]

        query_offsets = np.append(
            np.flatnonzero(mark_run_starts(queries)), len(queries)
        )
        for chunk in chunk_slices(
            segment_sums(self.run_counts[terms], query_offsets) + self.blocks
        ):
            offsets = query_offsets[chunk.start : chunk.stop + 1]
            cells, runs = self._live_runs(
                np.diff(offsets), terms[offsets[0] : offsets[-1]], threshold
            )
            for hits in self._pivot(cells, runs, threshold):
                yield hits._replace(
                    queries=queries[offsets[hits.queries // self.blocks]]
                )

    def _live_runs(
        self, query_sizes: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple:
        """Return the (query, block) cells whose upper bound reaches the threshold, with their runs."""
        counts = self.run_counts[terms]
        runs = concat_ranges(self.first_runs[terms], counts)
        cells = (
            np.repeat(list_parent_indices(query_sizes) * self.blocks, counts)
            + self.run_blocks[runs]
        )
        is_candidate = (
            np.bincount(cells, self.run_maxima[runs]) >= threshold - _ROUNDING_TOLERANCE
        )[cells]
        return cells[is_candidate], runs[is_candidate]

    def _pivot(
        self, cells: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND pivoting with one cursor per run, vectorized across all cells."""
        cursors = self.run_bounds[runs]
        while len(cells):
            order = np.argsort(cells << 32 | self.items[cursors])
            cells = cells[order]
            runs = runs[order]
            cursors = cursors[order]
            items = self.items[cursors]
            maxima = self.run_maxima[runs]
            is_cell_start = mark_run_starts(cells)
            cell_starts = np.flatnonzero(is_cell_start)
            cell_idx = np.cumsum(is_cell_start) - 1

            # The pivot is the first item whose cumulative upper bound reaches the threshold.
            cum_maxima = np.cumsum(maxima)
            is_candidate = (
                cum_maxima - (cum_maxima - maxima)[cell_starts][cell_idx]
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(is_candidate, items, _NO_ITEM), cell_starts
            )
            has_pivot = pivots[cell_idx] < _NO_ITEM
            unique_cells = cells[cell_starts]
            cell_idx = cell_idx[has_pivot]
            cells = cells[has_pivot]
            runs = runs[has_pivot]
            cursors = cursors[has_pivot]

            targets = pivots[cell_idx]
            ends = self.run_bounds[runs + 1]
            while (before_pivot := self._items_at(cursors, ends) < targets).any():
                cursors += before_pivot
            on_pivot = self._items_at(cursors, ends) == targets
            scores = np.bincount(
                cell_idx[on_pivot], self.impacts[cursors[on_pivot]], len(cell_starts)
            )
            is_hit = scores >= threshold - _ROUNDING_TOLERANCE
            yield Hits(unique_cells[is_hit], pivots[is_hit], scores[is_hit])

            cursors += on_pivot
            is_active = cursors < ends
            cells = cells[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]

    def _items_at(self, cursors: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.where(cursors < ends, self.items.take(cursors, mode="clip"), _NO_ITEM)
