"""An array-backed trie of URL rules, built and traversed level by level in vectorised batches.

Edges are host labels from right to left, followed by path segments. Each node is the 64-bit hash of
its path from the root, so edges are not stored: a child exists if its hash is in the node set. A
rule's last segment is matched as a prefix, so URL segments are probed at each prefix length in use.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stationcast.llm.arrays import splitmix64
from stationcast.llm.words import concat_text_bytes, span_hashes

_LABEL, _SEGMENT, _ENDING = 1, 2, 3


class _SplitTexts:
    """Strings split on a separator. String `i` has `counts[i]` parts, starting at `first[i]`."""

    def __init__(self, texts: pa.Array, separator: str):
        self.data, bounds = concat_text_bytes(texts)
        is_end = self.data == ord(separator)
        is_end[bounds[1:] - 1] = True
        ends = np.flatnonzero(is_end)
        self.lengths = np.diff(ends, prepend=-1) - 1
        self.starts = ends - self.lengths
        self.first = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.first)

    def step(
        self,
        nodes: np.ndarray,
        edge_type: int,
        part_idx: np.ndarray,
        max_bytes: int = 2**31,
    ) -> np.ndarray:
        """Return child node hashes, using at most `max_bytes` of each given part as the edge."""
        hashes = span_hashes(
            self.data,
            self.starts[part_idx],
            np.minimum(self.lengths[part_idx], max_bytes),
        )
        return splitmix64(splitmix64(nodes + edge_type) + hashes)


class RuleTrie:
    """A trie of one or more rules, given in ascending precedence. Uses about 50 bytes per rule."""

    def __init__(self, hosts: pa.Array, paths: pa.Array):
        labels = _SplitTexts(hosts, ".")
        segments = _SplitTexts(paths, "/")
        nodes = np.zeros(len(hosts), np.uint64)
        inner_nodes = []
        for depth, rules in _iter_levels(labels.counts):
            nodes[rules] = labels.step(
                nodes[rules], _LABEL, labels.first[rules + 1] - 1 - depth
            )
            inner_nodes.append(nodes[rules])
        for depth, rules in _iter_levels(segments.counts - 1):
            nodes[rules] = segments.step(
                nodes[rules], _SEGMENT, segments.first[rules] + depth
            )
            inner_nodes.append(nodes[rules])
        self.inner = np.sort(np.concatenate(inner_nodes))
        last_segments = segments.first[1:] - 1
        self.ending_lengths = np.unique(segments.lengths[last_segments]).tolist()
        leaves = segments.step(nodes, _ENDING, last_segments)
        self.rules = np.argsort(leaves, kind="stable")
        self.leaves = leaves[self.rules]

    def best_rules(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Return the index of the highest-precedence matching rule for each URL, or -1."""
        segments = _SplitTexts(paths, "/")
        best_idx = np.full(len(hosts), -1)
        urls, nodes = map(np.concatenate, zip(*self._domains(_SplitTexts(hosts, "."))))
        part_idx = segments.first[urls]
        while len(urls):
            for length in self.ending_lengths:
                candidates = np.flatnonzero(segments.lengths[part_idx] >= length)
                leaves = segments.step(
                    nodes[candidates], _ENDING, part_idx[candidates], length
                )
                leaf_idx = _search_sorted(self.leaves, leaves)
                np.maximum.at(
                    best_idx,
                    urls[candidates[leaf_idx >= 0]],
                    self.rules[leaf_idx[leaf_idx >= 0]],
                )
            nodes = segments.step(nodes, _SEGMENT, part_idx)
            active = (_search_sorted(self.inner, nodes) >= 0) & (
                part_idx + 1 < segments.first[urls + 1]
            )
            urls = urls[active]
            nodes = nodes[active]
            part_idx = part_idx[active] + 1
        return best_idx

    def _domains(self, labels: _SplitTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indices and nodes of URLs whose host suffix is in the trie."""
        urls = np.arange(len(labels.counts))
        nodes = np.zeros(len(labels.counts), np.uint64)
        part_idx = labels.first[1:] - 1
        while len(urls):
            nodes = labels.step(nodes, _LABEL, part_idx)
            in_trie = _search_sorted(self.inner, nodes) >= 0
            yield urls[in_trie], nodes[in_trie]
            active = in_trie & (part_idx > labels.first[urls])
            urls = urls[active]
            nodes = nodes[active]
            part_idx = part_idx[active] - 1


def _iter_levels(depths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    rows = np.arange(len(depths))
    for depth in range(depths.max()):
        rows = rows[depths[rows] > depth]
        yield depth, rows


def _search_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target's last occurrence in `sorted_values`, or -1 if absent."""
    indices = np.searchsorted(sorted_values, targets, side="right") - 1
    return np.where(sorted_values[indices] == targets, indices, -1)
