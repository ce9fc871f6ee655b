"""A Huffman-shaped wavelet matrix (Claude, Navarro and Ordóñez 2015) over one shard of tokens.

Plane 0 stores the first bit of every token's code. The tokens are then stably partitioned by that
bit, zeros first, and plane 1 stores their second bits, and so on. Codes are assigned so that tokens
whose code has ended sort last and are omitted from later planes. The total size is therefore within
one bit per token of the entropy, and rank and select queries run without decompression.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

# Each plane stores a cumulative popcount per block of eight words, a space overhead of 1/16.
_BLOCK_WORDS, _BLOCK_BITS = 8, 512

# Tokens partitioned per chunk, small enough for their positions to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16

# Reads of more than 1/_ACCESSED_PART of the matrix use a full decode instead of random access.
_ACCESSED_PART = 64


class BitPlane:
    """Bit vector with vectorized rank and select. Positions and ranks are zero-based."""

    def __init__(self, size: int, words: np.ndarray, ones_before: np.ndarray):
        self.blocks = words.reshape(-1, _BLOCK_WORDS)
        self.ones_before = ones_before
        self.size = size
        self.zeros = size - int(ones_before[-1])

    @staticmethod
    def pack(bits: np.ndarray) -> list[np.ndarray]:
        """Pack bits into the `words` and `ones_before` arrays."""
        words = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_WORDS, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        popcounts = (
            np.bitwise_count(words)
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1, dtype=np.int64)
        )
        return [words, np.append(0, np.cumsum(popcounts)).astype("<u4")]

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        as_bytes = self.blocks.view(np.uint8)
        return np.unpackbits(as_bytes, count=self.size, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.blocks.take(positions >> 6) >> (positions & 63).astype(np.uint64) & 1
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position. A position may equal `size`."""
        block, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = (bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS)).clip(
            0, 64
        )
        prefix_bits = self.blocks[block] << (64 - prefix_lengths).astype(np.uint64)
        return self.ones_before[block] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each k in `ranks`."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        remaining = ranks - block_ranks[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        is_skipped = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_idx = is_skipped.sum(axis=1)
        remaining = remaining - (popcounts * is_skipped).sum(axis=1)
        word = words[np.arange(len(block)), word_idx]
        positions = _BLOCK_BITS * block + 64 * word_idx
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word & (1 << width) - 1).astype(np.int64)
            in_upper_half = remaining >= lower_popcount
            word = np.where(in_upper_half, word >> width, word)
            remaining = remaining - lower_popcount * in_upper_half
            positions = positions + width * in_upper_half
        return positions

    def down(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions with the given bits to their positions on the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """Token sequence backed by the arrays from `build`, which may be memory-mapped.

    `symbols` holds the distinct tokens, ordered by code length and then by their order after their
    last plane. `counts` holds each symbol's frequency, and `endings` the number of codes that end
    on each plane.
    """

    def __init__(self, arrays: Sequence[np.ndarray]):
        self.symbols, self.counts, self.endings = arrays[0], *(
            np.int64(a) for a in arrays[1:3]
        )
        self.size = int(self.counts.sum())
        self._ended = np.append(0, np.cumsum(self.endings))
        plane_sizes = self.size - np.append(0, np.cumsum(self.counts))[self._ended]
        self.planes = [*map(BitPlane, plane_sizes.tolist(), arrays[3::2], arrays[4::2])]

    @staticmethod
    def build(tokens: np.ndarray) -> list[np.ndarray]:
        """Encode tokens into the backing arrays. Requires 1 <= len(tokens) < 2**32."""
        chunks = np.split(tokens, range(_CHUNK_SIZE, len(tokens), _CHUNK_SIZE))
        max_token = tokens.max()
        counts = sum(
            np.bincount(chunk, minlength=int(max_token) + 1) for chunk in chunks
        )
        symbols = np.flatnonzero(counts)
        lengths = _code_lengths(counts[symbols])
        order = np.argsort(lengths, kind="stable")
        symbols, lengths, length_counts = (
            symbols[order],
            lengths[order],
            np.bincount(lengths)[1:],
        )
        codebook = np.zeros(
            len(counts), np.min_scalar_type((1 << len(length_counts)) - 1)
        )
        codebook[symbols] = _codes(length_counts)

        arrays = [
            array.astype("<u4") for array in (symbols, counts[symbols], length_counts)
        ]
        codes = codebook[tokens]
        reordered = np.empty(len(tokens), codebook.dtype)
        for level in range(len(length_counts)):
            codes = codes[: counts[symbols[lengths > level]].sum()]
            bits = np.bitwise_and(codes, 1 << level, out=reordered[: len(codes)]) != 0
            arrays += BitPlane.pack(bits)
            for chunk, indices, target in _iter_stable_partition(bits):
                reordered[target] = codes[chunk].take(indices)
            codes, reordered = reordered, codes
        return arrays

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting the partitions, which is much cheaper than `access`."""
        tokens = np.repeat(
            self.symbols[self._drop_order], self.counts[self._drop_order]
        )
        restored = np.empty_like(tokens)
        for plane in reversed(self.planes):
            for chunk, indices, source in _iter_stable_partition(plane.unpack()):
                restored[chunk][indices] = tokens[source]
            tokens[: plane.size] = restored[: plane.size]
        return tokens

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        tokens = np.empty(len(positions), self.symbols.dtype)
        pending = np.arange(len(positions))
        prefixes = np.zeros(len(positions), np.int64)
        open_prefix_counts = _count_open_prefixes(self.endings)
        for level, plane in enumerate(self.planes):
            bits = plane.get(positions)
            positions = plane.down(positions, bits)
            prefixes += bits * open_prefix_counts[level]
            leaf_idx = prefixes - open_prefix_counts[level + 1]
            is_leaf = leaf_idx >= 0
            tokens[pending[is_leaf]] = self.symbols[
                self._ended[level] + leaf_idx[is_leaf]
            ]
            pending = pending[~is_leaf]
            positions = positions[~is_leaf]
            prefixes = prefixes[~is_leaf]
        return tokens

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in the range [start, stop)."""
        if (stop - start) * _ACCESSED_PART > self.size:
            return self.decode()[start:stop]
        return self.access(np.arange(start, stop))

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Like `access`, but use the cheaper `decode` when positions cover much of the matrix."""
        if len(positions) * _ACCESSED_PART > self.size:
            return self.decode()[positions]
        return self.access(positions)

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each position. A position may equal `size`."""
        if not (path := self._path(token)):
            return np.zeros(len(positions), np.int64)
        bounds = _descend(path, np.append(0, positions))
        return bounds[1:] - bounds[0]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of `token` at the given ranks, which must be below its `count`."""
        path = self._path(token)
        positions = _descend(path, np.zeros(1, np.int64)) + ranks
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def count(self, token: int) -> int:
        """Count all occurrences of `token`."""
        return int(self.counts[self.symbols == token].sum())

    @cached_property
    def _codes(self) -> np.ndarray:
        return _codes(self.endings)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.endings)) + 1, self.endings)

    @cached_property
    def _drop_order(self) -> np.ndarray:
        """Symbol indices in their order after the last partition, longest codes first."""
        return np.argsort(-self._lengths, kind="stable")

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        """Return the (plane, bit) pairs of a token's code, or an empty list if it never occurs."""
        return [
            (plane, bool(self._codes[symbol_idx] >> level & 1))
            for symbol_idx in np.flatnonzero(self.symbols == token)
            for level, plane in enumerate(self.planes[: self._lengths[symbol_idx]])
        ]


def _descend(
    path: Sequence[tuple[BitPlane, bool]], positions: np.ndarray
) -> np.ndarray:
    for plane, bit in path:
        positions = plane.down(positions, bit)
    return positions


def _iter_stable_partition(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (chunk, indices in chunk, destination) for a stable partition with zeros first."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            indices = np.flatnonzero(mask)
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. A single-symbol alphabet gets a one-bit code."""
    heap = sorted(zip(counts.tolist(), range(len(counts))))
    parents = [0] * (2 * len(counts) - 1)
    for node in range(len(counts), len(parents)):
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = node
        heapq.heappush(heap, (left_weight + right_weight, node))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.maximum(depths[: len(counts)], 1)


def _count_open_prefixes(length_counts: np.ndarray) -> list[int]:
    """Count the incomplete code prefixes (internal nodes) at each plane.

    Given n such prefixes, prefix i maps to i on a 0 bit and to n + i on a 1 bit. The highest of
    those 2n indices are the codes that end on that plane.
    """
    counts = [1]
    for num_leaves in length_counts.tolist():
        counts.append(2 * counts[-1] - num_leaves)
    return counts


def _codes(length_counts: np.ndarray) -> np.ndarray:
    """Return each symbol's code, where bit n belongs to plane n."""
    prefixes, codes = np.zeros(1, np.int64), []
    for level, num_open in enumerate(_count_open_prefixes(length_counts)[1:]):
        extended = np.concatenate([prefixes, prefixes | 1 << level])
        prefixes = extended[:num_open]
        codes.append(extended[num_open:])
    return np.concatenate(codes)
