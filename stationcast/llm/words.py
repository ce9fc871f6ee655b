"""Vectorized tokenization of text batches into 64-bit word and shingle hashes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.arrays import (
    sizes_to_offsets,
    splitmix64,
    list_positions,
    concat_ranges,
    sort_and_deduplicate_lists,
    mark_run_starts,
    segment_sums,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IS_WORD_BYTE = np.array([not bytes([code]).isspace() for code in range(256)])
_IS_LINE_BYTE = np.array([code not in b"\r\n" for code in range(256)])

# Intermediate arrays are tens of times larger than the input, so batches are chunked to this size.
_CHUNK_SIZE = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Start byte offsets, exclusive end offsets and hashes of words, in text order."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def chunk_slices(sizes: np.ndarray, chunk_size: int = _CHUNK_SIZE) -> Iterator[slice]:
    """Return slices that group rows into chunks of bounded total size, never splitting a row."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes + 16)[:-1] // chunk_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_slices(texts: pa.Array, chunk_size: int = _CHUNK_SIZE) -> Iterator[slice]:
    """Return slices that split a batch of texts into chunks of bounded byte size."""
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_size)


def map_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to a batch one chunk at a time. It must return one value per text."""
    return pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the newline-terminated UTF-8 bytes of all texts and their offsets. Nulls are empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    _, offsets_buffer, data = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def word_edges(
    data: np.ndarray, in_word: np.ndarray = _IS_WORD_BYTE
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of `in_word` byte runs. The last byte must be a delimiter."""
    boundaries = np.flatnonzero(np.diff(in_word.take(data), prepend=False))
    return boundaries[0::2], boundaries[1::2]


def line_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of non-empty lines, delimited by LF or CR."""
    return word_edges(data, _IS_LINE_BYTE)


def character_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of the UTF-8 characters in all words."""
    in_word = _IS_WORD_BYTE.take(data)
    is_lead_byte = data & 0xC0 != 0x80
    is_start = in_word & (is_lead_byte | ~np.roll(in_word, 1))
    return (
        np.flatnonzero(is_start),
        np.flatnonzero(in_word & np.roll(is_lead_byte, -1)) + 1,
    )


def byte_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract sorted, non-overlapping byte ranges as an Arrow binary array."""
    offsets = np.append(np.column_stack([starts, ends]), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    spans_and_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))


def find_words(data: np.ndarray, in_word: np.ndarray = _IS_WORD_BYTE) -> Words:
    """Return the offsets and hashes of the words found by `word_edges`."""
    starts, ends = word_edges(data, in_word)
    return Words(starts, ends, span_hashes(data, starts, ends - starts))


def word_hashes(
    texts: pa.Array, in_word: np.ndarray = _IS_WORD_BYTE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts and the word count per text."""
    data, offsets = concat_text_bytes(texts)
    words = find_words(data, in_word)
    return words.hashes, np.diff(np.searchsorted(words.starts, offsets))


def shingles(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each shingle of `width` words and the shingle count per text.

    A text with fewer words produces one shingle of all its words. A text with no words produces none.
    """
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    shingle_hashes = splitmix64(hashes[starts])
    for step in range(1, width):
        next_hashes = hashes.take(starts + step, mode="clip")
        shingle_hashes = splitmix64(
            shingle_hashes + next_hashes * (step < available_words)
        )
    return shingle_hashes, shingle_counts


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their count, after ASCII lowercasing."""
    return sort_and_deduplicate_lists(
        *shingles(*word_hashes(pc.ascii_lower(texts)), width)
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing position-dependent hashes of its 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) >> 3
    block_offsets = 8 * list_positions(block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        uint64_windows[np.repeat(starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return segment_sums(
        splitmix64(splitmix64(blocks) + remaining.view(np.uint64)),
        sizes_to_offsets(block_counts),
    )
