"""Detect and collapse periodic runs: word sequences that repeat consecutively within a text.

The dictionary of basic factors (Karp, Miller and Rosenberg 1972) labels every factor (word n-gram)
whose length is a power of two, so that equal factors get equal labels. The occurrences of a factor
within twice its length form an arithmetic progression, whose step is the distance to the next
occurrence. That step is a period of the span the occurrences cover (Crochemore et al. 2014).

Inside a run with smallest period p, every factor of at least p words next occurs exactly p words
later, until the run ends. Adjacent factors with the same candidate period can therefore be merged
to recover the whole run. Longer factors yield the same period, so only the shortest are used.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    as_lists,
    as_struct,
    list_parent_indices,
    mark_run_starts,
)
from stationcast.llm.frames import unpack_row
from stationcast.llm.words import (
    byte_spans,
    character_edges,
    concat_text_bytes,
    line_edges,
    map_chunks,
    word_edges,
)

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"

_BOUNDARY_FUNCTIONS = {
    "word": word_edges,
    "character": character_edges,
    "line": line_edges,
}


@dataclass(frozen=True)
class RunPolicy:
    """Detection thresholds: a run needs at least `min_words` tokens and `min_repeats` periods.

    `unit` sets the tokenization. With 'character', each non-whitespace character is a token, which
    detects repetition in scripts without spaces. With 'line', each non-empty line is a token, which
    ignores repetition within a line, such as the zeros in a table.
    """

    min_words: int = 6
    min_repeats: int = 4
    unit: str = "word"

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                "only runs of three or more repeats always hold a factor twice"
            )
        if self.unit not in _BOUNDARY_FUNCTIONS:
            raise ValueError(
                f"the unit must be one of {', '.join(_BOUNDARY_FUNCTIONS)}"
            )


class _Factors(NamedTuple):
    """Factors of a given `length` that occur more than once in their text, sorted by `starts`.

    `steps` is the distance to the next occurrence of the same factor, or 0 for the last one.
    """

    length: int
    starts: np.ndarray
    names: np.ndarray
    steps: np.ndarray


def periodic_runs(text: Column | str, policy: RunPolicy = RunPolicy()) -> Column:
    """Return a struct of a text's `runs`, sorted by start and period, and the `collapsed` text.

    Each run has a zero-based `start` index, a `length` and its smallest `period`, all in words.
    Runs are maximal (no adjacent word extends them) and may overlap or nest. Words are compared
    byte by byte, ignoring the whitespace between them.

    Collapsing removes every word after the first period of a run, along with its leading
    whitespace. Everything else is preserved. Null, empty and blank texts have no runs and are
    returned unchanged. A text of n words is searched in full, using log n sorts and O(n) memory.
    """

    @F.arrow_udf(f"struct<runs: {RUNS_TYPE}, collapsed: string>")
    def find_and_collapse(batch: pa.Array) -> pa.Array:
        return map_chunks(lambda texts: _analyse_batch(texts, policy), batch)

    return find_and_collapse(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def collapse_runs(
    documents: DataFrame, policy: RunPolicy = RunPolicy(), text_column: str = "text"
) -> DataFrame:
    """Collapse each text with `periodic_runs` and add a `runs` column, replacing any existing one.

    Rows are processed independently without a shuffle, so duplicate rows, null ids and skew need
    no special handling. Other columns pass through, and empty input gives empty output.
    """
    analysed_df = documents.select(
        F.struct("*").alias("row"), periodic_runs(text_column, policy).alias("found")
    )
    updated_row = F.col("row").withField(text_column, F.col("found.collapsed"))
    return unpack_row(
        analysed_df.withColumn("row", updated_row), {"runs": F.col("found.runs")}
    )


def _analyse_batch(texts: pa.Array, policy: RunPolicy) -> pa.StructArray:
    data, text_offsets = concat_text_bytes(texts)
    starts, ends = _BOUNDARY_FUNCTIONS[policy.unit](data)
    word_offsets = np.searchsorted(starts, text_offsets)
    text_indices = list_parent_indices(np.diff(word_offsets))
    word_ids = byte_spans(data, starts, ends).dictionary_encode().indices.to_numpy()

    # Give each text its own range of word ids so that runs cannot cross text boundaries.
    runs_by_level = [
        _find_runs(factors, policy)
        for factors in _iter_factor_levels(text_indices * len(word_ids) + word_ids)
    ]
    runs = np.concatenate([np.empty((3, 0), np.int64), *runs_by_level], axis=1)
    run_starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    run_structs = as_struct(
        start=run_starts - word_offsets[text_indices[run_starts]],
        length=lengths,
        period=periods,
    )

    collapsed = _remove_byte_ranges(
        data,
        text_offsets,
        ends[run_starts + periods - 1],
        ends[run_starts + lengths - 1],
    )
    return as_struct(
        runs=as_lists(
            run_structs, np.bincount(text_indices[run_starts], minlength=len(texts))
        ),
        collapsed=pc.if_else(texts.is_valid(), collapsed, None),
    )


def _iter_factor_levels(word_ids: np.ndarray) -> Iterator[_Factors]:
    """Yield each dictionary level. Unique factors are pruned, as no longer repeat contains them."""
    length = 1
    starts = np.arange(len(word_ids))
    keys = word_ids
    while len(starts):
        factors = _label_repeated_factors(length, starts, keys)
        yield factors
        label_by_position = np.full(len(word_ids) + length, -1)
        label_by_position[factors.starts] = factors.names
        right_labels = label_by_position[factors.starts + length]
        extendable = np.flatnonzero(right_labels >= 0)
        length = 2 * length
        starts = factors.starts[extendable]
        keys = factors.names[extendable] * len(word_ids) + right_labels[extendable]


def _label_repeated_factors(
    length: int, starts: np.ndarray, keys: np.ndarray
) -> _Factors:
    order = np.argsort(keys, kind="stable")
    is_first = mark_run_starts(keys[order])
    has_successor = np.append(~is_first[1:], False)
    labels = np.empty_like(order)
    steps = np.empty_like(order)
    is_repeated = np.empty_like(is_first)
    labels[order] = np.cumsum(is_first) - 1
    steps[order] = np.diff(starts[order], append=0) * has_successor
    is_repeated[order] = has_successor | ~is_first
    repeated_indices = np.flatnonzero(is_repeated)
    return _Factors(
        length,
        starts[repeated_indices],
        labels[repeated_indices],
        steps[repeated_indices],
    )


def _find_runs(factors: _Factors, policy: RunPolicy) -> np.ndarray:
    """Return the start, length and period of each run that shorter factors cannot detect."""
    is_candidate = (2 * factors.steps > factors.length) & (
        factors.steps <= factors.length
    )
    starts = factors.starts[is_candidate]
    periods = factors.steps[is_candidate]
    group_starts = np.flatnonzero(
        mark_run_starts(starts - np.arange(len(starts)), periods)
    )
    group_sizes = np.diff(group_starts, append=len(starts))
    starts = starts[group_starts]
    periods = periods[group_starts]
    lengths = group_sizes - 1 + factors.length + periods
    long_enough = lengths >= np.maximum(policy.min_words, policy.min_repeats * periods)
    return np.stack([starts, lengths, periods])[:, long_enough]


def _remove_byte_ranges(
    data: np.ndarray, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Rebuild texts from `concat_text_bytes` output, removing possibly overlapping byte ranges."""
    starts = np.append(starts, text_offsets[1:] - 1)
    ends = np.append(ends, text_offsets[1:])
    order = np.argsort(starts)
    gap_starts = np.append(0, np.maximum.accumulate(ends[order])[:-1])
    gap_ends = np.maximum(starts[order], gap_starts)
    gaps_per_text = np.diff(np.searchsorted(starts[order], text_offsets))
    gaps = as_lists(byte_spans(data, gap_starts, gap_ends), gaps_per_text)
    return pc.binary_join(gaps, b"").view(pa.string())
