"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Its emission score is linear in its own features and those of the
previous and next lines, and two transition weights favour adjacent lines with the same label. The
forward-backward algorithm gives each line's probability of being good. The document score is their
length-weighted mean: the expected fraction of characters in good lines.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    as_lists,
    as_struct,
    sizes_to_offsets,
    from_lists,
    logistic,
    splitmix64,
    list_parent_indices,
    list_positions,
    mark_run_starts,
    segment_sums,
)
from stationcast.llm.lbfgs import minimize
from stationcast.llm.words import find_words, concat_text_bytes, map_chunks

# Byte classes. The leading byte of a non-ASCII character counts as a lowercase letter.
_SMALL, _CAPITAL, _DIGIT, _PAUSE, _EXCLAMATION, _SYMBOL, _SPACE, _CONTINUATION = range(
    8
)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0xC0:] = _SMALL
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".,;:'\"")] = _PAUSE
_BYTE_CLASSES[list(b"!?")] = _EXCLAMATION
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASSES[0x80:0xC0] = _CONTINUATION

_NUM_FEATURES = 13
_CHUNK_LINES = 32
_CHUNKS_PER_SPLICE = 8

# The prior assumes that 90% of lines are good.
_PRIOR_LOG_ODDS = np.log(9)


@dataclass(frozen=True)
class LineModel:
    """A fitted CRF, with the `mean` and `scale` used to standardise line features.

    `weights` holds the feature weights for the current, previous and next line, followed by the
    intercept and the bad-bad and good-good transition weights.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


class Lines(NamedTuple):
    """Features of the non-blank lines in a batch. `filled` is the non-blank mask over all lines."""

    features: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray
    all_per_text: np.ndarray
    filled: np.ndarray


class Posterior(NamedTuple):
    """P(good) per line, expected bad-bad and good-good pair counts, and the log-normaliser."""

    good: np.ndarray
    pairs: np.ndarray
    log_normaliser: float


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_size: int = 8000,
) -> LineModel:
    """Fit the CRF on documents labelled 1 (good) or 0 (bad), ignoring other labels and unknown ids.

    Lines inherit their document's label. Up to `sample_size` documents are sampled by hash and
    split into 32-line chunks, of which up to `sample_size` are used for training. Some chunks are
    concatenated with the next one so that the model also sees quality change within a text. Rows
    are deduplicated, and other columns are ignored regardless of name. With no labels, the model
    assigns every line a probability of 0.9.
    """
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    targets_df = labels.select(id_column, F.col(label_column).cast("int")).toDF(
        "id", "good"
    )
    sampled_targets_df = (
        targets_df.filter("good IN (0, 1)")
        .join(texts_df, "id", "semi")
        .distinct()
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(sample_size)
    )

    @F.arrow_udf("array<array<float>>")
    def extract_chunks(batch: pa.Array) -> pa.Array:
        return map_chunks(_extract_feature_chunks, batch)

    sample = (
        texts_df.join(F.broadcast(sampled_targets_df), "id")
        .select(
            "id",
            "good",
            F.posexplode(extract_chunks("text")).alias("piece", "features"),
        )
        .distinct()
        .orderBy(F.xxhash64("id", "piece"), "good", "features")
        .limit(sample_size)
        .toArrow()
    )
    values, sizes = from_lists(sample["features"].combine_chunks())
    return _fit_crf(
        values.reshape(-1, _NUM_FEATURES),
        sizes // _NUM_FEATURES,
        sample["good"].to_numpy(),
    )


def assess_quality(text: Column | str, model: LineModel) -> Column:
    """Return a struct of a text's `score` (0 to 1) and `line_scores` (P(good) for each line).

    Texts are scored independently and without truncation, so duplicates get the same score. Blank
    lines have a null probability and zero weight. A null or blank text scores 0.
    """

    @F.arrow_udf("struct<score: double, line_scores: array<double>>")
    def assess(batch: pa.Array) -> pa.Array:
        return map_chunks(lambda texts: _assess_batch(texts, model), batch)

    return assess(text)


def extract_line_features(texts: pa.Array) -> Lines:
    """Compute character-class, word and repetition features for each non-blank line."""
    data, text_offsets = concat_text_bytes(texts)
    line_offsets = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    n_lines = len(line_offsets) - 1
    lines_per_text = np.diff(np.searchsorted(line_offsets, text_offsets))
    byte_classes = _BYTE_CLASSES[data]
    bin_indices = 8 * list_parent_indices(np.diff(line_offsets)) + byte_classes
    class_counts = np.bincount(bin_indices, minlength=8 * n_lines).reshape(n_lines, 8)
    lengths = class_counts[:, :_CONTINUATION].sum(1) - 1
    n_non_space = class_counts[:, :_SPACE].sum(1)

    words = find_words(data)
    word_offsets = np.searchsorted(words.starts, line_offsets)
    n_words = np.diff(word_offsets)
    word_to_line = list_parent_indices(n_words)
    line_to_text = list_parent_indices(lines_per_text)
    non_blank = n_words > 0
    word_flags = (
        ~mark_run_starts(word_to_line, words.hashes),
        ~mark_run_starts(
            np.sort(word_to_line.view(np.uint64) << 36 | words.hashes >> 28)
        ),
        words.ends - words.starts <= 3,
        byte_classes[words.starts] > _CAPITAL,
    )
    flag_counts = np.column_stack(
        [segment_sums(flags, word_offsets) for flags in word_flags]
    )
    line_keys = segment_sums(words.hashes, word_offsets) + splitmix64(line_to_text)
    _, key_indices, occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    features = np.column_stack(
        [
            np.log(n_non_space[non_blank]),
            np.log(n_non_space[non_blank] / n_words[non_blank]),
            class_counts[non_blank, _CAPITAL:_SPACE] / n_non_space[non_blank, None],
            flag_counts[non_blank] / n_words[non_blank, None],
            byte_classes[words.ends[word_offsets[1:][non_blank] - 1] - 1] == _PAUSE,
            occurrences[key_indices[non_blank]] > 1,
        ]
    )
    non_blank_per_text = np.bincount(line_to_text[non_blank], minlength=len(texts))
    return Lines(
        features.astype(np.float32),
        lengths[non_blank],
        non_blank_per_text,
        lines_per_text,
        non_blank,
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, sizes: np.ndarray
) -> Posterior:
    """Run exact inference on chains of `sizes` lines, given each line's log-odds of being good.

    Messages are also log-odds. Each step advances all chains by one line.
    """
    bad_to_bad, good_to_good = transitions

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + good_to_good, 0) - np.logaddexp(
            log_odds, bad_to_bad
        )

    positions = list_positions(sizes)
    steps = np.split(
        np.argsort(positions, kind="stable"),
        sizes_to_offsets(np.bincount(positions))[1:-1],
    )[1:]
    forward = emissions.copy()
    backward = emissions.copy()
    for line_indices in steps:
        forward[line_indices] += compute_message(forward[line_indices - 1])
    for line_indices in reversed(steps):
        backward[line_indices - 1] += compute_message(backward[line_indices])

    pair_ends = np.flatnonzero(positions)
    left_log_odds = forward[pair_ends - 1]
    right_log_odds = backward[pair_ends]
    same_label_scores = np.stack(
        [
            np.full(len(pair_ends), bad_to_bad),
            left_log_odds + right_log_odds + good_to_good,
        ]
    )
    pair_log_normalisers = np.logaddexp(
        np.logaddexp(*same_label_scores), np.logaddexp(left_log_odds, right_log_odds)
    )
    chain_ends = sizes_to_offsets(sizes)[1:][sizes > 0] - 1
    return Posterior(
        logistic(forward + backward - emissions),
        np.exp(same_label_scores - pair_log_normalisers).sum(1),
        np.logaddexp(left_log_odds, bad_to_bad).sum()
        + np.logaddexp(forward[chain_ends], 0).sum(),
    )


def _with_neighbour_features(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Append neighbouring lines' features and an intercept, repeating the line at chain edges."""
    line_indices = np.arange(len(features))
    positions = list_positions(sizes)
    prev_indices = line_indices - (positions > 0)
    next_indices = line_indices + (positions < np.repeat(sizes, sizes) - 1)
    return np.column_stack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones(len(line_indices)),
        ]
    )


def _extract_feature_chunks(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    chunk_counts = -(-lines.per_text // _CHUNK_LINES)
    remaining_lines = np.repeat(
        lines.per_text, chunk_counts
    ) - _CHUNK_LINES * list_positions(chunk_counts)
    values = as_lists(
        lines.features.ravel(), _NUM_FEATURES * remaining_lines.clip(0, _CHUNK_LINES)
    )
    return as_lists(values, chunk_counts)


def _fit_crf(
    features: np.ndarray, chunk_sizes: np.ndarray, chunk_labels: np.ndarray
) -> LineModel:
    """Maximise the conditional likelihood, with a standard normal prior on every weight."""
    initial_weights = np.zeros(3 * _NUM_FEATURES + 3)
    if not len(features):
        return LineModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), initial_weights
        )
    mean = features.mean(0, np.float64)
    scale = np.maximum(features.std(0, np.float64), 0.05)
    is_chain_start = np.arange(len(chunk_sizes)) % _CHUNKS_PER_SPLICE != 1
    chain_sizes = np.add.reduceat(chunk_sizes, np.flatnonzero(is_chain_start))
    inputs = _with_neighbour_features((features - mean) / scale, chain_sizes)
    labels = np.repeat(chunk_labels, chunk_sizes)
    pair_ends = np.flatnonzero(list_positions(chain_sizes))
    pair_counts = np.bincount(labels[pair_ends - 1] + labels[pair_ends], minlength=3)[
        ::2
    ]

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = inputs @ weights[:-2] + _PRIOR_LOG_ODDS
        transitions = weights[-2:]
        posterior = forward_backward(emissions, transitions, chain_sizes)
        value = (
            posterior.log_normaliser
            - emissions @ labels
            - transitions @ pair_counts
            + weights @ weights / 2
        )
        return (
            value,
            np.concatenate(
                [(posterior.good - labels) @ inputs, posterior.pairs - pair_counts]
            )
            + weights,
        )

    return LineModel(mean, scale, minimize(loss, initial_weights, iterations=80))


def _assess_batch(texts: pa.Array, model: LineModel) -> pa.Array:
    lines = extract_line_features(texts)
    inputs = _with_neighbour_features(
        (lines.features - model.mean) / model.scale, lines.per_text
    )
    emissions = (inputs * model.weights[:-2]).sum(1) + _PRIOR_LOG_ODDS
    p_good = forward_backward(emissions, model.weights[-2:], lines.per_text).good

    text_indices = list_parent_indices(lines.per_text)
    total_lengths = np.bincount(text_indices, lines.lengths, len(texts))
    score = np.bincount(text_indices, p_good * lines.lengths, len(texts)) / np.maximum(
        total_lengths, 1
    )
    flat_scores = np.zeros(len(lines.filled))
    flat_scores[lines.filled] = p_good
    line_scores = as_lists(
        pa.array(flat_scores, mask=~lines.filled), lines.all_per_text
    )
    return as_struct(score=score, line_scores=line_scores)
