"""Language identification in two steps: first the family, then the language within it.

Both steps use linear support vector machines over hashed byte n-grams of the whole text. One
machine per family sets it against all others. Within a family there is one machine for each pair
of languages, so that all its weight goes to what tells those two apart, and the machines vote.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    as_lists,
    as_struct,
    from_lists,
    logistic,
    list_parent_indices,
    mark_run_starts,
)
from stationcast.llm.frames import materialize
from stationcast.llm.lbfgs import minimize
from stationcast.llm.words import concat_text_bytes, map_chunks
from stationcast.operators.ordering import top_n_per_group

UNDETERMINED = "und"

# Families of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
}

_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 15
_EXCERPT_CHARACTERS = (20, 40, 80)
_HINGE_LOSS_WEIGHT = 4.0

# Turns a margin into log-odds: a text right on a machine's margin gets 95%.
_ODDS_PER_MARGIN = 3.0

# ASCII characters other than letters all read as spaces.
_BYTE_NORMALIZATION_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_NORMALIZATION_TABLE[: ord("a")] = _BYTE_NORMALIZATION_TABLE[
    ord("z") + 1 : 0x80
] = ord(" ")

Languages = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages by family, and each machine's weights by its two opposing sides."""

    families: dict[str, Languages]
    machines: Broadcast


class _Features(NamedTuple):
    """A sparse matrix with one row for each of `count` texts."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def only(self, texts: np.ndarray) -> "_Features":
        kept = texts[self.rows]
        return _Features(
            self.rows[kept], self.columns[kept], self.values[kept], self.count
        )


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_size: int = 2000,
) -> LanguageModel:
    """Learn the languages of labelled texts, each machine in a task of its own.

    At most `sample_size` distinct texts are fitted, chosen by hash in equal numbers per language,
    each whole and in three short excerpts. That also bounds the model, which takes 128 KB a
    machine. A language outside `families` is a family of its own. Rows without a language or
    without a letter are ignored, and so are other columns, whatever their names. An empty table
    gives a model that knows no language.
    """
    labelled = documents.select(
        F.col(language_column).alias("language"),
        F.make_valid_utf8(text_column).alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    counts = hashed.groupBy("language").agg(
        F.approx_count_distinct("hash").alias("texts")
    )
    counts = materialize(counts, "languages")
    names = sorted(row.language for row in counts.take(sample_size + 1))
    if len(names) > sample_size:
        raise ValueError(f"a sample of {sample_size} texts cannot cover all languages")
    family_of = {
        name: family for family, members in families.items() for name in members
    }
    learned = {}
    for name in names:
        family = family_of.get(name, name)
        learned[family] = (*learned.get(family, ()), name)

    contests = [
        (members, _languages_outside_family(learned, members))
        for members in learned.values()
    ]
    contests += [
        ((a,), (b,))
        for members in learned.values()
        for a, b in combinations(members, 2)
    ]
    machines = {}
    if names:
        counted = hashed.join(F.broadcast(counts), "language")
        machines = _fit_svms(
            _sample_per_language(counted, sample_size // len(names)), contests
        )
    return LanguageModel(
        learned, documents.sparkSession.sparkContext.broadcast(machines)
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of a text's `language`, its `family`, and a confidence `score` from 0 to 1.

    Texts of any length are read whole, each on its own. A null text, one without a letter, and any
    text under a model without languages is `und` with score 0. Tied votes go to the language with
    the larger summed margin, and then to the first in code-point order.
    """

    @F.arrow_udf("struct<language: string, family: string, score: double>")
    def identify(batch: pa.Array) -> pa.Array:
        return map_chunks(lambda texts: _identify_batch(texts, model), batch)

    return identify(F.make_valid_utf8(text))


def _languages_outside_family(
    families: Mapping[str, Languages], members: Languages
) -> Languages:
    return tuple(
        name for others in families.values() if others != members for name in others
    )


def _sample_per_language(counted: DataFrame, per_language: int) -> DataFrame:
    """The texts with the lowest hashes. A language's number of `texts` tells how low those are."""
    expected_rank = (F.col("hash") / 2.0**64 + 0.5) * F.col("texts")
    likely = counted.filter(expected_rank < 1.5 * per_language + 30).distinct()
    texts = top_n_per_group(likely, ["language"], ["hash"], per_language, "place")

    def excerpt(length: int) -> Column:
        room = F.greatest(F.length("text") - length, F.lit(1))
        return F.substring(
            "text", 1 + F.pmod(F.hash("hash", F.lit(length)), room), length
        )

    versions = F.array("text", *map(excerpt, _EXCERPT_CHARACTERS))
    return texts.select("language", F.explode(versions).alias("text"))


def _fit_svms(sample: DataFrame, contests: list[tuple[Languages, Languages]]) -> dict:
    @F.arrow_udf("struct<columns: array<int>, values: array<float>>")
    def featurize(batch: pa.Array) -> pa.Array:
        return map_chunks(_extract_feature_lists, batch)

    def fit(examples: pa.Table) -> pa.Table:
        weights = _fit_svm(
            examples.sort_by([("hash", "ascending"), ("sign", "ascending")])
        )
        return pa.table(
            {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    sides = sample.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [
                {"language": name, "contest": number, "sign": sign}
                for number, contest in enumerate(contests)
                for sign, names in zip((1, -1), contest)
                for name in names
            ]
        )
    )
    fitted = (
        sample.withColumns({"hash": F.xxhash64("text"), "grams": featurize("text")})
        .join(F.broadcast(sides), "language")
        .select("contest", "sign", "hash", "grams.*")
        .repartitionById(len(contests), F.col("contest").cast("int"))
        .groupBy(F.col("contest").cast("int"))
        .applyInArrow(fit, "contest long, weights binary")
    )
    return {
        contests[n]: np.frombuffer(weights, np.float32)
        for n, weights in fitted.collect()
    }


def _fit_svm(examples: pa.Table) -> np.ndarray:
    """Minimise the regularised squared hinge loss."""
    columns, sizes = from_lists(examples["columns"].combine_chunks())
    values, _ = from_lists(examples["values"].combine_chunks())
    features = _Features(
        list_parent_indices(sizes), columns.astype(np.intp), values, len(sizes)
    )
    signs = examples["sign"].to_numpy()

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        shortfall = np.maximum(1 - signs * features.times(weights), 0)
        support = features.only(shortfall > 0)
        pull = support.values * (signs * shortfall)[support.rows]
        gradient = weights - 2 * _HINGE_LOSS_WEIGHT * np.bincount(
            support.columns, pull, len(weights)
        )
        return (
            weights @ weights / 2 + _HINGE_LOSS_WEIGHT * shortfall @ shortfall,
            gradient,
        )

    return minimize(loss, np.zeros(1 << _FEATURE_BITS), iterations=40).astype(
        np.float32
    )


def _extract_features(texts: pa.Array) -> _Features:
    """The square roots of each text's n-gram shares, which make a vector of length 1."""
    data, bounds = concat_text_bytes(pc.utf8_lower(texts))
    spaced = np.concatenate(
        [[ord(" ")], _BYTE_NORMALIZATION_TABLE[data], [0] * 3],
        dtype=np.uint8,
        casting="unsafe",
    )
    four_from = np.ndarray(len(data), "<u4", spaced, strides=(1,)).copy()
    lengths = np.diff(bounds)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths)
    room = np.repeat(bounds[1:], lengths) + 1 - np.arange(len(data))
    cells = []
    for width in _NGRAM_SIZES:
        grams = four_from & np.uint32((1 << 8 * width) - 1)
        cells.append(
            (rows | grams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS)[room >= width]
        )
    cells = np.sort(np.concatenate(cells))
    firsts = np.flatnonzero(mark_run_starts(cells))
    counts = np.diff(firsts, append=len(cells))
    rows, columns = np.divmod(cells[firsts].astype(np.intp), 1 << _FEATURE_BITS)
    return _Features(
        rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows]), len(texts)
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    found = _extract_features(texts)
    sizes = np.bincount(found.rows, minlength=len(texts))
    return as_struct(
        columns=as_lists(found.columns.astype(np.int32), sizes),
        values=as_lists(found.values.astype(np.float32), sizes),
    )


def _identify_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    language, family = np.full((2, len(texts)), UNDETERMINED, object)
    score = np.zeros(len(texts))
    if model.families:
        features = _extract_features(texts)
        machines = model.machines.value
        lettered = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        contests = [
            (own, _languages_outside_family(model.families, own))
            for own in model.families.values()
        ]
        margins = np.stack([features.times(machines[contest]) for contest in contests])
        family_share = 1 / np.exp(
            _ODDS_PER_MARGIN / 2 * (margins - margins.max(0))
        ).sum(0)
        for number, (name, members) in enumerate(model.families.items()):
            own = lettered & (margins.argmax(0) == number)
            winner, share = _vote_one_vs_one(features.only(own), members, machines)
            language[own], family[own] = np.array(members, object)[winner[own]], name
            score[own] = (family_share * share)[own]
    return as_struct(language=pa.array(language), family=pa.array(family), score=score)


def _vote_one_vs_one(
    features: _Features, members: Languages, machines: dict
) -> tuple[np.ndarray, np.ndarray]:
    """For each text the member that wins the most duels, and the confidence in its closest duel."""
    margins = np.zeros((len(members), len(members), features.count))
    for (a, first), (b, second) in combinations(enumerate(members), 2):
        margins[a, b] = features.times(machines[(first,), (second,)])
        margins[b, a] = -margins[a, b]
    winner = ((margins > 0).sum(1) + logistic(margins.mean(1))).argmax(0)
    margins[np.diag_indices(len(members))] = np.inf
    closest = margins.min(1)[winner, np.arange(features.count)]
    return winner, logistic(_ODDS_PER_MARGIN * closest)
