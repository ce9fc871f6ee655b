"""Detect benchmark test items in training documents.

Items are indexed with BM25, with long items split into chunks of up to 64 words. Documents are
queried with a sliding window of 128 words and a stride of 64, so any copy of a chunk is fully
contained in some passage. Scores are normalised by the chunk's self-score, so one threshold works
for items of all lengths. BM25 ignores word order, so each candidate is then verified by the n-gram
overlap of its question and answer with the document. Questions are also indexed separately, so
that a long answer cannot mask a leaked question.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from stationcast.llm.arrays import (
    as_lists,
    sizes_to_offsets,
    list_parent_indices,
    list_positions,
)
from stationcast.llm.frames import broadcast_if_small, broadcast_object, materialize
from stationcast.llm.wand import BlockMaxIndex
from stationcast.llm.words import map_chunks, shingles, text_slices, word_hashes

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
_K1, _B = 1.2, 0.75
_CHUNK_WORDS = 64

_METRICS = ("bm25", "question_overlap", "answer_overlap")
_IS_TERM_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])


@dataclass(frozen=True)
class LeakPolicy:
    """Leak detection thresholds and benchmark shard size.

    An item is a candidate if a passage scores at least `min_bm25` of the self-score of one of its
    chunks. It is a leak if at least `min_overlap` of the combined question and answer words are
    covered by n-grams of length `run_words` found in the document. With `needs_answer`, the answer
    must also meet that threshold. Without it, a question overlap of `min_question_overlap` is
    sufficient on its own, regardless of answer length.

    Sequences shorter than `min_words` can match by chance, so such items require a full contiguous
    match, and such questions do not count on their own. The index is broadcast in shards of about
    `shard_words` words, so a larger benchmark requires multiple passes.
    """

    min_bm25: float = 0.5
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    run_words: int = 5
    needs_answer: bool = False
    min_words: int = 6
    shard_words: int = 1_000_000


def split_continuations(items: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `question` and `answer` columns to text-completion items.

    The answer is the last sentence. A single-sentence passage is treated as a question only.
    """
    answer = F.regexp_extract(text_column, r"(?s)^.*[.!?]\s+(\S.*)\z", 1)
    question = F.left(text_column, F.length(text_column) - F.length(answer))
    return items.withColumns(
        {"question": question, "answer": F.nullif(answer, F.lit(""))}
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    policy: LeakPolicy = LeakPolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per benchmark item (`item_id`, `question`, `answer`) found in each document.

    The output columns are the document's id and `text_hash`, `item_id`, `bm25`, `question_overlap`
    and `answer_overlap`. An overlap is null if that part of the item has no words.

    Matching ignores case and punctuation, and texts are never truncated. Null and empty texts never
    match. Null ids are reported like any other, and duplicate rows and items are reported once.
    Other columns are ignored. The result is empty if either input is empty.
    """

    @F.arrow_udf("array<long>")
    def hash_terms_udf(batch: pa.Array) -> pa.Array:
        return map_chunks(lambda texts: as_lists(*_hash_terms(texts)), batch)

    parts = [
        hash_terms_udf(F.col(part).cast("string")).alias(part)
        for part in ("question", "answer")
    ]
    items = benchmark.select("item_id", *parts).distinct()
    items = items.withColumn(
        "item", F.xxhash64("question", F.size("question"), "answer")
    )
    word_count = F.size("question") + F.size("answer")
    items = materialize(items, "test-items").filter(word_count > 0)
    unique_items = items.drop("item_id").distinct()
    total_words = unique_items.agg(F.sum(word_count)).first()[0]

    text = F.col(text_column).cast("string")
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    shard_results = []
    if total_words:
        postings = _build_postings(unique_items, policy)
        shard_key = F.pmod("item", F.lit(ceil(total_words / policy.shard_words)))
        for (shard_id,) in unique_items.select(shard_key).distinct().collect():
            in_shard = shard_key == shard_id
            shard_results.append(
                _search_shard(
                    texts,
                    unique_items.filter(in_shard),
                    postings.filter(in_shard),
                    policy,
                )
            )
    empty_df = documents.sparkSession.createDataFrame([], _result_schema(texts)).limit(
        0
    )
    return (
        reduce(DataFrame.union, shard_results, empty_df)
        .distinct()
        .join(items.select("item", "item_id"), "item")
        .select(F.col("id").alias(id_column), "text_hash", "item_id", *_METRICS)
    )


def drop_leaked(
    documents: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""

    def build_join_key(text_hash: Column) -> Column:
        return F.struct(F.col(id_column).alias("id"), text_hash.alias("hash")).alias(
            "identity"
        )

    leaked_keys = broadcast_if_small(
        leaks.select(build_join_key(F.col("text_hash"))), 48
    )
    rows = documents.select(
        build_join_key(F.xxhash64(F.col(text_column).cast("string"))),
        F.struct("*").alias("row"),
    )
    return rows.join(leaked_keys, "identity", "anti").select("row.*")


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return alphanumeric term hashes and per-text counts. Each Han or kana character is a term."""
    decoded = (
        (text or b"").decode(errors="replace")
        for text in texts.cast("binary").to_pylist()
    )
    normalised = [unicodedata.normalize("NFKC", text).casefold() for text in decoded]
    spaced = pc.replace_substring_regex(
        pa.array(normalised, pa.string()),
        r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]",
        r" \1 ",
    )
    hashes, counts = word_hashes(spaced, _IS_TERM_BYTE)
    return hashes.view(np.int64), counts


def _build_postings(items: DataFrame, policy: LeakPolicy) -> DataFrame:
    """Build postings whose `impact` is the term's fraction of its chunk's BM25 self-score."""
    should_index_question = (F.size("question") >= policy.min_words) & (
        F.size("answer") > 0
    )
    variants = F.array(
        F.concat("question", "answer"), F.when(should_index_question, F.col("question"))
    )
    indexed = items.select("item", F.posexplode(variants).alias("wording", "terms"))
    indexed = indexed.withColumn("length", F.size("terms")).filter("length > 0")
    num_chunks = F.ceil(F.col("length") / _CHUNK_WORDS)
    total_chunks, total_words = indexed.agg(F.sum(num_chunks), F.sum("length")).first()
    chunk_id = 2 * F.floor(F.col("place") * num_chunks / F.col("length")) + F.col(
        "wording"
    )
    term_freqs = (
        indexed.select(
            "item", "wording", "length", F.posexplode("terms").alias("place", "term")
        )
        .groupBy("item", chunk_id.alias("piece"), "term")
        .agg(F.count("*").alias("frequency"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    chunk_window = Window.partitionBy("item", "piece")
    tf = F.col("frequency")
    idf = F.log1p((total_chunks - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative_length = F.sum(tf).over(chunk_window) * (total_chunks / total_words)
    weight = idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * relative_length))
    impact = F.col("weight") / F.sum("weight").over(chunk_window)
    weighted = term_freqs.join(doc_freqs, "term").withColumn("weight", weight)
    return weighted.select("item", "piece", "term", impact.alias("impact"))


def _result_schema(texts: DataFrame) -> StructType:
    schema = StructType(texts.schema.fields[:2]).add("item", LongType())
    return reduce(lambda acc, name: acc.add(name, DoubleType()), _METRICS, schema)


def _search_shard(
    texts: DataFrame, items: DataFrame, postings: DataFrame, policy: LeakPolicy
) -> DataFrame:
    """Search all texts against one benchmark shard in a single pass."""
    shard = broadcast_object(
        texts.sparkSession, _BenchmarkShard(items.toArrow(), postings.toArrow())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                if leaks := list(shard.value.leaks(batch["text"][row_slice], policy)):
                    row_indices, item_hashes, *metrics = zip(*leaks)
                    matches = (
                        batch[row_slice].drop_columns("text").take(list(row_indices))
                    )
                    matches = matches.append_column(
                        "item", pa.array(item_hashes, pa.int64())
                    )
                    for name, values in zip(_METRICS, metrics):
                        matches = matches.append_column(
                            name, pa.array(values, pa.float64())
                        )
                    yield matches

    leaks_df = materialize(
        texts.mapInArrow(search_partition, _result_schema(texts)), "leaks"
    )
    shard.unpersist()
    return leaks_df


class _BenchmarkShard:
    """BM25 index for one shard of items, plus their ordered terms for n-gram verification."""

    def __init__(self, items: pa.Table, postings: pa.Table):
        self.items = items.sort_by("item").combine_chunks()
        keys = np.column_stack(
            [postings["item"].to_numpy(), postings["piece"].to_numpy()]
        )
        chunk_keys, chunk_ids = np.unique(keys, axis=0, return_inverse=True)
        self.item_of_piece = np.searchsorted(
            self.items["item"].to_numpy(), chunk_keys[:, 0]
        )
        self.index = BlockMaxIndex(
            postings["term"].to_numpy(),
            chunk_ids.ravel(),
            postings["impact"].to_numpy(),
        )

    def leaks(self, texts: pa.Array, policy: LeakPolicy) -> Iterator[tuple]:
        """Yield the text index, item hash and `_METRICS` values for each verified leak."""
        terms, counts = _hash_terms(texts)
        offsets = sizes_to_offsets(counts)
        get_ngrams = lru_cache(maxsize=policy.run_words)(
            partial(_sorted_ngram_hashes, terms, offsets)
        )
        for (text_idx, item_idx), score in sorted(
            self._retrieve(terms, counts, policy.min_bm25).items()
        ):
            parts = [
                self.items[part][item_idx].values.to_numpy()
                for part in ("question", "answer")
            ]
            if overlaps := _verify_leak(parts, partial(get_ngrams, text_idx), policy):
                yield text_idx, self.items["item"][item_idx].as_py(), round(
                    score, 6
                ), *overlaps

    def _retrieve(
        self, terms: np.ndarray, counts: np.ndarray, threshold: float
    ) -> dict:
        """Return the best score for each (text, item) pair that meets the threshold."""
        passage_counts = -(-counts // _CHUNK_WORDS)
        term_ids = self.index.look_up(terms)
        in_vocab = term_ids >= 0
        term_ids = term_ids[in_vocab]
        stride_idx = list_positions(counts)[in_vocab] // _CHUNK_WORDS
        passage_ids = (
            sizes_to_offsets(passage_counts)[list_parent_indices(counts)[in_vocab]]
            + stride_idx
        )

        # Passages overlap: a word is in the passage starting at its stride and in the previous one.
        queries = np.concatenate([passage_ids, passage_ids[stride_idx > 0] - 1])
        best_scores = {}
        passage_to_text = list_parent_indices(passage_counts)
        for hits in self.index.search(
            queries, np.append(term_ids, term_ids[stride_idx > 0]), threshold
        ):
            text_indices = passage_to_text[hits.queries]
            item_indices = self.item_of_piece[hits.items]
            pairs = zip(text_indices.tolist(), item_indices.tolist())
            for pair, score in zip(pairs, hits.scores.tolist()):
                best_scores[pair] = max(score, best_scores.get(pair, 0.0))
        return best_scores


def _verify_leak(
    parts: list[np.ndarray], get_text_ngrams: Callable, policy: LeakPolicy
) -> list | None:
    """Return the question and answer overlap ratios if they qualify as a leak, otherwise None."""
    question_mask, answer_mask = (
        _mark_overlapping_words(part, get_text_ngrams, policy.run_words)
        for part in parts
    )
    item_mask = np.concatenate([question_mask, answer_mask])
    if len(item_mask) < policy.min_words:
        is_leak = _mark_overlapping_words(
            np.concatenate(parts), get_text_ngrams, len(item_mask)
        ).all()
    elif policy.needs_answer:
        is_leak = all(
            mask.sum() >= policy.min_overlap * len(mask)
            for mask in (item_mask, answer_mask)
        )
    else:
        is_question_leak = (
            len(question_mask) >= policy.min_words
            and question_mask.mean() >= policy.min_question_overlap
        )
        is_leak = is_question_leak or item_mask.mean() >= policy.min_overlap
    return (
        [mask.mean() if len(mask) else None for mask in (question_mask, answer_mask)]
        if is_leak
        else None
    )


def _hash_ngrams(terms: np.ndarray, width: int) -> np.ndarray:
    return shingles(terms.view(np.uint64), np.array([len(terms)]), width)[0]


def _sorted_ngram_hashes(
    terms: np.ndarray, bounds: np.ndarray, text: int, width: int
) -> np.ndarray:
    return np.sort(_hash_ngrams(terms[bounds[text] : bounds[text + 1]], width))


def _mark_overlapping_words(
    part_terms: np.ndarray, get_text_ngrams: Callable, ngram_size: int
) -> np.ndarray:
    """Return a mask of words covered by n-grams found in the text. A short part is one n-gram."""
    if not len(part_terms):
        return np.zeros(0, bool)
    width = min(ngram_size, len(part_terms))
    part_ngrams = _hash_ngrams(part_terms, width)
    text_ngrams = get_text_ngrams(width)
    is_match = (
        text_ngrams.take(np.searchsorted(text_ngrams, part_ngrams), mode="clip")
        == part_ngrams
    )
    return np.convolve(is_match, np.ones(width, int)) > 0
