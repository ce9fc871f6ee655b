"""Exact top-k BM25 search over a full corpus for many queries.

Queries are processed in bounded batches. For each batch, one scan reduces every document to its
length and its frequencies of the batch's terms. Corpus statistics are computed from that much
smaller table, and each task then runs a dual-tree search over its partition. Only each task's top
hits are shuffled, never the text. Scores are integers, so they do not depend on summation order.

With only local scores, a task would prune little and emit a full top-k list for every query. A
large corpus is therefore searched in waves of increasing size. The k-th best score so far is the
threshold for the next wave, so a wave emits a few hundred hits per query regardless of task count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.llm.arrays import as_lists, as_struct, from_lists, list_parent_indices
from stationcast.llm.dual_tree import DualTreeSearch, Vectors
from stationcast.llm.frames import broadcast_object, materialize, with_offset
from stationcast.llm.words import map_chunks, word_hashes
from stationcast.operators.ordering import top_n_per_group

# A term is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
_IN_TERM = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])

# A query's per-task hits are merged in two stages: within this many groups, then across them.
_MERGE_GROUPS = 256

# Each wave multiplies the number of documents searched so far by 2 ** _WAVE_BITS.
_WAVE_BITS = 5


@dataclass(frozen=True)
class RankingSettings:
    """The number of hits per query and the BM25 parameters k1 (in tenths) and b (in percent).

    Each query batch has about `batch_terms` terms in total and is broadcast. Document blocks are
    sized to `block_cells` (document, distinct batch term) pairs. The first wave has up to about
    `first_wave` documents. These three settings do not affect the result.
    """

    count: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    batch_terms: int = 1 << 19
    block_cells: int = 1 << 22
    first_wave: int = 1 << 14

    def __post_init__(self) -> None:
        sizes = (self.count, self.batch_terms, self.block_cells, self.first_wave)
        if min(sizes) < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"sizes must be positive, k1 not negative, b a percentage: {self}"
            )


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    settings: RankingSettings = RankingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the top documents per item (`item_id`, `text`) as `item_id`, `rank`, id and `score`.

    Each occurrence of a term in an item adds the term's IDF (in thousandths) times its saturated
    frequency in the document (in millionths), both rounded down. Only positive scores are returned.
    Ranks start at 1, and ties are broken by ascending id, nulls last. Only A-Z are lowercased, and
    terms are compared by 64-bit hash.

    Texts are never truncated. Items and documents with null text or no terms match nothing and are
    excluded from corpus statistics. Every other row of `documents` counts, including duplicates.
    Duplicate items are deduplicated, while different items with the same id or a null id are ranked
    separately. Other columns are ignored, and the result is empty if either input is empty.
    """

    @F.arrow_udf("array<long>")
    def tokenize(batch: pa.Array) -> pa.Array:
        return map_chunks(lambda chunk: as_lists(*_hash_terms(chunk)), batch)

    item_terms = items.select(
        "item_id", tokenize(F.col("text").cast("string")).alias("terms")
    )
    item_terms = materialize(
        item_terms.withColumn("query", F.xxhash64("terms")), "search-items"
    )
    queries = item_terms.where("size(terms) > 0").select("query", "terms").distinct()
    queries = with_offset(
        queries.withColumn("all", F.lit(0)), "all", ["query"], F.size("terms")
    )
    batch_col = F.expr(f"offset DIV {settings.batch_terms} AS batch")
    queries = materialize(queries.select("query", "terms", batch_col), "search-batches")

    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    )
    batch_hits = [
        _search_batch(
            texts, queries.where(F.col("batch") == batch_id).toArrow(), settings
        )
        for (batch_id,) in queries.select("batch").distinct().collect()
    ]
    empty_hits = texts.limit(0).selectExpr(
        "0L AS query", "0 AS rank", "id", "0L AS score"
    )
    return (
        reduce(DataFrame.unionByName, batch_hits, empty_hits)
        .join(item_terms.select("item_id", "query").distinct(), "query")
        .select("item_id", "rank", F.col("id").alias(id_column), "score")
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = word_hashes(pc.ascii_lower(texts), _IN_TERM)
    return hashes.view(np.int64), counts


def _term_counts(
    hashes: np.ndarray, lengths: np.ndarray, vocabulary: pd.Index
) -> Vectors:
    """Return a sparse term frequency vector over `vocabulary` for each text."""
    terms = vocabulary.get_indexer(hashes)
    cells = (list_parent_indices(lengths) * len(vocabulary) + terms).compress(
        terms >= 0
    )
    cells, counts = np.unique(cells, return_counts=True)
    text_indices, terms = np.divmod(cells, len(vocabulary))
    return Vectors(terms, counts, np.bincount(text_indices, minlength=len(lengths)))


def _count_terms(texts: DataFrame, vocabulary: pd.Index) -> DataFrame:
    """Materialize each document's `length`, its vocabulary `terms` and their `counts`."""
    vocabulary_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_chunk(chunk: pa.Array) -> pa.Array:
        hashes, lengths = _hash_terms(chunk)
        terms, counts, sizes = _term_counts(hashes, lengths, vocabulary_broadcast.value)
        return as_struct(
            length=lengths,
            terms=as_lists(terms.astype(np.int32), sizes),
            counts=as_lists(counts.astype(np.int32), sizes),
        )

    @F.arrow_udf("struct<length: long, terms: array<int>, counts: array<int>>")
    def count_terms(batch: pa.Array) -> pa.Array:
        return map_chunks(count_chunk, batch)

    doc_terms = texts.select("id", count_terms("text").alias("counted")).select(
        "id", "counted.*"
    )
    doc_terms = materialize(doc_terms, "term-counts")
    vocabulary_broadcast.unpersist()
    return doc_terms.where("length > 0")


def _compute_idf(doc_terms: DataFrame, documents: int, terms: int) -> np.ndarray:
    """Return the inverse document frequency of each term, in thousandths."""
    idf = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.count("*") + 1))).alias(
        "weight"
    )
    term_idf = (
        doc_terms.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(idf)
        .toArrow()
    )
    # Terms absent from the corpus add no score and are treated as rarest when ordering leaves.
    weights = np.full(terms, term_idf["weight"].to_numpy().max(initial=0))
    weights[term_idf["term"].to_numpy()] = term_idf["weight"].to_numpy()
    return weights


def _search_batch(
    texts: DataFrame, queries: pa.Table, settings: RankingSettings
) -> DataFrame:
    """Materialize the top hits for one query batch as `query`, `rank`, `id` and `score`."""
    hashes, lengths = from_lists(queries["terms"])
    vocabulary = pd.Index(np.unique(hashes))
    doc_terms = _count_terms(texts, vocabulary)
    doc_count, total_length = doc_terms.agg(F.count("*"), F.sum("length")).first()
    idf = _compute_idf(doc_terms, doc_count, len(vocabulary))
    query_vectors = _term_counts(hashes, lengths, vocabulary)
    query_vectors = query_vectors._replace(
        values=query_vectors.values * idf[query_vectors.terms]
    )
    keys = queries["query"].to_numpy()
    broadcast = broadcast_object(texts.sparkSession, (keys, query_vectors, idf))

    # Use DECIMAL because document length times document count can overflow 64 bits at scale.
    scaled_length = f"CAST(length AS DECIMAL(20)) * {settings.b_percent * doc_count}"
    norm = (
        f"{100 - settings.b_percent} + {scaled_length} DIV {total_length or 1} AS norm"
    )
    candidates = doc_terms.where("size(terms) > 0").selectExpr(
        "id", "terms", "counts", norm
    )

    first_wave, *later_waves = _build_wave_filters(doc_count, settings.first_wave)
    top_hits = _merged(
        _find_top_hits(candidates.where(first_wave), broadcast, 1, settings),
        settings.count,
    )
    for wave in later_waves:
        hits = _find_top_hits(
            candidates.where(wave),
            broadcast,
            _get_score_thresholds(top_hits, keys, settings.count),
            settings,
        )
        top_hits = _merged(hits.unionByName(top_hits.drop("rank")), settings.count)
    broadcast.unpersist()
    return top_hits


def _build_wave_filters(documents: int, first_wave: int) -> list[Column]:
    """Build hash-based filters that assign each row to exactly one wave regardless of row order."""
    row_hash = F.shiftrightunsigned(F.xxhash64("id", "norm"), 1)
    cumulative = [F.lit(True)]
    while documents > first_wave:
        documents >>= _WAVE_BITS
        cumulative.insert(0, row_hash < 2**63 >> _WAVE_BITS * len(cumulative))
    return [
        current & ~previous
        for previous, current in pairwise([F.lit(False), *cumulative])
    ]


def _get_score_thresholds(
    top_hits: DataFrame, keys: np.ndarray, count: int
) -> np.ndarray:
    """Return the minimum score that can still enter the top k of each query in the batch."""
    kth_hits = top_hits.where(F.col("rank") == count).select("query", "score").toArrow()
    scores = pd.Series(kth_hits["score"].to_numpy(), kth_hits["query"].to_numpy())
    return scores.reindex(keys, fill_value=1).to_numpy()


def _find_top_hits(
    documents: DataFrame,
    shared: Broadcast,
    thresholds: np.ndarray | int,
    settings: RankingSettings,
) -> DataFrame:
    """Return `query`, `score` and `id` for each task's top hits that meet the score thresholds."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weighted_queries, idf = shared.value
        searcher = None
        block_rows = max(1, settings.block_cells // len(idf))
        for batch in batches:
            # Build the tree lazily, since most partitions are empty in early waves.
            searcher = searcher or DualTreeSearch(
                weighted_queries, idf, settings.count, thresholds
            )
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows)
                searcher.add(block["id"], _saturate_term_frequencies(block, settings))
        if searcher and (top_hits := searcher.best()):
            query_keys = pa.array(keys[top_hits["query"].to_numpy()])
            yield from top_hits.set_column(0, "query", query_keys).to_batches()

    schema = StructType.fromDDL("query long, score long").add(
        "id", documents.schema["id"].dataType
    )
    return documents.mapInArrow(search_partition, schema)


def _merged(hits: DataFrame, count: int) -> DataFrame:
    """Merge hits into a materialized table of the top `count` per query, with their `rank`."""
    order = [F.desc("score"), F.asc_nulls_last("id")]
    salted = hits.withColumn("group", F.pmod(F.hash("id"), _MERGE_GROUPS))
    group_hits = top_n_per_group(salted, ["query", "group"], order, count, "rank").drop(
        "group"
    )
    return materialize(
        top_n_per_group(group_hits, ["query"], order, count, "rank"), "search-hits"
    )


def _saturate_term_frequencies(
    block: pa.RecordBatch, settings: RankingSettings
) -> Vectors:
    """Compute tf / (tf + k1 * norm) for each term of each document, in millionths."""
    (terms, sizes), (counts, _) = from_lists(block["terms"]), from_lists(
        block["counts"]
    )
    counts = counts.astype(np.int64)
    k1_norm = settings.k1_tenths * block["norm"].to_numpy()
    impacts = 1_000_000_000 * counts // (1000 * counts + np.repeat(k1_norm, sizes))
    return Vectors(terms, impacts.astype(np.int32), sizes)
