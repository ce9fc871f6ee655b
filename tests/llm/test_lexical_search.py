"""Tests for ranked search against brute-force scoring. All test texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stationcast.llm import lexical_search
from stationcast.llm.dual_tree import DualTreeSearch, Vectors
from stationcast.llm.lexical_search import RankingSettings, search_documents
from tests.comparing import configured
from tests.llm.corpora import random_words, table, with_clashing_columns

ITEMS_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def score_all_pairs(
    documents: list[tuple], items: list[tuple], ranking: RankingSettings
) -> Counter:
    doc_terms = [
        (key, Counter(extract_terms(text)))
        for key, text in documents
        if extract_terms(text)
    ]
    num_docs = len(doc_terms)
    total_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    hits = Counter()

    def score_bm25(terms: list[bytes], counts: Counter) -> int:
        norm = (
            100
            - ranking.b_percent
            + ranking.b_percent * counts.total() * num_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + ranking.k1_tenths * norm))
            for term in terms
            if term in counts
        )

    for item_id, text in set(items):
        terms = extract_terms(text)
        scored = sorted(
            (-score_bm25(terms, counts), key is None, key) for key, counts in doc_terms
        )
        top_k = enumerate(scored[: ranking.count], 1)
        hits.update(
            (item_id, rank, key, -neg_score)
            for rank, (neg_score, _, key) in top_k
            if neg_score
        )
    return hits


@pytest.mark.parametrize(
    "ranking",
    [
        RankingSettings(),
        RankingSettings(
            count=3, k1_tenths=12, b_percent=40, batch_terms=400, block_cells=3000
        ),
        RankingSettings(count=1, first_wave=8),
    ],
    ids=["standard", "many_batches_and_blocks", "three_waves"],
)
def test_search_matches_brute_force(spark, ranking):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, rng.randint(1, 80))) for _ in range(500)]
    texts += [texts[0]] * 30 + [None, "", "?! --", "KA-Lo, Émile émile 42_7"]
    texts.append("ka " * 200_000 + "end")
    documents = [*enumerate(texts), (1, texts[1]), (None, texts[2]), (-5, texts[0])]
    rng.shuffle(documents)
    queries = [" ".join(random_words(rng, rng.randint(1, 20))) for _ in range(60)]
    queries += [
        *texts[:3],
        None,
        "",
        "...",
        "unheard of",
        "Émile",
        "7 7 7 lo",
        "end",
        "ka",
    ]
    items = [*enumerate(queries), (0, queries[0]), (1, queries[2]), (None, queries[3])]
    tables = (table(spark, documents).repartition(3), table(spark, items, ITEMS_SCHEMA))
    result_df = search_documents(*map(with_clashing_columns, tables), ranking)
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, result_df.collect())) == score_all_pairs(
        documents, items, ranking
    )


@pytest.mark.parametrize(
    ("documents", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "b")]),
    ],
)
def test_returns_empty_table_when_nothing_matches(spark, documents, items):
    assert (
        search_documents(
            table(spark, documents), table(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_hits_scale_with_wave_growth_not_task_count_and_preserve_ties(
    spark, monkeypatch
):
    rng = random.Random(1)
    original_merge = lexical_search._merged
    hit_counts = []
    texts = [" ".join(random_words(rng, rng.randint(5, 40))) for _ in range(2000)]
    documents = list(enumerate([texts[0]] * 1000 + texts))
    items = list(enumerate(texts[:20]))

    def merge_spy(hits, count):
        hit_counts.append(hits.count())
        return original_merge(hits, count)

    monkeypatch.setattr(lexical_search, "_merged", merge_spy)
    tables = (
        table(spark, documents).repartition(64),
        table(spark, items, ITEMS_SCHEMA),
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        for ranking in (RankingSettings(), RankingSettings(first_wave=100)):
            actual = Counter(map(tuple, search_documents(*tables, ranking).collect()))
            assert actual == score_all_pairs(documents, items, ranking)
    # In a single wave, each of the 64 tasks emits a full top-k list. A second wave over 32 times
    # as many documents as the first emits only about 32 * k hits per query.
    single_wave, _, second_wave = (
        hits / RankingSettings.count / len(items) for hits in hit_counts
    )
    assert single_wave > 60 and second_wave < 40


def test_supports_string_ids_and_custom_column_names(spark):
    pages = table(
        spark, [("b", "x y"), ("a", "y x"), ("c", "z")], "url string, body string"
    )
    result_df = search_documents(
        pages, table(spark, [(1, "x")], ITEMS_SCHEMA), RankingSettings(), "url", "body"
    )
    assert [row.url for row in result_df.sort("rank").collect()] == ["a", "b"]


def test_dual_tree_search_prunes_pairs_without_losing_hits():
    rng = np.random.default_rng(0)

    def make_topic_vectors(num_rows: int) -> np.ndarray:
        topic_mask = np.arange(320) // 20 == rng.integers(16, size=(num_rows, 1))
        return rng.integers(1, 1000, (num_rows, 320)) * topic_mask

    def to_sparse(dense: np.ndarray) -> Vectors:
        return Vectors(
            dense.nonzero()[1], dense[dense > 0], np.count_nonzero(dense, axis=1)
        )

    queries = make_topic_vectors(256)
    documents = make_topic_vectors(8192)
    search = DualTreeSearch(to_sparse(queries), np.arange(320), count=5)
    for ids in np.split(np.arange(len(documents)), 4):
        search.add(pa.array(ids), to_sparse(documents[ids]))
    top_ids = search.best().sort_by("query")["id"].to_numpy().reshape(-1, 5)
    assert (top_ids == np.argsort(-queries @ documents.T, kind="stable")[:, :5]).all()
    assert search.products < len(queries) * len(documents) / 8
