"""Tests that retrieval finds all matches above the threshold and verification drops false positives."""

import random
from collections import Counter
from math import log

import numpy as np
import pytest

from stationcast.llm.decontamination import (
    LeakPolicy,
    drop_leaked,
    find_leaks,
    split_continuations,
)
from stationcast.llm.queries import benchmark_leaks, read_corpus_table
from stationcast.llm.wand import BlockMaxIndex
from tests.llm.corpora import random_words, table, with_clashing_columns

ITEMS_SCHEMA = "item_id long, question string, answer string"


def words(rng, count):
    return " ".join(random_words(rng, count))


@pytest.mark.parametrize("block", [1, 8, 500])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_block_max_wand_matches_brute_force(block, threshold):
    rng = np.random.default_rng(block)
    term_probs = 1 / np.arange(1, 121) ** 0.7
    impacts = rng.random((300, 120)) * (rng.random((300, 120)) < term_probs)
    impacts /= impacts.sum(1, keepdims=True)
    query_matrix = rng.random((2000, 120)) < 3 * term_probs * rng.random((2000, 1))
    items, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, items, impacts[items, terms], block)

    queries, query_terms = np.tile(np.nonzero(query_matrix), 2)
    actual = np.zeros((2000, 300))
    for hits in index.search(queries, index.look_up(query_terms), threshold):
        np.add.at(actual, (hits.queries, hits.items), hits.scores)
    scores = query_matrix @ impacts.T
    assert actual.any()
    np.testing.assert_allclose(actual, scores * (scores >= threshold))


def test_detects_injected_leaks_without_false_positives(spark):
    rng = random.Random(0)
    items = [(key, words(rng, 20 + key % 30), words(rng, 8)) for key in range(40)]
    items.append((40, words(rng, 500), words(rng, 100)))
    item_texts = {key: f"{question} {answer}" for key, question, answer in items}
    edited_words = item_texts[3].split()
    edited_words[10] = "different"
    injected = {
        1: item_texts[1],
        2: item_texts[2].upper().replace(" ", ",\n“"),
        3: " ".join(edited_words),
        4: items[4][1],
        5: " ".join(sorted(item_texts[5].split())),
        6: items[6][2],
        40: item_texts[40],
    }
    rows = [
        (key, f"{words(rng, 7 * key)} {injected[key]} {words(rng, 90)}")
        for key in injected
    ]
    rows += [
        (100 + offset, f"{words(rng, offset)} {item_texts[29]}")
        for offset in range(130)
    ]
    rows += [(1000 + key, words(rng, 400)) for key in range(100)]
    documents = table(spark, rows)
    benchmark = table(spark, items, ITEMS_SCHEMA)

    leaks = {
        (row.doc_id, row.item_id): row
        for row in find_leaks(documents, benchmark).collect()
    }
    offset_pairs = {(100 + offset, 29) for offset in range(130)}
    assert leaks.keys() == {(key, key) for key in (1, 2, 3, 4, 40)} | offset_pairs
    for pair in [(1, 1), (2, 2), (40, 40), *offset_pairs]:
        assert leaks[pair][3:] == (1, 1, 1)
    assert leaks[3, 3][4:] == (22 / 23, 1) and leaks[4, 4][4:] == (1, 0)

    sharded_leaks = find_leaks(
        documents, benchmark, LeakPolicy(needs_answer=True, shard_words=900)
    )
    assert set(sharded_leaks.collect()) == set(leaks.values()) - {leaks[4, 4]}


def test_detects_short_items_and_questions_with_long_answers(spark):
    rng = random.Random(2)
    items = [(0, "Who wrote Middlemarch?", "George Eliot"), (1, "Ambergris", None)]
    items += [
        (size, words(rng, 6 + size % 40), words(rng, size)) for size in (10, 79, 2000)
    ]
    rows = [
        (key, f"{words(rng, 99)} {question} {words(rng, 50)}")
        for key, question, _ in items
    ]
    rows += [(-1, "Who wrote Middlemarch? George Eliot")]
    rows += [(-2, "George Eliot, who wrote Middlemarch")]
    leaks = find_leaks(table(spark, rows), table(spark, items, ITEMS_SCHEMA)).collect()
    actual = {(row.doc_id, row.item_id) for row in leaks}
    assert actual == {(-1, 0), (1, 1), (10, 10), (79, 79), (2000, 2000)}


def test_scores_are_normalized_bm25(spark):
    items = [
        (0, "a b c d e f g g h", None),
        (1, "a b x y z w", None),
        (2, "a p q r s t u", None),
    ]
    doc_freqs = Counter(
        word for _, question, _ in items for word in set(question.split())
    )
    weights = {
        word: log(1 + (3.5 - doc_freqs[word]) / (doc_freqs[word] + 0.5))
        * (2.2 * count / (count + 1.2 * (0.25 + 0.75 * 9 / (22 / 3))))
        for word, count in Counter(items[0][1].split()).items()
    }
    [leak] = find_leaks(
        table(spark, [(1, "b c d e f g")]), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert leak.bm25 == pytest.approx(
        sum(map(weights.get, "bcdefg")) / sum(weights.values()), 1e-5
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    question = words(rng, 12)
    german_text = "die große Straße führt weit hinaus"
    items = [
        (1, question, None),
        (1, question, None),
        (None, None, german_text),
        (3, None, None),
    ]
    items += [(4, "yes", "no"), (5, "今天的天气怎么样", "很好")]
    rows = [
        (1, None),
        (2, ""),
        (3, "no yes"),
        (4, question),
        (4, question),
        (None, "clean"),
    ]
    rows += [(None, german_text.upper()), (6, f"{words(rng, 200_000)} {question}")]
    rows += [(7, "他问今天的天气怎么样？很好。")]
    documents = with_clashing_columns(table(spark, rows))
    leaks = find_leaks(
        documents, with_clashing_columns(table(spark, items, ITEMS_SCHEMA))
    )
    actual = Counter((row.doc_id, row.item_id) for row in leaks.collect())
    assert actual == Counter([(4, 1), (None, None), (6, 1), (7, 5)])
    clean_df = drop_leaked(documents, leaks)
    assert clean_df.columns == documents.columns
    assert Counter(row.text for row in clean_df.collect()) == Counter(
        [None, "", "no yes", "clean"]
    )


def test_empty_tables(spark):
    documents = table(spark, [(1, "a b c d e f")])
    items = [(1, "a b c d e f", None)]
    assert (
        drop_leaked(
            documents, find_leaks(documents, table(spark, [], ITEMS_SCHEMA))
        ).count()
        == 1
    )
    small_shard_policy = LeakPolicy(shard_words=3)
    assert find_leaks(
        table(spark, []), table(spark, items, ITEMS_SCHEMA), small_shard_policy
    ).isEmpty()


def test_split_continuations_uses_last_sentence_as_answer(spark):
    passages = table(
        spark, [(1, "One. Two?\nThree four.\n"), (2, "Only one."), (3, None)]
    )
    parts = [row[2:] for row in sorted(split_continuations(passages).collect())]
    assert parts == [
        ("One. Two?\n", "Three four.\n"),
        ("Only one.", None),
        (None, None),
    ]


def test_query_flags_documents_containing_benchmark_items(spark, fleet_dir):
    benchmark = read_corpus_table(spark, fleet_dir, "benchmark").collect()
    items = [row.text.casefold() for row in benchmark]
    documents = read_corpus_table(spark, fleet_dir, "documents").collect()
    expected = {
        row.doc_id: any(item in row.text.casefold() for item in items)
        for row in documents
    }
    actual = {
        row.doc_id: row.contaminated
        for row in benchmark_leaks(spark, fleet_dir).collect()
    }
    assert any(expected.values()) and actual == expected
