"""Tests that the shingle join finds the same links as a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from stationcast.llm import frames, linking
from stationcast.llm.components import connected_components
from stationcast.llm.jaccard_join import jaccard_components, deduplicate_by_component
from stationcast.llm.queries import read_corpus_table, similar_documents
from tests.llm.corpora import (
    apply_random_edits,
    brute_force_components,
    random_words,
    table,
    with_clashing_columns,
)


def brute_force_jaccard_clusters(rows, threshold: str, width: int) -> dict:
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap * denominator >= numerator * (
            len(a) + len(b) - overlap
        )

    shingles = {key: extract_shingles(text) for key, text in rows}
    return {
        key: (len(shingles[key]), *result)
        for key, result in brute_force_components(shingles, is_similar).items()
    }


def assert_equals(result_df, expected: dict) -> None:
    rows = result_df.collect()
    actual = {row.doc_id: (row.n_shingles, row.component_id) for row in rows}
    assert actual == {key: (size, root) for key, (size, _, root) in expected.items()}
    if "n_links" in result_df.columns:
        assert all(row.n_links == expected[row.doc_id][1] for row in rows)


def make_near_duplicate_corpus(seed: int) -> list[tuple[int, str]]:
    """Generate near-threshold clusters, a chain, a large cluster and texts sharing a long prefix."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 4, 7, 11, 12, 20, 33, 50, 61, 90, 150, 400):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 30))
            for _ in range(6)
        ]
        texts += [
            original[: length - trim]
            for trim in range(0, 1 + length // 4, 1 + length // 40)
        ]
    chain = random_words(rng, 400)
    template = random_words(rng, 120)
    prefix = random_words(rng, 80)
    texts += [chain[start : start + 100] for start in range(0, 120, 4)]
    texts += [apply_random_edits(rng, template, rng.randint(0, 4)) for _ in range(70)]
    texts += [prefix + random_words(rng, rng.randint(0, 40)) for _ in range(50)]
    ids = rng.sample(range(-500, 5000), len(texts))
    return [(key, " ".join(words)) for key, words in zip(ids, texts)]


@pytest.mark.parametrize(
    ("threshold", "width", "tile_values"),
    [("0.9", 3, 1 << 18), ("0.8", 5, 3000), ("0.5", 1, 9000)],
)
@pytest.mark.parametrize("count_links", [True, False])
def test_links_and_components_match_brute_force(
    spark, threshold, width, tile_values, count_links
):
    rows = make_near_duplicate_corpus(width)
    options = {"tile_values": tile_values, "count_links": count_links}
    components = jaccard_components(
        table(spark, rows), float(threshold), width, **options
    )
    assert ("n_links" in components.columns) == count_links
    assert_equals(components, brute_force_jaccard_clusters(rows, threshold, width))


def test_shuffled_set_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    shuffled_counts = Counter()
    original_verify = linking._verify

    def verify_spy(assignments, *args):
        shuffled_counts.update(row.node // 10_000 for row in assignments.collect())
        return original_verify(assignments, *args)

    monkeypatch.setattr(linking, "_verify", verify_spy)
    rng, rows = random.Random(0), []
    for size in (1000, 2000):
        template = " ".join(random_words(rng, 200))
        rows += [(10_000 * size + n, f"{template} page {n}") for n in range(size)]
    components = jaccard_components(table(spark, rows), tile_values=40_000)
    assert dict(components.groupBy("component_id").count().collect()) == {
        10**7: 1000,
        2 * 10**7: 2000,
    }
    assert all(size <= shuffled_counts[size] < 1.1 * size for size in (1000, 2000))


def test_query_matches_brute_force(spark, fleet_dir):
    rows = (
        read_corpus_table(spark, fleet_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_equals(
        similar_documents(spark, fleet_dir),
        brute_force_jaccard_clusters(rows, "0.9", 3),
    )


def test_handles_edge_case_rows_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    long_doc = random_words(random.Random(0), 60_000)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[
            (5, "Two Words"),
            (6, "two\r\n\vwords "),
            (7, "two words too"),
            (8, "É"),
            (9, "é"),
        ],
        *[
            (10, " ".join(long_doc)),
            (11, " ".join(long_doc[:-900])),
            (12, " ".join(long_doc[:30_000])),
        ],
        *[
            (13, "a b c d e f g h i j k"),
            (14, "a b c d e f g h i j k l"),
            (15, "no\xa0break"),
        ],
    ]
    extra_rows = [(5, "Two Words"), (1, None), (14, "shorter"), (None, "two words")]
    documents = with_clashing_columns(table(spark, rows + extra_rows))
    components = jaccard_components(documents, 0.9, 3, count_links=True)
    assert_equals(components, brute_force_jaccard_clusters(rows, "0.9", 3))

    deduplicated_df = deduplicate_by_component(documents, components)
    assert deduplicated_df.columns == documents.columns
    ids = sorted(row.doc_id or 0 for row in deduplicated_df.select("doc_id").collect())
    assert ids == [0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 12, 13, 15]


def test_empty_table(spark):
    documents = table(spark, [])
    components = jaccard_components(documents)
    assert (
        components.count()
        == deduplicate_by_component(documents, components).count()
        == 0
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(200, leaf) for leaf in range(100, 150)] + [(200, 100)]
    roots = connected_components(table(spark, edges, "node long, root long")).collect()
    expected = [(node, 0) for node in range(1, 60)]
    expected += [(node, 100) for node in [*range(101, 150), 200]]
    assert sorted(map(tuple, roots)) == expected
