"""Tests for the random field quality model: exact inference, accuracy and edge-case inputs."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm.quality import assess_quality, fit_line_model, forward_backward
from stationcast.llm.queries import (
    document_quality,
    is_held_out,
    train_quality_model,
    read_corpus_table,
)
from tests.llm.corpora import random_words, table, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int"


def good_line(rng):
    return " ".join(random_words(rng, rng.randint(5, 40))).capitalize() + "."


def bad_line(rng):
    words = random_words(rng, rng.randint(8, 40))
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 20)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            key,
            "\n".join(
                (good_line if key % 3 else bad_line)(rng) for _ in range(1 + key % 7)
            ),
        )
        for key in range(900)
    ]
    labels = [(key, int(key % 3 > 0)) for key, _ in rows] + [
        (None, 1),
        (5, None),
        (6, 7),
        (901, 1),
    ]
    documents = with_clashing_columns(
        table(spark, [*rows, rows[0], (None, "x"), (901, None)])
    )
    return fit_line_model(
        documents, with_clashing_columns(table(spark, labels, LABELS_SCHEMA))
    )


def predict_quality(spark, model, texts):
    predictions = table(spark, enumerate(texts)).select(
        "doc_id", assess_quality("text", model)
    )
    return [row[1] for row in sorted(predictions.collect())]


def test_forward_backward_matches_brute_force():
    lengths = np.array([3, 0, 1, 6, 2])
    transition_weights = np.array([1.3, -0.4])
    emissions = np.random.default_rng(0).normal(0, 2, lengths.sum())
    marginals = []
    pair_counts = np.zeros(2)
    log_normaliser = 0.0
    for chain in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        pair_sums = paths[:, 1:] + paths[:, :-1]
        self_transitions = np.stack(
            [(pair_sums == 0).sum(1), (pair_sums == 2).sum(1)], axis=1
        )
        weights = np.exp(paths @ chain + self_transitions @ transition_weights)
        marginals += list(weights @ paths / weights.sum())
        pair_counts += weights @ self_transitions / weights.sum()
        log_normaliser += np.log(weights.sum())
    actual = forward_backward(emissions, transition_weights, lengths)
    np.testing.assert_allclose(actual.good, marginals)
    np.testing.assert_allclose(actual.pairs, pair_counts)
    assert actual.log_normaliser == pytest.approx(log_normaliser)


def test_mixed_text_is_scored_per_line_and_weighted_by_length(spark, model):
    rng = random.Random(1)
    lines = [
        make_line(rng)
        for make_line in [good_line] * 5 + [bad_line] * 5 + [good_line] * 5
    ]
    [prediction] = predict_quality(spark, model, ["\n".join(lines)])
    assert [score > 0.5 for score in prediction.line_scores] == [True] * 5 + [
        False
    ] * 5 + [True] * 5
    lengths = list(map(len, lines))
    assert prediction.score == pytest.approx(
        np.average(prediction.line_scores, weights=lengths)
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(2)
    line = good_line(rng)
    bad_suffix_text = "\n".join(
        make_line(rng) for make_line in [good_line] * 3000 + [bad_line] * 9000
    )
    predictions = predict_quality(
        spark, model, [None, "", " \n\t", f"\n{line}\n", f"\n{line}\n", bad_suffix_text]
    )
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert predictions[3] == predictions[4]
    assert predictions[3].line_scores == [
        None,
        pytest.approx(predictions[3].score),
        None,
    ]
    assert 0.1 < predictions[5].score < 0.3


def test_empty_tables(spark):
    untrained_model = fit_line_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert predict_quality(spark, untrained_model, []) == []
    assert predict_quality(spark, untrained_model, ["any\ntext"])[
        0
    ].score == pytest.approx(0.9)


def test_query_is_accurate_on_held_out_documents(spark, fleet_dir):
    scored_df = document_quality(spark, fleet_dir)
    labels = read_corpus_table(spark, fleet_dir, "labels")
    held_out = scored_df.filter("held_out").join(labels, "doc_id")
    class_recalls = (
        held_out.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert len(class_recalls) == 2 and all(
        recall >= 0.95 for _, recall in class_recalls
    )


def test_held_out_labels_do_not_leak_into_training(spark, fleet_dir, tmp_path):
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = read_corpus_table(spark, fleet_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents = read_corpus_table(spark, fleet_dir, "documents").repartition(3)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    baseline_model = train_quality_model(spark, fleet_dir)
    flipped_model = train_quality_model(spark, str(tmp_path))
    np.testing.assert_array_equal(baseline_model.weights, flipped_model.weights)
