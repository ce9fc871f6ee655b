"""Tests that language identification distinguishes families and closely related languages."""

import random

import pytest
from pyspark.sql import functions as F

from stationcast.llm.language import fit_language_model, identify_language
from stationcast.llm.queries import document_languages, read_corpus_table
from tests.llm.corpora import random_words, table, with_clashing_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages with real language codes. The first three differ in one syllable out of eight.
SYLLABLES = {
    "da": "en er de ge sk ti ha æb",
    "no": "en er de ge sk ti ha øy",
    "sv": "en er de ge sk ti ha äx",
    "ru": "ст но то на ен ов ни ра",
    "qq": "ka lo mi ne ru sa ti vo",
}


def texts(seed: int, docs_per_language: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    languages = list(SYLLABLES) * docs_per_language
    return [
        (n, " ".join(random_words(rng, 30, SYLLABLES[lang])), lang)
        for n, lang in enumerate(languages)
    ]


def identify_languages(spark, model, rows):
    predictions = table(spark, rows, LABELLED_SCHEMA).select(
        "doc_id", identify_language("text", model)
    )
    return [row[1] for row in sorted(predictions.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rows = texts(0, 40)
    edge_cases = [
        rows[0],
        (None, None, "zz"),
        (None, "12 34", "zz"),
        (None, "unlabelled", None),
    ]
    return fit_language_model(
        with_clashing_columns(table(spark, rows + edge_cases, LABELLED_SCHEMA))
    )


def test_pairwise_language_classifiers_are_trained_only_within_families(model):
    assert model.families == {
        "germanic": ("da", "no", "sv"),
        "qq": ("qq",),
        "slavic": ("ru",),
    }
    language_pairs = {a + b for a, b in model.machines.value if len(a + b) == 2}
    assert language_pairs == {("da", "no"), ("da", "sv"), ("no", "sv")}


def test_identifies_language_of_unseen_texts(spark, model):
    rows = texts(1, 30)
    predictions = identify_languages(spark, model, rows)
    assert [row.language for row in predictions] == [lang for _, _, lang in rows]
    assert all(
        row.language in model.families[row.family] and 0.5 < row.score <= 1
        for row in predictions
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(2)
    long_text = " ".join(
        random_words(rng, 5_000, SYLLABLES["qq"])
        + random_words(rng, 150_000, SYLLABLES["ru"])
    )
    edge_cases = [None, "", " 12 ... ½ €", "СТНО ТОНА", "СТНО ТОНА", long_text, "字"]
    predictions = identify_languages(
        spark, model, [(key, text, None) for key, text in enumerate(edge_cases)]
    )
    assert [tuple(row) for row in predictions[:3]] == [("und", "und", 0.0)] * 3
    assert (
        predictions[3] == predictions[4]
        and predictions[3].language == predictions[5].language == "ru"
    )
    assert predictions[6].language in SYLLABLES


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "one text", "en")], "en")]
)
def test_empty_and_single_language_training_sets(spark, rows, expected):
    small_model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert (
        identify_languages(spark, small_model, [(1, "words", None)])[0].language
        == expected
    )
    assert identify_languages(spark, small_model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, fleet_dir):
    documents = read_corpus_table(spark, fleet_dir, "documents")
    held_out = (
        document_languages(spark, fleet_dir)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    assert held_out.agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0] >= 0.99
