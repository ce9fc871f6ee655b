"""Integration tests for the predefined queries and the corpus pipeline."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationcast.llm import queries, queries_sql
from stationcast.llm.frames import materialize
from stationcast.llm.language import fit_language_model, identify_language
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import table, with_clashing_columns


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.benchmark_neighbours, queries_sql.BENCHMARK_NEIGHBOURS),
    ],
    ids=["url_verdicts", "similar_documents", "benchmark_neighbours"],
)
def test_query_matches_reference_sql(spark, fleet_dir, query, sql):
    assert_same_rows(query(spark, fleet_dir), run_sql(sql, fleet_dir))


def test_shard_metadata_covers_every_document(spark, fleet_dir):
    documents = queries.read_corpus_table(spark, fleet_dir, "documents").collect()
    texts = {row.doc_id: row.text.encode() for row in documents}
    actual = queries.document_shards(spark, fleet_dir).collect()
    expected = [
        (key, len(text) + 8, zlib.crc32(text), "key") for key, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert {row.shard for row in actual} == set(range(24))
    assert all(row.grown_shard in (row.shard, 24) for row in actual)


def test_default_source_mix_meets_targets(spark, fleet_dir):
    mix_pdf = queries.source_mix(spark, fleet_dir).toPandas()
    sources = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "sum"}
    )
    assert (abs(sources.taken - sources.target) <= 0.5).all()
    assert sources.target.sum() == pytest.approx(sources["size"].sum())
    assert sources.target.iloc[1] == pytest.approx(2 * sources.target.iloc[2])
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()


def test_each_stage_handles_injected_and_edge_case_rows(spark, fleet_dir):
    corpus_df = queries.read_corpus_table(spark, fleet_dir, "documents")
    labels = queries.read_corpus_table(spark, fleet_dir, "labels")
    high_quality_df = corpus_df.join(labels.where("quality = 1"), "doc_id")
    vocabulary = [
        word for row in sorted(high_quality_df.collect()) for word in row.text.split()
    ]
    benchmark_text = (
        queries.read_corpus_table(spark, fleet_dir, "benchmark").first().text
    )
    rng = random.Random(0)

    def make_clean_text(num_lines=5):
        return "\n".join(
            " ".join(rng.choices(vocabulary, k=60)) + "." for _ in range(num_lines)
        )

    texts = {key: make_clean_text() for key in range(30)} | {
        30: make_clean_text(2000),
        None: make_clean_text(),
    }
    texts |= {40: None, 41: "", 42: "BUY!! NOW!! " * 80}
    texts |= {
        50: texts[1],
        51: texts[2] + " One more.",
        60: f"{make_clean_text()} {benchmark_text} {make_clean_text()}",
    }
    sources = ["a", "b", None]
    rows = [
        (key, text, None, sources[(key or 0) % 3], None) for key, text in texts.items()
    ]
    docs = with_clashing_columns(
        table(spark, [*rows, rows[3]], corpus_df.schema.toDDL())
    )

    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, fleet_dir), name)
        results[name] = docs.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in results.items()}
    assert ids["decontamination"] == Counter([*range(31), None])
    assert ids["near_duplicates"] == ids["decontamination"] + Counter([60])
    assert ids["quality"] == ids["near_duplicates"] + Counter([3, 50, 51])
    repeat_counts = Counter((row.doc_id, row.text) for row in results["mixing"])
    assert ids["sharding"] == ids["mixing"] and max(repeat_counts.values()) == 3

    def count_words_by_source(stage_name):
        return Counter(
            row.source for row in results[stage_name] for _ in row.text.split()
        )

    before = count_words_by_source("decontamination")
    after = count_words_by_source("mixing")
    assert after.total() == before.total()
    assert (after["b"], after[None]) == (3 * before["b"], 3 * before[None])
    assert docs.where(F.col("n_chars") != F.length("text")).count() == 0


def test_pipeline_distributes_repeats_across_shards_and_keeps_passages_contiguous(
    spark, fleet_dir
):
    corpus_df = queries.read_corpus_table(spark, fleet_dir, "documents")
    originals = dict(corpus_df.select("doc_id", "text").collect())
    shards_by_passage = defaultdict(list)
    rows = corpus_pipeline.run(spark, fleet_dir).collect()
    for row in rows:
        assert row.text in originals[row.doc_id]
        shards_by_passage[row.doc_id, row.text].append(row.shard)
    repeated = [shards for shards in shards_by_passage.values() if len(shards) > 1]
    assert sum(len(set(shards)) == 1 for shards in repeated) < 0.1 * len(repeated)
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(24) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_stages_accept_empty_table_and_null_texts(spark, fleet_dir):
    schema = queries.read_corpus_table(spark, fleet_dir, "documents").schema.toDDL()
    blank_df = table(
        spark, [(1, None, None, None, None), (2, "", None, None, None)], schema
    )
    row_counts = {
        name: stage(spark, blank_df, fleet_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert list(row_counts.values()) == [0, 2, 2, 0, 2]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [], schema), fleet_dir).count() == 0


def test_stages_and_models_accept_invalid_utf8(spark, fleet_dir):
    # Deliberately corrupt every text by appending two bytes that are invalid UTF-8.
    corpus_df = queries.read_corpus_table(spark, fleet_dir, "documents").limit(40)
    docs = corpus_df.withColumn(
        "text", F.concat("text", F.unhex(F.lit("20FFC3")).cast("string"))
    )
    docs = materialize(docs, "corrupted")
    assert all(
        stage(spark, docs, fleet_dir).count() > 20
        for _, stage in corpus_pipeline.STAGES
    )
    predicted_lang = identify_language("text", fit_language_model(docs))["language"]
    assert docs.where(predicted_lang == F.col("lang")).count() == 40


def test_materialize_restores_session_config_on_failure(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    with pytest.raises(Exception, match="stopped by the test"):
        materialize(
            spark.range(1).select(F.raise_error("stopped by the test").cast("int")), "x"
        )
    assert spark.conf.get(config_key) == original_value
