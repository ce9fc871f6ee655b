"""Queries that run the corpus operators with production settings on a directory of full tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.decontamination import find_leaks, split_continuations
from stationcast.llm.embedding_dedup import embedding_components
from stationcast.llm.jaccard_join import jaccard_components
from stationcast.llm.language import fit_language_model, identify_language
from stationcast.llm.lexical_search import search_documents
from stationcast.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    mix_sources,
    count_sampled_words,
)
from stationcast.llm.periodic_runs import collapse_runs
from stationcast.llm.quality import LineModel, assess_quality, fit_line_model
from stationcast.llm.sharding import assign_shards, rendezvous_shard
from stationcast.llm.token_encoding import TextEncoder
from stationcast.llm.token_shards import read_documents, write_token_shards
from stationcast.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from stationcast.sources.folders import join_path, new_scratch_path

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
SHARD_WEIGHTS = (1.0,) * 24
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Train the line quality model on labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_line_model(read_corpus_table(spark, data_dir, "documents"), labels)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark passages and split them into questions and answers."""
    return split_continuations(read_corpus_table(spark, data_dir, "benchmark"))


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan an input-sized mix with source weights cycling 5, 2, 1, capped at three epochs."""
    return mix_sources(
        documents,
        assign_cyclic_weights(documents.select("source"), SOURCE_WEIGHT_CYCLE),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and count the lines classified as bad."""
    scored_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        assess_quality("text", train_quality_model(spark, data_dir)).alias("quality"),
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "quality.score",
        (F.col("quality.score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        F.size(F.filter("quality.line_scores", lambda score: score < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    leaks_df = (
        find_leaks(documents, read_benchmark_items(spark, data_dir))
        .groupBy(F.col("doc_id").alias("leaked_id"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *[
                F.max(name).alias(name)
                for name in ("bm25", "question_overlap", "answer_overlap")
            ],
        )
    )
    joined_df = documents.select("doc_id").join(
        leaks_df, F.expr("doc_id <=> leaked_id"), "left"
    )
    contaminated = F.col("bm25").isNotNull().alias("contaminated")
    return joined_df.select("doc_id", contaminated, *leaks_df.columns[1:])


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings within each label at cosine similarity >= 0.98."""
    return embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, "label"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained without the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out()))
    return documents.select(
        "doc_id", identify_language("text", model).alias("found")
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        "found.score",
        "found.family",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the standard mix samples from each document."""
    return count_sampled_words(
        build_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, and report its shard if a 25th were added.

    A null text has size 8 and a null `text_crc32`.
    """
    records_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(records_df, SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_resize
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at three-word shingle Jaccard similarity >= 0.9."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_components(documents, threshold=0.9, width=3).drop("n_rows")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run and result checksums.

    `runs_sha256` hashes all runs; `collapsed_sha256` hashes the remaining words, single-spaced.
    """
    top_run_sql = """aggregate(runs, get(runs, 0),
        (best, run) -> IF(run.length * best.period > best.length * run.period, run, best))"""
    format_runs_sql = r"transform(runs, run -> printf('%d,%d,%d\n', run.start, run.length, run.period))"
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    collapsed_df = collapse_runs(documents.select("doc_id", "text"))
    return collapsed_df.withColumn("run", F.expr(top_run_sql)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "run.*",
        F.expr("1000 * run.length DIV run.period AS exponent_milli"),
        F.sha2(F.array_join(F.expr(format_runs_sql), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce(normalised_text, F.lit("")), 256).alias("collapsed_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(*tables)


def tokenised_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each one's position and checksum.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    encoder = TextEncoder(tokenizer_path, END_ID, wordwise=True)
    output_dir = new_scratch_path(spark, "tokens")
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), output_dir, encoder
    )
    stored_df = read_documents(spark, output_dir, packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )
