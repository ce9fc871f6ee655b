"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the session, the output of the previous stage, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages process texts of any length without
truncation, return empty output for empty input, and pass extra columns through regardless of name.
The only exceptions are `n_chars`, recomputed by mixing, and `shard` and `slot`, set by sharding.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm import queries
from stationcast.llm.decontamination import drop_leaked, find_leaks
from stationcast.llm.frames import materialize
from stationcast.llm.jaccard_join import jaccard_components, deduplicate_by_component
from stationcast.llm.mixing import render_documents
from stationcast.llm.quality import assess_quality
from stationcast.llm.sharding import assign_salted_shards


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score each row independently and keep those at 0.7 or above. Drops null and blank texts."""
    quality = assess_quality("text", queries.train_quality_model(spark, sf_dir))
    return docs.filter(quality["score"] >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each connected component of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Rows with no words or a null id belong to no component and are kept.
    """
    return deduplicate_by_component(
        docs, jaccard_components(docs, threshold=0.8, width=5)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item, even if the id is null. Keeps null and empty texts."""
    return drop_leaked(
        docs, find_leaks(docs, queries.read_benchmark_items(spark, sf_dir))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, trim or drop rows so that each source, including null, has its target word share.

    A document appears up to three times under its original id. A partially sampled document yields
    one row per contiguous passage. Duplicate rows count separately. Texts with no words are dropped.
    """
    mixed = render_documents(docs, queries.build_standard_mix(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` out of 24 and a `slot` in it, keeping upsampled copies far apart."""
    return assign_salted_shards(docs, queries.SHARD_WEIGHTS)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
