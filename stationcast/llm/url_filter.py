"""URL allowlists and blocklists.

A rule has a host, a path and a verdict. It matches URLs on that host or any subdomain whose path
starts with the rule's path. The longest match wins, by combined host and path length. Ties are
broken by preferring block over allow, and then the longer host.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.frames import broadcast_object, materialize, unpack_row
from stationcast.llm.url_trie import RuleTrie

ALLOW, BLOCK = "allow", "block"

# About a million rules. In memory they use four times this size in each Python worker.
TRIE_RULE_BYTES = 24 << 20
_SALT_BUCKETS = 64

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_TYPE = "struct<length: int, verdict: string, host_length: int, rule: string>"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from pairs such as `("block", "example.org/ads/")`."""
    rows = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append({"host": host, "path": slash + path, "verdict": verdict})
    schema = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    trie_rule_bytes: int = TRIE_RULE_BYTES,
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule` (the best match) and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the
    path from there to `?` or `#`. Both are empty for a null URL or one without `://`. If no rule
    matches, `rule` is null and the verdict is `default`. Each row is classified independently,
    including duplicates and URLs of any length. Rules without a host are ignored, and a null rule
    path is treated as empty. Other columns pass through. Empty `pages` produces no rows, and empty
    `rules` gives every row the default verdict.

    Rules are hash-partitioned into tries of about `trie_rule_bytes`. A single trie needs no
    shuffle, and each additional trie costs one pass over the distinct URLs.
    """
    rules = _with_precedence(rules)
    total_bytes, n_invalid = rules.agg(
        F.sum(F.octet_length("match.rule") + 8),
        F.count_if(
            ~F.coalesce(F.col("match.verdict").isin(ALLOW, BLOCK), F.lit(False))
        ),
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have a verdict other than {ALLOW} or {BLOCK}"
        )

    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    parsed = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    n_shards = ceil((total_bytes or 1) / trie_rule_bytes)
    *extra_shards, last_shard = (
        rules.filter(F.pmod(F.hash("match"), n_shards) == i) for i in range(n_shards)
    )
    prior_match = F.col("match") if extra_shards else F.lit(None)
    parsed = _with_matches(parsed, extra_shards) if extra_shards else parsed
    matched = parsed.withColumn(
        "match", F.greatest(prior_match, _best_match(_broadcast_trie(last_shard)))
    )
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("match.rule"),
        "verdict": F.coalesce("match.verdict", F.lit(default)),
    }
    return unpack_row(matched, new_columns)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _with_precedence(rules: DataFrame) -> DataFrame:
    """Normalise rules and add a `match` struct that sorts by precedence."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    match = F.struct(F.length(rule), "verdict", F.length(host), rule).cast(_MATCH_TYPE)
    return (
        rules.filter(host != "").select(host, path, match).toDF("host", "path", "match")
    )


def _broadcast_trie(rules: DataFrame) -> Broadcast:
    """Broadcast the trie for a bounded rule set (`None` if empty) and each rule's `match`."""
    table = rules.distinct().toArrow().sort_by("match")
    hosts, paths, matches = (column.combine_chunks() for column in table.columns)
    trie = RuleTrie(hosts, paths) if len(table) else None
    return broadcast_object(rules.sparkSession, (trie, matches))


def _best_match(trie_bc: Broadcast) -> Column:
    @F.arrow_udf(_MATCH_TYPE)
    def walk_trie(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie, matches = trie_bc.value
        best_idx = trie.best_rules(hosts, paths) if trie else np.full(len(hosts), -1)
        return matches.take(pa.array(best_idx, mask=best_idx < 0))

    return walk_trie("host", "path")


def _with_matches(urls: DataFrame, rule_shards: Sequence[DataFrame]) -> DataFrame:
    """Add the best `match` across rule shards, keeping one shard on the executors at a time.

    The join is salted with a hash of each row's content to avoid skew from frequent URLs.
    """
    salted = urls.withColumn(
        "salt", F.pmod(F.hash(F.col("row").cast("string")), _SALT_BUCKETS)
    )
    distinct_urls = salted.groupBy("host", "path").agg(
        F.collect_set("salt").alias("salts")
    )
    distinct_urls = materialize(distinct_urls, "urls")
    shard_matches = []
    for rules in rule_shards:
        trie_bc = _broadcast_trie(rules)
        matched = distinct_urls.withColumn(
            "match", F.explode(F.array(_best_match(trie_bc)))
        )
        shard_matches.append(
            materialize(matched.filter("match IS NOT NULL"), "url-matches")
        )
        trie_bc.destroy()
    best_matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy(distinct_urls.columns)
        .agg(F.max("match").alias("match"))
    )
    salted_matches = best_matches.withColumn("salt", F.explode("salts"))
    return salted.join(salted_matches, ["host", "path", "salt"], "left")
