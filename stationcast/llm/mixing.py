"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in pseudo-random order and split into numbered blocks. Each
output shard samples its slot count per source from a multinomial. A source's n-th slot gets the
n-th block of a pseudo-random permutation that changes every epoch, so blocks are sampled without
replacement within an epoch. Slots are then joined to documents on the block number. No text is
shuffled until `render_blocks` or `render_documents` needs it.

Sources, weights and targets stay in DataFrames throughout, so the number of sources is unlimited.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.arrays import splitmix64, concat_ranges
from stationcast.llm.frames import broadcast_if_small, materialize, with_offset
from stationcast.llm.words import WORD_PATTERN
from stationcast.operators.ordering import with_position
from stationcast.operators.partitioning import spread

_SHARDS_PER_RUN = 64
_DRAWS_PER_ROW = 1 << 16
_SALTS = 256
_SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, words long"
)

# A DataFrame of `source` and `weight`, or a mapping when there are only a few sources.
Weights = DataFrame | Mapping[str | None, float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `share` times the input word count, up to `max_epochs` per source."""

    share: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    - `layout` has one row per input row: `document` (id and content hash), `source`, the source
      hash `source_no`, `size`, `offset` within the source, `source_size` and `target`.
    - `spans` lists the contents of each `shard` and `slot`: `length` words from word `start` of the
      `document` at `offset` in source `source_no`, as part of `block` in `epoch`.
    """

    layout: DataFrame
    spans: DataFrame
    settings: MixSettings


def assign_cyclic_weights(sources: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling `pattern` over distinct sources in code point order, nulls last."""
    names = sources.toDF("source").selectExpr("string(source)").distinct()
    keyed = names.withColumn("order", F.struct(F.isnull("source"), "source"))
    partitioned = keyed.repartitionByRange("order").withColumn(
        "range", F.spark_partition_id()
    )
    numbered = with_position(
        materialize(partitioned, "sources"), (), F.col("range"), "order"
    )
    weight_index = ((F.col("position") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, pattern)))[weight_index].alias("weight")
    )


def with_capped_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a `target` to each materialized source: its share by `weight` of total `source_size`.

    Any excess over a source's cap is redistributed among the others until none exceeds its cap.
    """
    cap = settings.max_epochs * F.col("source_size")
    weight = F.col("weight")
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        budget = settings.share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        scale_expr = F.try_divide(budget, F.sum(F.when(~is_capped, weight)))
        capped_count, next_scale = sources.agg(
            F.count_if(is_capped), scale_expr
        ).first()
        if next_scale is None or capped_count == prev_capped_count:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = max(scale, next_scale)
        prev_capped_count = capped_count


def mix_sources(
    documents: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build a deterministic mix plan that meets each source's target word count exactly.

    Null is a valid source, and sources without a weight are not sampled. Null or blank texts have
    no words, and long texts span multiple blocks. Every row counts, including duplicates and rows
    with a null id. Other columns are ignored, and empty input gives an empty plan. Only a source's
    last block in an epoch can be partial.
    """
    word_count = F.regexp_count(
        F.col(settings.text_column).cast("string"), F.lit(WORD_PATTERN)
    )
    doc_sizes = documents.select(
        _document_key(settings),
        F.struct(F.col(settings.source_column).cast("string").alias("source")).alias(
            "name"
        ),
        F.coalesce(word_count, F.lit(0)).cast("long").alias("size"),
    ).withColumn("order", F.xxhash64(F.lit(settings.seed), "document"))
    doc_sizes = materialize(doc_sizes, "word-counts").withColumn(
        "salt", F.pmod("order", _SALTS)
    )

    # Avoid join skew on large sources by replicating each source row per salt its documents use.
    aggs = [F.sum("size").alias("source_size"), F.collect_set("salt").alias("salts")]
    sources = (
        doc_sizes.groupBy("name")
        .agg(*aggs)
        .join(_build_weight_table(documents.sparkSession, weights), "name", "left")
        .withColumn("source_no", F.xxhash64("name", F.isnull("name.source")))
    )
    sources = with_capped_targets(
        materialize(sources.fillna(0, "weight"), "sources"), settings
    )
    salted = sources.withColumn("salt", F.explode("salts")).drop("salts", "weight")
    name_bytes = F.zeroifnull(F.octet_length("name.source"))
    joined = doc_sizes.join(
        broadcast_if_small(salted, 32 + name_bytes), ["name", "salt"]
    )
    layout = with_offset(joined, "source_no", ["order", "document"], F.col("size"))
    layout = layout.withColumn("source", F.col("name.source")).drop(
        "name", "salt", "order"
    )
    layout = materialize(layout, "layout")
    return MixPlan(
        layout,
        _join_slots_to_documents(_assign_slots(sources, settings), layout, settings),
        settings,
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return the id, `size`, `source_size`, `target`, `taken` and source of each input row.

    `taken` is the number of words sampled, including repeats.
    """
    join_keys = ["source_no", "offset", "document"]
    sampled_counts = plan.spans.groupBy(*join_keys).agg(F.sum("length").alias("taken"))
    return plan.layout.join(sampled_counts, join_keys, "left").select(
        F.col("document.id").alias(plan.settings.id_column),
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.col("source").alias(plan.settings.source_column),
    )


def render_blocks(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Render the mix as one block per `shard` and `slot`, with its `words` and document `ids`.

    Null or blank texts are omitted, long texts span blocks, and duplicate rows count separately.
    """
    words = F.regexp_extract_all(
        F.col("row")[plan.settings.text_column], F.lit(WORD_PATTERN), 0
    )
    doc_spans = plan.spans.groupBy("document", "offset").agg(
        F.collect_list(F.struct("shard", "slot", "start", "length")).alias("spans")
    )

    def with_words(span: Column) -> Column:
        return span.withField(
            "words", F.slice("all_words", span.start + 1, span.length)
        )

    sorted_spans = F.sort_array(
        F.collect_list(F.struct("offset", "document.id", "words"))
    )
    return (
        _join_document_rows(doc_spans, documents, plan.settings)
        .select("document", "offset", "spans", _evaluate_once(words).alias("all_words"))
        .select("document", "offset", F.inline(F.transform("spans", with_words)))
        .groupBy("shard", "slot")
        .agg(sorted_spans.alias("pieces"))
        .selectExpr(
            "shard", "slot", "pieces.id AS ids", "flatten(pieces.words) AS words"
        )
    )


def render_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Render the mix as one row per contiguous passage sampled in an epoch, keeping all columns.

    Fully sampled texts are unchanged. Partial passages keep the whitespace after each word.
    """
    text = F.col("row")[plan.settings.text_column]
    starts = F.collect_list("start")
    ends = F.collect_list(F.col("start") + F.col("length"))
    # Merge adjacent spans into one passage by dropping their shared boundaries.
    passages = F.arrays_zip(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
    )
    doc_passages = plan.spans.groupBy("document", "offset", "epoch", "size").agg(
        passages.cast("array<struct<start: int, stop: int>>").alias("passages"),
        (F.sum("length") < F.col("size")).alias("cut"),
    )

    def extract_passages(words: Column) -> Column:
        slices = F.transform(
            "passages", lambda p: F.slice(words, p.start + 1, p.stop - p.start)
        )
        return F.transform(
            slices, lambda passage_words: F.array_join(passage_words, "")
        )

    # The single-element array makes Spark tokenize each text once instead of once per passage.
    words = F.array(F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}\s*"), 0))
    texts = F.when(F.col("cut"), F.transform(words, extract_passages)[0]).otherwise(
        F.array(text)
    )
    output_rows = F.transform(
        texts, lambda t: F.col("row").withField(plan.settings.text_column, t)
    )
    return _join_document_rows(doc_passages, documents, plan.settings).select(
        F.inline(output_rows)
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)` without materializing it.

    Uses a Feistel network over a power-of-two domain, cycle walking until the result is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - 1
        left = values[pending] >> shift
        right = values[pending] & mask
        for round_no in range(6):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + round_no) + right) & mask
            )
        values[pending] = left << shift | right
        pending = pending[values[pending].astype(np.int64) >= sizes[pending]]
    return values.astype(np.int64)


def draw_counts(
    slot_count: int, remaining: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts per source, weighted by `remaining` blocks, resampling overflow."""
    counts = np.zeros_like(remaining)
    while unfilled := slot_count - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(unfilled, capacity / capacity.sum()), capacity
        )
    return counts


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return one validated `weight` per source `name`, summing duplicate entries."""
    if not isinstance(weights, DataFrame):
        columns = [
            pa.array([*weights], pa.string()),
            pa.array([*weights.values()], pa.float64()),
        ]
        weights = spark.createDataFrame(pa.table(columns, ["source", "weight"]))
    weight = F.col("weight").cast("double")
    error = F.raise_error("weights must be finite and not negative")
    validated_weight = F.when(
        (weight >= 0) & (weight < float("inf")), weight
    ).otherwise(error)
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias("name")
    return weights.groupBy(source_key).agg(F.sum(validated_weight).alias("weight"))


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a source block to each output slot.

    Shards are sampled in groups called runs. Each run gets the same fraction of every source's
    draws, so runs can be sampled independently while totals remain exact.
    """
    size = F.col("source_size")
    block_size = settings.block_words
    quota = F.least(F.rint("target"), F.floor(settings.max_epochs * size)).cast("long")
    full_epoch_draws = F.expr("quota DIV source_size") * F.ceil(size / block_size)
    quotas = (
        sources.select("source_no", size, quota.alias("quota"))
        .filter("quota > 0")
        .withColumn(
            "draws", full_epoch_draws + F.ceil(F.col("quota") % size / block_size)
        )
    )
    shard_count = -(
        -(quotas.agg(F.sum("draws")).first()[0] or 0) // settings.shard_blocks
    )
    # Per-source jitter spreads out sources that have fewer draws than there are runs.
    jitter = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "source_no"), 2**40) + 0.5
    ) / 2**40
    fraction = (F.col("draw") + jitter) / F.col("draws")
    run = F.floor(
        F.least(fraction * shard_count, F.lit(shard_count - 1)) / _SHARDS_PER_RUN
    )

    def draw_shards(draws: pa.Table) -> pa.Table:
        start = draws["run"][0].as_py() * _SHARDS_PER_RUN
        return _draw_run(
            draws, range(start, min(start + _SHARDS_PER_RUN, shard_count)), settings
        )

    chunk_starts = F.expr(f"explode(sequence(0, draws - 1, {_DRAWS_PER_ROW}))")
    draw_indices = F.expr(
        f"explode(sequence(first, least(first + {_DRAWS_PER_ROW}, draws) - 1))"
    )
    draws = spread(quotas.withColumn("first", chunk_starts)).withColumn(
        "draw", draw_indices
    )
    return (
        draws.withColumn("run", run)
        .groupBy("run")
        .applyInArrow(draw_shards, _SLOT_SCHEMA)
    )


def _draw_run(draws: pa.Table, shards: range, settings: MixSettings) -> pa.Table:
    draws = draws.sort_by([("source_no", "ascending"), ("draw", "ascending")])
    _, next_rows, remaining = np.unique(
        draws["source_no"], return_index=True, return_counts=True
    )
    shard_tables = []
    for shard in shards:
        rng = np.random.default_rng([settings.seed, shard])
        counts = draw_counts(remaining.sum() // (shards.stop - shard), remaining, rng)
        rows = concat_ranges(next_rows, counts)
        slots = {"shard": np.full(len(rows), shard), "slot": rng.permutation(len(rows))}
        shard_tables.append(
            pa.table(slots | _draws_to_blocks(draws.take(rows), settings))
        )
        next_rows = next_rows + counts
        remaining = remaining - counts
    return pa.concat_tables(shard_tables)


def _draws_to_blocks(draws: pa.Table, settings: MixSettings) -> dict[str, np.ndarray]:
    """Map each draw to its epoch, block and word count.

    Full blocks are permuted, a partial block comes last in its epoch, and the final draw is
    truncated to the quota.
    """
    columns = ("source_no", "source_size", "quota", "draw")
    block_size = settings.block_words
    sources, sizes, quotas, draw_indices = (draws[name].to_numpy() for name in columns)
    epochs, positions = np.divmod(draw_indices, -(-sizes // block_size))
    words = np.minimum(sizes, quotas - epochs * sizes) - positions * block_size
    keys = splitmix64(
        splitmix64(splitmix64(sources) + settings.seed) + epochs.view(np.uint64)
    )
    blocks = positions.copy()
    is_full = positions < sizes // block_size
    blocks[is_full] = permute(
        positions[is_full], sizes[is_full] // block_size, keys[is_full]
    )
    return {
        "source_no": sources,
        "epoch": epochs,
        "block": blocks,
        "words": words.clip(0, block_size),
    }


def _evaluate_once(words: Column) -> Column:
    """Wrap `words` in a generator so Spark does not inline tokenization into every span's slice."""
    return F.explode(F.array(words))


def _document_key(settings: MixSettings) -> Column:
    source = F.col(settings.source_column).cast("string")
    text = F.col(settings.text_column).cast("string")
    content_hash = F.xxhash64(source, source.isNull(), text).alias("contents")
    return F.struct(F.col(settings.id_column).alias("id"), content_hash).alias(
        "document"
    )


def _join_slots_to_documents(
    slots: DataFrame, layout: DataFrame, settings: MixSettings
) -> DataFrame:
    """Join slots to the documents that overlap their blocks."""
    block_size = settings.block_words
    offset = F.col("offset")
    blocks = F.expr(
        f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
    )
    start = F.greatest(offset, F.col("block") * block_size)
    end = F.least(offset + F.col("size"), F.col("block") * block_size + F.col("words"))
    return (
        layout.filter("size > 0")
        .select(
            "document", "source_no", "offset", "size", F.explode(blocks).alias("block")
        )
        .join(slots, ["source_no", "block"])
        .filter(end > start)
        .withColumns(
            {"start": (start - offset).cast("int"), "length": (end - start).cast("int")}
        )
        .drop("words")
    )


def _join_document_rows(
    sampled: DataFrame, documents: DataFrame, settings: MixSettings
) -> DataFrame:
    keyed_rows = documents.select(_document_key(settings), F.struct("*").alias("row"))
    return sampled.join(keyed_rows.dropDuplicates(["document"]), "document")
