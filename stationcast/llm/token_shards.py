"""Store a tokenised corpus as binary shards that support counting and search without decoding.

A folder contains `shards`, with one file per shard, and a Parquet `manifest` that records their
order. A shard stores whole documents: their ids, their boundaries, and their tokens as a wavelet
matrix.

All numbers in a file are little-endian. The header is the 8-byte `MAGIC` followed by 64-bit
integers: the CRC-32 of the remaining payload, the array count, and each array's item size and
length. The arrays follow, each padded to a multiple of 8 bytes, and then a line feed. A trainer can
memory-map a file and pass it to `Shard`.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.llm.arrays import as_lists, sizes_to_offsets, concat_ranges
from stationcast.llm.frames import broadcast_if_small, broadcast_object, materialize
from stationcast.llm.token_encoding import TextEncoder
from stationcast.llm.wavelet import WaveletMatrix
from stationcast.llm.words import byte_spans, chunk_slices, text_slices
from stationcast.operators.partitioning import task_count
from stationcast.sources.folders import join_path, get_overwrite_writer, store

MAGIC = b"WAVELET1"

# Target shard size (about 9 MB). A shard is closed after the document that reaches this count.
SHARD_TOKENS = 1 << 23

_ENCODED_BYTES = 4 << 20
_POSITIONS_AT_ONCE = 1 << 16

# Maximum number of files to load by explicit path. Above this, the whole folder is scanned.
_NAMED_FILES = 10_000

# Maximum number of range buckets for joining ids to files. The boundaries are sent to every task.
_ID_RANGES = 1 << 16

Batches = Iterator[pa.RecordBatch]


class Shard:
    """Zero-copy view of a shard file: its `tokens`, document `ids` and token offsets (`bounds`).

    `part` is the id range partition that wrote the file, and `number` is its index within it.
    """

    def __init__(self, content: bytes | np.ndarray | pa.Buffer):
        data = np.frombuffer(content, np.uint8)
        if data[:8].tobytes() != MAGIC:
            raise ValueError("this is not a token shard")
        self._checksum, n_arrays = data[8:24].view("<i8").tolist()
        self._checked = data[16:-1]
        offset = 24 + 16 * n_arrays
        arrays = []
        for itemsize, length in data[24:offset].view("<i8").reshape(-1, 2).tolist():
            arrays.append(np.frombuffer(data, f"<u{itemsize}", length, offset))
            offset += itemsize * length + -itemsize * length % 8
        shard_key, ids, null_mask, bounds, *matrix = arrays
        self.part, self.number = shard_key.tolist()
        self.ids = pa.array(ids.view("<i8"), mask=null_mask.view(bool))
        self.bounds = bounds.astype(np.int64)
        self.tokens = WaveletMatrix(matrix)

    @staticmethod
    def serialise(
        part: int, number: int, ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
    ) -> bytes:
        """Serialise a shard to bytes, excluding the file's trailing line feed."""
        null_mask = ids.is_null().to_numpy(zero_copy_only=False)
        doc_arrays = [
            ids.fill_null(0).to_numpy(),
            null_mask,
            sizes_to_offsets(lengths).astype("<u4"),
        ]
        arrays = [
            np.array([part, number], "<i8"),
            *doc_arrays,
            *WaveletMatrix.build(tokens),
        ]
        shapes = [size for array in arrays for size in (array.itemsize, len(array))]
        padded = [array.tobytes() + bytes(-array.nbytes % 8) for array in arrays]
        body = b"".join([np.array([len(arrays), *shapes], "<i8").tobytes(), *padded])
        return MAGIC + zlib.crc32(body).to_bytes(8, "little") + body

    def verified(self) -> "Shard":
        """Verify the checksum and return the shard, raising `ValueError` on a mismatch."""
        if zlib.crc32(self._checked) != self._checksum:
            raise ValueError(f"shard {self.number} of part {self.part} is damaged")
        return self

    def find(self, phrase: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (document indices, start positions), searching from the rarest token."""
        rarest, *others = sorted(
            range(len(phrase)), key=lambda i: self.tokens.count(phrase[i])
        )
        total = self.tokens.count(phrase[rarest])
        for batch_start in range(0, total, _POSITIONS_AT_ONCE):
            ranks = np.arange(batch_start, min(batch_start + _POSITIONS_AT_ONCE, total))
            hits = self.tokens.select(phrase[rarest], ranks)
            doc_idx = np.searchsorted(self.bounds, hits, side="right") - 1
            starts = hits - rarest
            ends = starts + len(phrase)
            is_match = (self.bounds[doc_idx] <= starts) & (
                ends <= self.bounds[doc_idx + 1]
            )
            for offset in others:
                doc_idx = doc_idx[is_match]
                starts = starts[is_match]
                is_match = self.tokens.access(starts + offset) == phrase[offset]
            yield doc_idx[is_match], starts[is_match]


def write_token_shards(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode rows in ascending integer id order, overwrite the shards and return the manifest.

    The manifest lists each `file` with its global token offset (`start`), its `tokens`, `documents`
    and `bytes` counts, and its `first_id` and `last_id`.

    Null or empty text is encoded as the end token alone. Long texts are never split; they produce
    larger shards. All rows are written, including duplicates. Ties on id are broken by text hash,
    and null ids sort last. Other columns are ignored, and empty input produces no shards.
    """
    spark = documents.sparkSession
    encoder_bc = broadcast_object(spark, encoder)

    def build_shards(batches: Batches) -> Batches:
        for number, rows in enumerate(
            _encode_shards(batches, encoder_bc.value, shard_tokens)
        ):
            lengths = np.diff(rows["tokens"].offsets)
            tokens = rows["tokens"].flatten().to_numpy()
            content = Shard.serialise(
                rows["part"][0].as_py(), number, rows["id"], lengths, tokens
            )
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    sort_keys = [F.asc_nulls_last("id"), F.col("text_hash")]
    text = F.col(text_column).cast("string")
    files = (
        documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(task_count(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("part"), "id", "text")
        .mapInArrow(build_shards, "content binary")
    )
    # Spark's text writer preserves a row's bytes, so one row per file produces plain binary files
    # on any file system Spark supports, and task retries leave no orphaned files.
    shards_path = join_path(folder, "shards")
    writer = get_overwrite_writer(
        files.select(F.col("content").cast("string")), shards_path
    )
    writer.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
        shards_path
    )
    encoder_bc.unpersist()
    return store(_build_manifest(spark, folder), join_path(folder, "manifest"))


def read_documents(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `tokens`.

    `tokens` is an array or, if `packed`, a binary of little-endian unsigned 32-bit integers. Like
    all readers, this fails if a required file is corrupt or missing.
    """

    def decode_documents(shard: Shard, row: dict) -> Iterator[dict]:
        tokens = shard.tokens.decode()
        lengths = np.diff(shard.bounds)
        for chunk in chunk_slices(lengths):
            bounds = shard.bounds[chunk.start : chunk.stop + 1]
            chunk_tokens = tokens[bounds[0] : bounds[-1]]
            offsets = 4 * (bounds - bounds[0])
            if packed:
                doc_tokens = byte_spans(
                    chunk_tokens.view(np.uint8), offsets[:-1], offsets[1:]
                )
            else:
                doc_tokens = as_lists(chunk_tokens.view(np.int32), lengths[chunk])
            metadata = {"doc_id": shard.ids[chunk], "start": row["start"] + bounds[:-1]}
            yield metadata | {"n_tokens": lengths[chunk], "tokens": doc_tokens}

    tokens_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, tokens {tokens_type}"
    return _map_shards(_read_files_in_range(spark, folder), decode_documents, schema)


def fetch_documents(
    ids: DataFrame, folder: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of `read_documents` whose id is in `ids`, a DataFrame of any size.

    Requested ids are deduplicated, and null or unknown ids are ignored. Only files whose id range
    covers a requested id are read.
    """

    def list_ids(shard: Shard, row: dict) -> Iterator[dict]:
        doc_idx = np.arange(len(shard.ids))
        yield {
            "file": pa.repeat(row["file"], len(doc_idx)),
            "number": doc_idx,
            "doc_id": shard.ids,
        }

    def fetch(shard: Shard, row: dict) -> Iterator[dict]:
        doc_idx = np.sort(row["numbers"])
        starts = shard.bounds[doc_idx]
        lengths = np.diff(shard.bounds)[doc_idx]
        tokens = as_lists(
            shard.tokens.take(concat_ranges(starts, lengths)).view(np.int32), lengths
        )
        for chunk in chunk_slices(lengths):
            metadata = {
                "doc_id": shard.ids.take(doc_idx[chunk]),
                "start": row["start"] + starts[chunk],
            }
            yield metadata | {"n_tokens": lengths[chunk], "tokens": tokens[chunk]}

    manifest = read_manifest(ids.sparkSession, folder)
    requested_ids = (
        ids.select(F.col(id_column).cast("long").alias("doc_id")).dropna().distinct()
    )
    requested_ids = materialize(requested_ids, "wanted-ids")
    candidate_files = _with_file_content(
        materialize(_find_files_for_ids(manifest, requested_ids), "id-files"),
        folder,
        128,
    )
    # Filter ids before collect_list so that each list is bounded by its shard's document count.
    requests = (
        _map_shards(candidate_files, list_ids, "file string, number long, doc_id long")
        .join(requested_ids, "doc_id", "semi")
        .groupBy("file")
        .agg(F.collect_list("number").alias("numbers"))
        .join(manifest.select("file", "start"), "file")
    )
    files = _with_file_content(
        materialize(requests, "requests"), folder, 128 + 8 * F.size("numbers")
    )
    return _map_shards(
        files, fetch, "doc_id long, start long, n_tokens long, tokens array<int>"
    )


def read_sequences(
    spark: SparkSession,
    folder: str,
    length: int,
    first: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Read the corpus as training sequences, each with a `sequence` index and `length` `tokens`.

    Sequences cross document and file boundaries, and only the last in the corpus may be shorter.
    `first` and `count` select a range of sequences and only the files covering it are read, so a
    trainer can resume from any point. Only sequences at file boundaries are shuffled.
    """
    if length < 1 or min(first, count or 0) < 0:
        raise ValueError(
            "the length must be positive, and first and count not negative"
        )
    start = first * length
    end = 2**62 if count is None else (first + count) * length

    def get_bounds(shard: Shard, offset: int) -> tuple[int, int, int, int]:
        """Return shard-local (range start, full sequences start, full sequences end, range end)."""
        low = max(start - offset, 0)
        high = min(end - offset, shard.tokens.size)
        full_start = min(low + -(offset + low) % length, high)
        return low, full_start, high - (high - full_start) % length, high

    def read_full_sequences(shard: Shard, row: dict) -> Iterator[dict]:
        _, full_start, full_end, _ = get_bounds(shard, row["start"])
        tokens = (
            shard.tokens.extract(full_start, full_end)
            .view(np.int32)
            .reshape(-1, length)
        )
        sizes = np.full(len(tokens), length)
        seq_idx = (row["start"] + full_start) // length + np.arange(len(tokens))
        for chunk in chunk_slices(sizes):
            yield {
                "sequence": seq_idx[chunk],
                "tokens": as_lists(tokens[chunk].ravel(), sizes[chunk]),
            }

    def read_fragments(shard: Shard, row: dict) -> Iterator[dict]:
        low, full_start, full_end, high = get_bounds(shard, row["start"])
        for left, right in ((low, full_start), (full_end, high)):
            if left < right:
                tokens = as_lists(
                    shard.tokens.extract(left, right).view(np.int32), [right - left]
                )
                yield {"position": [row["start"] + left], "tokens": tokens}

    files = _read_files_in_range(spark, folder, start, end)
    merged = F.expr(
        "flatten(sort_array(collect_list(struct(position, tokens))).tokens) AS tokens"
    )
    return (
        _map_shards(files, read_fragments, "position long, tokens array<int>")
        .groupBy(F.expr(f"position DIV {length} AS sequence"))
        .agg(merged)
        .unionByName(
            _map_shards(files, read_full_sequences, "sequence long, tokens array<int>")
        )
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    tokens: Sequence[int],
    start: int = 0,
    end: int = 2**62,
) -> DataFrame:
    """Count the `occurrences` of each `token` in positions [`start`, `end`) using rank queries.

    Only files that overlap the range are read.
    """
    token_ids = sorted(set(tokens))

    def count_in_shard(shard: Shard, row: dict) -> Iterator[dict]:
        bounds = (np.array([start, max(start, end)]) - row["start"]).clip(
            0, shard.tokens.size
        )
        counts = [
            np.diff(shard.tokens.rank(token, bounds)).item() for token in token_ids
        ]
        yield {
            "token": pa.array(token_ids, pa.int64()),
            "occurrences": pa.array(counts, pa.int64()),
        }

    schema = "token long, occurrences long"
    zeros = spark.createDataFrame([(token, 0) for token in map(int, token_ids)], schema)
    shard_counts = _map_shards(
        _read_files_in_range(spark, folder, start, end), count_in_shard, schema
    )
    return (
        shard_counts.union(zeros)
        .groupBy("token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def token_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total `occurrences` of every `token`, using each shard's precomputed counts."""

    def read_counts(shard: Shard, _: dict) -> Iterator[dict]:
        yield {
            "token": np.int64(shard.tokens.symbols),
            "occurrences": shard.tokens.counts,
        }

    shard_counts = _map_shards(
        _read_files_in_range(spark, folder), read_counts, "token long, occurrences long"
    )
    return shard_counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def find_phrases(
    spark: SparkSession, folder: str, phrases: Sequence[Sequence[int]]
) -> DataFrame:
    """Find all matches of a small set of token sequences within documents, including overlaps.

    Returns the `phrase` index, `doc_id`, the `offset` in the document and the global `position`.
    """
    if not all(map(len, phrases)):
        raise ValueError("a phrase needs at least one token")

    def find_in_shard(shard: Shard, row: dict) -> Iterator[dict]:
        for phrase_idx, phrase in enumerate(phrases):
            for doc_idx, starts in shard.find(phrase):
                yield {
                    "phrase": np.full(len(doc_idx), phrase_idx, np.int32),
                    "doc_id": shard.ids.take(doc_idx),
                    "offset": starts - shard.bounds[doc_idx],
                    "position": row["start"] + starts,
                }

    schema = "phrase int, doc_id long, offset long, position long"
    return _map_shards(_read_files_in_range(spark, folder), find_in_shard, schema)


def count_continuations(
    spark: SparkSession, folder: str, phrases: Sequence[Sequence[int]]
) -> DataFrame:
    """Count the `occurrences` of each next `token` in the same document, per `phrase` index.

    Counts are pre-aggregated, so even a very frequent phrase emits at most one row per shard and
    token.
    """
    if not all(map(len, phrases)):
        raise ValueError("a phrase needs at least one token")

    def count_in_shard(shard: Shard, _: dict) -> Iterator[dict]:
        for phrase_idx, phrase in enumerate(phrases):
            counts = np.zeros(int(shard.tokens.symbols.max()) + 1, np.int64)
            for doc_idx, starts in shard.find(phrase):
                ends = starts + len(phrase)
                np.add.at(
                    counts,
                    shard.tokens.access(ends[ends < shard.bounds[doc_idx + 1]]),
                    1,
                )
            tokens = np.flatnonzero(counts)
            phrase_indices = np.full(len(tokens), phrase_idx, np.int32)
            yield {
                "phrase": phrase_indices,
                "token": tokens,
                "occurrences": counts[tokens],
            }

    schema = "phrase int, token long, occurrences long"
    shard_counts = _map_shards(
        _read_files_in_range(spark, folder), count_in_shard, schema
    )
    return shard_counts.groupBy("phrase", "token").agg(
        F.sum("occurrences").alias("occurrences")
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token` at each distinct `position`, ignoring null and out-of-range positions.

    Only files that contain the requested positions are read.
    """

    def lookup_in_shard(shard: Shard, row: dict) -> Iterator[dict]:
        for batch_start in range(0, len(row["positions"]), _POSITIONS_AT_ONCE):
            batch = np.array(
                row["positions"][batch_start : batch_start + _POSITIONS_AT_ONCE]
            )
            yield {
                "position": batch,
                "token": np.int64(shard.tokens.access(batch - row["start"])),
            }

    spark = positions.sparkSession
    buckets_sql = (
        f"sequence(start DIV {SHARD_TOKENS}, (start + tokens - 1) DIV {SHARD_TOKENS})"
    )
    shards = read_manifest(spark, folder).withColumn(
        "range", F.explode(F.expr(buckets_sql))
    )
    # Each list of positions is bounded by its shard's token count.
    requests = (
        positions.selectExpr(
            "bigint(position)", f"position DIV {SHARD_TOKENS} AS range"
        )
        .distinct()
        .join(shards, "range")
        .filter("position >= start AND position < start + tokens")
        .groupBy("file", "start")
        .agg(F.collect_list("position").alias("positions"))
    )
    files = _with_file_content(
        materialize(requests, "requests"), folder, 128 + 8 * F.size("positions")
    )
    return _map_shards(files, lookup_in_shard, "position long, token long")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest written by `write_token_shards`."""
    return spark.read.parquet(join_path(folder, "manifest"))


def _encode_shards(
    batches: Batches, encoder: TextEncoder, shard_tokens: int
) -> Batches:
    """Yield one record batch per shard, replacing `text` with its encoded `tokens`."""
    buffered, capacity = [], shard_tokens
    for batch in batches:
        for chunk in text_slices(batch["text"], _ENCODED_BYTES):
            tokens, lengths = encoder.encode(batch["text"][chunk])
            pending = batch[chunk].drop_columns("text")
            pending = pending.append_column("tokens", as_lists(tokens, lengths))
            while lengths.sum() >= capacity:
                n_rows = int(np.searchsorted(np.cumsum(lengths), capacity)) + 1
                yield pa.concat_batches([*buffered, pending[:n_rows]])
                buffered = []
                capacity = shard_tokens
                pending = pending[n_rows:]
                lengths = lengths[n_rows:]
            buffered.append(pending)
            capacity -= lengths.sum()
    if capacity < shard_tokens:
        yield pa.concat_batches(buffered)


def _build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read back every shard and compute its global token offset from cumulative token counts."""

    def describe_shard(shard: Shard, row: dict) -> Iterator[dict]:
        sizes = {"tokens": shard.tokens.size, "documents": len(shard.ids)}
        fields = row | {"part": shard.part, "number": shard.number} | sizes
        id_bounds = {"first_id": shard.ids[:1], "last_id": shard.ids[-1:]}
        yield {name: [value] for name, value in fields.items()} | id_bounds

    schema = """file string, bytes long, part long, number long, tokens long, documents long,
        first_id long, last_id long"""
    shards = materialize(
        _map_shards(_read_shard_files(spark, folder), describe_shard, schema),
        "shard-sizes",
    )
    local_offset = F.sum("tokens").over(
        Window.partitionBy("part").orderBy("number")
    ) - F.col("tokens")
    # The unpartitioned window is small: there is one part per write task.
    part_offset = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    part_totals = shards.groupBy("part").agg(F.sum("tokens").alias("total"))
    joined = shards.join(
        part_totals.select("part", part_offset.alias("earlier")), "part"
    )
    start = (F.col("earlier") + local_offset).alias("start")
    return joined.select(
        "file", start, "tokens", "documents", "bytes", "first_id", "last_id"
    )


def _read_shard_files(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    shards_path = join_path(folder, "shards")
    paths = (
        shards_path
        if names is None
        else [join_path(shards_path, name) for name in names]
    )
    files = spark.read.format("binaryFile").load(paths).filter("length > 0")
    return files.selectExpr("_metadata.file_name AS file", "length AS bytes", "content")


def _read_files_in_range(
    spark: SparkSession, folder: str, start: int = 0, end: int = 2**62
) -> DataFrame:
    """Read the files overlapping positions [`start`, `end`), each with its own `start` offset."""
    overlaps = f"greatest(start, {start}) < least(start + tokens, {end})"
    shards = read_manifest(spark, folder).filter(overlaps)
    return _with_file_content(shards.select("file", "start"), folder, 128)


def _find_files_for_ids(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return each `file` whose id range covers a requested `doc_id`.

    The range join is bucketed on the first ids of a random sample of files, so each bucket has few
    files even when ids are skewed. The choice of sample does not affect the result.
    """
    files_with_ids = manifest.filter("first_id IS NOT NULL")
    sampled = (
        files_with_ids.sort(F.xxhash64("start")).limit(_ID_RANGES).select("first_id")
    )
    bounds = np.unique(sampled.toArrow()["first_id"].to_numpy())

    @F.arrow_udf("long")
    def get_bucket(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(bounds, ids.fill_null(2**63 - 1).to_numpy(), side="right")
        )

    return (
        files_with_ids.withColumn(
            "range",
            F.explode(F.sequence(get_bucket("first_id"), get_bucket("last_id"))),
        )
        .join(requested_ids.withColumn("range", get_bucket("doc_id")), "range")
        .filter("first_id <= doc_id AND (doc_id <= last_id OR last_id IS NULL)")
        .select("file")
        .distinct()
    )


def _with_file_content(
    requests: DataFrame, folder: str, row_bytes: Column | int
) -> DataFrame:
    """Add each file's `content`. Every row must reference a distinct, existing `file`."""
    names = [name for (name,) in requests.select("file").take(_NAMED_FILES + 1)]
    if len(names) <= _NAMED_FILES:
        files = _read_shard_files(requests.sparkSession, folder, names)
    else:
        files = _read_shard_files(requests.sparkSession, folder)
        if missing := requests.join(files, "file", "anti").select("file").first():
            raise FileNotFoundError(join_path(folder, "shards", missing.file))
    return files.join(broadcast_if_small(requests, row_bytes), "file")


def _map_shards(
    files: DataFrame, answer: Callable[[Shard, dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Call `answer` with each verified shard and its row's other columns, and return the output."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for i, content in enumerate(batch["content"]):
                (row,) = batch.drop_columns("content").slice(i, 1).to_pylist()
                yield from map(
                    pa.record_batch, answer(Shard(content.as_buffer()).verified(), row)
                )

    return files.mapInArrow(process_batches, schema)
