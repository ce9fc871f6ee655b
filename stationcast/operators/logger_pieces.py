"""Parse logger files that are too large for one task, such as multi-year dumps.

Each chunk gets a copy of the header and is parsed like a small file. Line numbers are then shifted
by the chunk's offset, and chunk statuses are merged into one file status. Only per-chunk metadata
is shuffled to a single task; text and readings are joined on the chunk key and stay distributed.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationcast.operators.logger_parsing import STATUS_OK, STATUSES, parse_files
from stationcast.operators.partitioning import spread
from stationcast.settings import LOGGER_FORMAT, LoggerFormat

_CHUNK_KEYS = ["location", "piece"]


def parse_chunks(
    files_df: DataFrame,
    chunks_df: DataFrame,
    logger_format: LoggerFormat = LOGGER_FORMAT,
) -> DataFrame:
    """Apply `parse_files` to each chunk of the listed files, with file-relative line numbers.

    `chunks_df` is the output of `read_in_pieces`. A file with no chunks is marked 'unreadable'.
    """
    chunk_window = Window.partitionBy("location").orderBy("piece")
    preceding_lines = F.sum("length").over(chunk_window) - F.col("length")
    # The header itself may span multiple chunks.
    header_parts = F.collect_list(
        F.when(F.col("before") < logger_format.header_lines, F.col("head"))
    )
    header = F.slice(
        F.flatten(header_parts.over(_file_window())), 1, logger_format.header_lines
    )
    offsets_df = chunks_df.withColumn("before", preceding_lines).select(
        *_CHUNK_KEYS, "before", header.alias("header")
    )

    header_overlap = F.greatest(
        logger_format.header_lines - F.col("before"), F.lit(0)
    ).cast("int")
    raw_lines = F.concat(
        "header", F.slice("texts", header_overlap + 1, F.size("texts"))
    )
    with_header_df = (
        files_df.join(offsets_df, "location", "left")
        .join(chunks_df, _CHUNK_KEYS, "left")
        .select(
            *files_df.columns,
            "piece",
            "before",
            F.array_join(raw_lines, "\n").alias("content"),
        )
    )
    line_offset = F.greatest(F.col("before") - logger_format.header_lines, F.lit(0))
    lines = F.transform(
        "lines", lambda line: line.withField("line_no", line.line_no + line_offset)
    )
    renumbered_cols = {
        "lines": lines,
        "first_bad_line": F.col("first_bad_line") + line_offset,
    }
    return (
        parse_files(spread(with_header_df), logger_format)
        .withColumns(renumbered_cols)
        .drop("before", "content")
    )


def merge_chunk_statuses(parsed_df: DataFrame) -> DataFrame:
    """Merge the statuses in materialized `parse_chunks` output, so one bad line rejects the file.

    A valid file keeps one row per chunk. An invalid file gets a single row with null `lines`.
    `content` is omitted because it would not fit in a row.
    """
    status_rank = F.array_position(F.lit(list(STATUSES)), F.col("status"))
    worst_status = F.min(F.struct(status_rank, "first_bad_line", "status")).over(
        _file_window()
    )
    metadata_cols = [name for name in parsed_df.columns if name != "lines"]
    status_df = parsed_df.select(
        *metadata_cols,
        worst_status.alias("worst"),
        F.sum("data_lines").over(_file_window()).alias("all_lines"),
        F.row_number()
        .over(Window.partitionBy("location").orderBy("piece"))
        .alias("place"),
    ).withColumns(
        {name: F.col(f"worst.{name}") for name in ("status", "first_bad_line")}
    )
    is_valid = F.col("status") == STATUS_OK
    valid_df = (
        status_df.filter(is_valid)
        .select(metadata_cols)
        .join(parsed_df.select(*_CHUNK_KEYS, "lines"), _CHUNK_KEYS)
    )
    invalid_df = (
        status_df.filter(~is_valid)
        .filter("place = 1")
        .withColumn("data_lines", status_df.all_lines)
    )
    return valid_df.unionByName(
        invalid_df.select(metadata_cols), allowMissingColumns=True
    ).drop("piece")


def _file_window() -> WindowSpec:
    chunk_window = Window.partitionBy("location").orderBy("piece")
    return chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
