"""A versioned Parquet table that incremental jobs upsert into by key."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationcast.functions.clock import date_of, month_start
from stationcast.functions.values import alias_columns
from stationcast.settings import STATION_KEYS
from stationcast.sources import folders
from stationcast.sources.folders import cached, join_path, is_complete

_UPDATES, _MERGES = "updates", "merges"
_METADATA_COLUMNS = dict(
    deleted="boolean", day="date", era="bigint", version="bigint", month="date"
)

# Versions are grouped into `era` partitions so that finding the latest needs only a small listing.
_VERSIONS_PER_ERA = 256

DateFilter = Collection[date] | None


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that stores each update's upserts and deletes in a versioned directory.

    Readers take the latest row per key from the committed directories. Updates are therefore
    atomic, safe to retry after a crash, and proportional in cost to the rows they change. Only one
    writer may run at a time. If `time` is set, it must be a key column; rows are then partitioned
    by month and sorted by day so that date filters can skip unrelated data.

    Compaction is tiered: every `fan_in` updates are compacted into one directory, every `fan_in` of
    those into another, and so on. A compaction contains only rows from its own updates, so late
    data costs no more than on-time data. After a month of updates at five-minute intervals, no row
    has been written more than four times and no read needs more than 46 directories. Files are
    never removed automatically, but directories covered by a compaction may be expired once the
    next update has committed and no reader needs earlier versions.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    time: str | None = None
    fan_in: int = 16

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        for era in folders.list_entry_numbers(
            self.spark, join_path(self.path, _UPDATES), "era="
        ):
            era_dir = join_path(self.path, _UPDATES, f"era={era}")
            for version in folders.list_completed_numbers(
                self.spark, era_dir, "version="
            ):
                return version
        return -1

    def upsert(
        self, df: DataFrame, version: int | None = None, deleted: Column | bool = False
    ) -> None:
        """Upsert rows, which must be unique by key, and delete those where `deleted` is true.

        Replaying the latest `version` is idempotent, so an interrupted job can be rerun safely.
        """
        latest = self.latest_version()
        version = latest + 1 if version is None else version
        if version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}, so {version} cannot follow"
            )
        if version > latest:
            self._write(df.withColumn("deleted", F.lit(deleted)), _UPDATES, version)
        to_compact = compacted_version_range(
            (version + 1) // self.fan_in * self.fan_in, self.fan_in
        )
        if to_compact and not is_complete(
            self.spark, self._folder(_MERGES, to_compact[-1])
        ):
            compacted_df = self._newest(
                self._history(before=to_compact.stop, since=to_compact.start)
            )
            # Keep tombstones as long as an older directory may still contain the deleted rows.
            self._write(
                (
                    compacted_df
                    if to_compact.start
                    else compacted_df.filter("NOT deleted")
                ),
                _MERGES,
                to_compact[-1],
            )

    def read(self, days: DateFilter = None, before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally limited to `days` or versions below `before`."""
        return self._live(self._newest(self._history(days, before)))

    def read_all_versions(
        self, days: DateFilter = None, before: int | None = None
    ) -> DataFrame:
        """Read rows without deduplicating by key, which avoids a shuffle.

        Equivalent to `read` if no key is ever written twice.
        """
        return self._live(self._history(days, before))

    def read_among(
        self,
        lookup_df: DataFrame,
        period: Column | None = None,
        before: int | None = None,
        all_versions: bool = False,
    ) -> DataFrame:
        """Read the rows that match `lookup_df` on its keys and, if given, on `period`.

        A period must not exceed one day. The scan is pruned by the lookup's distinct dates, a set
        bounded by the calendar, and by the min/max of its first column. A semi join drops the
        remaining unmatched rows before deduplication, with no shuffle if `lookup_df` is small
        enough to broadcast. Cache or materialize it so that Spark knows its size.
        """
        first_key = lookup_df.columns[0]
        period_date = F.lit(None) if period is None else date_of("period")
        min_key, max_key, days = lookup_df.agg(
            F.min(first_key), F.max(first_key), F.collect_set(period_date)
        ).first()
        if period is None:
            history_df = self._history(before=before)
        else:
            history_df = self._history(days, before).withColumn("period", period)
        df = history_df.filter(F.col(first_key).between(min_key, max_key))
        df = df.join(lookup_df, lookup_df.columns, "semi")
        return self._live(df if all_versions else self._newest(df))

    def read_with_action(self, since: int) -> DataFrame:
        """Read current rows with their `action` from `since` on: 'insert', 'update' or 'keep'."""
        existed_before = F.max_by(
            ~F.col("deleted"), F.when(F.col("version") < since, F.col("version"))
        )
        is_unchanged = F.max("version") < since
        action = (
            F.when(is_unchanged, "keep")
            .when(existed_before, "update")
            .otherwise("insert")
        )
        history_df = self._history(before=since).union(self._history(since=since))
        return self._live(self._newest(history_df, action=action), "action")

    def read_update(self, version: int, with_deleted: bool = False) -> DataFrame:
        """Read one version's upserted rows, optionally with its tombstones flagged as `deleted`."""
        df = self._scan(_UPDATES, [self._folder(_UPDATES, version)])
        return df.select(*self._columns, "deleted") if with_deleted else self._live(df)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder(self, subdir: str, version: int) -> str:
        return join_path(
            self.path,
            subdir,
            f"era={version // _VERSIONS_PER_ERA}",
            f"version={version}",
        )

    def _live(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.filter("NOT deleted").select(*self._columns, *extra_columns)

    def _newest(self, history_df: DataFrame, **extra_aggs: Column) -> DataFrame:
        value_columns = [name for name in self._columns if name not in self.keys]
        latest_aggs = {
            name: F.max_by(name, "version") for name in [*value_columns, "deleted"]
        }
        return history_df.groupBy(*self.keys).agg(
            *alias_columns(latest_aggs | extra_aggs)
        )

    def _history(
        self, days: DateFilter = None, before: int | None = None, since: int = 0
    ) -> DataFrame:
        """Read a range of versions, using the largest compactions that fit within it."""
        months = {f"month={day.replace(day=1)}" for day in days or ()}
        update_paths = []
        compacted_paths = []
        end = self.latest_version() + 1 if before is None else before
        while end > since:
            compacted_dir, versions = self._folder(
                _MERGES, end - 1
            ), compacted_version_range(end, self.fan_in)
            if (
                len(versions) > 1
                and versions.start >= since
                and is_complete(self.spark, compacted_dir)
            ):
                partitions = months and months.intersection(
                    folders.list_entry_names(self.spark, compacted_dir)
                )
                compacted_paths += (
                    [compacted_dir]
                    if days is None
                    else [join_path(compacted_dir, month) for month in partitions]
                )
                end = versions.start
            else:
                end -= 1
                update_paths.append(self._folder(_UPDATES, end))
        history_df = self._scan(
            _UPDATES, [path for path in update_paths if is_complete(self.spark, path)]
        )
        if compacted_paths:
            history_df = history_df.unionByName(self._scan(_MERGES, compacted_paths))
        if days is not None:
            month_starts = _format_date_literals({day.replace(day=1) for day in days})
            history_df = history_df.filter(
                f"month IN ({month_starts}) AND day IN ({_format_date_literals(days)})"
            )
        return history_df.select(*self._columns, "deleted", "version")

    def _scan(self, subdir: str, paths: Sequence[str]) -> DataFrame:
        metadata_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _METADATA_COLUMNS.items()
        )
        reader = self.spark.read.schema(f"{self.schema}, {metadata_schema}")
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", join_path(self.path, subdir)).parquet(*paths)

    def _write(self, df: DataFrame, subdir: str, version: int) -> None:
        df = df.select(*self._columns, "deleted")
        partition_columns = []
        if self.time:
            day = date_of(self.time)
            # Rebalance by week so large months are written in parallel and small ones yield few files.
            date_columns = {
                "day": day,
                "week": F.weekofyear(day),
                "month": month_start(self.time),
            }
            rebalanced_df = (
                df.withColumns(date_columns)
                .hint("rebalance", "month", "week")
                .drop("week")
            )
            series_keys = [key for key in self.keys if key != self.time]
            df = rebalanced_df.sortWithinPartitions("month", "day", *series_keys)
            partition_columns = ["month"]
        version_dir = self._folder(subdir, version)
        folders.get_overwrite_writer(df, version_dir).partitionBy(
            *partition_columns
        ).parquet(version_dir)


def compacted_version_range(end: int, fan_in: int) -> range:
    """Return the versions covered by the directory that ends at `end` (exclusive).

    The length of the range is the largest power of `fan_in` that divides `end`.
    """
    count = 1
    while count < end and end % (count * fan_in) == 0:
        count *= fan_in
    return range(max(end - count, 0), end)


@contextmanager
def touched_rows(
    table: KeyedTable,
    news: DataFrame,
    period: Column,
    before: int,
    keys: Sequence[str] = STATION_KEYS,
) -> Iterator[DataFrame]:
    """Yield all versions of the table's rows that match an incoming row on series and period."""
    if before == 0:
        yield table.read_all_versions(before=before)
        return
    with cached(
        news.select(*keys, period.alias("period")).distinct()
    ) as affected_keys_df:
        yield table.read_among(affected_keys_df, period, before, all_versions=True)


def _format_date_literals(days: Collection[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days)) or "NULL"
