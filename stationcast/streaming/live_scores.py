"""Daily scorecards for the live service's forecasts, updated as late messages arrive.

A late message can update or delete both sides of a forecast/actual pair: the hour it measures and
the forecasts made from that hour. Error sums could be adjusted incrementally, but a day's maximum
error cannot, so each affected day is recomputed from its pairs (at most 24).
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.clock import date_of
from stationcast.operators.residuals import with_errors
from stationcast.operators.scorecards import score_days
from stationcast.settings import STATION_SCHEMA, Series
from stationcast.sources.folders import cached
from stationcast.sources.keyed_table import KeyedTable
from stationcast.streaming.forecasts import daily_table


def live_scorecard_table(
    spark: SparkSession, output_dir: str, key_schema: str = STATION_SCHEMA
) -> KeyedTable:
    """Return the scorecard table that the live service maintains when a threshold is set."""
    return daily_table(spark, output_dir, key_schema)


@dataclass(frozen=True)
class ScorecardUpdater:
    """Keeps daily `scorecards` in sync with `forecasts` and `hours`, which are versioned together."""

    scorecards: KeyedTable
    forecasts: KeyedTable
    hours: KeyedTable
    series: Series
    threshold: float

    def follow(self, batch_id: int) -> None:
        """Rescore the days a batch changed in either table, deleting scores with no pairs left.

        Only the affected series and days are read, and replaying a batch is idempotent. If earlier
        batches ran without scoring, all days are backfilled once.
        """
        keys = list(self.series.keys)
        with cached(self._touched_days(batch_id).distinct()) as days_df:
            forecasts_df = self.forecasts.read_among(days_df, date_of()).select(
                *keys, "ts", "prediction"
            )
            residuals_df = with_errors(
                forecasts_df, self.hours.read_among(days_df, date_of()), self.series
            )
            scores_df = score_days(residuals_df, keys, self.threshold)
            updates_df = days_df.withColumnRenamed("period", "date").join(
                scores_df, [*keys, "date"], "left"
            )
            self.scorecards.upsert(updates_df, batch_id, F.col("number_pred").isNull())

    def _touched_days(self, batch_id: int) -> DataFrame:
        def select_days(df: DataFrame, time_column: str = "ts") -> DataFrame:
            return df.select(*self.series.keys, date_of(time_column).alias("period"))

        if self.scorecards.latest_version() < batch_id - 1:
            scored_days_df = select_days(self.scorecards.read_all_versions(), "date")
            return select_days(self.forecasts.read_all_versions()).union(scored_days_df)
        forecasts_df = self.forecasts.read_update(batch_id, with_deleted=True)
        return select_days(forecasts_df).union(
            select_days(self.hours.read_update(batch_id, with_deleted=True))
        )
