"""Date and time arithmetic on timezone-naive timestamps.

Station clocks have no time zone or daylight saving time (DST). Spark's `date_trunc` and
`timestampdiff` convert through the session time zone and shift timestamps in the spring DST gap,
so this module avoids them.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.settings import DAY_HOURS, TimeRange


def year_start(year: int) -> Column:
    """Return midnight on January 1 of the given year."""
    return F.expr(f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'")


def in_periods(
    periods: Iterable[int | TimeRange], ts: str = "ts", extra_hours: int = 0
) -> Column:
    """Check whether `ts` is in any given year or range, extending each end by `extra_hours`.

    Ends are exclusive. Range predicates can be pushed down to Parquet scans, whereas filtering on
    `year(ts)` would require a full scan.
    """
    predicates = [
        f"{ts} >= TIMESTAMP_NTZ '{start.isoformat()}'"
        f" AND {ts} < TIMESTAMP_NTZ '{end.isoformat()}' + INTERVAL {extra_hours} HOURS"
        for start, end in map(TimeRange.of, periods)
    ]
    return F.expr(" OR ".join(predicates))


def hour_start(ts: str = "ts") -> Column:
    """Truncate a timestamp to the hour."""
    return F.window(ts, "1 hour")["start"]


def add_hours(ts: Column, hours: int) -> Column:
    """Add wall-clock hours to a timestamp."""
    return ts + F.expr(f"INTERVAL {hours} HOURS")


def hours_between(start: Column, end: Column) -> Column:
    """Return the wall-clock hours from `start` to `end`, rounded down."""
    return F.floor((end - start).cast("long") / 3600)


def date_of(ts: str = "ts") -> Column:
    """Cast a timestamp to a date."""
    return F.col(ts).cast("date")


def month_start(ts: str = "ts") -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(ts), "month")


def label_period(ts: str = "ts", day_hours: tuple[int, int] = DAY_HOURS) -> Column:
    """Label a timestamp as 'day' or 'night' based on its hour."""
    return F.when(F.hour(ts).between(*day_hours), "day").otherwise("night")


def calendar_parts(ts: str = "ts") -> dict[str, Column]:
    """Return the calendar fields that reports group by."""
    return {
        "date": date_of(ts),
        "hour": F.hour(ts),
        "month": F.month(ts),
        "month_name": F.date_format(date_of(ts), "MMMM"),
        "period": label_period(ts),
    }
