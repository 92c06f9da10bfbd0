"""Zone-independent date helpers.

Spark renders and truncates timestamps in the session time zone. Posts are
reported in UTC whatever the session zone is, so these helpers work from the
instant's epoch microseconds instead of the session's wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sqltext import quoted
from .text import ColumnOrName, _col

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_SECOND = 1_000_000


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def utc_day(col: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp; null stays null."""
    us = _micros(_col(col))
    day_number = (us - F.pmod(us, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(day_number.cast("int"))


def utc_hour(col: ColumnOrName) -> Column:
    """The UTC hour of day, 0 to 23, of a timestamp; null stays null."""
    us = _micros(_col(col))
    return F.floor(F.pmod(us, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def format_date_utc(col: ColumnOrName) -> Column:
    """Render an instant like 'Wed May 03 09:05:07 UTC 2017'.

    English weekday and month abbreviations, two-digit day, time to the
    second in UTC, the literal 'UTC' and the year. Null stays null.
    """
    if isinstance(col, str):
        return F.expr(_format_date_utc_sql(quoted(col)))
    c = _col(col)
    us = _micros(c)
    day = utc_day(c)
    second_of_day = F.floor(F.pmod(us, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_SECOND)).cast("int")

    def two_digits(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two_digits(F.floor(second_of_day / 3600)),
        two_digits(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)),
        two_digits(F.pmod(second_of_day, F.lit(60))),
    )
    return F.when(
        c.isNotNull(),
        F.concat(
            F.date_format(day, "EEE MMM dd"),
            F.lit(" "),
            clock,
            F.lit(" UTC "),
            F.date_format(day, "yyyy"),
        ),
    )


def _format_date_utc_sql(ts: str) -> str:
    us = f"unix_micros(CAST({ts} AS TIMESTAMP))"
    day = f"date_from_unix_date(CAST(({us} - pmod({us}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY} AS INT))"
    second = f"CAST(pmod({us}, {_MICROS_PER_DAY}) DIV {_MICROS_PER_SECOND} AS INT)"
    clock = (
        f"concat_ws(':', lpad(CAST({second} DIV 3600 AS STRING), 2, '0'), "
        f"lpad(CAST(pmod({second}, 3600) DIV 60 AS STRING), 2, '0'), "
        f"lpad(CAST(pmod({second}, 60) AS STRING), 2, '0'))"
    )
    return (
        f"CASE WHEN {ts} IS NOT NULL THEN concat(date_format({day}, 'EEE MMM dd'), ' ', {clock}, ' UTC ', "
        f"date_format({day}, 'yyyy')) END"
    )


def seconds_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """(later - earlier) in seconds, as a double with microsecond precision."""
    return (_micros(_col(later)) - _micros(_col(earlier))) / F.lit(float(_MICROS_PER_SECOND))
