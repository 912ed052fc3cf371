"""Calendar expressions on wall-clock timestamps.

All are built-in column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_week(ts) -> Column:
    """Week of the year where weeks start on Sunday and 1 January is always week 1.

    2019-01-05 (a Saturday) is week 1, 2019-01-06 week 2 and 2019-12-31 week 53.
    Unlike ``weekofyear`` (ISO weeks) a date never belongs to a week of another year.
    """
    d = F.to_date(_col(ts))
    return ((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7).cast("int") + 1


def month_diff(start, end) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Feb is 1)."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)


def day_diff(start, end) -> Column:
    """Midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_key(ts) -> Column:
    """``yyyyMM`` text of the timestamp's month, e.g. ``201901``."""
    return F.date_format(_col(ts), "yyyyMM")


def us_date_text(ts) -> Column:
    """``MM/dd/yyyy`` text of the timestamp's date."""
    return F.date_format(_col(ts), "MM/dd/yyyy")


def year_start(year: int) -> dt.datetime:
    return dt.datetime(year, 1, 1)


def in_years(ts, first_year: int, last_year: int | None = None) -> Column:
    """``ts`` lies in calendar years ``first_year`` to ``last_year``.

    Written as a range so that the predicate reaches the Parquet scan
    (``year(ts) = y`` would not be pushed down).
    """
    last_year = first_year if last_year is None else last_year
    c = _col(ts)
    return (c >= F.lit(year_start(first_year)).cast("timestamp_ntz")) & (
        c < F.lit(year_start(last_year + 1)).cast("timestamp_ntz"))


def before_date(ts, day: dt.date) -> Column:
    """``ts`` is earlier than midnight starting ``day``."""
    return _col(ts) < F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), _col(ts))


def epoch_day(ts) -> Column:
    """Days from 1970-01-01 to the timestamp's date."""
    return F.datediff(F.to_date(_col(ts)), F.lit(EPOCH.date()))


def month_index(ts) -> Column:
    """Months since January of year 0; consecutive calendar months differ by 1."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def next_month(day: dt.date) -> dt.date:
    """First day of the month after ``day``'s."""
    return dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def in_months(ts, months: list[dt.date]) -> Column:
    """``ts`` lies in one of ``months`` (their first days).

    Written as one range for each run of months, so that the predicate reaches the Parquet scan.
    """
    runs: list[list[dt.date]] = []
    for month in sorted(set(months)):
        if runs and runs[-1][1] == month:
            runs[-1][1] = next_month(month)
        else:
            runs.append([month, next_month(month)])
    found = F.lit(False)
    for first, end in runs:
        found = found | (~before_date(ts, first) & before_date(ts, end))
    return found
