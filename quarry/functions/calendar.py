"""Calendar keys used by every weekly roll-up.

The week of the year starts on Sunday and 1 January always lies in week 1, so a year has weeks
1 to 54 (2000-12-31 is week 54). This is not the ISO week (``weekofyear``), which starts on Monday
and can put early January into the previous year's last week; the two disagree on about 40% of days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of_year(date: str | Column) -> Column:
    """Sunday-based week number, 1 January in week 1: ``(doy + dow(1 Jan) - 2) div 7 + 1``."""
    d = _col(date)
    offset = F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - F.lit(2)
    return (F.floor(offset / F.lit(7)) + F.lit(1)).cast("int")


def year_week(date: str | Column) -> Column:
    """``year * 100 + week_of_year`` as an int, e.g. 2016-04-16 -> 201616."""
    d = _col(date)
    return (F.year(d) * F.lit(100) + week_of_year(d)).cast("int")


def with_week_keys(df, date_col: str = "date", ww: str = "ww", yyyyww: str = "yyyyww"):
    """Add ``ww`` and ``yyyyww`` columns computed from ``date_col``."""
    return df.withColumns({ww: week_of_year(date_col), yyyyww: year_week(date_col)})
