"""Date parsing and calendar expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def to_date_value(value) -> _dt.date:
    """Accept a date or ISO text."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def lit_date(value) -> Column:
    return F.lit(to_date_value(value))


def iso_date_or_null(col: Column) -> Column:
    """Text exactly of the form yyyy-MM-dd that names a real date, else NULL."""
    return F.when(col.rlike(_ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def days_between(end: Column, start: Column) -> Column:
    """end - start in days (Spark's datediff takes the end first)."""
    return F.datediff(end, start)


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def week_start(col: Column) -> Column:
    """Monday of the week holding ``col``."""
    return F.date_trunc("week", col).cast("date")


def month_ends(start, end) -> list:
    """Python list of month-end dates from ``start``'s month to ``end``'s month."""
    s, e = to_date_value(start), to_date_value(end)
    out = []
    y, m = s.year, s.month
    while (y, m) <= (e.year, e.month):
        nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - _dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def add_months(value, n: int) -> _dt.date:
    """Calendar month shift, clamped to the month's last day."""
    d = to_date_value(value)
    total = d.year * 12 + d.month - 1 + n
    y, m = divmod(total, 12)
    m += 1
    last = (_dt.date(y + (m == 12), m % 12 + 1, 1) - _dt.timedelta(days=1)).day
    return _dt.date(y, m, min(d.day, last))
