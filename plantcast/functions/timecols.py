"""Zone-free time expressions.

``date_trunc`` turns a zone-less time into a zoned one, so truncation to the second is
built from the time's parts, which keeps the value a ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_second(col: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` truncated to the whole second."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(
        years=F.year(c),
        months=F.month(c),
        days=F.dayofmonth(c),
        hours=F.hour(c),
        mins=F.minute(c),
        secs=F.second(c),
    )


def month_label(col: Column | str) -> Column:
    """'YYYY-MM' of a date or time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def months_between(start: dt.date, end: dt.date) -> list[str]:
    """The 'YYYY-MM' labels of every month with a day from ``start`` to ``end``."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in months]


def weekday_monday_zero(col: Column | str) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c)


def truncate_to_hour(col: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` truncated to the whole hour."""
    c = F.col(col) if isinstance(col, str) else col
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        years=F.year(c), months=F.month(c), days=F.dayofmonth(c), hours=F.hour(c), mins=zero, secs=zero
    )
