"""Lenient parsing of date text by one fixed format list.

Formats are tried in order and the first success wins: yyyy-MM-dd;
yyyy-MM-dd HH:mm:ss; yyyy-MM-ddTHH:mm:ssZ (Z read as UTC, kept as wall time);
MM/dd/yyyy; dd/MM/yyyy; MM.dd.yyyy; dd.MM.yyyy. Month-first wins when both readings
are valid. The result is a ``timestamp_ntz`` built from the digits, so it does not
depend on the session time zone. Impossible dates, empty text, bare numbers and
words give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.patterns import strip

# Accepted layouts, written with 9 for a digit.
DATE_LAYOUTS = ("9999-99-99", "9999-99-99 99:99:99", "9999-99-99T99:99:99Z", "99/99/9999", "99.99.9999")
_YEAR_FIRST = DATE_LAYOUTS[:3]
_WITH_TIME = DATE_LAYOUTS[1:3]
_YEAR_LAST = DATE_LAYOUTS[3:]


def parse_date_text(col: Column) -> Column:
    """Parse date text into ``timestamp_ntz``; values that fit no format give null.

    The layout is read from the value's shape (every digit translated to 9) and, as the
    shape fixes where the numbers stand, the numbers are read by position. No regular
    expression runs per row, and the expression stays small enough for generated code to
    be compiled. Impossible dates are rejected by ``try_make_timestamp_ntz``. For the
    day/month layouts the month-first reading is tried before the day-first one.
    """
    s = strip(col.cast("string"))
    shape = F.translate(s, "0123456789", "9999999999")
    year_first = shape.isin(*_YEAR_FIRST)
    year_last = shape.isin(*_YEAR_LAST)
    timed = shape.isin(*_WITH_TIME)

    def at(pos: int, width: int) -> Column:
        return F.substring(s, pos, width).try_cast("int")

    year = F.when(year_first, at(1, 4)).when(year_last, at(7, 4))
    first = F.when(year_first, at(6, 2)).when(year_last, at(1, 2))
    second = F.when(year_first, at(9, 2)).when(year_last, at(4, 2))
    hour = F.when(timed, at(12, 2)).otherwise(F.lit(0))
    minute = F.when(timed, at(15, 2)).otherwise(F.lit(0))
    sec = F.when(timed, at(18, 2)).otherwise(F.lit(0)).cast("decimal(16,6)")
    month_first = F.try_make_timestamp_ntz(year, first, second, hour, minute, sec)
    day_first = F.when(year_last, F.try_make_timestamp_ntz(year, second, first, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")))
    return F.coalesce(month_first, day_first)


def as_timestamp(col: Column, data_type) -> Column:
    """A datetime view of a column: native timestamps as ``timestamp_ntz``, text parsed."""
    from pyspark.sql import types as T

    if isinstance(data_type, T.TimestampNTZType):
        return col
    if isinstance(data_type, (T.TimestampType, T.DateType)):
        return col.cast("timestamp_ntz")
    return parse_date_text(col)
