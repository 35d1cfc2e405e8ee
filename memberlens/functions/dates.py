"""Date parsing and calendar helpers shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that marks "no withdrawal" in the status feed, and the date that replaces it so that
# an open membership compares as "registered after withdrawal".
OPEN_MARKER = "NULL"
OPEN_SENTINEL = "2000-04-01"

_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: str | Column) -> Column:
    """A ``YYYY-MM-DD`` text naming a real calendar day as a date; anything else is null.

    Spark's plain date cast also accepts ``2018-04`` or trailing times, so the shape is checked
    first; the cast then rejects impossible days such as ``2018-02-30``. ``try_cast`` is about
    three times cheaper per row than a pattern-based parse.
    """
    c = col(c)
    return F.when(c.rlike(_YMD), c.try_cast("date"))


def is_valid_ymd(c: str | Column) -> Column:
    """True when ``c`` is a valid ``YYYY-MM-DD`` calendar day, false otherwise (also for null)."""
    return F.coalesce(parse_ymd(c).isNotNull(), F.lit(False))


def parse_withdrawal(c: str | Column, marker: str = OPEN_MARKER, sentinel: str = OPEN_SENTINEL) -> Column:
    """Withdrawal text as a date, with the open-membership marker replaced by ``sentinel``."""
    c = col(c)
    return F.when(c == F.lit(marker), F.lit(sentinel).cast("date")).otherwise(parse_ymd(c))


def month_start(c: str | Column) -> Column:
    """First day of the month as a date (``trunc`` keeps the date type)."""
    return F.trunc(col(c), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(F.next_day(col(c), "Mon"), 7)


def diff_days(a: str | Column, b: str | Column) -> Column:
    """Signed days ``a - b`` as a 64-bit integer."""
    return F.datediff(col(a), col(b)).cast("long")


def is_first_of_month(c: str | Column) -> Column:
    return F.dayofmonth(col(c)) == 1
