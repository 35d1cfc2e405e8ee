"""The membership rule applied to one daily snapshot row.

A snapshot row is a membership that day when its registration date is later than its withdrawal
date (never withdrew, or rejoined afterwards) or the day is the withdrawal day itself. Unknown
comparisons (null or unparseable dates) count as false, so a withdrawal booked for a future day
is not a membership until that day, and a SQL-null withdrawal never is. This is not the interval
test ``register <= day <= withdraw``: each snapshot holds what was known on its own day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import col


def is_member(day: str | Column, register: str | Column, withdraw: str | Column) -> Column:
    """``register > withdraw OR day = withdraw`` with unknown read as false."""
    d, r, w = col(day), col(register), col(withdraw)
    return F.coalesce((r > w) | (d == w), F.lit(False))


def status_label(day: str | Column, register: str | Column, withdraw: str | Column) -> Column:
    """``gold`` for a membership day, ``free`` otherwise."""
    return F.when(is_member(day, register, withdraw), F.lit("gold")).otherwise(F.lit("free"))
