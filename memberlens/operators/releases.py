"""Purchase timing relative to the item's release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import diff_days, month_start, parse_ymd
from ..functions.labels import release_bucket


def release_age(purchases: DataFrame, release_col: str = "release_date") -> DataFrame:
    """Add ``diff_release`` (signed days since release) and ``release`` (same-month flag).

    ``release`` goes by calendar month: a pre-order in the release month is ``new_release``,
    a purchase one day after a month-end release is ``after_release``, and an unknown release
    date gives ``after_release``.
    """
    rd = parse_ymd(release_col)
    return purchases.withColumn("diff_release", diff_days("dt", rd)).withColumn(
        "release",
        F.when(month_start("dt") == month_start(rd), F.lit("new_release")).otherwise(F.lit("after_release")),
    )


def bucket_release_age(df: DataFrame, age_col: str = "diff_release", out: str = "relese_period") -> DataFrame:
    """Add the release-age bucket: ``in_7days``, ``in_30days``, ``in_60days``, ``over_60days``, ``else``."""
    return df.withColumn(out, release_bucket(age_col))


def purchase_release_buckets(purchases: DataFrame) -> DataFrame:
    """Each purchase row with release age, same-month flag and age bucket; repeats kept."""
    return bucket_release_age(release_age(purchases)).select(
        "purchase_id", "dt", "item_id", "diff_release", "release", "relese_period"
    )
