"""Declared schemas of the five daily tables and partition-bounded scans over them.

Each table carries ``dt`` (the business day a row describes) and ``ingest_date`` (the day it was
delivered). Production tables are laid out as Parquet partitioned by ``ingest_date``, so a
window on that column prunes whole directories; when it is an ordinary column the same filter is
pushed into the Parquet reader and skips row groups by their statistics.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COL = "ingest_date"

MEMBER_STATUS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("register_dt", T.StringType()),
        T.StructField("withdraw_dt", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
PURCHASES = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("purchase_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("payment_amount", T.LongType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
SEGMENTS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_cluster", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
ACTIONS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("action_count", T.LongType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)
SPEND = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("spend", T.LongType()),
        T.StructField("spend_coin", T.LongType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "member_status_daily": MEMBER_STATUS,
    "purchase_daily": PURCHASES,
    "segment_daily": SEGMENTS,
    "action_daily": ACTIONS,
    "spend_daily": SPEND,
}
TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    """Location of one table below ``data_dir``: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _as_date(value: str | _dt.date | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def scan_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table whole. With ``declared`` the declared schema is enforced at read time."""
    reader = spark.read
    if declared:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def in_window(
    df: DataFrame,
    start: str | _dt.date | Column | None = None,
    end: str | _dt.date | Column | None = None,
    column: str = PARTITION_COL,
) -> DataFrame:
    """Keep rows whose ``column`` lies in the half-open range ``[start, end)``.

    Either bound may be omitted. String bounds are read as dates.
    """
    c = F.col(column)
    if start is not None:
        df = df.where(c >= _as_date(start))
    if end is not None:
        df = df.where(c < _as_date(end))
    return df


def scan_partition_range(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: str | _dt.date | None = None,
    end: str | _dt.date | None = None,
) -> DataFrame:
    """Read the rows delivered in ``[start, end)`` and drop the delivery column."""
    return in_window(scan_table(spark, data_dir, name), start, end).drop(PARTITION_COL)


def scan_until_now(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: str | _dt.date,
    as_of: str | _dt.date | None = None,
) -> DataFrame:
    """Read everything delivered from ``start`` on, today included, or until ``as_of``, exclusive."""
    return in_window(scan_table(spark, data_dir, name), start, as_of).drop(PARTITION_COL)
