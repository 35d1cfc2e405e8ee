"""Small hand-made tables written as Parquet folders for tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from memberlens.sources.tables import SCHEMAS, table_path


def d(text: str) -> dt.date:
    """``MM-DD`` in 2018, or a full ``YYYY-MM-DD``."""
    return dt.date.fromisoformat(text if len(text) == 10 else f"2018-{text}")


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table's rows (without ``ingest_date``, which is set to ``dt``) under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        data = [tuple(r) + (r[0],) if len(r) == len(schema) - 1 else tuple(r) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder


# The hand-worked example: sparse snapshots of four accounts in spring 2018.
EXAMPLE = {
    "member_status_daily": [
        (d("03-31"), 1, "2018-03-29", "NULL"),
        (d("04-01"), 1, "2018-03-29", "NULL"),
        (d("04-01"), 1, "2018-03-29", "NULL"),
        (d("04-02"), 1, "2018-03-29", "NULL"),
        (d("04-01"), 2, "2018-04-01", "NULL"),
        (d("04-02"), 2, "2018-04-01", "2018-04-02"),
        (d("04-03"), 2, "2018-04-01", "2018-04-02"),
        (d("04-02"), 3, "2018-04-02", "2018-03-10"),
        (d("05-01"), 3, "2018-04-02", "2018-03-10"),
        (d("04-02"), 4, "2018-04-01", None),
    ],
    "purchase_daily": [
        (d("04-02"), 1, 1, 11, 500, "2018-04-01"),
        (d("04-02"), 1, 2, 12, 0, "2018-03-26"),
        (d("04-02"), 3, 3, 13, 200, "2018-03-03"),
        (d("04-03"), 2, 4, 14, 100, "2018-02-02"),
        (d("04-02"), 4, 5, 15, 50, "2018-04-05"),
    ],
    "segment_daily": [
        (d("03-31"), 1, "4_HEAVY"),
        (d("04-01"), 1, "4_HEAVY"),
        (d("04-02"), 1, "2_MIDDLE"),
        (d("04-01"), 2, "1_LIGHT"),
        (d("04-02"), 3, "9_UNKNOWN"),
        (d("05-01"), 3, "9_UNKNOWN"),
    ],
    "action_daily": [
        (d("04-02"), 1, "view", 2),
        (d("04-02"), 1, "view", 1),
        (d("04-02"), 1, "click", 4),
        (d("04-02"), 4, "view", 5),
    ],
    "spend_daily": [
        (d("04-02"), 1, 10, 1),
        (d("04-02"), 1, 20, 2),
    ],
}
