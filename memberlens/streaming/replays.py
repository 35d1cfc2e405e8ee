"""The streaming jobs over a folder of stored tables: deliveries are replayed as they once arrived.

Each step lands the files of a few delivery days and lets the stream take them in, then goes on
with the next days. This is how a stream catches up on history, and on any storage it keeps the order
in which rows were delivered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources import io
from ..sources.tables import scan_table
from . import jobs

DAYS_PER_STEP = 8
#: Files that one micro-batch may take: all those of a step.
ALL_FILES = 1_000_000


def replay(spark: SparkSession, data_dir: str, tables: list[str], run: Callable[..., object], days_per_step: int = DAYS_PER_STEP) -> None:
    """Land the deliveries of ``tables`` in order, and call ``run`` with the landing folders after each step.

    Each table is read and laid out by delivery day once; a step then moves the folders of its days to
    the landing folder. An empty table has no delivery days; ``run`` is then called once, over empty folders.
    """
    top = job_dir(spark, "deliveries")
    stored, folders = ([io.join_path(top, kind, table) for table in tables] for kind in ("stored", "landed"))
    days = set()
    for table, folder in zip(tables, stored):
        df = scan_table(spark, data_dir, table)
        days.update(io.delivery_days(df))
        io.append_partitions(df.hint("rebalance", F.col("ingest_date")), folder, "ingest_date")
    days = sorted(days)
    for at in range(0, max(len(days), 1), days_per_step):
        for source, folder in zip(stored, folders):
            io.move_partitions(spark, source, folder, "ingest_date", days[at : at + days_per_step])
        run(*folders)


def streaming_member_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member-day table as a stream of status deliveries leaves it."""
    out = job_dir(spark, "stream-member-days")
    replay(spark, data_dir, ["member_status_daily"], lambda status: jobs.stream_member_days(spark, status, out, ALL_FILES))
    return jobs.read_member_days(spark, out)


def streaming_members_by_registration_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The membership stock as a stream of status deliveries leaves it."""
    out = job_dir(spark, "stream-stock")
    replay(spark, data_dir, ["member_status_daily"], lambda status: jobs.stream_members_by_registration_day(spark, status, out, ALL_FILES))
    return jobs.read_members_by_registration_day(spark, out)


def streaming_purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase once, as first delivered."""
    out = job_dir(spark, "stream-purchases")
    replay(spark, data_dir, ["purchase_daily"], lambda purchases: jobs.stream_purchase_dedup(spark, purchases, out, ALL_FILES))
    return jobs.read_purchase_dedup(spark, out)


def streaming_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and active accounts per day and type, as a stream of action deliveries leaves them."""
    out = job_dir(spark, "stream-actions")
    replay(spark, data_dir, ["action_daily"], lambda actions: jobs.stream_action_totals(spark, actions, out, ALL_FILES))
    return jobs.read_action_totals(spark, out)


def streaming_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and delays per delivery day of the action table."""
    out = job_dir(spark, "stream-monitor")
    replay(spark, data_dir, ["action_daily"], lambda actions: jobs.stream_delivery_monitor(spark, actions, out, ALL_FILES))
    return jobs.read_delivery_monitor(spark, out)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member and other pay-per-use revenue per day, from the purchase and status streams."""
    out = job_dir(spark, "stream-revenue")
    run = lambda purchases, status: jobs.stream_daily_revenue(spark, purchases, status, out, ALL_FILES)
    replay(spark, data_dir, ["purchase_daily", "member_status_daily"], run)
    return jobs.read_daily_revenue(spark, out)


def streaming_dormancy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for members without a login for two weeks, from the login and status streams."""
    out = job_dir(spark, "stream-dormancy")
    run = lambda segments, status: jobs.stream_dormancy_alerts(spark, segments, status, out, ALL_FILES)
    replay(spark, data_dir, ["segment_daily", "member_status_daily"], run)
    return jobs.read_dormancy_alerts(spark, out)
