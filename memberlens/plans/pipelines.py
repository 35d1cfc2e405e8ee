"""Batch pipelines that write tables: ingestion with quarantine, incremental maintenance of the
member-day table, the current-state and history tables, report refresh and report backfill.

Every job takes its output folder as an argument and keeps a progress log beside its output,
so a rerun after a stop skips finished delivery days or reports. Each unit's write is
idempotent (partition overwrite, anti-join before append, or a merge that is a semilattice),
so the unit that was in flight when a job stopped can simply run again.
"""

from __future__ import annotations

import datetime as _dt
import inspect
import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_start
from ..operators import history, ingest, membership, revenue
from ..session import job_dir, shared_dir
from ..sources import io
from ..sources.tables import TABLES, scan_table
from . import reports

# Output column order of the cleaned tables.
CLEAN_COLUMNS = {
    "member_status_daily": ["dt", "user_id", "register_dt", "withdraw_dt", "is_open", "ingest_date"],
    "segment_daily": ["dt", "user_id", "user_cluster", "label_known", "ingest_date"],
    "action_daily": ["dt", "user_id", "action_type", "action_count", "ingest_date"],
    "spend_daily": ["dt", "user_id", "spend", "spend_coin", "ingest_date"],
}
DAYS_PER_LOAD = 31
PURCHASE_COLUMNS = ["purchase_id", "dt", "user_id", "item_id", "payment_amount", "release_dt", "release_date_ok", "ingest_date"]
MEMBER_DAY_COLUMNS = ["dt", "month_dt", "user_id", "register_dt", "withdraw_dt"]


def _pending(spark: SparkSession, source: DataFrame, log: str, days: Iterable[_dt.date] | None) -> list[_dt.date]:
    if days is not None:
        return sorted(days)
    done = io.finished_units(spark, log)
    return [d for d in io.delivery_days(source) if d.isoformat() not in done]


def _batches(days: list[_dt.date], size: int) -> list[list[_dt.date]]:
    return [days[i : i + size] for i in range(0, len(days), size)]


# Ingestion


def ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    days: Iterable[_dt.date] | None = None,
) -> str:
    """Validate pending delivery days of ``table`` and write clean rows and quarantine.

    Both outputs are partitioned by ``ingest_date``; rerunning a delivery day (pass ``days``)
    replaces that day alone, also where it has no rows left. Days are logged in steps, each
    after its write commits; a stopped run resumes with the unlogged days.
    """
    source = scan_table(spark, data_dir, table)
    clean_path, bad_path, log = (io.join_path(out_dir, p) for p in ("clean", "quarantine", "_progress"))
    pending = _pending(spark, source, log, days)
    for step in _batches(pending, DAYS_PER_LOAD):
        clean, bad = ingest.RULES[table](source.where(F.col("ingest_date").isin(step)))
        io.replace_partitions(clean, clean_path, "ingest_date", step)
        io.replace_partitions(bad, bad_path, "ingest_date", step)
        io.record_finished(spark, log, [d.isoformat() for d in step])
    return clean_path


def read_clean(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A cleaned table in its output column order."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS[table])


def _ingest_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        out = job_dir(spark, f"ingest-{table}")
        return read_clean(spark, ingest_deliveries(spark, data_dir, table, out), table)

    job.__name__ = f"ingest_{table}"
    job.__doc__ = f"Validate and load every delivery of {table} into a fresh folder; return the clean rows."
    return job


ingest_member_status = _ingest_job("member_status_daily")
ingest_segments = _ingest_job("segment_daily")
ingest_actions = _ingest_job("action_daily")
ingest_spend = _ingest_job("spend_daily")

PURCHASE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("payment_amount", T.LongType()),
        T.StructField("release_dt", T.DateType()),
        T.StructField("release_date_ok", T.BooleanType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("dt", T.DateType()),
    ]
)


def merge_purchases(spark: SparkSession, data_dir: str, out_dir: str, days: Iterable[_dt.date] | None = None) -> str:
    """Upsert pending purchase deliveries into a table keyed by ``purchase_id``.

    The table is partitioned by purchase day; copies share the day, so a merge rewrites only
    the day partitions its batch touches, keeping the earliest delivery of every id. The
    merged rows are checkpointed to the shared folder before the overwrite, so the write does
    not read the partitions it replaces. Merging a delivery twice changes nothing.
    """
    source = scan_table(spark, data_dir, "purchase_daily")
    table, bad_path, log = (io.join_path(out_dir, p) for p in ("purchases", "quarantine", "_progress"))
    pending = _pending(spark, source, log, days)
    if pending:
        shared_dir(spark)
        clean, bad = ingest.purchase_rules(source.where(F.col("ingest_date").isin(pending)))
        io.write_partitions(bad, bad_path, "ingest_date")
        batch = ingest.earliest_copy(clean)
        existing = io.read_or_empty(spark, table, PURCHASE_TABLE_SCHEMA)
        touched = batch.select("dt").distinct()
        merged = ingest.earliest_copy(
            existing.join(touched, "dt", "left_semi").select(*PURCHASE_COLUMNS).unionByName(batch.select(*PURCHASE_COLUMNS))
        ).checkpoint()
        io.write_partitions(merged, table, "dt")
        io.record_finished(spark, log, [d.isoformat() for d in pending])
    return table


def ingest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every purchase delivery into a fresh purchase table; return it, one row per id."""
    table = merge_purchases(spark, data_dir, job_dir(spark, "ingest-purchases"))
    return spark.read.schema(PURCHASE_TABLE_SCHEMA).parquet(table).select(*PURCHASE_COLUMNS)


# Incremental member-day table

MEMBER_DAY_SCHEMA = T.StructType(
    [
        T.StructField("month_dt", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("register_dt", T.DateType()),
        T.StructField("withdraw_dt", T.DateType()),
        T.StructField("dt", T.DateType()),
    ]
)


#: Late rows of one step that are sent to every task to look up their copies, instead of shuffling the stored days.
LATE_ROWS_SENT = 500_000


def update_member_days(spark: SparkSession, deliveries: DataFrame, table: str) -> list[_dt.date]:
    """Append member rows of ``deliveries`` that the member-day table does not hold yet; returns the days they describe.

    Late rows touch many stored days, most of them with a few rows. Of those days only the stored copies of late
    rows take part; the few days with many late rows take part whole. New and stored rows then meet in one
    aggregate, which keeps the groups without a stored row. Adding a delivery twice changes nothing.
    """
    keys = membership.STATUS_KEYS
    new = membership.member_rows(deliveries)
    arrived = {r.dt: r["count"] for r in new.groupBy("dt").count().collect()}  # calendar days
    few, many, sent = [], [], 0
    for day in sorted((d for d in arrived if io.exists(spark, f"{table}/dt={d}")), key=arrived.get):
        sent += arrived[day]
        (few if sent <= LATE_ROWS_SENT else many).append(day)
    rows = new.select(*keys, F.lit(False).alias("stored"))
    if few or many:
        stored = spark.read.schema(MEMBER_DAY_SCHEMA).parquet(table).select(*keys)
        late = new.where(F.col("dt").isin(few))
        same = [stored[k].eqNullSafe(late[k]) for k in keys]
        copies = stored.where(F.col("dt").isin(few)).join(F.broadcast(late), same, "left_semi")
        rows = rows.union(copies.union(stored.where(F.col("dt").isin(many))).withColumn("stored", F.lit(True)))
    fresh = rows.groupBy(*keys).agg(F.max("stored").alias("stored")).where(~F.col("stored"))
    fresh = fresh.withColumn("month_dt", month_start("dt")).select(*MEMBER_DAY_COLUMNS)
    io.append_partitions(fresh.hint("rebalance", F.col("dt")), table, "dt")
    return sorted(arrived)


def maintain_member_days(
    spark: SparkSession, data_dir: str, out_dir: str, days_per_step: int = 1, max_steps: int | None = None
) -> str:
    """Bring the member-day table up to date, one step of delivery days at a time.

    Steps run in ascending delivery order and each is logged after its append. A step that ran
    but was not logged is repeated harmlessly by the anti-join. ``max_steps`` stops early, as a
    scheduler's time budget would.
    """
    source = scan_table(spark, data_dir, "member_status_daily")
    table, log = io.join_path(out_dir, "member_days"), io.join_path(out_dir, "_progress")
    for i, step in enumerate(_batches(_pending(spark, source, log, None), days_per_step)):
        if max_steps is not None and i >= max_steps:
            break
        update_member_days(spark, source.where(F.col("ingest_date").isin(step)), table)
        io.record_finished(spark, log, [d.isoformat() for d in step])
    return table


def member_days_incremental(spark: SparkSession, data_dir: str, days_per_step: int = 7) -> DataFrame:
    """Build the member-day table incrementally in a fresh folder and return it."""
    table = maintain_member_days(spark, data_dir, job_dir(spark, "member-days"), days_per_step)
    return spark.read.schema(MEMBER_DAY_SCHEMA).parquet(table).select(*MEMBER_DAY_COLUMNS)


# Current state per account

STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("last_dt", T.DateType()),
        T.StructField("register_dt", T.DateType()),
        T.StructField("withdraw_dt", T.DateType()),
        T.StructField("is_member", T.BooleanType()),
    ]
)


def _latest_version(spark: SparkSession, log: str) -> int:
    """Number of the version written last; 0 before the first."""
    return max(map(int, io.finished_units(spark, log)), default=0)


def _version_path(out_dir: str, name: str, version: int) -> str:
    return io.join_path(out_dir, name, f"{version:08d}")


def maintain_member_state(spark: SparkSession, data_dir: str, out_dir: str, days_per_step: int = 1) -> str:
    """Merge delivery days into the per-account state table; returns the current version.

    Each step writes a new numbered version and logs it before its delivery days; a restart
    continues from the version written last, whatever days it holds. Because the merge is
    idempotent and order-independent, replaying a day leaves the state unchanged.
    """
    source = scan_table(spark, data_dir, "member_status_daily")
    log, versions = io.join_path(out_dir, "_progress"), io.join_path(out_dir, "_versions")
    current = _latest_version(spark, versions)
    for step in _batches(_pending(spark, source, log, None), days_per_step):
        state = io.read_or_empty(spark, _version_path(out_dir, "state", current), STATE_SCHEMA) if current else None
        update = history.day_state(source.where(F.col("ingest_date").isin(step)))
        merged = update if state is None else history.merge_state(state, update)
        current += 1
        merged.write.mode("overwrite").parquet(_version_path(out_dir, "state", current))
        io.record_finished(spark, versions, str(current))
        io.record_finished(spark, log, [d.isoformat() for d in step])
    return _version_path(out_dir, "state", current) if current else ""


def member_state_upsert(spark: SparkSession, data_dir: str, days_per_step: int = 7) -> DataFrame:
    """Build the per-account current state by merging deliveries; return the final state."""
    path = maintain_member_state(spark, data_dir, job_dir(spark, "member-state"), days_per_step)
    return spark.read.schema(STATE_SCHEMA).parquet(path)


# Version history

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("register_dt", T.StringType()),
        T.StructField("withdraw_dt", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


def maintain_history(spark: SparkSession, data_dir: str, out_dir: str, days_per_step: int = 1) -> str:
    """Merge delivery days into the version history; returns the current version's folder.

    A merge unions the day's one-day ranges with the stored versions and coalesces adjacent
    ranges, which closes versions that end and extends those that continue.
    """
    source = scan_table(spark, data_dir, "member_status_daily")
    log, versions = io.join_path(out_dir, "_progress"), io.join_path(out_dir, "_versions")
    current = _latest_version(spark, versions)
    for step in _batches(_pending(spark, source, log, None), days_per_step):
        previous = (
            io.read_or_empty(spark, _version_path(out_dir, "history", current), HISTORY_SCHEMA)
            if current
            else spark.createDataFrame([], HISTORY_SCHEMA)
        )
        merged = history.merge_history(previous, source.where(F.col("ingest_date").isin(step)))
        current += 1
        merged.write.mode("overwrite").parquet(_version_path(out_dir, "history", current))
        io.record_finished(spark, versions, str(current))
        io.record_finished(spark, log, [d.isoformat() for d in step])
    return _version_path(out_dir, "history", current) if current else ""


def membership_history_scd2(spark: SparkSession, data_dir: str, days_per_step: int = 7) -> DataFrame:
    """Build the version history by merging deliveries; flag versions reaching the last day."""
    path = maintain_history(spark, data_dir, job_dir(spark, "history"), days_per_step)
    last_day = scan_table(spark, data_dir, "member_status_daily").agg(F.max("dt")).scalar()
    return history.with_current_flag(spark.read.schema(HISTORY_SCHEMA).parquet(path), last_day).select(
        "user_id", "register_dt", "withdraw_dt", "valid_from", "valid_to", "is_current"
    )


# Change events

LAST_SNAPSHOTS = "user_id long, dt date, register_dt string, withdraw_dt string"
EVENT_UPDATES = "user_id long, dt date, register_dt string, withdraw_dt string, change string, version int"


def publish_change_events(
    spark: SparkSession, data_dir: str, out_dir: str, days_per_step: int = 1, max_steps: int | None = None
) -> DataFrame:
    """Publish the membership changes that each pending delivery day shows; returns the events that stand.

    A step adds one version to the updates, with the events of every user's day that it changes.
    These replace the events of the same user and day in earlier versions, so a late snapshot
    corrects its own day and the next one. A version counts once it is logged together with its
    delivery days: a stopped run writes it anew, and no event is lost or repeated.
    """
    source = scan_table(spark, data_dir, "member_status_daily")
    updates, log = io.join_path(out_dir, "updates"), io.join_path(out_dir, "_progress")
    done = io.finished_units(spark, log)
    loaded = [_dt.date.fromisoformat(unit) for unit in done if not unit.startswith("version")]
    version = len(done) - len(loaded)
    for step in _batches(_pending(spark, source, log, None), days_per_step)[:max_steps]:
        latest = io.read_or_empty(spark, _version_path(out_dir, "latest", version), LAST_SNAPSHOTS)
        version += 1
        loaded += step
        arrived = source.where(F.col("ingest_date").isin(step))
        known = history.known_pairs(latest, arrived, source.where(F.col("ingest_date").isin(loaded)))
        history.change_events(known).write.mode("overwrite").parquet(f"{updates}/version={version}")
        history.last_snapshots(known).write.mode("overwrite").parquet(_version_path(out_dir, "latest", version))
        io.record_finished(spark, log, [f"version {version}", *(d.isoformat() for d in step)])
    return history.standing_events(io.read_or_empty(spark, updates, EVENT_UPDATES).where(F.col("version") <= version))


def membership_change_events(spark: SparkSession, data_dir: str, days_per_step: int = DAYS_PER_LOAD) -> DataFrame:
    """Registration and withdrawal values that appear or disappear between an account's snapshots.

    Catches up with all deliveries in a fresh folder, in steps of ``days_per_step`` delivery days.
    """
    return publish_change_events(spark, data_dir, job_dir(spark, "change-events"), days_per_step)


# Revenue kept current by signed changes

SEEN_MEMBERS = "user_id long, member_since date, billed_since date, step date, dt date"
SEEN_PURCHASES = "purchase_id long, user_id long, amount long, sold_since date, step date, dt date"
REVENUE_CHANGES = "dt date, tier string, revenue_change long, ingest_date date"
DAILY_REVENUE = "dt date, tier string, revenue long"


def publish_revenue_changes(
    spark: SparkSession, data_dir: str, out_dir: str, days_per_step: int = 1, max_steps: int | None = None
) -> tuple[str, str]:
    """Publish how each pending delivery day changes daily revenue, and apply it to the stored revenue.

    Returns the folders of the changes and of the current revenue table. What deliveries first showed (member days,
    purchases) is kept by business day, so that a step reads only the business days that it touches. All
    writes of a step replace those of a stopped run, and the step's one log entry also names the revenue version
    that it made; so a resumed run neither repeats nor loses a change.
    """
    status, purchases = (scan_table(spark, data_dir, t) for t in ("member_status_daily", "purchase_daily"))
    members_path, purchases_path, changes_path, log = (io.join_path(out_dir, p) for p in ("members", "purchases", "changes", "_progress"))
    deliveries = status.select("ingest_date").union(purchases.select("ingest_date"))
    version = len(io.finished_units(spark, log))
    for i, step in enumerate(_batches(_pending(spark, deliveries, log, None), days_per_step)):
        if i == max_steps:
            break
        arrived = F.col("ingest_date").isin(step)
        new_members = revenue.member_days_by_arrival(status.where(arrived))
        new_purchases = revenue.purchases_by_arrival(purchases.where(arrived))
        for new, path in ((new_members, members_path), (new_purchases, purchases_path)):
            new.hint("rebalance", F.col("dt")).write.mode("overwrite").partitionBy("dt").parquet(f"{path}/step={step[0]}")
        seen = lambda path, schema: spark.read.schema(schema).parquet(path)
        touched = [
            r.dt for r in seen(members_path, SEEN_MEMBERS).select("dt", "step").union(seen(purchases_path, SEEN_PURCHASES).select("dt", "step"))
            .where(F.col("step") == step[0]).select("dt").distinct().collect()  # calendar days
        ]
        known_members = (
            seen(members_path, SEEN_MEMBERS).where(F.col("dt").isin(touched))
            .groupBy("user_id", "dt").agg(F.min("member_since").alias("member_since"), F.min("billed_since").alias("billed_since"))
        )
        known_purchases = (
            seen(purchases_path, SEEN_PURCHASES).where(F.col("dt").isin(touched))
            .groupBy("purchase_id", "user_id", "dt").agg(F.max("amount").alias("amount"), F.min("sold_since").alias("sold_since"))
        )
        changes = revenue.revenue_changes(known_members, known_purchases).where(F.col("ingest_date").isin(step))
        io.replace_partitions(changes, changes_path, "ingest_date", step)
        published = io.read_or_empty(spark, changes_path, REVENUE_CHANGES).where(F.col("ingest_date").isin(step))
        before = io.read_or_empty(spark, _version_path(out_dir, "revenue", version), DAILY_REVENUE)
        after = before.union(published.select("dt", "tier", "revenue_change")).groupBy("dt", "tier").agg(F.sum("revenue").alias("revenue"))
        version += len(step)
        after.write.mode("overwrite").parquet(_version_path(out_dir, "revenue", version))
        io.record_finished(spark, log, [d.isoformat() for d in step])
    return changes_path, _version_path(out_dir, "revenue", version)


def revenue_change_feed(spark: SparkSession, data_dir: str, days_per_step: int = DAYS_PER_LOAD) -> DataFrame:
    """Publish the changes of every delivery day into a fresh folder, and return them."""
    changes, _ = publish_revenue_changes(spark, data_dir, job_dir(spark, "revenue-changes"), days_per_step)
    return io.read_or_empty(spark, changes, REVENUE_CHANGES).select("ingest_date", "dt", "tier", "revenue_change")


# Report refresh and backfill

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "members_by_registration_day": reports.members_by_registration_day,
    "new_members_by_segment": reports.new_members_by_segment,
    "cohort_member_days": reports.cohort_member_days,
    "cohort_purchase_revenue": reports.cohort_purchase_revenue,
    "daily_revenue_by_tier": reports.daily_revenue_by_tier,
    "member_purchase_share": reports.member_purchase_share,
    "daily_activity_by_tier": reports.daily_activity_by_tier,
    "purchase_release_detail": reports.purchase_release_detail,
}

# Day column of the reports whose rows of a business day come from that day's rows alone.
DAILY_REPORTS = {
    "members_by_registration_day": "dt",
    "daily_revenue_by_tier": "date_pay",
    "member_purchase_share": "date_pay",
    "daily_activity_by_tier": "dt",
    "purchase_release_detail": "dt",
}
# Arguments that make a report read every delivery.
ALL_DELIVERIES = {
    "cohort_purchase_revenue": {"start": None, "status_end": None, "purchase_end": None},
    "purchase_release_detail": {"start": None, "status_end": None},
}


def build_reports(
    spark: SparkSession, data_dir: str, windows: Mapping[str, Mapping[str, str | None]], share: bool = True
) -> dict[str, DataFrame]:
    """The reports named in ``windows``, each with the arguments given there.

    Most reports start from the member days of the same deliveries. Where several do, these are
    written once in the shared folder, and all of them read that table; without ``share`` nothing runs yet.
    """
    status_windows = {}
    for name, window in windows.items():
        arguments = {k: p.default for k, p in inspect.signature(REPORTS[name]).parameters.items()} | dict(window)
        status_windows[name] = (arguments["start"], arguments["status_end" if "status_end" in arguments else "end"])
    built = {
        window: io.written(reports.member_days_to_store(spark, data_dir, *window), job_dir(spark, "report-member-days"))
        for window, uses in Counter(status_windows.values()).items() if share and uses > 1
    }
    return {name: REPORTS[name](spark, data_dir, **window, members=built.get(status_windows[name])) for name, window in windows.items()}


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run: str,
    names: Iterable[str] | None = None,
    windows: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, str]:
    """Write each report into ``out_dir/<run>/<report>`` and return the folders by report.

    ``windows`` has the arguments of a report that set its delivery windows, where they differ from
    its defaults. A report is logged with its window and run after its write commits: a stopped run
    resumes with the first unfinished report, and a new run or window computes it anew.
    """
    log = io.join_path(out_dir, "_progress")
    done = io.finished_units(spark, log)
    chosen = {name: dict((windows or {}).get(name, {})) for name in names or REPORTS}
    units = {name: json.dumps([run, name, window], sort_keys=True) for name, window in chosen.items()}
    paths = {name: io.join_path(out_dir, run, name) for name in chosen}
    for name, report in build_reports(spark, data_dir, {n: w for n, w in chosen.items() if units[n] not in done}).items():
        report.write.mode("overwrite").parquet(paths[name])
        io.record_finished(spark, log, units[name])
    return paths


def _sizes(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), F.lit(path).alias("path"), "rows")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def report_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all eight reports into a fresh folder; return one row per report with its size."""
    return _sizes(spark, refresh_reports(spark, data_dir, job_dir(spark, "reports"), _dt.date.today().isoformat()))


def touched_days(spark: SparkSession, data_dir: str, since: _dt.date) -> list[_dt.date]:
    """Business days of which any table got rows on or after ``since``: one value per calendar day."""
    parts = [scan_table(spark, data_dir, name).where(F.col("ingest_date") >= F.lit(since)).select("dt").distinct() for name in TABLES]
    return sorted(r.dt for r in reduce(DataFrame.union, parts).distinct().collect())


def backfill_reports(
    spark: SparkSession, data_dir: str, out_dir: str, since: _dt.date, names: Iterable[str] | None = None
) -> DataFrame:
    """Recompute what deliveries on or after ``since`` changed, from all deliveries of the days they describe.

    Daily reports are stored by business day, and only the touched days are replaced. The reports by
    cohort or registration look across days and are rewritten as a whole if any day was touched.
    Returns report, day (null for those) and the stored rows.
    """
    days = touched_days(spark, data_dir, since)
    results = []
    windows = {name: ALL_DELIVERIES.get(name, {"start": None, "end": None}) for name in names or REPORTS}
    for name, everything in build_reports(spark, data_dir, windows, share=bool(days)).items():
        path = io.join_path(out_dir, name)
        column = DAILY_REPORTS.get(name)
        if days and column:
            fresh = everything.where(F.col(column).isin(days)).withColumn("day", F.col(column))
            io.replace_partitions(fresh, path, "day", days)
        elif days:
            everything.write.mode("overwrite").parquet(path)
        if io.exists(spark, path):
            day = F.col("day") if column else F.lit(None).cast("date")
            stored = spark.read.schema(everything.withColumn("day", F.lit(None).cast("date")).schema).parquet(path)
            results.append(stored.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "day", "rows"))
    if not results:
        return spark.createDataFrame([], "report string, day date, rows long")
    return reduce(DataFrame.unionByName, results)


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all reports for every business day that got late rows, in whichever table."""
    late = [
        scan_table(spark, data_dir, name).where(F.col("ingest_date") > F.col("dt")).agg(F.min("ingest_date").alias("first")) for name in TABLES
    ]
    first = reduce(DataFrame.union, late).agg(F.min("first")).first()[0]
    return backfill_reports(spark, data_dir, job_dir(spark, "backfill"), first or _dt.date.max)
