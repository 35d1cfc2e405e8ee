"""Membership fees, pay-per-use totals, the payment ledger and payer tiers.

Two fee rules exist. The daily revenue reports charge a member row on its registration day and
on the 1st of every month (``fees_on_billing_days``), so overlapping registrations pay twice.
The cohort reports charge once per user and billing date for every month with a member day
(``fees_per_active_month``). Neither prorates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_first_of_month, month_start
from .months import has_day, latest_registration_months

MONTHLY_FEE = 300

FEE_FLAG = "pay_gold"
PURCHASE_FLAG = "pay_purchase"
UNKNOWN_FLAG = "else"


def is_billing_day(day: str = "dt", register: str = "register_dt"):
    """A member row is charged on its registration day and on the first of each month."""
    return (F.col(day) == F.col(register)) | is_first_of_month(day)


def billing_days():
    """The billing days among the ``days`` of a row per user, month and registration (see months)."""
    joined = F.when(month_start("register_dt") == F.col("month"), F.col("register_dt"))
    return F.filter(F.array_distinct(F.array("month", joined)), lambda day: has_day("days", day))


def fees_on_billing_days(members: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """``fee`` per member row on a billing day, summed per ``(date_pay, user_id)``."""
    return (
        members.where(F.coalesce(is_billing_day(), F.lit(False)))
        .groupBy(F.col("dt").alias("date_pay"), "user_id")
        .agg((F.count(F.lit(1)) * F.lit(fee)).cast("long").alias("payment"))
    )


def billing_date(day: str = "dt", register: str = "register_dt"):
    """The registration day inside the joining month, otherwise the 1st of the day's month."""
    return F.when(month_start(register) == month_start(day), F.col(register)).otherwise(month_start(day))


def fees_per_active_month(members: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """One fee per distinct ``(user_id, billing date)``; a null user gets a null payment."""
    return (
        members.select("user_id", billing_date().alias("date_pay"))
        .distinct()
        .withColumn("payment", F.when(F.col("user_id").isNotNull(), F.lit(fee).cast("long")))
    )


def daily_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Pay-per-use spend per ``(dt, user_id)``; zero and negative totals stay."""
    return purchases.groupBy("dt", "user_id").agg(F.sum("payment_amount").alias("payment"))


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``purchase_id``: redelivered copies are identical, so any copy serves."""
    return purchases.drop("ingest_date").dropDuplicates(["purchase_id"])


def payment_ledger(fees: DataFrame, totals: DataFrame) -> DataFrame:
    """Fees and purchase totals stacked as ``(user_id, date_pay, payment, pay_flag)``."""

    def flag(kind: str):
        return F.when(F.col("user_id").isNull(), F.lit(UNKNOWN_FLAG)).otherwise(F.lit(kind))

    fee_rows = fees.select("user_id", "date_pay", "payment", flag(FEE_FLAG).alias("pay_flag"))
    purchase_rows = totals.select(
        "user_id", F.col("dt").alias("date_pay"), "payment", flag(PURCHASE_FLAG).alias("pay_flag")
    )
    return fee_rows.unionByName(purchase_rows)


def member_user_days(members: DataFrame) -> DataFrame:
    """Distinct ``(user_id, dt)`` keys that have a member row, with a ``member`` marker."""
    return members.where(F.col("user_id").isNotNull()).select("user_id", "dt").distinct().withColumn(
        "member", F.lit(True)
    )


def per_user_day(*aggregates: Column, **tables: DataFrame) -> DataFrame:
    """``aggregates`` per non-null user and day over the rows of all ``tables`` together.

    A table's name is a column too: true on user-days with a row of it, else null. Each table brings its own columns, null in the
    rows of the others. One hash aggregate does what joins of the tables' totals would need sorted copies of all of them for.
    """
    rows = [t.where(F.col("user_id").isNotNull()).withColumn(name, F.lit(True)) for name, t in tables.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return together.groupBy("user_id", "dt").agg(*(F.max(name).alias(name) for name in tables), *aggregates)


def left_join_users(df: DataFrame, keys: list[str], *lookups: DataFrame) -> DataFrame:
    """Left join of ``lookups`` on ``keys``, of which ``user_id`` is one.

    Rows without a user match nothing. They stay out of the join, where all those of a day would
    meet in one task, and get nulls.
    """
    joined = df.where(F.col("user_id").isNotNull())
    for lookup in lookups:
        joined = joined.join(lookup, keys, "left")
    return joined.unionByName(df.where(F.col("user_id").isNull()), allowMissingColumns=True)


def classify_payments(ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Label ledger entries ``gold`` (member fee), ``gold-premier`` (member purchase) or ``free``.

    The lookup side is reduced to distinct member user-days first, so an entry is never repeated
    by overlapping registrations.
    """
    keys = member_user_days(members).withColumnRenamed("dt", "date_pay")
    return left_join_users(ledger, ["user_id", "date_pay"], keys).select(
        "user_id",
        "date_pay",
        "payment",
        F.when(F.col("pay_flag") == FEE_FLAG, F.lit("gold"))
        .when((F.col("pay_flag") == PURCHASE_FLAG) & F.col("member").isNotNull(), F.lit("gold-premier"))
        .otherwise(F.lit("free"))
        .alias("user_flag"),
    )


def purchase_tier(member_col: str = "is_member", amount: str = "payment_amount"):
    """``gold-premier`` for a member's positive purchase, ``gold`` for a member's other rows."""
    return (
        F.when(F.col(member_col) & (F.col(amount) > 0), F.lit("gold-premier"))
        .when(F.col(member_col), F.lit("gold"))
        .otherwise(F.lit("free"))
    )


def classify_purchases(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Each purchase row with ``is_member`` on its day and the buyer tier; repeats kept."""
    keys = member_user_days(members)
    return (
        left_join_users(purchases, ["user_id", "dt"], keys)
        .withColumn("is_member", F.col("member").isNotNull())
        .select("purchase_id", "dt", "user_id", "payment_amount", "is_member", purchase_tier().alias("user_flag"))
    )


def pay_per_use_rate(members: DataFrame, purchases: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """Per day, member purchases over fees plus member purchases.

    Only the newest registration of a user-day counts, so every member is charged and counted once.
    """
    kept = latest_registration_months(members)
    fee_rows = kept.select(F.explode(billing_days()).alias("date_pay"), F.lit(fee).cast("long").alias("amount"), F.lit(False).alias("premier"))
    purchase_rows = (
        daily_purchase_totals(purchases.where(F.col("user_id").isNotNull()))
        .withColumn("month", month_start("dt"))
        .join(kept, ["user_id", "month"])
        .where(has_day("days", "dt"))
        .select(F.col("dt").alias("date_pay"), F.col("payment").alias("amount"), F.lit(True).alias("premier"))
    )
    daily = fee_rows.unionByName(purchase_rows).groupBy("date_pay").agg(
        F.sum("amount").alias("all_pay"), F.sum(F.when(F.col("premier"), F.col("amount"))).alias("premier_pay")
    )
    return daily.withColumn(
        "rate",
        F.when(F.col("all_pay") == 0, F.lit(None).cast("double"))
        .when(F.col("premier_pay").isNull(), F.lit(0.0))
        .otherwise(F.col("premier_pay") / F.col("all_pay")),
    )


def monthly_revenue_summary(members: DataFrame, purchases: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """Monthly fee revenue, member and other pay-per-use revenue and paying members."""
    fees = (
        fees_per_active_month(members.where(F.col("user_id").isNotNull()), fee)
        .groupBy(month_start("date_pay").alias("month"))
        .agg(F.sum("payment").alias("fee_revenue"))
    )
    tiers = left_join_users(distinct_purchases(purchases), ["user_id", "dt"], member_user_days(members))
    is_member = F.col("member").isNotNull()
    buys = tiers.groupBy(month_start("dt").alias("month")).agg(
        F.sum(F.when(is_member, F.col("payment_amount"))).alias("member_purchase_revenue"),
        F.sum(F.when(~is_member, F.col("payment_amount"))).alias("other_purchase_revenue"),
        F.count_distinct(F.when(is_member & (F.col("payment_amount") > 0), F.col("user_id"))).alias("paying_members"),
    )
    return fees.join(buys, "month", "full").select(
        "month",
        F.coalesce("fee_revenue", F.lit(0)).cast("long").alias("fee_revenue"),
        F.coalesce("member_purchase_revenue", F.lit(0)).cast("long").alias("member_purchase_revenue"),
        F.coalesce("other_purchase_revenue", F.lit(0)).cast("long").alias("other_purchase_revenue"),
        F.coalesce("paying_members", F.lit(0)).cast("long").alias("paying_members"),
    )


def payer_conversion_rate(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Monthly share of members with a positive purchase on one of their member days."""
    day = ["user_id", "dt"]
    return (
        per_user_day(member=members.select(day), paid=purchases.where(F.col("payment_amount") > 0).select(day))
        .where("member")
        .groupBy("user_id", month_start("dt").alias("month"))
        .agg(F.max("paid").alias("paid"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("members"), F.count("paid").alias("payers"))
        .withColumn("rate", F.col("payers") / F.col("members"))
    )


def time_to_first_purchase(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per registration-month cohort: registrations, buyers and the lower median days to buy."""
    regs = members.where(F.col("user_id").isNotNull())
    registrations = regs.select("user_id", "register_dt").distinct()
    paid_days = (
        purchases.where((F.col("payment_amount") > 0) & F.col("user_id").isNotNull())
        .select("user_id", "dt")
        .distinct()
    )
    first = (
        regs.where(F.col("dt") >= F.col("register_dt"))
        .select("user_id", "dt", "register_dt")
        .join(paid_days, ["user_id", "dt"], "inner")
        .groupBy("user_id", "register_dt")
        .agg(F.min("dt").alias("first_dt"))
    )
    per_reg = registrations.join(first, ["user_id", "register_dt"], "left").withColumn(
        "days", F.datediff("first_dt", "register_dt").cast("long")
    )
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)")
    return per_reg.groupBy(month_start("register_dt").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count("first_dt").alias("buyers"),
        lower_median.cast("long").alias("median_days"),
    )
