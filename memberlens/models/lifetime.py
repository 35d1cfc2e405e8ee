"""Projected lifetime revenue of each registration-month cohort.

Observed revenue per member-month (fees per active month plus member purchases) is combined
with the cohort's month-to-month retention; with retention ``r`` the expected remaining
lifetime of a member is geometric, ``1 / (1 - r)`` months, so the projected value of a member
is the monthly revenue per member times that lifetime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators.billing import MONTHLY_FEE, billing_date, distinct_purchases, member_user_days
from ..operators.membership import member_days

# Member-months at the retention of all cohorts that are added to each cohort's own, so that small and
# new cohorts get a projection too.
PRIOR_MONTHS = 20


def cohort_lifetime_value(status: DataFrame, purchases: DataFrame, fee: int = MONTHLY_FEE) -> DataFrame:
    """Per cohort: members, member-months, revenue, monthly retention and projected value."""
    members = member_days(status, with_month=False).where(F.col("user_id").isNotNull())
    cohort_of = members.groupBy("user_id").agg(month_start(F.min("register_dt")).alias("cohort_month"))
    active = members.select("user_id", month_start("dt").alias("month")).distinct()
    fees = (
        members.select("user_id", month_start("dt").alias("month"), billing_date().alias("date_pay"))
        .distinct()
        .groupBy("user_id", "month")
        .agg((F.count(F.lit(1)) * F.lit(fee)).alias("fees"))
    )
    buys = (
        distinct_purchases(purchases)
        .join(member_user_days(members), ["user_id", "dt"], "inner")
        .groupBy("user_id", month_start("dt").alias("month"))
        .agg(F.coalesce(F.sum("payment_amount"), F.lit(0)).alias("buys"))
    )
    last_month = status.agg(F.max(month_start("dt"))).scalar()
    nxt = active.select("user_id", F.add_months("month", -1).alias("month"), F.lit(True).alias("kept"))
    monthly = (
        active.join(fees, ["user_id", "month"], "left")
        .join(buys, ["user_id", "month"], "left")
        .join(nxt, ["user_id", "month"], "left")
        .join(cohort_of, "user_id", "inner")
        .na.fill(0, ["fees", "buys"])
    )
    observable = F.col("month") < last_month
    per_cohort = monthly.groupBy("cohort_month").agg(
        F.count_distinct("user_id").alias("members"),
        F.count(F.lit(1)).alias("member_months"),
        F.sum(F.col("fees") + F.col("buys")).alias("observed_revenue"),
        F.count(F.when(observable, 1)).alias("at_risk"),
        F.count(F.when(observable & F.col("kept").isNotNull(), 1)).alias("retained"),
    )
    pooled = monthly.where(observable).agg(
        (F.count("kept") + 1) / (F.count(F.lit(1)) + 2)  # under 1 even if nobody has left yet
    ).scalar()
    retention = (F.col("retained") + PRIOR_MONTHS * pooled) / (F.col("at_risk") + PRIOR_MONTHS)
    lifetime = 1 / (1 - F.col("monthly_retention"))
    return (
        per_cohort.withColumn("arpu_month", F.col("observed_revenue") / F.col("member_months"))
        .withColumn("monthly_retention", retention)
        .withColumn("expected_lifetime_months", lifetime)
        .withColumn("projected_ltv", F.col("arpu_month") * F.col("expected_lifetime_months"))
        .withColumn("projected_revenue", F.col("projected_ltv") * F.col("members"))
        .select(
            "cohort_month", "members", "member_months", "observed_revenue", "arpu_month",
            "monthly_retention", "expected_lifetime_months", "projected_ltv", "projected_revenue",
        )
    )
