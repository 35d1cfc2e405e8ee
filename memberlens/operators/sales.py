"""Item sales, release timing and purchase frequency.

Purchases are counted once per ``purchase_id`` (redelivered copies are identical). Item
popularity is heavily skewed, so everything is aggregated with map-side partial aggregation
before it meets the item key; no join is keyed by item on raw purchase rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, parse_ymd
from ..session import shared_dir
from .billing import distinct_purchases, left_join_users, purchase_tier
from .months import has_day, user_months
from .releases import bucket_release_age, release_age


def item_daily_sales(purchases: DataFrame) -> DataFrame:
    """Per ``(dt, item_id)``: purchases, buyers, guest purchases, revenue and free purchases."""
    p = distinct_purchases(purchases)
    return p.groupBy("dt", "item_id").agg(
        F.count("purchase_id").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.when(F.col("user_id").isNull(), F.col("purchase_id"))).alias("guest_purchases"),
        F.coalesce(F.sum("payment_amount"), F.lit(0)).alias("revenue"),
        F.count(F.when(F.col("payment_amount") == 0, F.col("purchase_id"))).alias("free_purchases"),
    )


def top_items_by_revenue(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most revenue per month; ranking ties go to the smaller item id."""
    monthly = (
        distinct_purchases(purchases)
        .where(F.col("item_id").isNotNull())
        .groupBy(month_start("dt").alias("month"), "item_id")
        .agg(
            F.coalesce(F.sum("payment_amount"), F.lit(0)).alias("revenue"),
            F.count("purchase_id").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("item_id").asc())
    return (
        monthly.withColumn("item_rank", F.row_number().over(w))
        .where(F.col("item_rank") <= k)
        .select("month", "item_rank", "item_id", "revenue", "purchases", "buyers")
    )


def preorder_share(purchases: DataFrame) -> DataFrame:
    """Monthly purchases and revenue made before the item's release date."""
    p = distinct_purchases(purchases).withColumn("rd", parse_ymd("release_date"))
    pre = F.coalesce(F.col("rd") > F.col("dt"), F.lit(False))
    return (
        p.groupBy(month_start("dt").alias("month"))
        .agg(
            F.count("purchase_id").alias("purchases"),
            F.count(F.when(pre, 1)).alias("preorders"),
            F.count(F.when(F.col("rd").isNull(), 1)).alias("unknown_release"),
            F.coalesce(F.sum("payment_amount"), F.lit(0)).alias("revenue"),
            F.coalesce(F.sum(F.when(pre, F.col("payment_amount"))), F.lit(0)).alias("preorder_revenue"),
        )
        .withColumn("preorder_rate", F.col("preorders") / F.col("purchases"))
    )


def new_release_sales_curve(purchases: DataFrame, days: int = 28) -> DataFrame:
    """Purchases, revenue and buyers on each of the first ``days`` days after release.

    Items count when their release day (smallest valid release date) leaves ``days`` days of
    observation inside the table. Purchases are first reduced to ``(item_id, dt, user_id)``
    partial aggregates, so the join with the per-item release day sees one row per item, day
    and buyer no matter how popular the item is.
    """
    p = distinct_purchases(purchases).withColumn("rd", parse_ymd("release_date"))
    lo = p.agg(F.min("dt")).scalar()
    hi = p.agg(F.max("dt")).scalar()
    items = (
        p.groupBy("item_id")
        .agg(F.min("rd").alias("release_day"))
        .where((F.col("release_day") >= lo) & (F.col("release_day") <= F.date_sub(hi, days - 1)))
    )
    item_count = items.agg(F.count(F.lit(1))).scalar()
    per_buyer = p.groupBy("item_id", "dt", "user_id").agg(
        F.count("purchase_id").alias("purchases"), F.sum("payment_amount").alias("revenue")
    )
    curve = (
        per_buyer.join(items, "item_id", "inner")
        .withColumn("day_since_release", F.datediff("dt", "release_day"))
        .where((F.col("day_since_release") >= 0) & (F.col("day_since_release") < days))
        .groupBy("day_since_release")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    offsets = p.sparkSession.range(days).select(F.col("id").cast("int").alias("day_since_release"))
    return offsets.join(curve, "day_since_release", "left").select(
        "day_since_release",
        item_count.cast("long").alias("items"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
    )


def purchase_frequency_distribution(purchases: DataFrame) -> DataFrame:
    """Users and their revenue per month by number of purchase days: 1, 2, 3, 4 or 5+."""
    p = purchases.where(F.col("user_id").isNotNull())
    days = p.groupBy("user_id", month_start("dt").alias("month")).agg(F.count_distinct("dt").alias("n"))
    revenue = (
        distinct_purchases(p)
        .groupBy("user_id", month_start("dt").alias("month"))
        .agg(F.sum("payment_amount").alias("revenue"))
    )
    bucket = F.when(F.col("n") >= 5, F.lit("5+")).otherwise(F.col("n").cast("string"))
    return (
        days.join(revenue, ["user_id", "month"], "left")
        .groupBy("month", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("users"), F.sum("revenue").alias("revenue"))
    )


def release_bucket_revenue(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly purchases and revenue by release-age bucket and buyer tier."""
    p = bucket_release_age(release_age(distinct_purchases(purchases))).withColumn("month", month_start("dt"))
    known = user_months(members.where(F.col("user_id").isNotNull()))
    tiered = left_join_users(p, ["user_id", "month"], known).withColumn("is_member", has_day("days", "dt"))
    return tiered.groupBy("month", "relese_period", purchase_tier().alias("user_flag")).agg(
        F.count("purchase_id").alias("purchases"), F.coalesce(F.sum("payment_amount"), F.lit(0)).alias("revenue")
    )


def item_catalogue(purchases: DataFrame) -> DataFrame:
    """Per item: its commonest valid release date and price, sales period and number of purchases.

    Ties go to the earliest date and the smallest price. Purchases are counted by item and value
    first, so a bestseller reaches the last step as a few rows.
    """
    sold = distinct_purchases(purchases).where(F.col("item_id").isNotNull()).withColumn("release_dt", parse_ymd("release_date"))

    def commonest(column: str, condition: Column, **more: Column) -> DataFrame:
        counts = sold.where(condition).groupBy("item_id", column).agg(F.count(F.lit(1)).alias("n"))
        top = F.min(F.struct((-F.col("n")).alias("order"), F.col(column)))[column]
        return counts.groupBy("item_id").agg(top.alias(column), *[c.alias(name) for name, c in more.items()])

    dates = commonest("release_dt", F.col("release_dt").isNotNull(), release_dates=F.count(F.lit(1)))
    prices = commonest("payment_amount", F.col("payment_amount") > 0).withColumnRenamed("payment_amount", "list_price")
    totals = sold.groupBy("item_id").agg(
        F.min("dt").alias("first_sale_dt"), F.max("dt").alias("last_sale_dt"), F.count(F.lit(1)).alias("purchases")
    )
    return totals.join(dates, "item_id", "left").join(prices, "item_id", "left").select(
        "item_id", "release_dt", F.coalesce("release_dates", F.lit(0)).alias("release_dates"), "list_price", "first_sale_dt", "last_sale_dt", "purchases"
    )


def shared_buyers(bought: DataFrame, block: int = 1000) -> DataFrame:
    """(item_id, companion_id, shared_buyers) for each two items with common buyers, the smaller id first.

    ``bought`` has each user_id and item_id once. The items of an account that has over ``block`` of them
    are dealt out to several tasks, each of which meets all of the account's items. Numbers that describe an item, in further
    columns of ``bought``, come along for both items, those of the second under names that begin with companion.
    """
    facts = [c for c in bought.columns if c not in ("user_id", "item_id")]
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("user_id")) / block)
    sized = bought.withColumn("blocks", blocks)
    dealt = sized.select("user_id", "item_id", *facts, F.pmod(F.xxhash64("item_id"), F.col("blocks")).alias("part"))
    companion = [F.col(c).alias(f"companion_{c}") for c in facts]
    others = sized.select("user_id", F.col("item_id").alias("companion_id"), *companion, F.explode(F.expr("sequence(0L, blocks - 1)")).alias("part"))
    return (
        dealt.join(others, ["user_id", "part"])
        .where("item_id < companion_id")
        .groupBy("item_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("shared_buyers"), *(F.max(c).alias(c) for f in facts for c in (f, f"companion_{f}")))
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each pair of ``shared_buyers`` once from either item."""
    turned = F.array(F.struct("item_id", "companion_id"), F.struct(F.col("companion_id").alias("item_id"), F.col("item_id").alias("companion_id")))
    return pairs.select("shared_buyers", F.inline(turned))


def buyers_of_items(purchases: DataFrame) -> DataFrame:
    """Each account and item that it bought, once."""
    return purchases.where("user_id IS NOT NULL AND item_id IS NOT NULL").select("user_id", "item_id").distinct()


def items_bought_together(purchases: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """For each item the ``k`` others that most accounts bought too; ties go to the smaller item id.

    Each pair is counted once and then read in both directions.
    """
    bought = buyers_of_items(purchases)
    ranked = Window.partitionBy("item_id").orderBy(F.desc("shared_buyers"), "companion_id")
    top = (
        both_directions(shared_buyers(bought, block))
        .withColumn("companion_rank", F.row_number().over(ranked))
        .where(F.col("companion_rank") <= k)
    )
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    return top.join(buyers, "item_id").select(
        "item_id", "companion_rank", "companion_id", "shared_buyers", (F.col("shared_buyers") / F.col("buyers")).alias("buyer_share")
    )


def item_groups(purchases: DataFrame, least: int = 2, rounds: int = 20) -> DataFrame:
    """Groups of items that share an audience, with their numbers of items and buyers.

    Two items with at least ``least`` common buyers are linked, weighted by these buyers. Every item starts
    alone. In each round all items move at once to the group to which their links weigh most, ties to the smallest
    name; the own group has the item's strongest link on top, which keeps neighbours from swapping places for ever. Ends when
    nothing moves, or after ``rounds``. Each round's groups, a row per item, are cut off from the last by a
    checkpoint in the shared folder.
    """
    shared_dir(purchases.sparkSession)
    bought = buyers_of_items(purchases)
    links = both_directions(shared_buyers(bought).where(F.col("shared_buyers") >= least)).checkpoint()
    strongest = links.groupBy("item_id").agg(F.max("shared_buyers").alias("strongest"))
    groups = strongest.select("item_id", F.col("item_id").alias("group_id"), "strongest", F.lit(True).alias("moved")).checkpoint()
    for _ in range(rounds):
        near = groups.select(F.col("item_id").alias("companion_id"), "group_id")
        pulls = links.join(near, "companion_id").select("item_id", "group_id", F.col("shared_buyers").alias("weight"))
        own = groups.select("item_id", "group_id", F.col("strongest").alias("weight"))
        weights = pulls.unionByName(own).groupBy("item_id", "group_id").agg(F.sum("weight").alias("weight"))
        heaviest = weights.groupBy("item_id").agg(F.min(F.struct(-F.col("weight"), "group_id"))["group_id"].alias("next_id"))
        groups = groups.join(heaviest, "item_id").select(
            "item_id", F.col("next_id").alias("group_id"), "strongest", (F.col("next_id") != F.col("group_id")).alias("moved")
        ).checkpoint()
        if groups.where("moved").isEmpty():
            break
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_items"))
    audience = bought.join(groups, "item_id").select("group_id", "user_id").distinct().groupBy("group_id").agg(F.count(F.lit(1)).alias("group_buyers"))
    return groups.join(sizes, "group_id").join(audience, "group_id").select("item_id", "group_id", "group_items", "group_buyers")


def median(values: Column) -> Column:
    """The median of a sorted array: the mean of the two middle values if their number is even."""
    last = F.size(values) - 1
    return (F.get(values, F.floor(last / 2).cast("int")) + F.get(values, F.ceil(last / 2).cast("int"))) / 2


def unusual_item_days(purchases: DataFrame, weeks: int = 8, least: int = 4, times: int = 3) -> DataFrame:
    """Days on which an item earned far more or less than on that weekday in the ``weeks`` before.

    The usual level is the median of these days and the usual spread the median distance from it, which a single
    odd day hardly changes. Days without a purchase count as 0 from the item's first one on. An item needs
    ``least`` earlier days and a level above 0; a day is unusual beyond ``times`` the spread.
    """
    last_day = purchases.agg(F.max("dt")).scalar()
    sold = distinct_purchases(purchases).where("item_id IS NOT NULL")
    earned = sold.groupBy("item_id", "dt").agg(F.sum("payment_amount").alias("revenue"))
    calendar = earned.groupBy("item_id").agg(F.min("dt").alias("first_dt")).select("item_id", F.explode(F.sequence("first_dt", last_day)).alias("dt"))
    days = calendar.join(earned, ["item_id", "dt"], "left").select("item_id", "dt", F.coalesce("revenue", F.lit(0)).alias("revenue"))
    same_weekday = Window.partitionBy("item_id", F.dayofweek("dt")).orderBy("dt").rowsBetween(-weeks, -1)
    judged = (
        days.withColumn("before", F.array_sort(F.collect_list("revenue").over(same_weekday)))
        .where(F.size("before") >= least)
        .withColumn("expected", median(F.col("before")).cast("double"))
        .where("expected > 0")
        .withColumn("spread", median(F.array_sort(F.transform("before", lambda v: F.abs(v - F.col("expected"))))).cast("double"))
    )
    return judged.where(F.abs(F.col("revenue") - F.col("expected")) > times * F.col("spread")).select("dt", "item_id", "revenue", "expected", "spread")
