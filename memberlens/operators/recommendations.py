"""Items to recommend to each buyer, from what buyers of the same items bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sales import buyers_of_items, shared_buyers

#: Companions that each item contributes. What they leave open is filled with popular items.
COMPANIONS = 50
#: Weight of shared audiences beside popularity. Much more of it makes lists more personal but worse: where few purchases
#: repeat a taste, popularity is the better guess.
SHARED_WEIGHT = 50.0
#: Accounts that one task ranks items for, so that a task's memory doesn't grow with their number.
ACCOUNTS_PER_TASK = 4_000


def recommend_items(purchases: DataFrame, k: int = 10, held_back_days: int = 14) -> DataFrame:
    """(user_id, item_rank, item_id, score): the ``k`` best items for each account that it hasn't bought.

    Only purchases up to ``held_back_days`` before the table's last day are used, so that later ones can judge the
    result. An item scores by its share of all buyers, and by how much its audience overlaps with those of the account's own
    items. Popular items are tried for every account: of the most popular ones, as many as it could have bought
    and ``k`` more, so that ``k`` are left. Fewer are returned only if no more items exist.

    An item's companions travel to its buyers as one array, in a single shuffle by account: there the items are
    laid out, added up, compared with what the account has and ranked without moving again.
    """
    cutoff = purchases.agg(F.date_sub(F.max("dt"), held_back_days)).scalar()
    bought = buyers_of_items(purchases.where(F.col("dt") <= cutoff))
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    accounts = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("items"))
    everyone = accounts.count()

    closest = Window.partitionBy("item_id").orderBy(F.desc("overlap"), "companion_id")
    either_way = F.array(
        F.struct("item_id", "companion_id", F.col("companion_buyers").alias("buyers")),
        F.struct(F.col("companion_id").alias("item_id"), F.col("item_id").alias("companion_id"), "buyers"),
    )
    companions = (
        shared_buyers(bought.join(buyers, "item_id"))
        .withColumn("overlap", F.col("shared_buyers") / F.sqrt(F.col("buyers") * F.col("companion_buyers")))
        .select("overlap", F.inline(either_way))
        .withColumn("place", F.row_number().over(closest))
        .where(F.col("place") <= COMPANIONS)
        .groupBy("item_id")
        .agg(F.collect_list(F.struct(F.col("companion_id").alias("item_id"), "overlap", "buyers")).alias("offers"))
    )
    ranked = buyers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "item_id")))  # a row per item
    offer = lambda overlap, buyers: F.array(F.struct("item_id", overlap.alias("overlap"), buyers.alias("buyers")))
    popular = (
        accounts.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("items") + k).cast("int"))).alias("place"))
        .join(ranked, "place")
        .select("user_id", F.lit(False).alias("owned"), offer(F.lit(0.0), F.col("buyers")).alias("offers"))
    )
    share = F.transform("offers", lambda o: F.struct(o["item_id"], (o["overlap"] / F.col("items")).alias("overlap"), o["buyers"]))
    pulled = bought.join(accounts, "user_id").join(companions, "item_id").select("user_id", F.lit(False).alias("owned"), share.alias("offers"))
    own = bought.select("user_id", F.lit(True).alias("owned"), offer(F.lit(0.0), F.lit(0).cast("long")).alias("offers"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    popularity = F.col("buyers") / everyone
    return (
        pulled.union(popular)
        .union(own)
        .repartition(everyone // ACCOUNTS_PER_TASK + 1, "user_id")
        .select("user_id", "owned", F.inline("offers"))
        .groupBy("user_id", "item_id")
        .agg(F.sum("overlap").alias("overlap"), F.max("buyers").alias("buyers"), F.max("owned").alias("owned"))
        .where(~F.col("owned"))
        .withColumn("score", popularity + SHARED_WEIGHT * F.col("overlap") * popularity)
        .withColumn("item_rank", F.row_number().over(best))
        .where(F.col("item_rank") <= k)
        .select("user_id", "item_rank", "item_id", "score")
    )
