"""Engagement clusters of accounts from their actions and spend (k-means to convergence)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from .features import ACTION_TYPES, log_features

MAGNITUDES = [f"n_{t}" for t in ACTION_TYPES] + ["n_other", "active_days", "spend", "spend_days"]


def account_activity(actions: DataFrame, spend: DataFrame) -> DataFrame:
    """Whole-period activity per account: actions by type (any other type as one), active days and spend."""
    acts = (
        actions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *[
                F.coalesce(F.sum(F.when(F.col("action_type") == t, F.col("action_count"))), F.lit(0)).alias(f"n_{t}")
                for t in ACTION_TYPES
            ],
            F.coalesce(F.sum("action_count"), F.lit(0)).alias("actions"),
            F.count_distinct("dt").alias("active_days"),
        )
        .withColumn("n_other", F.col("actions") - sum(F.col(f"n_{t}") for t in ACTION_TYPES))
    )
    money = (
        spend.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"), F.count_distinct("dt").alias("spend_days"))
    )
    return acts.join(money, "user_id", "full").na.fill(0)


def engagement_clusters(actions: DataFrame, spend: DataFrame, k: int = 4, seed: int = 11, max_iter: int = 100) -> DataFrame:
    """Assign each account to one of ``k`` clusters of standardized log activity.

    K-means runs until the centers move less than the tolerance (or ``max_iter``); clusters are
    renumbered by mean activity so that 0 is the lightest.
    """
    feats = log_features(account_activity(actions, spend), MAGNITUDES)
    cols = [f"log_{c}" for c in MAGNITUDES]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="raw_cluster", k=k, seed=seed, maxIter=max_iter, tol=1e-6),
        ]
    ).fit(feats)
    assigned = model.transform(feats)
    centers = model.stages[-1].clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: float(sum(centers[i])))
    rank = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return assigned.select(
        "user_id",
        rank[F.col("raw_cluster")].alias("cluster"),
        "actions",
        "active_days",
        "spend",
        vector_to_array("features").alias("features"),
    )
