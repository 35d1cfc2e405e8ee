"""Predict a month's engagement segment from that month's actions and spend and the segment before.

The target of ``(user, month)`` is its most frequent known label (ties to the smallest).
Accounts whose id is divisible by 5 are held out: the model never trains on them and only
they are predicted. A multinomial logistic regression over standardized, log-scaled monthly
activity features is trained with Spark ML; the features are shares of observed days and
magnitudes, which separate the ordered segments about as well as a random forest does.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.labels import KNOWN_SEGMENTS
from ..session import job_dir
from ..sources.io import written
from .features import ACTION_TYPES, log_features, monthly_activity

HOLDOUT_MODULUS = 5


def monthly_targets(segments: DataFrame) -> DataFrame:
    """Most frequent known label per ``(user_id, month)``; ties go to the smallest label."""
    counts = (
        segments.where(F.col("user_id").isNotNull() & F.col("user_cluster").isin(*KNOWN_SEGMENTS))
        .groupBy("user_id", month_start("dt").alias("month"), "user_cluster")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("user_id", "month").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("user_cluster"))).alias("top")
    ).select("user_id", "month", F.col("top.user_cluster").alias("target"))


def is_held_out(user: str = "user_id"):
    return F.pmod(F.col(user), F.lit(HOLDOUT_MODULUS)) == 0


def segment_predictions(segments: DataFrame, actions: DataFrame, spend: DataFrame) -> DataFrame:
    """``(user_id, month, predicted_cluster)`` for held-out scored pairs, plus their target."""
    magnitudes = [f"n_{t}" for t in ACTION_TYPES] + [
        "action_rows", "active_days", "actions", "spend", "spend_coin", "spend_days", "early_days", "late_days",
    ]
    feats = log_features(monthly_activity(actions, spend), magnitudes)
    earlier = F.lag("target").over(Window.partitionBy("user_id").orderBy("month"))  # of the latest month before
    before = monthly_targets(segments).withColumn("earlier", F.coalesce(earlier, F.lit("")))
    known = [F.when(F.col("earlier") == label, 1.0).otherwise(0.0).alias(f"was_{label[0]}") for label in KNOWN_SEGMENTS]
    cols = [f"log_{c}" for c in magnitudes] + [
        "active_share", "spend_share", "rows_per_day", "actions_per_day", "action_types", "last_active_day", "first_active_day",
    ] + [f"was_{label[0]}" for label in KNOWN_SEGMENTS]
    data = before.select("*", *known).join(feats, ["user_id", "month"], "left").na.fill(0).select("user_id", "month", "target", *cols)
    # Stored once, as every step of the fit and the predictions read the rows. Their fixed order and a tight
    # tolerance give equal accounts an equal model in every run.
    data = written(data.sortWithinPartitions("user_id", "month"), job_dir(data.sparkSession, "segment-features"))
    train = data.where(~is_held_out())
    # Only labels seen in training are classes: the intercept of a class without rows has no optimum.
    indexer = StringIndexer(inputCol="target", outputCol="label").fit(train)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(family="multinomial", maxIter=200, regParam=0.001, tol=1e-7),
        ]
    )
    scored = pipeline.fit(indexer.transform(train)).transform(data.where(is_held_out()))
    return IndexToString(inputCol="prediction", outputCol="predicted_cluster", labels=indexer.labels).transform(scored).select(
        "user_id", "month", "predicted_cluster", "target"
    )
