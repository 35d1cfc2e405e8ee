"""What is known of users on a cutoff day, and scores learned from an earlier one."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOWS = (7, 14, 28)


def window_counts(df: DataFrame, cutoff: _dt.date, prefix: str, value: str | None = None) -> DataFrame:
    """Per user: active days and sums of ``value`` over the windows that end on ``cutoff``, and the last day.

    Rows are summed by user and day first, so days are counted without a distinct count.
    """
    recent = df.where(F.col("user_id").isNotNull() & (F.col("dt") <= cutoff) & (F.col("dt") > F.date_sub(F.lit(cutoff), max(WINDOWS))))
    days = recent.groupBy("user_id", "dt").agg((F.sum(value) if value else F.lit(None)).alias("value"))
    aggs = [F.max("dt").alias(f"{prefix}_last")]
    for w in WINDOWS:
        inside = F.col("dt") > F.date_sub(F.lit(cutoff), w)
        aggs.append(F.count_if(inside).alias(f"{prefix}_days_{w}"))
        if value:
            aggs.append(F.coalesce(F.sum(F.when(inside, F.col("value"))), F.lit(0)).alias(f"{prefix}_sum_{w}"))
    return days.groupBy("user_id").agg(*aggs)


def learned_scores(train: DataFrame, known: DataFrame) -> DataFrame:
    """``(user_id, score)`` for ``known`` by a logistic regression fitted to ``label`` in ``train``."""
    columns = [c for c in train.columns if c not in ("user_id", "label")]
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    model = LogisticRegression(regParam=0.01, maxIter=100).fit(assembler.transform(train).select("features", "label"))
    return model.transform(assembler.transform(known)).select("user_id", vector_to_array("probability")[1].alias("score"))
