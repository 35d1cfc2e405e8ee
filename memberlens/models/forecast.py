"""Daily revenue forecast for fees and pay-per-use purchases.

The daily series come from the ledger operators: fees on billing days and purchase totals
counted once per purchase id. Each series is fitted with a linear model of a trend, the day of
the week and the first day of the month (when most fees fall), and extended ``horizon`` days
past the last observed day. The series hold one row per day and kind, so the fit is small at
any data volume; the volume is in building the series, which is ordinary aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.billing import distinct_purchases, fees_on_billing_days
from ..operators.membership import member_days


def daily_revenue_series(status: DataFrame, purchases: DataFrame) -> DataFrame:
    """``(dt, kind, revenue)`` with kind ``fee`` or ``pay_per_use``; days without revenue are 0."""
    days = status.select("dt").distinct().unionByName(purchases.select("dt").distinct()).distinct()
    fees = (
        fees_on_billing_days(member_days(status, with_month=False).where(F.col("user_id").isNotNull()))
        .groupBy(F.col("date_pay").alias("dt"))
        .agg(F.sum("payment").alias("fee"))
    )
    buys = distinct_purchases(purchases).groupBy("dt").agg(F.coalesce(F.sum("payment_amount"), F.lit(0)).alias("pay_per_use"))
    wide = days.join(fees, "dt", "left").join(buys, "dt", "left").na.fill(0)
    return wide.select(
        "dt", F.expr("stack(2, 'fee', CAST(fee AS DOUBLE), 'pay_per_use', CAST(pay_per_use AS DOUBLE))").alias("kind", "revenue")
    )


def _calendar(df: DataFrame, origin) -> DataFrame:
    return df.withColumn("t", F.datediff("dt", F.lit(origin)).cast("double")).withColumn(
        "dow", (F.dayofweek("dt") - 1).cast("double")
    ).withColumn("first_of_month", (F.dayofmonth("dt") == 1).cast("double"))


def revenue_forecast(status: DataFrame, purchases: DataFrame, horizon: int = 28) -> DataFrame:
    """``(dt, kind, revenue, is_forecast)``: observed days followed by ``horizon`` forecast days."""
    series = daily_revenue_series(status, purchases)
    first, last = series.agg(F.min("dt"), F.max("dt")).first()
    observed = _calendar(series, first)
    future_days = series.sparkSession.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("dt"))
    results = []
    for kind in ("fee", "pay_per_use"):
        train = observed.where(F.col("kind") == kind)
        model = Pipeline(
            stages=[
                OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
                VectorAssembler(inputCols=["t", "dow_vec", "first_of_month"], outputCol="features"),
                LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0),
            ]
        ).fit(train)
        ahead = _calendar(future_days.withColumn("kind", F.lit(kind)), first)
        predicted = model.transform(ahead).select(
            "dt", "kind", F.greatest(F.col("prediction"), F.lit(0.0)).alias("revenue"), F.lit(True).alias("is_forecast")
        )
        results.append(predicted)
    history = series.select("dt", "kind", "revenue", F.lit(False).alias("is_forecast"))
    return history.unionByName(results[0]).unionByName(results[1])
