"""Model-based jobs as functions of ``(spark, data_dir)``; each writes its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..models import churn, clustering, forecast, joining, lifetime, segments
from ..session import job_dir
from ..sources.tables import scan_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_table(spark, data_dir, name)


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = job_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the members on the cutoff day, written as the scores table."""
    scores = churn.churn_scores(
        _t(spark, data_dir, "member_status_daily"),
        _t(spark, data_dir, "segment_daily"),
        _t(spark, data_dir, "action_daily"),
        _t(spark, data_dir, "spend_daily"),
        _t(spark, data_dir, "purchase_daily"),
    )
    return _written(spark, scores, "churn-scores")


def join_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of active accounts that were never members, written as the scores table."""
    names = ("member_status_daily", "segment_daily", "action_daily", "spend_daily", "purchase_daily")
    return _written(spark, joining.joining_scores(*(_t(spark, data_dir, name) for name in names)), "joining-scores")


def segment_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted segments of the held-out accounts, written as the predictions table."""
    preds = segments.segment_predictions(
        _t(spark, data_dir, "segment_daily"), _t(spark, data_dir, "action_daily"), _t(spark, data_dir, "spend_daily")
    )
    return _written(spark, preds.select("user_id", "month", "predicted_cluster"), "segment-predictions")


def engagement_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement cluster of every active account."""
    return clustering.engagement_clusters(_t(spark, data_dir, "action_daily"), _t(spark, data_dir, "spend_daily")).drop(
        "features"
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed daily fee and pay-per-use revenue followed by a four-week forecast."""
    return forecast.revenue_forecast(_t(spark, data_dir, "member_status_daily"), _t(spark, data_dir, "purchase_daily"))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected lifetime revenue per registration-month cohort."""
    return lifetime.cohort_lifetime_value(_t(spark, data_dir, "member_status_daily"), _t(spark, data_dir, "purchase_daily"))
