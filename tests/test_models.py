"""Model jobs: leakage-free features, the held-out protocol, converged clusters, forecasts."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from memberlens.models import churn, clustering, features, forecast, joining, lifetime, segments
from memberlens.operators import billing, membership
from memberlens.sources.tables import scan_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    names = ("member_status_daily", "segment_daily", "action_daily", "spend_daily", "purchase_daily")
    return {n: scan_table(spark, folder, n).cache() for n in names}


def test_churn_scores_rank_leavers_higher(spark, tables):
    t = tables
    scores = churn.churn_scores(t["member_status_daily"], t["segment_daily"], t["action_daily"], t["spend_daily"], t["purchase_daily"])
    joined = scores.join(churn.churn_outcome(t["member_status_daily"]), "user_id")
    assert joined.count() == scores.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_churn_features_ignore_rows_after_cutoff(spark, tables):
    t = tables
    last = t["member_status_daily"].agg(F.max("dt")).first()[0]
    cutoff = last - dt.timedelta(days=churn.HORIZON_DAYS)
    trimmed = {n: df.where(F.col("dt") <= cutoff) for n, df in t.items()}
    members = membership.member_days(t["member_status_daily"], with_month=False)
    members_cut = membership.member_days(trimmed["member_status_daily"], with_month=False)
    full = churn.churn_features(members, t["segment_daily"], t["action_daily"], t["spend_daily"], t["purchase_daily"], cutoff)
    cut = churn.churn_features(
        members_cut, trimmed["segment_daily"], trimmed["action_daily"], trimmed["spend_daily"], trimmed["purchase_daily"], cutoff
    )
    assert full.exceptAll(cut).count() == 0 and cut.exceptAll(full).count() == 0


def test_joining_scores_rank_joiners_higher(spark, tables):
    names = ("member_status_daily", "segment_daily", "action_daily", "spend_daily", "purchase_daily")
    last = tables["member_status_daily"].agg(F.max("dt")).first()[0]
    cutoff = last - dt.timedelta(days=joining.HORIZON_DAYS)
    scores = joining.joining_scores(*(tables[n] for n in names)).cache()
    first = joining.first_member_days(tables["member_status_daily"])
    known = tables["action_daily"].where((F.col("dt") <= cutoff) & F.col("user_id").isNotNull()).select("user_id").distinct()
    outcome = known.join(first, "user_id", "left").where(F.col("member_from").isNull() | (F.col("member_from") > cutoff))
    judged = scores.join(outcome.withColumn("label", F.col("member_from").isNotNull().cast("double")), "user_id")
    assert judged.count() == scores.count() == outcome.count() > 0
    assert BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(judged) >= 0.8
    # Later rows change nothing but the last day, which is kept here.
    later = F.col("dt") > cutoff
    trimmed = [tables[n].where(~later | (F.col("dt") == last) if n == "member_status_daily" else ~later) for n in names]
    again = joining.joining_scores(*trimmed).withColumnRenamed("score", "other")
    assert scores.join(again, "user_id").where("abs(score - other) < 1e-6").count() == scores.count()


def test_segment_model_scores_only_held_out_accounts(spark, tables):
    t = tables
    preds = segments.segment_predictions(t["segment_daily"], t["action_daily"], t["spend_daily"]).cache()
    targets = segments.monthly_targets(t["segment_daily"]).where(segments.is_held_out())
    assert preds.count() == targets.count() > 0
    assert preds.where(F.pmod("user_id", F.lit(5)) != 0).count() == 0
    acc = preds.agg(F.avg((F.col("predicted_cluster") == F.col("target")).cast("double"))).first()[0]
    majority = preds.groupBy("target").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert acc >= majority + 0.10
    before = F.lag("target").over(Window.partitionBy("user_id").orderBy("month"))
    top = preds.groupBy("target").count().orderBy(F.desc("count")).first()[0]
    repeated = preds.withColumn("before", F.coalesce(before, F.lit(top))).agg(F.avg((F.col("before") == F.col("target")).cast("double"))).first()[0]
    assert acc >= repeated


def test_segment_model_never_sees_held_out_targets(spark, tables):
    t = tables
    # The held-out accounts' labels of May and June are replaced by a made-up constant; predictions for May must not move.
    relabelled = t["segment_daily"].withColumn(
        "user_cluster",
        F.when((F.pmod("user_id", F.lit(5)) == 0) & (F.col("dt") >= "2018-05-01"), F.lit("1_LIGHT")).otherwise(F.col("user_cluster")),
    )
    a = segments.segment_predictions(t["segment_daily"], t["action_daily"], t["spend_daily"]).select("user_id", "month", "predicted_cluster")
    b = segments.segment_predictions(relabelled, t["action_daily"], t["spend_daily"]).select("user_id", "month", "predicted_cluster")
    joined = a.join(b.withColumnRenamed("predicted_cluster", "other"), ["user_id", "month"])
    joined = joined.where("month <= '2018-05-01'")
    assert joined.where("month = '2018-05-01'").count() > 0
    assert joined.where(F.col("predicted_cluster") != F.col("other")).count() == 0


def test_segment_model_stores_its_features_once(spark, tables):
    # Made-up rows: training knows one label, the held-out account has another.
    rows = [(dt.date(2018, 4, day), user, label, dt.date(2018, 4, day)) for user, label in ((1, "1_LIGHT"), (2, "1_LIGHT"), (5, "4_HEAVY")) for day in (1, 2)]
    feed = spark.createDataFrame(rows, tables["segment_daily"].schema)
    preds = segments.segment_predictions(feed, tables["action_daily"], tables["spend_daily"])
    assert [tuple(r) for r in preds.collect()] == [(5, dt.date(2018, 4, 1), "1_LIGHT", "4_HEAVY")]
    assert preds.inputFiles() and all("/segment-features-" in name for name in preds.inputFiles())


def test_monthly_activity_shuffles_each_table_once(spark, tables):
    day = lambda month, number: dt.date(2018, month, number)
    acted = [(day(4, 1), 1, "view", 2), (day(4, 1), 1, "click", 3), (day(4, 15), 1, "view", 1), (day(4, 16), 1, "other", 4), (day(5, 31), 1, "view", None)]
    spent = [(day(4, 30), 1, 10, 1), (day(4, 30), 1, 5, None), (day(4, 2), 1, 1, 1)]
    actions, spend = (
        spark.createDataFrame([(*r, r[0]) for r in rows], tables[name].schema) for name, rows in (("action_daily", acted), ("spend_daily", spent))
    )
    got = features.monthly_activity(actions, spend)
    columns = ["n_view", "n_click", "action_rows", "actions", "active_days", "action_types", "early_days", "late_days"]
    columns += ["first_active_day", "last_active_day", "spend", "spend_coin", "spend_days"]
    assert [tuple(r) for r in got.orderBy("month").select(columns).collect()] == [
        (3, 3, 4, 10, 3, 3, 2, 1, 1, 16, 16, 2, 2), (0, 0, 1, 0, 1, 1, 0, 1, 31, 31, 0, 0, 0)
    ]
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_clusters_assign_each_account_to_its_nearest_center(spark, tables):
    assigned = clustering.engagement_clusters(tables["action_daily"], tables["spend_daily"]).select("cluster", "features").toPandas()
    pts = np.array(assigned["features"].tolist())
    labels = assigned["cluster"].to_numpy()
    centers = np.array([pts[labels == k].mean(axis=0) for k in sorted(set(labels))])
    nearest = np.argmin(((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() > 0.99
    total = tables["action_daily"].where("user_id IS NOT NULL").agg(F.sum("action_count")).first()[0]
    assert clustering.engagement_clusters(tables["action_daily"], tables["spend_daily"]).agg(F.sum("actions")).first()[0] == total


def test_forecast_extends_both_series(spark, tables):
    out = forecast.revenue_forecast(tables["member_status_daily"], tables["purchase_daily"], horizon=14)
    last = tables["member_status_daily"].agg(F.max("dt")).first()[0]
    ahead = out.where(F.col("is_forecast"))
    assert ahead.count() == 28
    assert ahead.where((F.col("dt") <= last) | (F.col("revenue") < 0)).count() == 0
    observed = out.where(~F.col("is_forecast") & (F.col("kind") == "pay_per_use")).agg(F.sum("revenue")).first()[0]
    exact = billing.distinct_purchases(tables["purchase_daily"]).agg(F.sum("payment_amount")).first()[0]
    assert observed == exact


def test_lifetime_value_totals(spark, tables):
    ltv = lifetime.cohort_lifetime_value(tables["member_status_daily"], tables["purchase_daily"])
    members = membership.member_days(tables["member_status_daily"], with_month=False).where(F.col("user_id").isNotNull())
    assert ltv.agg(F.sum("members")).first()[0] == members.select("user_id").distinct().count()
    fees = billing.fees_per_active_month(members).agg(F.sum("payment")).first()[0]
    buys = (
        billing.distinct_purchases(tables["purchase_daily"])
        .join(billing.member_user_days(members), ["user_id", "dt"])
        .agg(F.sum("payment_amount"))
        .first()[0]
    )
    assert ltv.agg(F.sum("observed_revenue")).first()[0] == fees + buys
    assert ltv.where("projected_revenue IS NULL").isEmpty()
