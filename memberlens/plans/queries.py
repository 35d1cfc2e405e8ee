"""Whole-table jobs: each reads the tables it needs from ``data_dir`` and returns one result.

These are thin compositions; the logic lives in ``memberlens.operators``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts, audiences, billing, cohorts, engagement, journeys, membership, recommendations, releases, sales, sketches
from ..sources.tables import TABLES, scan_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_table(spark, data_dir, name)


def _members(spark: SparkSession, data_dir: str, with_month: bool = False) -> DataFrame:
    return membership.member_days(_read(spark, data_dir, "member_status_daily"), with_month=with_month)


def _member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows with their copies, for jobs to which these make no difference."""
    return membership.member_rows(_read(spark, data_dir, "member_status_daily"))


# Membership


def classify_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parsed snapshot row with its membership status that day."""
    return membership.classify_membership(_read(spark, data_dir, "member_status_daily"))


def member_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member-day table over the whole snapshot history."""
    return _members(spark, data_dir, with_month=True)


def completed_member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of every account on every day, also where snapshots are missing."""
    return membership.completed_status(_read(spark, data_dir, "member_status_daily"))


def latest_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """One member row per user-day, keeping the newest registration."""
    return membership.latest_registration(_members(spark, data_dir))


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous membership periods per account."""
    return membership.membership_spells(_members(spark, data_dir))


def daily_member_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, gains and losses per day."""
    return membership.daily_member_flows(_read(spark, data_dir, "member_status_daily"))


def rejoin_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations that follow an earlier membership of the same account."""
    return membership.rejoin_events(_members(spark, data_dir))


def scheduled_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals booked ahead of the snapshot day."""
    return membership.scheduled_withdrawals(_read(spark, data_dir, "member_status_daily"))


def multi_registration_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days with more than one member row, per day."""
    return membership.multi_registration_days(_member_rows(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each registration cohort still a member 0-60 days after registering."""
    return membership.retention_curve(_read(spark, data_dir, "member_status_daily"))


def approx_daily_unique_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members per day."""
    return sketches.approx_daily_unique_members(_read(spark, data_dir, "member_status_daily"))


# Billing


def fees_on_billing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees per account and day on registration days and month starts."""
    return billing.fees_on_billing_days(_members(spark, data_dir))


def fees_per_active_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fee per account and billing date for every month with membership."""
    return billing.fees_per_active_month(_members(spark, data_dir))


def daily_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay-per-use spend per account and day."""
    return billing.daily_purchase_totals(_read(spark, data_dir, "purchase_daily"))


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees and purchase totals in one ledger."""
    fees = billing.fees_on_billing_days(_members(spark, data_dir))
    totals = billing.daily_purchase_totals(_read(spark, data_dir, "purchase_daily"))
    return billing.payment_ledger(fees, totals)


def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries labelled by payer tier."""
    members = _members(spark, data_dir)
    ledger = billing.payment_ledger(
        billing.fees_on_billing_days(members), billing.daily_purchase_totals(_read(spark, data_dir, "purchase_daily"))
    )
    return billing.classify_payments(ledger, members)


def classify_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase row labelled by the buyer's tier that day."""
    return billing.classify_purchases(_read(spark, data_dir, "purchase_daily"), _members(spark, data_dir))


def monthly_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fee, member and non-member purchase revenue and paying members."""
    return billing.monthly_revenue_summary(_members(spark, data_dir), _read(spark, data_dir, "purchase_daily"))


def payer_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of members who bought while a member."""
    return billing.payer_conversion_rate(_member_rows(spark, data_dir), _read(spark, data_dir, "purchase_daily"))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, registrations, buyers and the median days to the first purchase."""
    return billing.time_to_first_purchase(_members(spark, data_dir), _read(spark, data_dir, "purchase_daily"))


# Cohorts


def purchases_with_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member purchase totals tagged with the registration in force that day."""
    return cohorts.purchases_with_cohort(_members(spark, data_dir), _read(spark, data_dir, "purchase_daily"))


def arpu_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per member by dominant segment."""
    return cohorts.arpu_by_segment_month(
        _members(spark, data_dir), _read(spark, data_dir, "purchase_daily"), _read(spark, data_dir, "segment_daily")
    )


# Engagement


def member_day_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows with the same day's segment rows."""
    return engagement.member_day_segments(_members(spark, data_dir), _read(spark, data_dir, "segment_daily"))


def segment_label_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily normalized segment per account with the raw rows behind it."""
    return engagement.segment_label_normalization(_read(spark, data_dir, "segment_daily"))


def lowest_segment_per_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest segment of each registration over its member days."""
    lowest = engagement.lowest_segment_per_registration(_members(spark, data_dir), _read(spark, data_dir, "segment_daily"))
    return lowest.where(F.col("user_id").isNotNull())


def daily_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total actions per account, day and type."""
    return engagement.daily_action_totals(_read(spark, data_dir, "action_daily"))


def flag_member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily action totals labelled by membership."""
    totals = engagement.daily_action_totals(_read(spark, data_dir, "action_daily"))
    return engagement.flag_member_activity(totals, _members(spark, data_dir))


def action_totals_with_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily action totals beside the user-day's total spend."""
    totals = engagement.daily_action_totals(_read(spark, data_dir, "action_daily"))
    return engagement.attach_daily_spend(totals, _read(spark, data_dir, "spend_daily")).select(
        "dt", "action_type", "user_id", "count_action", "spend", "spend_coin"
    )


def member_login_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of members who logged in each day."""
    return engagement.member_login_rate(_member_rows(spark, data_dir), _read(spark, data_dir, "segment_daily"))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly movement of accounts between segments."""
    return engagement.segment_transitions(_read(spark, data_dir, "segment_daily"))


def dormant_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members on the latest day without a login for two weeks or more."""
    status = _read(spark, data_dir, "member_status_daily")
    return engagement.dormant_members(
        status, membership.member_days(status, with_month=False), _read(spark, data_dir, "segment_daily")
    )


def weekly_active_users_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active accounts per week and tier."""
    return engagement.weekly_active_users_by_tier(_read(spark, data_dir, "action_daily"), _member_rows(spark, data_dir))


def spend_by_segment_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend by tier and segment."""
    return engagement.spend_by_segment_tier(
        _read(spark, data_dir, "spend_daily"), _member_rows(spark, data_dir), _read(spark, data_dir, "segment_daily")
    )


def coin_share_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly coin share of spend for members and non-members."""
    return engagement.coin_share_by_tier(_read(spark, data_dir, "spend_daily"), _member_rows(spark, data_dir))


def top_accounts_by_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day the ten accounts with the most action rows."""
    return engagement.top_accounts_by_actions(_read(spark, data_dir, "action_daily"))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active accounts per month and type."""
    return sketches.approx_monthly_active_users(_read(spark, data_dir, "action_daily"))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily quantiles of per-account spend."""
    return sketches.approx_spend_quantiles(_read(spark, data_dir, "spend_daily"))


# Sales and releases


def purchase_release_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with release age, same-month flag and bucket."""
    return releases.purchase_release_buckets(_read(spark, data_dir, "purchase_daily"))


def release_bucket_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly purchases and revenue by release bucket and tier."""
    return sales.release_bucket_revenue(_read(spark, data_dir, "purchase_daily"), _member_rows(spark, data_dir))


def item_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily purchases, buyers and revenue per item."""
    return sales.item_daily_sales(_read(spark, data_dir, "purchase_daily"))


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items with the most revenue each month."""
    return sales.top_items_by_revenue(_read(spark, data_dir, "purchase_daily"))


def preorder_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of purchases made before release."""
    return sales.preorder_share(_read(spark, data_dir, "purchase_daily"))


def new_release_sales_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of new items over their first four weeks."""
    return sales.new_release_sales_curve(_read(spark, data_dir, "purchase_daily"))


def purchase_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per month by number of purchase days."""
    return sales.purchase_frequency_distribution(_read(spark, data_dir, "purchase_daily"))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter items by monthly revenue."""
    return sketches.approx_top_items(_read(spark, data_dir, "purchase_daily"))


def approx_distinct_buyers_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per item."""
    return sketches.approx_distinct_buyers_per_item(_read(spark, data_dir, "purchase_daily"))


# Audits


def item_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date, price and sales period of every item."""
    return sales.item_catalogue(_read(spark, data_dir, "purchase_daily"))


def monthly_member_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members lost since the month before, per registration cohort."""
    return cohorts.monthly_member_churn(_read(spark, data_dir, "member_status_daily"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items that buyers of each item most often bought too."""
    return sales.items_bought_together(_read(spark, data_dir, "purchase_daily"))


# Accounts and revenue changes


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership, payments and activity to date of every account."""
    return accounts.account_profile(
        *(_read(spark, data_dir, t) for t in ("member_status_daily", "purchase_daily", "segment_daily", "action_daily", "spend_daily"))
    )


def free_to_member_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who log in without a membership, and how many go on to join."""
    return accounts.free_to_member_conversion(_members(spark, data_dir), _read(spark, data_dir, "segment_daily"))


# Journeys into and out of memberships


def segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the buyer's last known segment and its age."""
    return journeys.segment_at_purchase(_read(spark, data_dir, "purchase_daily"), _read(spark, data_dir, "segment_daily"))


def items_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items that accounts buy in the week before they become members."""
    return journeys.items_before_joining(_read(spark, data_dir, "member_status_daily"), _read(spark, data_dir, "purchase_daily"))


def membership_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts from first login to first purchase to membership."""
    return journeys.membership_funnel(*(_read(spark, data_dir, t) for t in ("member_status_daily", "purchase_daily", "segment_daily")))


def membership_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long memberships last, open ones included."""
    return journeys.membership_survival(_read(spark, data_dir, "member_status_daily"))


# Audiences and items


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and payers by month, tier and segment, with every subtotal."""
    return audiences.revenue_cube(_members(spark, data_dir), _read(spark, data_dir, "purchase_daily"), _read(spark, data_dir, "segment_daily"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts any two audiences share each month."""
    facts = (_read(spark, data_dir, t) for t in ("purchase_daily", "segment_daily", "action_daily"))
    return audiences.audience_overlap(audiences.monthly_audiences(_members(spark, data_dir), *facts))


def item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items grouped by shared buyers."""
    return sales.item_groups(_read(spark, data_dir, "purchase_daily"))


def unusual_item_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an item earned far more or less than usual."""
    return sales.unusual_item_days(_read(spark, data_dir, "purchase_daily"))


def personal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items for each buyer that it hasn't bought yet, learned from purchases up to two weeks before the last."""
    return recommendations.recommend_items(_read(spark, data_dir, "purchase_daily"))
