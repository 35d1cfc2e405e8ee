"""Jobs that store their result: each writes a table below the shared folder and returns it as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir
from ..sources.io import written
from . import queries, reports


def members_by_registration_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the membership stock per day and registration date."""
    return written(reports.members_by_registration_day(spark, data_dir), job_dir(spark, "members-by-registration-day"))


def new_members_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store registrations per date and lowest segment."""
    return written(reports.new_members_by_segment(spark, data_dir), job_dir(spark, "new-members-by-segment"))


def cohort_member_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store member-days per month and cohort."""
    return written(reports.cohort_member_days(spark, data_dir), job_dir(spark, "cohort-member-days"))


def cohort_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store member purchases per month and cohort."""
    return written(reports.cohort_purchase_revenue(spark, data_dir), job_dir(spark, "cohort-purchase-revenue"))


def daily_revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue and payers per day, tier and segment."""
    return written(reports.daily_revenue_by_tier(spark, data_dir), job_dir(spark, "daily-revenue-by-tier"))


def member_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the members' pay-per-use share per day."""
    return written(reports.member_purchase_share(spark, data_dir), job_dir(spark, "member-purchase-share"))


def daily_activity_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store activity per day, action type, tier and segment."""
    return written(reports.daily_activity_by_tier(spark, data_dir), job_dir(spark, "daily-activity-by-tier"))


def purchase_release_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every purchase with tier, segment and release age."""
    return written(reports.purchase_release_detail(spark, data_dir), job_dir(spark, "purchase-release-detail"))


def member_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the member-day table, partitioned by day."""
    return written(queries.member_days(spark, data_dir), job_dir(spark, "member-days"), "dt")


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store continuous membership periods."""
    return written(queries.membership_spells(spark, data_dir), job_dir(spark, "membership-spells"))


def monthly_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly revenue by kind and paying members."""
    return written(queries.monthly_revenue_summary(spark, data_dir), job_dir(spark, "monthly-revenue-summary"))


def item_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the item table."""
    return written(queries.item_catalogue(spark, data_dir), job_dir(spark, "item-catalogue"))


def account_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the profile of every account."""
    return written(queries.account_profile(spark, data_dir), job_dir(spark, "account-profile"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue and payers with every subtotal, the table behind the revenue dashboard."""
    return written(queries.revenue_cube(spark, data_dir), job_dir(spark, "revenue-cube"))


def completed_member_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the completed membership history, partitioned by day."""
    return written(queries.completed_member_status(spark, data_dir), job_dir(spark, "completed-status"), "dt")


def personal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the recommended items of every buyer."""
    return written(queries.personal_recommendations(spark, data_dir), job_dir(spark, "recommendations"))
