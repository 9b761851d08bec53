"""Exact counts of active users over time.

Each report shuffles by user once to collect their active days or weeks. The date range bounds the
size of that array and of every table derived from it, regardless of how many views a user has.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    try_element_at,
    when,
)

from footfall.functions.dates import week_start
from footfall.functions.numbers import null_as_zero, total
from footfall.operators.joins import union_all
from footfall.operators.timeline import (
    collect_days,
    distinct_days,
    fill_calendar,
    last_day_literal,
)
from footfall.session import create_literal_df
from footfall.sources.dataset import load


def activity_by_day(views: DataFrame, history: DataFrame) -> DataFrame:
    """Return the view count and the new, returning and cumulative users for each calendar day."""
    day = col("process_date")
    has_email = col("email").isNotNull()
    daily_counts = sorted(views.groupBy(day).count().dropna().collect())
    days = [date for date, _ in daily_counts]
    daily_views = create_literal_df(
        views.sparkSession, daily_counts, "process_date date, views bigint"
    )
    daily_users = (
        _visits(views, day, days, history)
        .groupBy(col("visit").alias("process_date"))
        .agg(
            total(when(~has_email, col("views"))).alias("anonymous_views"),
            count_if(has_email & (col("visit_no") == 0)).alias("new_users"),
            count_if(has_email & (col("visit_no") > 0)).alias("returning_users"),
        )
    )
    # The running sum covers one row per day. Users from the history seed it via the null-date row.
    return (
        fill_calendar(union_all([daily_views, daily_users]), days)
        .withColumn(
            "known_users",
            F.sum("new_users").over(Window.orderBy(day.asc_nulls_first())),
        )
        .filter(day.isNotNull())
    )


def rolling_users(
    views: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct users over the trailing ``n`` days as ``users_<n>d``, for each calendar day.

    Each user is counted through their latest visit on or before a given day, so a visit covers the
    days until the next one. Visits are aggregated by date and days covered before being exploded
    across those days, so the explode expands a few rows per day rather than a row per user.
    """
    days = distinct_days(views)
    end_date = coalesce(
        get("visits", col("visit_no") + 1), date_add(last_day_literal(days), 1)
    )
    days_covered = least(datediff(end_date, "visit"), lit(max(window_sizes)))
    user_counts = [
        total(when(col("age") < n, col("count"))).alias(f"users_{n}d")
        for n in window_sizes
    ]
    daily_users = (
        _visits(views, col("process_date"), days)
        .dropna(subset="email")
        .groupBy("visit", days_covered.alias("reach"))
        .count()
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("visit", "age").alias("process_date"))
        .agg(*user_counts)
    )
    return fill_calendar(daily_users, days)


def cohort_retention(views: DataFrame, history: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new users, from its first week onward.

    New users are those not present in the history. Weeks run from Monday to Sunday.
    """
    week = week_start("process_date")
    weeks = distinct_days(views, week)
    cohorts = (
        _visits(views, week, weeks, history)
        .dropna(subset="email")
        .groupBy(col("visits")[0].alias("cohort_week"), "visit")
        .count()
        .dropna(subset="cohort_week")
        .groupBy("cohort_week")
        .agg(map_from_entries(collect_list(struct("visit", "count"))).alias("users"))
    )
    retention_weeks = sequence(
        "cohort_week", last_day_literal(weeks), expr("INTERVAL 7 DAYS")
    )
    return (
        cohorts.select("*", posexplode(retention_weeks).alias("week_no", "week"))
        .select(
            "cohort_week",
            "week_no",
            try_element_at("users", "cohort_week").alias("cohort_users"),
            null_as_zero(try_element_at("users", "week")).alias("active_users"),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def growth_by_week(views: DataFrame, history: DataFrame) -> DataFrame:
    """Break down the week-over-week change in active users (growth accounting).

    Active users are ``new``, ``retained`` from the previous week, or ``resurrected`` after a longer
    absence. Users from the history count as resurrected on their first visit. ``churned`` users
    were active in the previous week but not this one. A week is omitted if neither it nor the
    previous week has views.
    """
    week = week_start("process_date")
    weeks = distinct_days(views, week)
    user_status = (
        when(col("visit_no") == 0, "new")
        .when(datediff("visit", get("visits", col("visit_no") - 1)) == 7, "retained")
        .otherwise("resurrected")
    )
    # Carry each week's users forward to the next week, where those not retained count as churned.
    users = col("users")
    is_prior_week = col("shift") > 0
    user_counts = [
        total(when(~is_prior_week & (col("kind") == status), users)).alias(
            f"{status}_users"
        )
        for status in ("new", "retained", "resurrected")
    ]
    return (
        _visits(views, week, weeks, history)
        .groupBy("visit", user_status.alias("kind"))
        .agg(count("email").alias("users"))
        .withColumn("shift", explode(lit([0, 7])))
        .groupBy(date_add("visit", "shift").alias("week"))
        .agg(*user_counts, total(when(is_prior_week, users)).alias("churned_users"))
        .withColumn("churned_users", col("churned_users") - col("retained_users"))
        .filter(col("week") <= last_day_literal(weeks))
    )


def _visits(
    views: DataFrame,
    period: Column,
    periods: list[datetime.date],
    history: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``email`` and ``visit``, the start date of a period in which it has views.

    ``visits`` is the user's sorted array of visits, and ``visit_no`` is the zero-based index into
    it. For users in the history, the array starts with a null that represents prior activity.
    Views with a null email are grouped per period, so ``views`` is their count for that period.
    """
    df = views.select("email", period.alias("visit"))
    if history is not None:
        df = union_all([df, history.select("email")])
    email, visit = col("email"), col("visit")
    history_sentinel = array_repeat(
        lit(None).cast("date"), F.max(visit.isNull().cast("int"))
    )
    visits = concat(history_sentinel, collect_days(visit, periods))
    return (
        df.groupBy(email, when(email.isNull(), visit))
        .agg(count(visit).alias("views"), visits.alias("visits"))
        .select(
            email,
            "views",
            "visits",
            posexplode_outer("visits").alias("visit_no", "visit"),
        )
    )


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset's daily views and its new, returning and cumulative users."""
    views = load(spark, data_dir, "page_views")
    history = load(spark, data_dir, "user_pageviews")
    return activity_by_day(views, history)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset's daily, 7-day and 28-day active users."""
    return rolling_users(load(spark, data_dir, "page_views"))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cohort retention for the dataset's new users."""
    views = load(spark, data_dir, "page_views")
    history = load(spark, data_dir, "user_pageviews")
    return cohort_retention(views, history)


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset's new, retained, resurrected and churned users by week."""
    views = load(spark, data_dir, "page_views")
    history = load(spark, data_dir, "user_pageviews")
    return growth_by_week(views, history)
