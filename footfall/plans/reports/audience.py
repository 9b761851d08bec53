"""Audience and page traffic reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc, lit, row_number

from footfall.functions.dates import month_start
from footfall.functions.numbers import magnitude, total
from footfall.operators.merge import history_agg_columns
from footfall.sources.dataset import load


def audience_grid(history: DataFrame) -> DataFrame:
    """Count users and views by last active month and order of magnitude of total views per user."""
    return (
        history.dropna(subset="email")
        .groupBy("email")
        .agg(*history_agg_columns())
        .groupBy(
            month_start("last_active").alias("active_month"),
            magnitude(col("page_view")).alias("views_from"),
        )
        .agg(count("*").alias("users"), F.sum("page_view").alias("views"))
    )


def rank_users(views: DataFrame, history: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the top users by historical plus recent views, breaking ties by ascending email."""
    sort_order = [desc("total_views"), asc("email")]
    top_users_df = (
        views.select("email", lit(1).alias("page_view"), lit(True).alias("is_recent"))
        .unionByName(history.select("email", "page_view"), allowMissingColumns=True)
        .dropna(subset="email")
        .groupBy("email")
        .agg(
            total("page_view").alias("total_views"),
            count("is_recent").alias("recent_views"),
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # The unpartitioned window only processes the ``top_n`` rows left after the limit.
    return top_users_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def summarize_pages(views: DataFrame) -> DataFrame:
    """Compute each page's view count, distinct users, first and last dates, and share of views."""
    return (
        views.groupBy("pages")
        .agg(
            count("*").alias("views"),
            count_distinct("email").alias("users"),
            F.min("process_date").alias("first_date"),
            F.max("process_date").alias("last_date"),
        )
        .withColumn("view_share", col("views") / views.agg(count("*")).scalar())
    )


def recency_frequency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of the active and lapsed audiences in the dataset's history."""
    return audience_grid(load(spark, data_dir, "user_pageviews"))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's top 100 users by lifetime views."""
    return rank_users(
        load(spark, data_dir, "page_views"), load(spark, data_dir, "user_pageviews")
    )


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset's traffic per page."""
    return summarize_pages(load(spark, data_dir, "page_views"))
