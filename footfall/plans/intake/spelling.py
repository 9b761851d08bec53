"""Detect misspelled email addresses, which the merge would insert as new users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from footfall.functions.addresses import email_match_key
from footfall.functions.numbers import null_as_zero
from footfall.operators.joins import join_evenly, union_all
from footfall.sources.dataset import load
from footfall.workspace import materialize


def match_misspelled_emails(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return batch emails found in the history only under another spelling, with their ``views``.

    ``stored_email`` is the matching history email with the most views, with ties broken by lowest
    email. Addresses are joined on a match key, which avoids pairwise comparison.
    """
    email = col("email")
    stored_views = col("stored")
    inputs = [
        batch.select(email, lit(1).alias("views")),
        history.select(email, null_as_zero("page_view").alias("stored")),
    ]
    users = materialize(
        union_all(inputs)
        .groupBy(email)
        .agg(count("views").alias("views"), F.sum(stored_views).alias("stored"))
        .withColumn("spelling", email_match_key(email))
    ).dropna(subset="spelling")
    canonical_emails = (
        users.filter(stored_views.isNotNull())
        .groupBy("spelling")
        .agg(min_by(email, struct(-stored_views, email)).alias("stored_email"))
    )
    unmatched_users = users.filter(stored_views.isNull())
    return join_evenly(unmatched_users, canonical_emails, "spelling", "inner").select(
        email, "views", "stored_email"
    )


def misspelt_address_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dataset's apparently new emails that are misspellings of existing users' emails."""
    views = load(spark, data_dir, "page_views")
    history = load(spark, data_dir, "user_pageviews")
    return match_misspelled_emails(views, history)
