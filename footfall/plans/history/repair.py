"""Detect and fix issues that the merge tolerates: duplicate rows, email variants, renamed users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from footfall import schemas
from footfall.functions.addresses import address_key, is_well_formed, normalize_email
from footfall.functions.dates import DateLike, date_literal
from footfall.functions.numbers import null_as_zero, total
from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup, union_all
from footfall.operators.merge import history_agg_columns
from footfall.operators.skew import repartition_unless_skewed
from footfall.sources.dataset import DEFAULT_PROCESS_DATE, load
from footfall.sources.files import require_no_input_overwrite, write_snapshot
from footfall.workspace import checkpoint, new_folder


def audit_history(history: DataFrame, process_date: DateLike) -> DataFrame:
    """Count the history rows that violate each data quality rule. The rules are not enforced.

    A row may violate several rules. A null value only violates the null checks.
    """
    email = col("email")
    view_count = col("page_view")
    created_date = col("created_date")
    last_active = col("last_active")
    row_rules = {
        "null_count": view_count.isNull(),
        "nonpositive_count": view_count < 1,
        "null_date": created_date.isNull() | last_active.isNull(),
        "reversed_dates": last_active < created_date,
        "future_date": greatest(created_date, last_active) > date_literal(process_date),
    }
    email_rules = {
        "null_email": email.isNull(),
        "malformed_email": ~is_well_formed(email),
        "untidy_email": normalize_email(email) != email,
        "repeated_email": email.isNotNull() & (col("rows") > 1),
    }
    counts_by_email = history.groupBy("email").agg(
        count("*").alias("rows"),
        *[count_if(is_violated).alias(name) for name, is_violated in row_rules.items()],
    )
    violation_counts = {
        name: when(is_violated, col("rows"))
        for name, is_violated in email_rules.items()
    }
    violation_counts |= {name: col(name) for name in row_rules}
    rule_results = [
        struct(
            lit(name).alias("rule_name"),
            total(violation_count).alias("bad_rows"),
            total("rows").alias("total_rows"),
        )
        for name, violation_count in violation_counts.items()
    ]
    return counts_by_email.select(inline(array(*rule_results)))


def reconcile_page_history(history: DataFrame, page_history: DataFrame) -> DataFrame:
    """Return the users whose history total differs from the sum of their per-page counts.

    The tables are updated by separate runs and drift apart when a run is missed or repeated.
    ``finding`` is ``no_pages`` or ``no_user`` if one table lacks the user, else ``totals_differ``.
    """
    user_views = col("user_views")
    page_views = col("page_views")
    tables = {"user_views": history, "page_views": page_history}
    view_count = null_as_zero("page_view")
    finding = (
        when(page_views.isNull(), "no_pages")
        .when(user_views.isNull(), "no_user")
        .otherwise("totals_differ")
    )
    return (
        union_all(
            df.select("email", view_count.alias(name)) for name, df in tables.items()
        )
        .dropna(subset="email")
        .groupBy("email")
        .agg(*[F.sum(name).alias(name) for name in tables])
        .filter(~user_views.eqNullSafe(page_views))
        .withColumns(
            {
                "difference": null_as_zero(user_views) - null_as_zero(page_views),
                "finding": finding,
            }
        )
    )


def merge_email_variants(history: DataFrame) -> DataFrame:
    """Return one row per email, ignoring case and padding, with a ``source_rows`` count.

    Identical rows are deduplicated, so their views count once. Rows without an email address are
    merged into a single row with a null email.
    """
    return (
        repartition_unless_skewed(
            history.withColumn("address", address_key(col("email"))), "address"
        )
        .groupBy("address", *schemas.HISTORY.names)
        .agg(count("*").alias("copies"))
        .groupBy(col("address").alias("email"))
        .agg(*history_agg_columns(), F.sum("copies").alias("source_rows"))
    )


def consolidate_history(history: DataFrame, path: str) -> DataFrame:
    """Merge email variants, write the result to ``path``, and return it with ``source_rows``."""
    require_no_input_overwrite(history, path)
    consolidated = checkpoint(merge_email_variants(history))
    write_snapshot(consolidated.select(*schemas.HISTORY.names), path)
    return consolidated


def merge_renamed_users(history: DataFrame, account_changes: DataFrame) -> DataFrame:
    """Return one row per person, keyed by the email address from their latest rename.

    Addresses belong to the same person if renames link them, directly or transitively, in either
    direction. ``addresses`` is the number of addresses per person. Null emails are excluded.
    """
    renames = account_changes.filter(col("kind") == "rename").dropna(
        subset=["email", "new_email"]
    )
    components = connected_components(renames, "email", "new_email").toDF(
        "email", "person"
    )
    rename_targets = renames.select(
        col("new_email").alias("email"),
        struct("requested_at", "change_id").alias("adopted"),
    )
    linked_emails = checkpoint(
        components.unionByName(rename_targets, allowMissingColumns=True)
        .groupBy("email")
        .agg(F.max("person").alias("person"), F.max("adopted").alias("adopted"))
    )
    non_null_history = history.dropna(subset="email")
    person_lookup = linked_emails.drop("adopted")
    unlinked_users = (
        join_lookup(
            non_null_history, person_lookup, "email", "left_anti", is_stored=True
        )
        .groupBy("email")
        .agg(lit(1).cast("bigint").alias("addresses"), *history_agg_columns())
    )
    linked_history = join_lookup(
        non_null_history, person_lookup, "email", "inner", is_stored=True
    ).drop("email")
    merged_users = (
        union_all([linked_emails, linked_history])
        .groupBy("person")
        .agg(
            F.max(struct("adopted", "email"))["email"].alias("email"),
            count("email").alias("addresses"),
            *history_agg_columns(),
        )
    )
    return unlinked_users.unionByName(merged_users.drop("person"))


def history_quality_audit(
    spark: SparkSession, data_dir: str, process_date: str = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Run the data quality audit on the dataset's history."""
    return audit_history(load(spark, data_dir, "user_pageviews"), process_date)


def page_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose totals differ between the dataset's user and page histories."""
    history = load(spark, data_dir, "user_pageviews")
    return reconcile_page_history(history, load(spark, data_dir, "user_page_history"))


def history_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's history with one row per email, and write it as a new snapshot."""
    history = load(spark, data_dir, "user_pageviews")
    return consolidate_history(history, new_folder(spark, "consolidated_history"))


def linked_address_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's history with each renamed user's rows merged under their current email."""
    history = load(spark, data_dir, "user_pageviews")
    return merge_renamed_users(history, load(spark, data_dir, "account_changes"))
