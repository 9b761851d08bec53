"""Find which merge cases occur in real data, so that acceptance fixtures can cover each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from footfall.functions.dates import DateLike, date_literal
from footfall.functions.numbers import total
from footfall.operators.joins import union_all
from footfall.sources.dataset import DEFAULT_PROCESS_DATE, load


def count_merge_cases(
    history: DataFrame, batch: DataFrame, process_date: DateLike
) -> DataFrame:
    """Count the ``snapshot_rows`` in each ``merge_case``, with the minimum email as an example.

    Each row is ``returning``, ``idle`` or ``new``, and may also match any of these cases:

    - ``anonymous``: the email is null, so the row never matches;
    - ``repeated_email``: the same views are added to multiple rows that share an email;
    - ``count_zeroed``: a null count is treated as 0;
    - ``first_date_filled``: a null ``created_date`` is set to the process date;
    - ``last_date_moved_back``: ``last_active`` was later than the process date.

    A case with 0 rows in the approved test data is not covered by the acceptance check.
    """
    email = col("email")
    is_stored = col("is_stored").isNotNull()
    user_stats = (
        union_all([history.withColumn("is_stored", lit(True)), batch.select(email)])
        .groupBy(email)
        .agg(
            bool_or(~is_stored).alias("has_views"),
            count_if(is_stored).alias("rows"),
            count_if(is_stored & col("page_view").isNull()).alias("uncounted"),
            count_if(is_stored & col("created_date").isNull()).alias("undated"),
            count_if(col("last_active") > date_literal(process_date)).alias(
                "postdated"
            ),
        )
    )
    history_count = col("rows")
    is_matched = col("has_views") & email.isNotNull() & (history_count > 0)
    inserted_count = (col("has_views") & ~is_matched).cast("bigint")
    counts_by_case = {
        "returning": when(is_matched, history_count),
        "idle": when(~is_matched, history_count),
        "new": inserted_count,
        "anonymous": when(email.isNull(), history_count + inserted_count),
        "repeated_email": when(is_matched & (history_count > 1), history_count),
        "count_zeroed": col("uncounted"),
        "first_date_filled": when(is_matched, col("undated")),
        "last_date_moved_back": when(is_matched, col("postdated")),
    }
    case_summaries = [
        struct(
            lit(name).alias("merge_case"),
            total(row_count).alias("snapshot_rows"),
            F.min(when(row_count > 0, email)).alias("example_email"),
        )
        for name, row_count in counts_by_case.items()
    ]
    return user_stats.select(inline(array(*case_summaries)))


def merge_case_coverage(
    spark: SparkSession, data_dir: str, process_date: str = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Report the cases exercised by merging all of the dataset's views into its history."""
    history = load(spark, data_dir, "user_pageviews")
    views = load(spark, data_dir, "page_views")
    return count_merge_cases(history, views, process_date)
