"""Recommend unseen pages based on what similar users view.

This is a mixture model: each user belongs to a cluster (the ``audience`` column), and each cluster
has its own probability distribution over pages. Users are initialized by their favourite among the
top pages, then reassigned to the maximum-likelihood cluster. This is one iteration of hard
expectation maximization; further iterations give negligible gains on held-out views. All users and
pages are included, the probabilities stay in a DataFrame, and the cost is linear in the number of
views because there are no pairwise user or page comparisons.
"""

import datetime
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    lead,
    least,
    lit,
    log,
    log1p,
    max_by,
    posexplode,
    row_number,
    sequence,
    transform,
    when,
    zip_with,
)

from footfall.operators.joins import fits_broadcast, join_lookup, union_all
from footfall.operators.ordering import number_rows
from footfall.operators.skew import HotKeys, count_row_occurrences, estimate_task_count
from footfall.session import create_literal_df
from footfall.sources.dataset import get_latest_process_date, load
from footfall.workspace import checkpoint, materialize

HELD_OUT_DAYS = 7

# Total pseudo-count added to each cluster, distributed by global page popularity. This prior
# dominates for small clusters.
_COMMON_PAGES = 1000.0

_RANKS_PER_ROW = 64


def recommend_pages(
    views: DataFrame, top_k: int = 5, n_clusters: int = 40
) -> DataFrame:
    """Return each user's ``top_k`` unseen ``pages``, with a 1-based rank in ``place``.

    Each cluster ranks all pages by probability, and users get the top unseen pages of their
    cluster. A user gets fewer than ``top_k`` only if there are not enough unseen pages.
    """
    user_pages = materialize(
        count_row_occurrences(views.select("email", "pages").dropna(), "email", "views")
    )
    assignments = _ClusterPageCounts(
        _assign_initial_clusters(user_pages, n_clusters), n_clusters + 1
    ).best_audiences()
    return _top_unseen_pages(
        assignments,
        _ClusterPageCounts(assignments, n_clusters + 1).rankings(top_k),
        top_k,
    )


def _assign_initial_clusters(user_pages: DataFrame, n_clusters: int) -> DataFrame:
    """Add each user's initial ``audience``. Users who viewed no top page share one extra cluster."""
    page_stats = user_pages.groupBy("pages").agg(
        F.count("*").alias("users"), F.sum("views").alias("views")
    )
    top_pages = page_stats.orderBy(desc("users"), "pages").take(n_clusters)
    # Each top page seeds a cluster. Views of less popular pages carry more weight.
    seed_rows = [
        (page.pages, cluster_id, page.views**-0.5)
        for cluster_id, page in enumerate(top_pages)
    ]
    seeds = create_literal_df(
        user_pages.sparkSession, seed_rows, "pages string, audience int, pull double"
    )
    # Perturb the score slightly by cluster id to break ties.
    initial_cluster = max_by("audience", F.expr("views * pull * (1 - audience * 1e-9)"))
    return materialize(
        _with_user_totals(
            user_pages, seeds, "left", {"favourite": initial_cluster}
        ).select(
            "email", "pages", coalesce("favourite", lit(n_clusters)).alias("audience")
        )
    )


def _with_user_totals(
    user_pages: DataFrame,
    pages: DataFrame,
    how: str,
    aggregates: dict[str, Column],
    **derived_cols: Column,
) -> DataFrame:
    """Add per-user ``aggregates`` to materialized ``user_pages``, computed after joining ``pages``.

    Partial aggregates for all clusters are much larger than an input row, so rows are repartitioned
    by user first. Only hot keys (users with too many rows for one task) use partial aggregation.
    ``derived_cols`` are extra inputs to the aggregates and are also computed after the shuffle.
    """
    regular_rows, hot_rows = HotKeys(user_pages, "email").split(user_pages)

    def join_pages(df: DataFrame) -> DataFrame:
        return join_lookup(df, pages, "pages", how, is_stored=True)

    def partition_by_user(df: DataFrame) -> DataFrame:
        return df.repartition(
            estimate_task_count(user_pages), "email"
        ).sortWithinPartitions("email", "pages")

    # A broadcast join preserves partitioning, so it can run last to avoid shuffling the page columns.
    joined = (
        join_pages(partition_by_user(regular_rows))
        if fits_broadcast(pages)
        else partition_by_user(join_pages(regular_rows))
    )
    user_window = Window.partitionBy("email")
    window_exprs = [
        expr.over(user_window).alias(name) for name, expr in aggregates.items()
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    hot_totals = (
        join_pages(hot_rows).withColumns(derived_cols).groupBy("email").agg(*agg_exprs)
    )
    regular_with_totals = joined.withColumns(derived_cols).select(
        *user_pages.columns, *window_exprs
    )
    return regular_with_totals.unionByName(
        hot_rows.join(broadcast(hot_totals), "email")
    )


class _ClusterPageCounts:
    """User counts per page and cluster, built from user-page pairs labelled with an ``audience``."""

    def __init__(self, assignments: DataFrame, n_clusters: int):
        self._labelled = assignments
        self._audiences = n_clusters
        counts = self._for_each("int(count_if(audience = {}))").alias("users")
        pages = checkpoint(
            assignments.groupBy("pages").agg(counts, F.count("*").alias("everybody"))
        )
        [sizes] = pages.agg(self._for_each("coalesce(sum(users[{}]), 0)")).first()
        self._sizes = [size + _COMMON_PAGES for size in sizes]
        pseudo_count = col("everybody") * _COMMON_PAGES / max(sum(sizes), 1)
        self._pages = pages.select("pages", "users", pseudo_count.alias("common"))

    def best_audiences(self) -> DataFrame:
        """Return user-page pairs with the user's most likely ``audience`` and ``seen_pages`` count."""
        log_probs = transform(self._chances(), lambda prob: log(prob))
        aggregates = {
            f"log_{n}": F.expr(f"sum(get(logs, {n}))") for n in range(self._audiences)
        }
        # Leave-one-out: exclude the user from their cluster's counts, or they would never be reassigned.
        own_cluster_count = col("users")[col("audience")] + col("common")
        aggregates |= {
            "without_own": F.sum(log1p(-1 / own_cluster_count)),
            "seen_pages": F.count("*"),
        }
        log_likelihoods = self._for_each("log_{0} + if(audience = {0}, without_own, 0)")
        return materialize(
            _with_user_totals(
                self._labelled, self._pages, "inner", aggregates, logs=log_probs
            )
            .withColumn("fits", log_likelihoods)
            .withColumn(
                "audience", F.expr("int(array_position(fits, array_max(fits))) - 1")
            )
            .select("email", "pages", "audience", "seen_pages")
        )

    def rankings(self, top_k: int) -> DataFrame:
        """Return each page's 0-based ``rank`` per ``audience``, truncated to the depth its users need.

        A user with n ``seen_pages`` needs at most the first n + ``top_k`` pages.
        """
        candidates = (
            self._pages.select(
                posexplode(self._chances()).alias("audience", "chance"), "pages"
            )
            .join(broadcast(self._least_chances(top_k)), "audience")
            .filter(col("chance") >= col("least"))
            .select("audience", (-col("chance")).alias("chance"), "pages", "depth")
        )
        numbered = number_rows(candidates, "number")
        cluster_offsets = numbered.groupBy("audience").agg(
            F.min("number").alias("start")
        )
        return checkpoint(
            numbered.join(broadcast(cluster_offsets), "audience")
            .withColumn("rank", col("number") - col("start"))
            .filter(col("rank") < col("depth"))
            .select("audience", "rank", "pages")
        )

    def _least_chances(self, top_k: int) -> DataFrame:
        """Return each cluster's ranking ``depth`` and minimum candidate probability (``least``).

        The prior alone gives ``depth`` pages at least that probability. Its histogram is cheap to
        collect: there are fewer than sqrt(2 * n) distinct values for n user-page pairs.
        """
        prior_histogram = sorted(
            self._pages.groupBy("common").count().collect(), reverse=True
        )
        cumulative_counts = list(accumulate(count for _, count in prior_histogram[:-1]))
        depths = (
            self._labelled.groupBy("audience")
            .agg(F.max("seen_pages") + top_k)
            .collect()
        )
        bounds = [
            (
                cluster_id,
                depth,
                prior_histogram[bisect_left(cumulative_counts, depth)].common
                / self._sizes[cluster_id],
            )
            for cluster_id, depth in depths
        ]
        schema = "audience int, depth bigint, least double"
        return create_literal_df(self._pages.sparkSession, bounds, schema)

    def _chances(self) -> Column:
        sizes = F.expr(f"array({', '.join(f'{size}D' for size in self._sizes)})")
        return zip_with(
            "users", sizes, lambda users, size: (users + col("common")) / size
        )

    def _for_each(self, sql_template: str) -> Column:
        return F.expr(
            f"array({', '.join(map(sql_template.format, range(self._audiences)))})"
        )


def _top_unseen_pages(
    assignments: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's ``top_k`` unseen pages from their cluster's ranking.

    Seen ranks are shuffled as 64-bit bitmaps (``bits``), one row per block of ranks beginning at
    ``start``. Most users need one row. Each row yields the first unseen ranks before the user's
    next row.
    """
    rank = col("rank")
    start = col("start")
    bitmap = col("bits")
    seen_ranks = (
        join_lookup(
            assignments, rankings, ["audience", "pages"], "inner", is_stored=True
        )
        .filter(rank < col("seen_pages") + top_k)
        .withColumn("start", rank - rank % _RANKS_PER_ROW)
        .withColumn("bits", F.expr(f"shiftleft(1L, int(rank % {_RANKS_PER_ROW}))"))
    )
    empty_bitmaps = assignments.withColumns({"start": lit(0), "bits": lit(0)})
    user_window = Window.partitionBy("email")
    last_rank = least(
        lead(start).over(user_window.orderBy(start)) - 1,
        start + bit_count(bitmap) + top_k,
    )
    is_unseen = when(rank - start < _RANKS_PER_ROW, getbit(bitmap, rank - start) == 0)
    recommended_ranks = (
        union_all([seen_ranks, empty_bitmaps])
        .groupBy("email", "audience", "start")
        .agg(bit_or(bitmap).alias("bits"))
        .withColumn("last", last_rank)
        .withColumn("rank", explode(sequence("start", "last")))
        .filter(is_unseen.otherwise(True))
        .withColumn("place", row_number().over(user_window.orderBy(rank)))
        .filter(col("place") <= top_k)
    )
    recommendations = join_lookup(
        recommended_ranks, rankings, ["audience", "rank"], "inner", is_stored=True
    )
    return recommendations.select("email", "place", "pages")


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five pages per user, holding out the dataset's last week for evaluation."""
    views = load(spark, data_dir, "page_views")
    last_training_day = get_latest_process_date(views) - datetime.timedelta(
        HELD_OUT_DAYS
    )
    return recommend_pages(views.filter(col("process_date") <= last_training_day))
