"""Check that approximate reports match exact results within their stated error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, format_string, when

from footfall.operators.sketches import heavy_hitters, probe_bloom_filter
from footfall.plans.reports import estimates
from tests.support import (
    row_multiset,
    dataset_path,
    connect_duckdb,
    july,
    view,
    make_views_df,
)


@pytest.fixture(params=["site", "awkward", "empty"])
def data_dir(request) -> str:
    if request.param == "site":
        return dataset_path("sf0.1")
    return request.getfixturevalue(f"{request.param}_dataset")


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_active_users(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT email) FROM page_views"
    expected = query_duckdb(
        data_dir,
        f"""SELECT 'day', process_date, {counts_sql} GROUP BY 2
        UNION ALL SELECT 'week', date_trunc('week', process_date)::DATE, {counts_sql} GROUP BY 2
        UNION ALL SELECT 'all', min(process_date), {counts_sql} HAVING count(*) > 0""",
    )
    actual = estimates.approx_active_users(spark, data_dir).collect()
    assert row_multiset(row[:3] for row in actual) == row_multiset(
        row[:3] for row in expected
    )
    for row, (*_, expected_users) in zip(sorted(actual), sorted(expected)):
        assert row.users == pytest.approx(expected_users, rel=0.03)


def test_late_view_sketches_merge_with_stored_sketches(spark):
    stored_df = estimates.build_daily_sketches(
        make_views_df(spark, [view("a"), view(""), view(None, on=2)])
    )
    late_df = estimates.build_daily_sketches(
        make_views_df(spark, [view("a"), view("b")])
    )
    assert row_multiset(
        estimates.estimate_active_users(stored_df.union(late_df))
    ) == row_multiset(
        [
            ("day", july(1), 4, 3),
            ("day", july(2), 1, 0),
            ("week", july(-1), 5, 3),
            ("all", july(1), 5, 3),
        ]
    )


def test_view_quantiles(spark, data_dir):
    counts = defaultdict(list)
    history_sql = "SELECT year(created_date), page_view FROM user_pageviews WHERE page_view IS NOT NULL"
    for year, count in query_duckdb(data_dir, f"{history_sql} ORDER BY 2"):
        counts[year].append(count)
    actual = estimates.approx_view_quantiles(spark, data_dir).collect()
    assert row_multiset(row[:3] for row in actual) == row_multiset(
        (year, pct, len(counts[year]))
        for year in counts
        for pct in (25, 50, 75, 90, 99)
    )
    for year, pct, row_count, value in actual:
        min_rank = bisect.bisect_left(counts[year], value) + 1
        max_rank = bisect.bisect_right(counts[year], value)
        tolerance = row_count / 1000 + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= row_count * pct / 100 <= max_rank + tolerance


def assert_heavy_hitters(actual: list, exact_counts: dict, min_share: float):
    row_count = sum(exact_counts.values())
    assert {row[0] for row in actual} >= {
        key for key, n in exact_counts.items() if n >= row_count * min_share
    }
    assert len({row[0] for row in actual}) == len(actual)
    for key, estimate, total in actual:
        assert exact_counts[key] >= row_count * min_share / 2
        assert abs(estimate - exact_counts[key]) <= row_count * min_share / 4
        assert total == row_count


def test_heavy_users(spark, data_dir):
    counts_sql = (
        "SELECT email, count(*) FROM page_views WHERE email IS NOT NULL GROUP BY 1"
    )
    actual = estimates.approx_heavy_users(spark, data_dir).collect()
    assert_heavy_hitters(actual, dict(query_duckdb(data_dir, counts_sql)), 0.001)


@pytest.mark.parametrize("partitions", [1, 200])
def test_heavy_hitters_are_detected_regardless_of_position_and_partitioning(
    spark, partitions
):
    row_id = col("id")
    key = (
        when(row_id < 1000, -1)
        .when(row_id >= 99_000, -2)
        .when(row_id % 97 == 0, -3)
        .when(row_id % 211 == 1, -4)
        .otherwise(row_id)
    )
    df = spark.range(0, 100_000, numPartitions=partitions).select(key.alias("key"))
    counts = Counter(row.key for row in df.collect())
    assert_heavy_hitters(heavy_hitters(df, "key", 0.01).collect(), counts, 0.01)


def test_known_user_filter(spark, data_dir):
    known_emails = {
        email for (email,) in query_duckdb(data_dir, "SELECT email FROM user_pageviews")
    }
    counts_sql = (
        "SELECT email, count(*) FROM page_views WHERE email IS NOT NULL GROUP BY 1"
    )
    actual = estimates.approx_known_user_filter(spark, data_dir).collect()
    assert row_multiset(row[:2] for row in actual) == row_multiset(
        query_duckdb(data_dir, counts_sql)
    )
    assert all(row.maybe_known is True for row in actual if row.email in known_emails)
    false_positive_flags = [
        row.maybe_known for row in actual if row.email not in known_emails
    ]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 200


def test_persisted_bloom_filter_is_compact_and_reusable(spark, tmp_path):
    emails_df = spark.range(200_000).select(
        "id", format_string("u%d@x.test", "id").alias("email")
    )
    estimates.write_known_users_filter(emails_df.filter("id < 100000"), str(tmp_path))
    assert sum(path.stat().st_size for path in tmp_path.iterdir()) < 2.5 * 100_000

    probed_df = probe_bloom_filter(
        emails_df, "email", spark.read.parquet(str(tmp_path)), "maybe_known"
    )
    positive_counts = dict(
        probed_df.filter("maybe_known").groupBy(col("id") < 100_000).count().collect()
    )
    assert positive_counts[True] == 100_000
    assert positive_counts[False] < 200
