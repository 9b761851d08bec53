"""Test report and repair queries on a small dataset against hand-calculated results."""

import datetime

import pytest

from footfall.plans.intake.imports import count_parse_failures
from footfall.queries import QUERIES
from footfall.sources.manifest import ManifestEntry, Manifest
from tests.awkward_data import write_dataset
from tests.support import row_multiset, july, view, write_file

NOON = datetime.datetime(2020, 7, 9, 12)

# 5 July 2020 was a Sunday, so the views span two calendar weeks. Batch 3 duplicates batch 2.
INPUT_TABLES = {
    "page_views": [
        view("ada", "home", on=5, batch_id=1),
        view("cy", "home", on=5, batch_id=1),
        view("di", "news", on=5, batch_id=1),
        view(None, "home", on=5, batch_id=1),
        view("cy", "news", on=7, batch_id=2),
        view("cy", "news", on=7, batch_id=3, days_late=1),
        view("ed", "home", on=7, batch_id=4),
        view("ed", "home", on=7, batch_id=4),
    ],
    "user_pageviews": [
        ("ada", 10, july(-40), july(-3)),
        ("ada", 5, july(-50), july(-60)),
        ("bo@x", None, None, july(40)),
        (None, 0, july(1), july(1)),
    ],
    "user_pageviews_copy": [
        ("ada", 10, july(-40), None, NOON),
        ("ada", 10, july(-40), None, NOON),
    ],
    "user_page_history": [
        ("ada", "home", 9, None, None),
        ("ada", "news", 4, None, None),
        ("cy", "home", 2, None, None),
    ],
    "job_runs": [
        (1, 1, "2020-07-05", NOON, "succeeded"),
        (2, 1, "2020-07-05", NOON, "succeeded"),
        (3, 2, "2020-07-07", NOON, "succeeded"),
        (4, 4, "2020-07-07", NOON, "failed"),
    ],
    "account_changes": [
        (1, "rename", "ada", "ada2", NOON),
        (2, "rename", "ada2", "ada3", NOON),
        (3, "rename", "ghost", "spirit", NOON),
        (4, "erase", "bo@x", "ada", NOON),
    ],
}

EXPECTED_RESULTS = {
    "deduplicated_merge": [
        ("ada", 11, july(-40), july(5)),
        ("ada", 6, july(-50), july(5)),
        ("bo@x", 0, None, july(40)),
        (None, 0, july(1), july(1)),
        (None, 1, july(5), july(5)),
        ("cy", 2, july(5), july(7)),
        ("di", 1, july(5), july(5)),
        ("ed", 2, july(7), july(7)),
    ],
    "linked_address_merge": [
        ("ada3", 3, 15, july(-50), july(-3)),
        ("spirit", 2, 0, None, None),
        ("bo@x", 1, 0, None, july(40)),
    ],
    "page_history_reconciliation": [
        ("ada", 15, 13, 2, "totals_differ"),
        ("bo@x", 0, None, 0, "no_pages"),
        ("cy", None, 2, -2, "no_user"),
    ],
    "history_quality_audit": [
        ("null_email", 1, 4),
        ("malformed_email", 2, 4),
        ("untidy_email", 0, 4),
        ("repeated_email", 2, 4),
        ("null_count", 1, 4),
        ("nonpositive_count", 1, 4),
        ("null_date", 1, 4),
        ("reversed_dates", 1, 4),
        ("future_date", 1, 4),
    ],
    # For cy, the batch that ran twice and the one that never ran cancel out.
    "run_count_corrections": [
        ("ada", 1, 2, -1),
        ("di", 1, 2, -1),
        (None, 1, 2, -1),
        ("ed", 2, 0, 2),
    ],
    "column_profile_diff": [
        ("email", 4, 2, 1, 0, 2, 1),
        ("page_view", 4, 2, 1, 0, 3, 1),
        ("created_date", 4, 2, 1, 0, 3, 1),
        ("last_active", 4, 2, 0, 2, 4, 0),
    ],
    "merge_case_coverage": [
        ("returning", 2, "ada"),
        ("idle", 2, "bo@x"),
        ("new", 4, "cy"),
        ("anonymous", 2, None),
        ("repeated_email", 2, "ada"),
        ("count_zeroed", 1, "bo@x"),
        ("first_date_filled", 0, None),
        ("last_date_moved_back", 0, None),
    ],
    "daily_user_activity": [
        (july(5), 4, 1, 2, 1, 4),
        (july(6), 0, 0, 0, 0, 4),
        (july(7), 4, 0, 1, 1, 5),
    ],
    "rolling_active_users": [
        (july(5), 3, 3, 3),
        (july(6), 0, 3, 3),
        (july(7), 2, 4, 4),
    ],
    "weekly_cohort_retention": [
        (july(-1), 0, 2, 2, 1.0),
        (july(-1), 1, 2, 1, 0.5),
        (july(6), 0, 1, 1, 1.0),
    ],
    "weekly_growth_accounting": [(july(-1), 2, 0, 1, 0), (july(6), 1, 1, 0, 2)],
    "top_users": [
        (1, "ada", 16, 1),
        (2, "cy", 3, 3),
        (3, "ed", 2, 2),
        (4, "di", 1, 1),
        (5, "bo@x", 0, 0),
    ],
    "page_summary": [
        ("home", 5, 3, july(5), july(7), 0.625),
        ("news", 3, 2, july(5), july(7), 0.375),
    ],
    "recency_frequency_grid": [(july(-29), 10, 1, 15), (july(32), 0, 1, 0)],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("site"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, site, name):
    assert row_multiset(QUERIES[name](spark, site)) == row_multiset(
        EXPECTED_RESULTS[name]
    )


def test_counts_parse_failures_per_column(spark, tmp_path):
    # Some counts and dates are intentionally malformed.
    lines = [
        "header",
        "a,1,2020-07-01,",
        "b,1.5,2020-02-30,",
        "c,many,,",
        "d,,2020-07-02,",
    ]
    entry = ManifestEntry(
        "history", write_file(tmp_path / "1.csv", *lines), "user_pageviews"
    )
    assert row_multiset(count_parse_failures(spark, Manifest([entry]))) == row_multiset(
        [
            ("history", "page_view", "bigint", 3, 2, "1.5"),
            ("history", "created_date", "date", 3, 1, "2020-02-30"),
            ("history", "last_active", "date", 0, 0, None),
        ]
    )
