import datetime

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from footfall import schemas
from footfall.operators.merge import (
    join_history_and_summary,
    merge_batch,
    summarize_batch,
)
from footfall.plans.history.merges import (
    build_change_feed,
    merge_late_views,
    reconcile_merge,
)
from tests import brute_force
from tests.support import (
    row_multiset,
    day,
    make_history_df,
    july,
    settings,
    table,
    view,
    make_views_df,
)

PROCESS_DATE = july(21)

HISTORY = [
    ("regular", 5, july(1), july(2)),
    ("twin", 10, july(1), july(2)),
    ("twin", 20, july(3), july(4)),
    ("future", 1, july(40), july(50)),
    ("gaps", None, None, None),
    ("idle", None, None, None),
    ("quiet", 4, july(1), july(1)),
    (None, 7, july(1), july(2)),
]
BATCH = [
    ("regular", "home"),
    ("regular", "home"),
    ("regular", None),
    ("REGULAR", "home"),
    ("twin", "home"),
    ("future", "home"),
    ("gaps", "home"),
    ("", "home"),
    (None, "home"),
    (None, "about"),
]
SNAPSHOT = [
    ("regular", 8, july(1), PROCESS_DATE),
    ("REGULAR", 1, PROCESS_DATE, PROCESS_DATE),
    ("twin", 11, july(1), PROCESS_DATE),
    ("twin", 21, july(3), PROCESS_DATE),
    ("future", 2, july(40), PROCESS_DATE),
    ("gaps", 1, PROCESS_DATE, PROCESS_DATE),
    ("idle", 0, None, None),
    ("quiet", 4, july(1), july(1)),
    ("", 1, PROCESS_DATE, PROCESS_DATE),
    (None, 7, july(1), july(2)),
    (None, 2, PROCESS_DATE, PROCESS_DATE),
]


@pytest.fixture
def history(spark):
    return make_history_df(spark, HISTORY)


@pytest.fixture
def batch(spark):
    return table(spark, BATCH, schemas.BATCH)


@pytest.mark.parametrize("ansi", [True, False])
def test_merges_returning_idle_and_new_users(spark, history, batch, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        merged_df = merge_batch(history, batch, "2020-07-21")
        assert merged_df.dtypes == history.dtypes
        assert row_multiset(merged_df) == row_multiset(SNAPSHOT)


def test_merge_golden_case_with_empty_inputs_and_replay(spark):
    # Golden test case for the merge. The users are fictional and use a reserved example domain.
    james = "james@example.com"
    mary = "mary@example.com"
    john = "john@example.com"
    patricia = "patricia@example.com"
    history_rows = [
        (james, 10, day("2020-01-01"), day("2020-07-04")),
        (mary, 100, day("2020-02-04"), day("2020-02-04")),
        (john, 1, day("2020-03-04"), day("2020-06-04")),
    ]
    history_df = make_history_df(spark, history_rows)
    batch_df = table(
        spark, [(james, "home"), (james, "about"), (patricia, "home")], schemas.BATCH
    )

    snapshot_df = merge_batch(history_df, batch_df, PROCESS_DATE)
    new_user_row = (patricia, 1, PROCESS_DATE, PROCESS_DATE)
    assert row_multiset(snapshot_df) == row_multiset(
        [(james, 12, day("2020-01-01"), PROCESS_DATE), *history_rows[1:], new_user_row]
    )
    assert row_multiset(
        merge_batch(history_df, batch_df.limit(0), PROCESS_DATE)
    ) == row_multiset(history_rows)
    assert row_multiset(
        merge_batch(history_df.limit(0), batch_df, PROCESS_DATE)
    ) == row_multiset([(james, 2, PROCESS_DATE, PROCESS_DATE), new_user_row])
    replayed_df = merge_batch(snapshot_df, batch_df, PROCESS_DATE).select(
        "email", "page_view"
    )
    assert dict(replayed_df.collect()) == {james: 14, mary: 100, john: 1, patricia: 2}


def test_extra_history_columns_are_dropped(history, batch):
    assert row_multiset(
        merge_batch(history.withColumn("note", history.email), batch, PROCESS_DATE)
    ) == row_multiset(SNAPSHOT)


EMAILS = st.sampled_from([None, "", "a", "A", "b"])
DATES = st.none() | st.dates(july(1), july(60))
STORED_ROWS = st.tuples(EMAILS, st.none() | st.integers(-9, 2**40), DATES, DATES)


@search_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(stored=st.lists(STORED_ROWS, max_size=8), emails=st.lists(EMAILS, max_size=8))
def test_merge_matches_reference_implementation(spark, stored, emails):
    batch_df = table(spark, [(email, "home") for email in emails], schemas.BATCH)
    merged_df = merge_batch(make_history_df(spark, stored), batch_df, PROCESS_DATE)
    assert row_multiset(merged_df) == row_multiset(
        brute_force.merge(stored, emails, PROCESS_DATE)
    )


@pytest.mark.parametrize(
    "date", [None, "", "2020-02-30", "2020-7-1", "20200721", "2020-07-21 "]
)
def test_rejects_invalid_process_date(history, batch, date):
    with pytest.raises(ValueError, match="process_date"):
        merge_batch(history, batch, date)


def test_datetime_is_truncated_to_process_date(history, batch):
    assert row_multiset(
        merge_batch(history, batch, datetime.datetime(2020, 7, 21, 23))
    ) == row_multiset(SNAPSHOT)


def test_merge_supports_custom_keys_and_measures(spark):
    history_df = table(
        spark,
        [(1, "buy", 2, 1.5, july(1), july(2)), (1, None, 1, None, july(1), july(1))],
        "`shop.id` int, kind string, orders long, revenue double, "
        "created_date date, last_active date",
    )
    orders_df = table(
        spark,
        [(1, "buy", 2.0), (1, "buy", None), (1, None, 4.0), (2, "buy", None)],
        "`shop.id` int, kind string, price double",
    )
    merged_df = merge_batch(
        history_df,
        orders_df,
        PROCESS_DATE,
        ["shop.id", "kind"],
        "orders",
        {"revenue": "price"},
    )
    assert merged_df.dtypes == history_df.dtypes
    assert row_multiset(merged_df) == row_multiset(
        [
            (1, "buy", 4, 3.5, july(1), PROCESS_DATE),
            (1, None, 1, 0.0, july(1), july(1)),
            (1, None, 1, 4.0, PROCESS_DATE, PROCESS_DATE),
            (2, "buy", 1, 0.0, PROCESS_DATE, PROCESS_DATE),
        ]
    )


def test_join_history_and_summary_matches_full_outer_join(history, batch):
    summary_df = summarize_batch(batch, PROCESS_DATE)
    actual_df = join_history_and_summary(history, summary_df, "email", "page_view")
    expected_df = history.join(summary_df, "email", "full")
    assert row_multiset(
        actual_df.select("email", "stored_page_view", "incoming_page_view")
    ) == row_multiset(
        expected_df.select("email", history.page_view, summary_df.page_view)
    )


def test_merge_late_views_is_order_independent(spark, history):
    early_views = [view("regular", on=-5), view("future", on=3), view("fresh", on=2)]
    late_views = [view("regular", on=9), view("fresh", on=8), view("gaps", on=4)]
    single_merge_rows = row_multiset(
        merge_late_views(history, make_views_df(spark, early_views + late_views))
    )
    for first_batch, second_batch in [
        (early_views, late_views),
        (late_views, early_views),
    ]:
        intermediate_df = merge_late_views(history, make_views_df(spark, first_batch))
        assert (
            row_multiset(
                merge_late_views(intermediate_df, make_views_df(spark, second_batch))
            )
            == single_merge_rows
        )
    assert ("regular", 7, july(-5), july(9)) in single_merge_rows
    assert ("future", 2, july(3), july(50)) in single_merge_rows


def test_applying_change_feed_to_history_yields_snapshot(history, batch):
    changes = build_change_feed(history, summarize_batch(batch, PROCESS_DATE)).collect()
    preimages = row_multiset(
        (row.email, *row[2:5]) for row in changes if row.change_kind == "update"
    )
    postimages = row_multiset((row.email, *row[5:]) for row in changes)
    assert row_multiset(HISTORY) - preimages + postimages == row_multiset(SNAPSHOT)
    assert "quiet" not in {row.email for row in changes}


def test_reconciliation_totals_match_snapshot(history, batch):
    totals = reconcile_merge(history, batch).collect()
    assert row_multiset(totals) == row_multiset(
        [
            ("returning", 5, 36, 6, 5, 43, 1),
            ("idle", 3, 11, 0, 3, 11, 0),
            ("new", 0, 0, 4, 3, 4, 0),
        ]
    )
    assert sum(row.snapshot_views for row in totals) == sum(row[1] for row in SNAPSHOT)
