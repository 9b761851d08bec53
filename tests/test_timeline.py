import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from footfall.operators.timeline import collect_days, distinct_days, fill_calendar
from tests.support import row_multiset, july, table, view, make_views_df

CALENDARS = {
    "one day": [1],
    "word edges": [0, 63, 64, 127, 128, 191],
    "outliers": [-18_000, 1, 2, 900_000],
    "years": range(0, 2000, 7),
}


@pytest.mark.parametrize("calendar", CALENDARS)
def test_collect_days_returns_sorted_distinct_days_per_group(spark, calendar):
    choice = random.Random(6).choice
    rows = [
        view(choice([None, *"abcdefgh"]), on=choice(CALENDARS[calendar]))
        for _ in range(60)
    ]
    expected = defaultdict(set)
    for email, _, day, *_ in rows:
        expected[email].add(day)

    views = make_views_df(spark, rows)
    days_df = views.groupBy("email").agg(
        collect_days(col("process_date"), distinct_days(views))
    )
    assert dict(days_df.collect()) == {
        email: sorted(days) for email, days in expected.items()
    }


def test_fill_calendar_fills_missing_days_with_zero(spark):
    rows = [(july(2), 1), (july(2), 2), (july(4), None), (None, 5)]
    filled_df = fill_calendar(
        table(spark, rows, "process_date date, n long"), [july(1), july(4)]
    )
    assert row_multiset(filled_df) == row_multiset(
        [(july(1), 0), (july(2), 3), (july(3), 0), (july(4), 0), (None, 5)]
    )
