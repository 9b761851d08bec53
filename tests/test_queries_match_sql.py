"""Compare each built-in query that has an exact SQL equivalent against that SQL run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from footfall.equivalent_sql import load_equivalent_sql
from footfall.queries import QUERIES
from tests.support import assert_matches_sql, dataset_path, taken_for_huge

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_equivalent_sql(query)
]


@pytest.fixture(
    scope="module", params=["site", "awkward", "awkward as if huge", "empty"]
)
def comparisons(request, spark, awkward_dataset, empty_dataset) -> dict[str, Future]:
    """Return a comparison future for each selected query.

    The comparisons run concurrently because a single query leaves most cores idle.
    """
    data_dirs = {"site": dataset_path("sf0.01"), "empty": empty_dataset}
    data_dir = data_dirs.get(request.param, awkward_dataset)
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]

    def compare_with_sql(query) -> None:
        assert_matches_sql(query(spark, data_dir), load_equivalent_sql(query), data_dir)

    size_context = taken_for_huge(spark) if "huge" in request.param else nullcontext()
    with size_context, ThreadPoolExecutor(4) as pool:
        query_names = sorted({test.callspec.params["name"] for test in selected_tests})
        return {
            name: pool.submit(compare_with_sql, QUERIES[name]) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
