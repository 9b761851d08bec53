import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from footfall.operators.ordering import (
    number_rows,
    number_rows_within,
    sort_canonically,
)
from tests.support import row_multiset, settings, table

SCHEMA = "name string, size int"
NAMES = [None, "", " ", "A", "a", "ｚ", "\U00020bb7"]


@pytest.fixture(autouse=True, params=[1, 23])
def slices(request, spark):
    """Set the shuffle partition count and stop AQE from coalescing these small partitions into one."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(
        spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": request.param}
    ):
        yield request.param


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def skewed_rows(hot_key: str | None) -> list[tuple]:
    choice = random.Random(3).choice
    return [
        (choice([hot_key, choice(NAMES)]), choice([None, *range(-9, 9)]))
        for _ in range(500)
    ]


def test_rows_are_sorted_and_numbered_by_code_point_with_nulls_last(spark):
    rows = skewed_rows("a")
    sorted_rows = sorted(rows, key=nulls_last)
    assert sort_canonically(table(spark, rows, SCHEMA)).collect() == sorted_rows
    assert row_multiset(
        number_rows(table(spark, rows, SCHEMA), "place")
    ) == row_multiset(
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)
    )


@pytest.mark.parametrize("hot", [None, "A"])
def test_group_row_numbers_are_consecutive_across_partitions(spark, hot):
    rows = skewed_rows(hot)
    group_counts = Counter()
    expected = []
    for row in sorted(rows, key=nulls_last):
        group_counts[row[0]] += 1
        expected.append((*row, group_counts[row[0]]))
    numbered_df = number_rows_within(
        table(spark, rows, SCHEMA), "place", "name", "size"
    )
    assert row_multiset(numbered_df) == row_multiset(expected)


def test_sort_distributes_identical_rows_across_partitions(spark, slices):
    duplicates_df = spark.range(0, 4000, numPartitions=20).select(
        (col("id") < 0).alias("same")
    )
    partition_sizes = row_multiset(
        sort_canonically(duplicates_df).select(spark_partition_id())
    )
    assert max(partition_sizes.values()) <= 3 * 4000 / slices
