"""Tests that hot keys are detected and distributed across tasks without changing results."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    rand,
    repeat,
    spark_partition_id,
    when,
)

from footfall import schemas
from footfall.operators import joins, skew
from footfall.operators.compare import assert_tables_equal, diff_floats
from footfall.operators.joins import BROADCAST_BYTES, join_lookup
from footfall.operators.merge import merge_batch
from footfall.operators.ordering import number_rows, number_rows_within
from footfall.operators.skew import HotKeys, count_row_occurrences
from footfall.workspace import materialize
from tests.support import row_multiset, final_plan, july, rows_read, settings, table

NUM_TASKS = 24
NUM_ROWS = 600_000


@pytest.fixture(autouse=True)
def tasks_stay_apart(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": NUM_TASKS,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, shuffle_conf):
        yield


def make_skewed_history(spark, hot_key: str | None, identical: bool = False):
    """Build a history DataFrame in which every third row has ``hot_key`` as its email."""
    is_hot, row_id = col("id") % 3 == 0, col("id")
    email = when(is_hot, lit(hot_key)).otherwise(row_id.cast("string"))
    view_count = when(is_hot & lit(identical), 0).otherwise(row_id)
    df = spark.range(0, NUM_ROWS, numPartitions=40).select(
        email, view_count, *[lit(july(1))] * 2
    )
    return df.toDF(*schemas.HISTORY.names)


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot", ["kiosk", None])
def test_only_the_skewed_key_is_marked_hot(spark, hot):
    history_df = make_skewed_history(spark, hot)
    marked_df = HotKeys(history_df, "email").mark(history_df)
    assert marked_df.filter("_pieces > 1").select("email").distinct().collect() == [
        (hot,)
    ]
    assert not HotKeys(history_df, "page_view")


def test_salting_is_retry_safe_regardless_of_row_order(spark):
    history_df = make_skewed_history(spark, "kiosk")
    hot_keys = HotKeys(history_df, "email")
    assert_tables_equal(
        hot_keys.salt(history_df),
        hot_keys.salt(history_df.sortWithinPartitions(rand())),
    )


@pytest.mark.parametrize(
    "hot, identical", [("kiosk", False), ("kiosk", True), (None, False)]
)
def test_merge_distributes_hot_history_key_across_tasks(spark, hot, identical):
    history_df = make_skewed_history(spark, hot, identical)
    batch_df = table(
        spark, [(hot, "home")] * 2 + [("1", "home"), ("fresh", "home")], schemas.BATCH
    )
    merged_df = merge_batch(history_df, batch_df, july(2))
    assert largest_task_share(merged_df) < 2 / NUM_TASKS

    [(row_count, total_views)] = merged_df.agg(count("*"), F.sum("page_view")).collect()
    added_views = total_views - history_df.agg(F.sum("page_view")).first()[0]
    assert (row_count, added_views) == (
        (NUM_ROWS + 1, 2 * NUM_ROWS // 3 + 2) if hot else (NUM_ROWS + 2, 4)
    )


@pytest.mark.parametrize("hot", ["kiosk", None])
def test_count_row_occurrences_rescans_only_hot_key_files(spark, hot):
    history_df = materialize(
        make_skewed_history(spark, hot, identical=True).repartition("email")
    )

    def count_occurrences() -> None:
        counts_df = count_row_occurrences(history_df, "email", "copies")
        assert counts_df.agg(F.sum("copies"), F.max("copies")).first() == (
            NUM_ROWS,
            NUM_ROWS // 3,
        )

    # Sizing the table, sampling it and reading the non-hot keys each require a full scan.
    assert 3 * NUM_ROWS < rows_read(spark, count_occurrences) < 3.5 * NUM_ROWS


@pytest.mark.parametrize("keys", [["name"], ["name", "kind"]])
def test_hot_key_split_preserves_all_rows(spark, monkeypatch, keys):
    monkeypatch.setattr(skew, "FEW_ROWS", 3)
    # The invalid UTF-8 value is synthetic test data.
    hot_rows = [(b"a", 1), (b"", None), (None, 2), (b"\xff", 1)] * 9
    rare_rows = [(b"b", 1), (b"a ", None)]
    df = table(spark, hot_rows + rare_rows, "name binary, kind int")
    df = materialize(df.withColumn("name", col("name").cast("string")))
    split_dfs = HotKeys(df, keys).split(df)
    actual = [
        row_multiset(split_df.select(col("name").cast("binary"), "kind"))
        for split_df in split_dfs
    ]
    assert actual == [row_multiset(rare_rows), row_multiset(hot_rows)]


def test_row_numbering_distributes_skewed_table_across_tasks(spark):
    history_df = make_skewed_history(spark, "kiosk", identical=True)
    assert largest_task_share(number_rows(history_df, "place")) < 2 / NUM_TASKS

    numbered_df = number_rows_within(history_df, "place", "email", "page_view").filter(
        "place > 0"
    )
    assert largest_task_share(numbered_df) < 2 / NUM_TASKS
    stats_df = numbered_df.filter("email = 'kiosk'").agg(
        count_distinct("place"), F.max("place")
    )
    assert stats_df.collect() == [(NUM_ROWS // 3, NUM_ROWS // 3)]


def test_diff_floats_detects_single_change_within_hot_key(spark):
    left_df = make_skewed_history(spark, None).select(
        "email", (col("page_view") / 7).alias("score")
    )
    noisy_score = when(col("score") == 0, -1.0).otherwise(col("score") * (1 + 1e-9))
    diff_df = diff_floats(
        left_df, left_df.withColumn("score", noisy_score), "email", "score"
    )
    assert diff_df.collect() == [(None, 1, "changed", 0.0, -1.0)]


@pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 500, 0], ids=["broadcast", "screen", "salt"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_every_join_strategy_matches_native_join(spark, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(skew, "FEW_ROWS", 3)
    choice = random.Random(4).choice
    hot_keys = [("a", 1), ("a", None), (None, None), ("unlisted", 1)]
    rare_keys = [(f"rare{i}", 2) for i in range(30)]
    left = [
        (
            *choice([choice(hot_keys), choice(rare_keys[:20])]),
            {"x": choice([1, 2, None])},
        )
        for _ in range(300)
    ]
    left = table(spark, left, "name string, `the.kind` int, labels map<string,int>")
    lookup_rows = [
        (*key, note)
        for key in [*hot_keys[:3], *rare_keys[10:]]
        for note in ("one", None)
    ]
    lookup_df = table(spark, lookup_rows, "name string, `the.kind` int, note string")
    join_keys = ["name", "the.kind"]

    assert HotKeys(left, join_keys)
    joined_df = join_lookup(left, lookup_df, join_keys, how)
    expected_df = left.join(lookup_df, join_keys, how)
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


@pytest.mark.parametrize(
    "rows, width, fits", [(3, 1000, True), (3000, 30_000, False), (2_000_000, 0, False)]
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, rows, width, fits
):
    lookup_df = spark.range(rows).withColumn("text", repeat(lit("x"), width))
    joined_df = join_lookup(
        spark.range(-2, 3), lookup_df, "id", "left_semi", is_stored=True
    )
    assert bool(re.search("BroadcastHashJoin.*LeftSemi", final_plan(joined_df))) == fits
    assert row_multiset(joined_df) == row_multiset([(0,), (1,), (2,)])


def test_skips_broadcast_when_prefilter_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joined_df = join_lookup(spark.range(9), spark.range(1000), "id", "inner")
    assert "Broadcast" not in final_plan(joined_df)


def test_large_lookup_prefilters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    lookup_df = spark.range(0, NUM_ROWS, step=50)
    with mock.patch.object(
        joins, "_join_shuffled", wraps=joins._join_shuffled
    ) as shuffle_join_spy:
        assert (
            join_lookup(spark.range(NUM_ROWS), lookup_df, "id", "left_anti").count()
            == 0.98 * NUM_ROWS
        )
    assert shuffle_join_spy.call_args.args[0].count() < 0.025 * NUM_ROWS


def test_int_and_long_join_keys_match(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup_df = spark.range(100).select(col("id").cast("int"))
    assert join_lookup(spark.range(50, 150), lookup_df, "id", "inner").count() == 50
