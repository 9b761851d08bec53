"""Test that dictionary encoding shrinks the user/page merge shuffle without changing results."""

import random
from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col, expr, lit

from footfall import schemas
from footfall.operators import codes
from footfall.operators.codes import DictionaryEncoder
from footfall.operators.merge import merge_batch
from footfall.plans.history.merges import composite_key_merge, merge_by_page
from footfall.sources.dataset import load
from tests.support import (
    row_multiset,
    dataset_path,
    july,
    stage_metrics,
    table,
    taken_for_huge,
)

KEYS = ["email", "pages"]


def test_encoded_merge_shuffles_fewer_bytes_than_unencoded_merge(spark):
    data_dir = dataset_path("sf0.1")
    history_df = load(spark, data_dir, "user_page_history")
    views_df = load(spark, data_dir, "page_views")

    def measure_shuffle_bytes(merge_fn) -> int:
        stages = stage_metrics(
            spark, lambda: merge_fn().write.save(format="noop", mode="append")
        )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    baseline_bytes = measure_shuffle_bytes(
        lambda: merge_batch(history_df, views_df, july(21), KEYS)
    )
    assert (
        measure_shuffle_bytes(lambda: composite_key_merge(spark, data_dir))
        < 0.9 * baseline_bytes
    )


@pytest.mark.parametrize(
    "max_codes, as_if_huge", [(4096, False), (4096, True), (3, False)]
)
def test_encoding_preserves_merge_results_for_null_edge_case_and_duplicate_keys(
    spark, monkeypatch, max_codes, as_if_huge
):
    monkeypatch.setattr(codes, "MAX_CODES", max_codes)
    choice = random.Random(0).choice
    hot_page = b"products/shoes/running/trail"
    # The invalid UTF-8 page is synthetic test data.
    pages = [
        None,
        b"",
        b" ",
        b"0",
        b"1",
        hot_page.upper(),
        hot_page + b" ",
        b"x" * 999,
        b"\xff\xc3",
    ]

    def make_page_history_df(emails: list, pages: list):
        data = [
            (choice(emails), choice([hot_page, choice(pages)]), choice([None, 3]))
            for _ in range(900)
        ]
        data = table(spark, data, "email string, pages binary, page_view long")
        date_columns = {
            "created_date": lit(None).cast("date"),
            "last_active": lit(july(1)),
        }
        return data.withColumns({"pages": col("pages").cast("string"), **date_columns})

    def collect_with_binary_pages(df):
        return row_multiset(df.withColumn("pages", col("pages").cast("binary")))

    history_df = make_page_history_df([None, "", "ada", "idle"], [*pages, b"gone"])
    views_df = make_page_history_df(
        [None, "", "ada", "fresh"], [*pages, b"new"]
    ).select(*KEYS)
    assert DictionaryEncoder(history_df, "pages").columns == ["pages", "_code"]
    with taken_for_huge(spark) if as_if_huge else nullcontext():
        merged_df = merge_by_page(history_df, views_df, july(9))
        expected_df = merge_batch(history_df, views_df, july(9), KEYS)
        assert merged_df.schema == expected_df.schema
        assert collect_with_binary_pages(merged_df) == collect_with_binary_pages(
            expected_df
        )


def test_merge_handles_empty_history_or_batch(spark):
    history_rows = [("ada", "products/shoes", 1, july(1), july(1))] * 100
    history_df = table(spark, history_rows, schemas.PAGE_HISTORY)
    views_df = table(spark, [("bo", "home")], schemas.BATCH)
    assert row_multiset(
        merge_by_page(history_df, views_df.limit(0), july(9))
    ) == row_multiset(history_rows)
    inserted_df = merge_by_page(history_df.limit(0), views_df, july(9))
    assert inserted_df.collect() == [("bo", "home", 1, july(9), july(9))]


@pytest.mark.parametrize(
    "text", ["concat('article/', id)", "'home'", "repeat('x', 999)"]
)
def test_skips_encoding_for_rare_short_or_very_long_strings(spark, text):
    pages_df = spark.range(500_000).select(expr(text).alias("pages"))
    assert DictionaryEncoder(pages_df, "pages").shorten(pages_df) is pages_df
