"""Tests for physical plan properties that affect performance on large tables."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from footfall.models.segments import compute_activity_features
from footfall.operators import joins
from footfall.operators.merge import merge_batch
from footfall.plans.history import merges
from footfall.plans.history.rebuild import history_as_of, rebuild_history
from footfall.plans.history.repair import merge_email_variants, linked_address_merge
from footfall.plans.history.run_log import apply_runs
from footfall.plans.reports import activity
from footfall.plans.verification import migration
from footfall.sources.dataset import load
from tests.support import dataset_path, final_plan, july, settings


@pytest.fixture(autouse=True)
def plans_for_large_tables(spark):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with settings(spark, large_table_conf):
        yield


def get_scan_columns(plan: str, table_name: str) -> list[str]:
    """Return the comma-separated columns read by each scan of ``table_name``."""
    matches = re.findall(rf"FileScan parquet \[([^]]*)].*/{table_name}\.parquet]", plan)
    return [re.sub(r"#\w+", "", columns) for columns in matches]


@pytest.mark.parametrize(
    "query, columns",
    [
        (merges.incremental_merge, "email"),
        (merges.composite_key_merge, "email,pages"),
        (merges.late_safe_merge, "email,process_date"),
        (merges.merge_reconciliation, "email"),
        (activity.daily_user_activity, "email,process_date"),
        (activity.rolling_active_users, "email,process_date"),
        (activity.weekly_cohort_retention, "email,process_date"),
    ],
)
def test_page_views_are_scanned_once_with_column_pruning(spark, query, columns):
    plan = final_plan(query(spark, dataset_path("sf0.001")))
    assert get_scan_columns(plan, "page_views") == [columns]
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_merge_scans_and_shuffles_each_side_once(spark):
    plan = final_plan(merges.incremental_merge(spark, dataset_path("sf0.001")))
    assert len(get_scan_columns(plan, "user_pageviews")) == 1
    assert plan.count("- Exchange ") == 2


def test_change_feed_scans_once_with_date_pushdown_and_no_shuffle_join(spark):
    with mock.patch.object(
        joins, "checkpoint", wraps=joins.checkpoint
    ) as checkpoint_spy:
        feed_df = merges.snapshot_change_feed(spark, dataset_path("sf0.001"))
    dfs = [call.args[0] for call in checkpoint_spy.call_args_list] + [feed_df]
    plan = "\n".join(map(final_plan, dfs))
    assert get_scan_columns(plan, "page_views") == ["email,process_date"]
    assert "EqualTo(process_date,2020-07-21)" in plan
    assert not re.search(
        "Python|NestedLoop|Cartesian|SortMergeJoin|ShuffledHashJoin", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        activity.daily_user_activity,
        activity.rolling_active_users,
        activity.weekly_cohort_retention,
        activity.weekly_growth_accounting,
        lambda spark, data_dir: compute_activity_features(
            load(spark, data_dir, "page_views")
        ),
    ],
)
def test_activity_queries_shuffle_by_email_once_without_sorting(spark, query):
    plan = final_plan(query(spark, dataset_path("sf0.001")))
    assert plan.count("- Exchange hashpartitioning(email") == 1
    assert not re.search(r"(Sort \[|(Sort|ObjectHash)Aggregate\(keys?=\[)email", plan)


def test_apply_runs_scans_page_views_once(spark):
    table_names = ("user_pageviews", "page_views", "job_runs")
    history_df, views_df, runs_df = (
        load(spark, dataset_path("sf0.001"), name) for name in table_names
    )
    plan = final_plan(
        apply_runs(
            history_df, views_df, runs_df.withColumn("process_date", lit(july(1)))
        )
    )
    assert get_scan_columns(plan, "page_views") == ["email,batch_id"]
    assert "SortAggregate" not in plan


def test_bucketed_history_is_not_shuffled(spark, database):
    views_df = load(spark, dataset_path("sf0.001"), "page_views")
    history_df = rebuild_history(views_df, f"{database}.history", buckets=8)
    plan = final_plan(merge_batch(history_df, views_df, july(22)))
    assert plan.count("Bucketed: true") == 1
    assert plan.count("- Exchange ") == 1


@pytest.mark.parametrize(
    "query",
    [
        migration.table_diff,
        migration.keyed_cell_diff,
        migration.table_diff_float_tolerance,
        lambda spark, data_dir: merge_email_variants(
            load(spark, data_dir, "user_pageviews")
        ),
    ],
)
def test_diffs_and_email_variant_merge_shuffle_once(spark, query):
    assert final_plan(query(spark, dataset_path("sf0.001"))).count("- Exchange ") == 1


def test_history_as_of_uses_one_shuffle_and_no_window(spark):
    plan = final_plan(history_as_of(spark, dataset_path("sf0.001")))
    assert plan.count("- Exchange ") == 1 and "Window" not in plan


def test_unlinked_users_are_shuffled_once_and_never_sorted(spark):
    plan = final_plan(linked_address_merge(spark, dataset_path("sf0.001")))
    unlinked_plan = plan[: plan.index("LeftAnti")]
    assert unlinked_plan.count("- Exchange ") == 1 and "Sort" not in unlinked_plan


def test_equality_checks_share_one_scan_of_the_copy(spark):
    plan = final_plan(migration.tables_equal(spark, dataset_path("sf0.001")))
    assert len(get_scan_columns(plan, "user_pageviews_copy")) == 1
