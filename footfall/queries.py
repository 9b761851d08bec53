"""Registry of built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from footfall.models import automation, recommendations, returns, segments
from footfall.plans.history import (
    cutover,
    erasure,
    merges,
    nightly,
    rebuild,
    repair,
    rollback,
    run_log,
)
from footfall.plans.intake import deliveries, expiry, monitoring, spelling, validation
from footfall.plans.reports import activity, audience, estimates
from footfall.plans.verification import coverage, fixtures, migration
from footfall.streaming import history, traffic, users

QUERIES = {
    query.__name__: query
    for query in (
        merges.batch_summary,
        merges.incremental_merge,
        merges.composite_key_merge,
        merges.late_safe_merge,
        merges.deduplicated_merge,
        merges.snapshot_change_feed,
        merges.merge_reconciliation,
        nightly.history_update_in_place,
        nightly.daily_catch_up,
        run_log.run_log_replay,
        run_log.restartable_runs,
        run_log.run_count_corrections,
        run_log.batch_run_audit,
        rollback.history_rollback,
        rebuild.history_rebuild,
        rebuild.history_versions,
        rebuild.history_as_of,
        repair.history_quality_audit,
        repair.page_history_reconciliation,
        repair.history_consolidation,
        repair.linked_address_merge,
        erasure.user_erasure,
        cutover.external_history_table,
        cutover.managed_table_replace,
        validation.csv_quarantine,
        validation.csv_header_audit,
        deliveries.view_archive_load,
        expiry.view_archive_expiry,
        monitoring.repeated_batch_detection,
        monitoring.redelivered_views,
        monitoring.daily_volume_alerts,
        spelling.misspelt_address_matches,
        migration.canonical_sort,
        migration.tables_equal,
        migration.column_profile_diff,
        migration.table_fingerprints,
        migration.fingerprint_repair,
        migration.table_diff,
        migration.keyed_cell_diff,
        migration.table_diff_float_tolerance,
        migration.table_diff_nested,
        coverage.merge_case_coverage,
        fixtures.masked_fixture_export,
        activity.daily_user_activity,
        activity.rolling_active_users,
        activity.weekly_cohort_retention,
        activity.weekly_growth_accounting,
        audience.recency_frequency_grid,
        audience.top_users,
        audience.page_summary,
        estimates.approx_active_users,
        estimates.approx_view_quantiles,
        estimates.approx_heavy_users,
        estimates.approx_known_user_filter,
        history.stream_history_upsert,
        traffic.stream_daily_page_counts,
        traffic.stream_late_row_routing,
        users.stream_new_users,
        users.stream_activity_spells,
        returns.return_prediction,
        segments.user_segments,
        recommendations.page_recommendations,
        automation.automated_traffic_detection,
        automation.human_daily_traffic,
    )
}
