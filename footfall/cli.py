"""Run Footfall's jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.operators.compare import diff_tables
from footfall.operators.profile import profile_tables
from footfall.plans.history.erasure import erase_users
from footfall.plans.history.nightly import catch_up, update_history
from footfall.plans.history.rebuild import rebuild_history
from footfall.plans.history.rollback import repair_history
from footfall.plans.history.run_log import apply_requests
from footfall.plans.history.snapshot_job import run_snapshot_job, run_snapshot_job_today
from footfall.plans.intake.deliveries import archive_batches
from footfall.plans.intake.validation import audit_headers, quarantine_bad_lines
from footfall.plans.verification.acceptance import check_acceptance
from footfall.plans.verification.fixtures import export_fixtures
from footfall.queries import QUERIES
from footfall.session import build_session
from footfall.settings import read_json_config
from footfall.sources.catalog import read_table, register_external_table
from footfall.sources.files import read_batch, read_snapshot, write_snapshot
from footfall.sources.lines import read_numbered_lines
from footfall.sources.manifest import Manifest, load_manifest, unload_manifest
from footfall.sources.storage import StoragePath
from footfall.sources.versions import PublishedTable
from footfall.streaming.history import start_snapshot_stream
from footfall.workspace import checkpoint

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100

# argparse settings for a repeatable option that takes a name and a value.
_KEY_VALUE_ARG_OPTIONS = {
    "nargs": 2,
    "action": "append",
    "default": [],
    "metavar": ("NAME", "VALUE"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check or comparison finds differences."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(f"footfall {args.command}", dict(args.conf))
    for table, path in args.register:
        register_external_table(spark, table, path)
    return args.run(spark, args) or 0


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Merge a directory of CSV page views with the history table into a Parquet snapshot."""
    config = read_json_config(spark, args.config) if args.config else None
    locations = {
        "page_views_path": args.page_views_path,
        "user_pageviews_tab": args.user_pageviews_tab,
        "output_path": args.output_path,
    }
    if args.today:
        run_snapshot_job_today(spark, config, **locations)
    else:
        run_snapshot_job(spark, config, process_date=args.process_date, **locations)


def _nightly(spark: SparkSession, args: Arguments) -> None:
    """Idempotently merge one day's CSV page views into the history table."""
    batch_df = read_batch(spark, args.page_views_path)
    update_history(
        _get_history_table(spark, args),
        batch_df,
        args.process_date,
        args.buckets,
        args.batch_id,
    )


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Merge all unapplied batches of stored page views, including late ones, into the history."""
    catch_up(_get_history_table(spark, args), _read_views(spark, args))


def _apply_requests(spark: SparkSession, args: Arguments) -> None:
    """Idempotently merge each batch requested in a run log into the history table."""
    views_df = _read_views(spark, args)
    requests_df = read_snapshot(spark, args.run_log_path, schemas.RUN_LOG)
    apply_requests(_get_history_table(spark, args), views_df, requests_df)


def _versions(spark: SparkSession, args: Arguments) -> None:
    """Show the latest published versions of the history table."""
    versions_df = PublishedTable(spark, args.table, args.root).list_versions()
    _write_or_show(versions_df.orderBy("version", ascending=False), args, args.root)


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back the history table to an earlier version so that later runs can be replayed."""
    PublishedTable(spark, args.table, args.root).roll_back(args.version)


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Roll back the history table to an earlier version, then merge all missing batches."""
    repair_history(
        PublishedTable(spark, args.table, args.root),
        _read_views(spark, args),
        args.version,
    )


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Stream updates to a snapshot table as CSV files arrive in a directory."""
    tables = (args.user_pageviews_tab, args.snapshot_table)
    start_snapshot_stream(
        spark, args.page_views_path, *tables, args.root, args.process_date, args.every
    ).awaitTermination()


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Split raw CSV files into valid page views and quarantined lines, and report header issues."""
    lines_df = read_numbered_lines(spark, args.page_views_path)
    quarantine_bad_lines(
        lines_df, args.accepted_path, args.quarantine_path, [args.page_views_path]
    )
    header_issues_df = audit_headers(lines_df).filter(
        "verdict <> 'ok' OR repeated_headers > 0"
    )
    _write_or_show(
        header_issues_df,
        args,
        args.page_views_path,
        args.accepted_path,
        args.quarantine_path,
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Write delivered batches to an archive table partitioned by day."""
    archive_batches(_read_views(spark, args), args.table, args.root)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Create or replace a history table using only the stored page views."""
    _warn_if_in_memory_catalog(spark)
    rebuild_history(_read_views(spark, args), args.table, args.buckets)


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Copy Parquet directories, excluding users who requested erasure, and write a receipt."""
    changes_df = read_snapshot(spark, args.changes_path, schemas.ACCOUNT_CHANGES)
    tables = {name: spark.read.parquet(path) for name, path in args.folder}
    receipt_df = erase_users(changes_df, tables, args.output_path)
    write_snapshot(receipt_df, args.receipt_path, [args.output_path, args.changes_path])


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load the files listed in a manifest into their tables."""
    _warn_if_in_memory_catalog(spark)
    manifest = _read_manifest(spark, args)
    loaded_tables = load_manifest(spark, manifest, dict(args.option))
    _write_or_show(
        profile_tables(spark, loaded_tables), args, args.manifest, *manifest.paths
    )


def _unload(spark: SparkSession, args: Arguments) -> None:
    """Drop the tables listed in a manifest and any databases left empty as a result."""
    _warn_if_in_memory_catalog(spark)
    unload_manifest(spark, _read_manifest(spark, args))


def _check(spark: SparkSession, args: Arguments) -> int:
    """Check that merging a manifest's batch and history produces its approved snapshot."""
    manifest = _read_manifest(spark, args)
    result = check_acceptance(
        spark,
        manifest,
        read_json_config(spark, args.config) if args.config else None,
        batch_table=args.batch_table,
        history_table=args.history_table,
        approved_table=args.approved_table,
    )
    _write_or_show(result.departures, args, args.manifest, *manifest.paths)
    return 0 if result.accepted else 1


def _export_fixtures(spark: SparkSession, args: Arguments) -> None:
    """Export page views, history and merge output as CSV for release checks, masking emails."""
    views_df = _read_views(spark, args)
    history_df = read_table(spark, args.user_pageviews_tab)
    secret = StoragePath(spark, args.secret_path).read_text().strip()
    export_fixtures(
        views_df,
        history_df,
        args.output_path,
        args.process_date,
        secret,
        args.compression,
    )


def _compare(spark: SparkSession, args: Arguments) -> int:
    """Show the rows that differ between two Parquet directories."""
    left_df = spark.read.parquet(args.left)
    right_df = spark.read.parquet(args.right)
    diff_df = checkpoint(
        diff_tables(left_df, right_df, args.exclude, expect_equal=True)
    )
    _write_or_show(diff_df, args, args.left, args.right)
    return 0 if diff_df.isEmpty() else 1


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a dataset directory."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args, args.data_dir)


def _get_history_table(spark: SparkSession, args: Arguments) -> PublishedTable:
    return PublishedTable(spark, args.table, args.root, args.initial_path)


def _read_views(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.views_table:
        return read_table(spark, args.views_table)
    return read_snapshot(spark, args.views_path, schemas.VIEWS)


def _read_manifest(spark: SparkSession, args: Arguments) -> Manifest:
    return Manifest.from_document(read_json_config(spark, args.manifest))


def _write_or_show(df: DataFrame, args: Arguments, *protected_paths: str) -> None:
    """Write all rows to the output path, or show the first rows if no path is set."""
    if args.output_path:
        write_snapshot(df, args.output_path, protected_paths)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _warn_if_in_memory_catalog(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "the catalog ends with this process; set spark.sql.catalogImplementation=hive"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument(
        "--register",
        help="first give a Parquet history folder a table name",
        **_KEY_VALUE_ARG_OPTIONS | {"metavar": ("TABLE", "PATH")},
    )
    parser.add_argument("--conf", help="a Spark setting", **_KEY_VALUE_ARG_OPTIONS)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    def add_views_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, *required_options)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--views-path", help="a Parquet folder of parsed views"
        )
        source_group.add_argument(
            "--views-table", help="a table of parsed views, such as the archive"
        )
        return subparser

    def add_output_option(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--output-path", help="write all rows here instead of showing the first"
        )
        return subparser

    snapshot_parser = add_command("snapshot", _snapshot)
    snapshot_parser.add_argument(
        "--config", help="JSON file with defaults for the options below"
    )
    for option in ("--page-views-path", "--user-pageviews-tab", "--output-path"):
        snapshot_parser.add_argument(option)
    date_group = snapshot_parser.add_mutually_exclusive_group()
    date_group.add_argument("--process-date", metavar="YYYY-MM-DD")
    date_group.add_argument(
        "--today", action="store_true", help="date the run by the clock"
    )

    nightly_parser = add_command(
        "nightly", _nightly, "--page-views-path", "--process-date"
    )
    nightly_parser.add_argument(
        "--batch-id", type=int, help="tells a late batch from the day's earlier ones"
    )
    for command_parser in (
        nightly_parser,
        add_views_command("catch-up", _catch_up),
        add_views_command("apply-requests", _apply_requests, "--run-log-path"),
    ):
        command_parser.add_argument("--table", required=True, help="the history table")
        command_parser.add_argument(
            "--root", required=True, help="folder for its snapshots and records"
        )
        command_parser.add_argument(
            "--initial-path", help="Parquet folder to start a new table from"
        )

    add_output_option(add_command("versions", _versions, "--table", "--root"))
    rollback_parser = add_command("roll-back", _roll_back, "--table", "--root")
    for command_parser in (
        rollback_parser,
        add_views_command("repair", _repair, "--table", "--root"),
    ):
        command_parser.add_argument(
            "--version", required=True, type=int, help="0 is the first snapshot"
        )

    follow_parser = add_command(
        "follow", _follow, "--page-views-path", "--user-pageviews-tab"
    )
    follow_parser.add_argument(
        "--snapshot-table", required=True, help="the table to publish"
    )
    follow_parser.add_argument(
        "--root", required=True, help="folder for its snapshots and checkpoint"
    )
    follow_parser.add_argument(
        "--process-date", help="by default, the day on which a file is picked up"
    )
    follow_parser.add_argument(
        "--every", help="such as '5 minutes'; by default, stop once drained"
    )

    path_options = ("--page-views-path", "--accepted-path", "--quarantine-path")
    add_output_option(add_command("validate", _validate, *path_options))

    add_views_command("archive", _archive, "--table", "--root")

    rebuild_parser = add_views_command("rebuild", _rebuild, "--table")
    for command_parser in (nightly_parser, rebuild_parser):
        command_parser.add_argument(
            "--buckets", type=int, help="store it in this many buckets by email"
        )

    erase_parser = add_command(
        "erase", _erase, "--changes-path", "--output-path", "--receipt-path"
    )
    erase_parser.add_argument(
        "--folder",
        required=True,
        **_KEY_VALUE_ARG_OPTIONS | {"metavar": ("NAME", "PATH")},
    )

    load_parser = add_output_option(add_command("load", _load, "--manifest"))
    load_parser.add_argument(
        "--option", help="a reader option for all entries", **_KEY_VALUE_ARG_OPTIONS
    )
    add_command("unload", _unload, "--manifest")

    check_parser = add_output_option(add_command("check", _check, "--manifest"))
    check_parser.add_argument(
        "--config", help="JSON file with a process_date, if the manifest has none"
    )
    check_parser.add_argument("--batch-table", default="page_views")
    check_parser.add_argument("--history-table", default="user_pageviews")
    check_parser.add_argument("--approved-table", default="approved_snapshot")

    export_options = ("--user-pageviews-tab", "--output-path", "--process-date")
    export_parser = add_views_command(
        "export-fixtures", _export_fixtures, *export_options
    )
    export_parser.add_argument(
        "--secret-path", required=True, help="a file with the secret for masking"
    )
    export_parser.add_argument(
        "--compression", choices=["gzip", "none"], default="gzip"
    )

    compare_parser = add_output_option(
        add_command("compare", _compare, "--left", "--right")
    )
    compare_parser.add_argument("--exclude", nargs="+", metavar="COLUMN")

    query_subparsers = add_command("query", _query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in QUERIES.items():
        summary = query.__doc__.partition("\n")[0]
        query_parser = add_output_option(
            query_subparsers.add_parser(name, help=summary, description=query.__doc__)
        )
        query_parser.add_argument("--data-dir", required=True)
    return parser
