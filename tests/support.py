"""Shared test helpers. All addresses and file contents in the tests are synthetic."""

import datetime
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.operators import joins, skew, timeline
from footfall.workspace import unique_name

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def dataset_path(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def day(iso_date: str | None) -> datetime.date | None:
    return iso_date and datetime.date.fromisoformat(iso_date)


def july(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Wednesday, 1 July 2020."""
    return datetime.date(2020, 6, 30) + datetime.timedelta(day_number)


def view(email, pages="home", on=1, batch_id=1, days_late=0) -> tuple:
    """Build a stored page view record dated ``july(on)``."""
    arrived_at = datetime.datetime.combine(july(on + 1 + days_late), datetime.time(2))
    return (email, pages, july(on), batch_id, arrived_at)


def table(spark: SparkSession, rows: Iterable[tuple], schema) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def make_views_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, schemas.VIEWS)


def make_history_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, schemas.HISTORY)


def write_file(path: Path, *lines: str) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path.parent)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def final_plan(rows: DataFrame) -> str:
    """Execute the query and return its final adaptive query execution (AQE) physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the aggregate metrics for each of its Spark stages."""
    sc = spark.sparkContext
    tag = unique_name("measured")
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in stage_metrics(spark, action))


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def taken_for_huge(spark):
    """Force the large-table code paths: key salting, shuffle joins and long date ranges."""
    with (
        mock.patch.object(skew, "FEW_ROWS", 3),
        mock.patch.object(joins, "BROADCAST_BYTES", -1),
        mock.patch.object(timeline, "MAX_BITMAP_WORDS", 0),
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
    ):
        yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each dataset table registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, tolerating float summation-order error."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert rows.dtypes == list(zip(relation.columns, types))
        expected = sorted(relation.fetchall(), key=_row_sort_key)
    actual = sorted(map(tuple, rows.collect()), key=_row_sort_key)
    assert len(actual) == len(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_same_value, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def _row_sort_key(row: tuple) -> list:
    return [
        repr(value) for value in sorted(row, key=lambda value: isinstance(value, float))
    ]


def _same_value(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other
