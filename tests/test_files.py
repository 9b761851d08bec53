"""Tests for the file readers and snapshot sink, using synthetic, deliberately malformed files."""

import datetime
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from footfall import schemas
from footfall.plans.intake.imports import (
    describe_folders,
    import_history_with_mixed_dates,
)
from footfall.sources.files import OverlapError, read_batch, read_files, write_snapshot
from footfall.sources.lines import read_numbered_lines
from tests.support import row_multiset, day, make_history_df, july, settings, write_file

ROWS = [("a", 1, july(1), july(2)), ("", None, None, None), (None, -1, None, july(3))]


def test_read_batch_maps_columns_by_position_and_tolerates_ragged_rows(spark, tmp_path):
    ragged_lines = [" a ,x", "   ", "b", "c,x,y", "email,pages"]
    write_file(tmp_path / "1.csv", "", "  ", "pages,email", *ragged_lines)
    write_file(
        tmp_path / "2.csv", "lost,view", ",x", '"",""', '"d,e",null', '"f\\",#x', "#g,x"
    )
    write_file(tmp_path / "3.csv", "\N{BYTE ORDER MARK}email,pages")
    assert row_multiset(read_batch(spark, str(tmp_path))) == row_multiset(
        [
            (" a ", "x"),
            ("b", None),
            ("c", "x"),
            ("email", "pages"),
            (None, "x"),
            (None, None),
            ("d,e", "null"),
            ("f\\", "#x"),
            ("#g", "x"),
        ]
    )


def test_very_wide_line_parses_as_single_row(spark, tmp_path):
    wide_lines = [
        "a" + ",x" * 30_000,
        '"b,c"' + ',"y"' * 30_000,
        '"' + 'd""' * 30_000 + '",z',
    ]
    folder = write_file(tmp_path / "1.csv", "h" + ",h" * 30_000, *wide_lines)
    expected = row_multiset([("a", "x"), ("b,c", "y"), ('d"' * 30_000, "z")])
    assert row_multiset(read_batch(spark, folder)) == expected
    assert row_multiset(read_files(spark, folder, schemas.BATCH)) == expected


def test_lines_with_tabs_are_not_treated_as_blank(spark, tmp_path):
    write_file(tmp_path / "1.csv", "email,pages", "\t", " \t ", "a,x", "\t")
    write_file(tmp_path / "2.csv", "\t", "email,pages")
    write_file(
        tmp_path / "3.csv", "\N{BYTE ORDER MARK}", "email,pages", "b,x", "\0c,\0"
    )
    tab_rows = [("\t", None), (" \t ", None), ("\t", None)]
    assert row_multiset(read_batch(spark, str(tmp_path))) == row_multiset(
        [*tab_rows, ("a", "x"), ("email", "pages"), ("b", "x"), ("\0c", "\0")]
    )


@pytest.mark.parametrize("start", [["header"], ["\t"], [" "] * 3000 + ["header"]])
def test_multi_split_read_drops_only_the_header(spark, tmp_path, start):
    views = [(f"user{number}", "home") for number in range(2000)]
    folder = write_file(tmp_path / "1.csv", *start, *map(",".join, views))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        df = read_batch(spark, folder)
        assert row_multiset(df) == row_multiset(views)
        assert df.select(spark_partition_id()).distinct().count() > 5
        assert not re.search("- Exchange |Python", df._jdf.queryExecution().toString())


def test_trimming_strips_spaces_and_preserves_tabs(spark, tmp_path):
    folder = write_file(
        tmp_path / "1.csv", "header", "\ta,\t5", '  "b, c",  "6"', '" d"  ,7'
    )
    df = read_files(spark, folder, schemas.HISTORY).select("email", "page_view")
    assert row_multiset(df) == row_multiset([("\ta", None), ("b, c", 6), (" d", 7)])


@pytest.mark.parametrize(
    "options, line",
    [
        ({"sep": "\t"}, '"a|""b"\tc'),
        ({"sep": "||"}, 'a|"b||c'),
        ({"sep": "|", "escape": "\\"}, '"a|\\"b"|c'),
        ({"sep": "|", "quote": "'"}, "'a|\"b'|c"),
        ({"multiLine": True}, '"a|""b",c'),
    ],
)
def test_custom_separators_quotes_and_escapes(spark, tmp_path, options, line):
    folder = write_file(tmp_path / "1.csv", "header", line)
    assert read_files(spark, folder, schemas.BATCH, options).collect() == [
        ('a|"b', "c")
    ]


def test_malformed_field_becomes_null_without_dropping_row(spark, tmp_path):
    lines = [
        "header",
        "  a ,  7,  2020-07-01,2020-7-2",
        "b,12.5,2020-02-30,2020-07-02,extra",
        "c",
    ]
    folder = write_file(tmp_path / "history.csv", *lines)
    df = read_files(spark, folder, schemas.HISTORY)
    assert df.schema == schemas.HISTORY
    assert row_multiset(df) == row_multiset(
        [("a ", 7, july(1), None), ("b", None, None, july(2)), ("c", None, None, None)]
    )


def test_options_override_the_defaults(spark, tmp_path):
    lines = [" a ; 7 ; 01.07.2020 ;NA", '"b;c";"NA";"";2020-07-02', '"";;']
    options = {
        "SEP": ";",
        "header": False,
        "ignoreTrailingWhiteSpace": True,
        "nullValue": "NA",
        "dateFormat": "dd.MM.yyyy",
    }
    df = read_files(
        spark, write_file(tmp_path / "1.csv", *lines), schemas.HISTORY, options
    )
    assert row_multiset(df) == row_multiset(
        [("a", 7, july(1), None), ("b;c", None, None, None), (None,) * 4]
    )


def test_json_lines(spark, tmp_path):
    lines = [
        '{"pages": "", "via": {"email": "other"}, "email": "\\u00e9 "}',
        '{"EMAIL": "a", "pages": null}',
        "  ",
        '{"email": "cut", "pages": "ho',
        '{"email": "unclosed"',
        "{'email': 'single quotes'}",
    ]
    folder = write_file(tmp_path / "1.json", *lines)
    df = read_files(spark, folder, schemas.BATCH, {"format": "json"})
    assert row_multiset(df) == row_multiset([("é ", ""), *[(None, None)] * 4])
    assert df.count() == 5
    assert df.filter("email IS NULL").count() == 4


def test_json_line_with_trailing_content_parses_as_null_row(spark, tmp_path):
    valid_json = '{"email": "a", "pages": "home"}'
    suffixes = [
        " junk",
        ",",
        "}",
        "]",
        valid_json,
        f",{valid_json}",
        f",{valid_json}]",
        '{"email": "cu',
        ',{"x": [1',
    ]
    folder = write_file(
        tmp_path / "1.json",
        f" {valid_json}\t",
        "\t",
        *(valid_json + suffix for suffix in suffixes),
    )
    df = read_files(spark, folder, schemas.BATCH, {"format": "json"})
    assert row_multiset(df) == row_multiset(
        [("a", "home"), *[(None, None)] * (1 + len(suffixes))]
    )


def test_header_names_are_reported_as_written(spark, tmp_path):
    folder = write_file(tmp_path / "1.csv", "n,N,,m", "1,x,2.5,")
    column_info = (
        describe_folders(spark, {"odd": folder}).orderBy("column_no").collect()
    )
    assert [row.column_name for row in column_info] == ["n", "N", "", "m"]
    assert read_files(spark, folder).columns == ["n", "N_2", "_3", "m"]


def test_self_describing_formats_use_embedded_schema(spark, tmp_path):
    make_history_df(spark, ROWS).write.orc(str(tmp_path / "orc"))
    assert row_multiset(
        read_files(spark, str(tmp_path / "orc"), options={"format": "orc"})
    ) == row_multiset(ROWS)


def test_schema_inference_scans_all_rows_of_all_files(spark, tmp_path):
    header = "small, big,ratio,day,seen.at,ok,none,odd"
    write_file(
        tmp_path / "1.csv",
        header,
        *["1,1,1,2020-07-01,2020-07-01 10:00:00,true,,1"] * 500,
    )
    write_file(
        tmp_path / "2.csv", header, "-2,3000000000,0.5,,2020-07-02,FALSE,,n/a,extra"
    )
    df = read_files(spark, str(tmp_path))
    assert df.dtypes == [
        ("small", "int"),
        ("big", "bigint"),
        ("ratio", "double"),
        ("day", "date"),
        ("seen.at", "timestamp"),
        ("ok", "boolean"),
        ("none", "string"),
        ("odd", "string"),
    ]
    last_row = (
        -2,
        3000000000,
        0.5,
        None,
        datetime.datetime(2020, 7, 2),
        False,
        None,
        "n/a",
    )
    assert row_multiset(df)[last_row] == 1


def test_describe_folders(spark, tmp_path):
    (tmp_path / "nothing").mkdir()
    folders = {
        "repeats": write_file(tmp_path / "repeats" / "1.csv", "n,m", "1,2", "n,m", "3"),
        "headers": write_file(tmp_path / "headers" / "1.csv", "n"),
        "blank": write_file(tmp_path / "blank" / "1.csv", "", " "),
        "nothing": str(tmp_path / "nothing"),
    }
    assert row_multiset(describe_folders(spark, folders)) == row_multiset(
        [
            ("repeats", 1, "n", "string", 3),
            ("repeats", 2, "m", "string", 2),
            ("headers", 1, "n", "string", 0),
        ]
    )
    assert describe_folders(spark, {}).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        describe_folders(spark, {"typo": str(tmp_path / "typo")})


def test_imports_history_with_mixed_date_formats(spark, tmp_path):
    lines = ["header", " a, 3,2020, 2020-7-2 10:00", "b,x,soon, ", "c"]
    folder = write_file(tmp_path / "1.csv", *lines)
    assert row_multiset(import_history_with_mixed_dates(spark, folder)) == row_multiset(
        [
            (" a", 3, day("2020-01-01"), july(2), 0),
            ("b", None, None, None, 2),
            ("c", None, None, None, 0),
        ]
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 2001)]
    write_file(tmp_path / "long.csv", *lines)
    write_file(tmp_path / "short.csv", "only")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        actual = read_numbered_lines(spark, str(tmp_path)).collect()
    expected = [("long.csv", *line) for line in enumerate(lines, 1)] + [
        ("short.csv", 1, "only")
    ]
    assert row_multiset(
        (path.rpartition("/")[2], *rest) for path, *rest in actual
    ) == row_multiset(expected)


def test_write_snapshot_overwrites_entire_folder(spark, tmp_path):
    stale_file = tmp_path / "out" / "part-left-over.parquet"
    folder = write_file(stale_file, "half a file")
    assert row_multiset(
        write_snapshot(make_history_df(spark, ROWS), folder)
    ) == row_multiset(ROWS)
    assert not stale_file.exists()


@pytest.mark.parametrize(
    "target", ["in 100%/history", "in 100%", "in 100%/x/../history/"]
)
def test_write_snapshot_rejects_target_overlapping_input(spark, tmp_path, target):
    stored_df = write_snapshot(
        make_history_df(spark, ROWS), f"{tmp_path}/in 100%/history"
    )
    with pytest.raises(OverlapError):
        write_snapshot(stored_df.filter("page_view > 0"), f"file://{tmp_path}/{target}")
    assert row_multiset(stored_df) == row_multiset(ROWS)


def test_write_snapshot_allows_sibling_folder_with_shared_prefix(spark, tmp_path):
    stored_df = write_snapshot(make_history_df(spark, ROWS), f"{tmp_path}/history_old")
    assert row_multiset(
        write_snapshot(stored_df, f"{tmp_path}/history")
    ) == row_multiset(ROWS)
