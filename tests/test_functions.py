import math

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType

from footfall.functions.addresses import address_key, is_well_formed
from footfall.functions.dates import today
from footfall.functions.numbers import is_close, magnitude
from footfall.functions.parsing import parse_date, parse_loose_date, parse_strict
from tests.support import day, settings, table


def assert_expression_results(spark, column_fn, cases: dict, data_type="string"):
    df = table(spark, [(value,) for value in cases], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == cases


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "data_type, readable, unreadable",
    [
        (
            LongType(),
            {"0042": 42, "+7": 7, "-1": -1},
            ["12.5", "1 204", "7 ", "7\n", "9" * 20],
        ),
        (
            DoubleType(),
            {"1": 1, "-.5": -0.5, "1e3": 1e3, "-Inf": -math.inf},
            ["1d", "0x1p3", "."],
        ),
        (
            DateType(),
            {"2020-02-29": day("2020-02-29")},
            ["2021-02-29", "2020", "0000-01-01"],
        ),
        (BooleanType(), {"TRUE": True, "false": False}, ["yes", "1", "t"]),
    ],
)
def test_strict_parsing(spark, ansi, data_type, readable, unreadable):
    cases = readable | dict.fromkeys([*unreadable, "", None])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            spark, lambda text: parse_strict(text, data_type), cases
        )


def test_parse_date_with_explicit_format(spark):
    invalid = [
        "31.06.2020",
        "1.6.2020",
        "2020-06-01",
        "01.06.20",
        "01.06.2020x",
        "01.06.+12020",
    ]
    cases = {"01.06.2020": day("2020-06-01")} | dict.fromkeys(invalid)
    assert_expression_results(spark, lambda text: parse_date(text, "dd.MM.yyyy"), cases)


def test_lenient_date_parsing(spark):
    valid = {
        "2020": "2020-01-01",
        " 2020-7 ": "2020-07-01",
        "2020-7-5": "2020-07-05",
        "2020-07-05T": "2020-07-05",
        "2020-07-05 at noon": "2020-07-05",
        "2020-07-05T23:30:00-11:00": "2020-07-05",
    }
    invalid = [
        "20200705",
        "2020-06-31",
        "2020-07-05x",
        "2020-07T1",
        "2020 x",
        "2020-",
        "\t2020",
    ]
    cases = {text: day(date) for text, date in valid.items()} | dict.fromkeys(invalid)
    assert_expression_results(spark, parse_loose_date, cases)


def test_address_key_lowercases_and_trims_only_ascii_spaces(spark):
    other_whitespace = "\ta\N{NO-BREAK SPACE}"
    cases = {
        " É@X.test ": "é@x.test",
        other_whitespace: other_whitespace,
        "  ": None,
        None: None,
    }
    assert_expression_results(spark, address_key, cases)


def test_well_formed_addresses(spark):
    cases = {
        " a@b ": True,
        "a b@c": True,
        " @b": False,
        "a@@b": False,
        "": False,
        None: None,
    }
    assert_expression_results(spark, is_well_formed, cases)


def test_magnitudes_are_exact(spark):
    cases = {-3: 0, 0: 0, 1: 1, 9: 1, 10: 10, 10**18 - 1: 10**17, 2**63 - 1: 10**18}
    assert_expression_results(spark, magnitude, cases, "bigint")


def test_is_close_handles_tolerances_nulls_and_infinities(spark):
    cases = {
        (None, None): True,
        (None, 0.0): False,
        (0.0, 1e-8): True,
        (0.0, 2e-8): False,
        (1000.0, 1000.009): True,
        (1000.0, 1000.02): False,
        (math.inf, math.inf): True,
        (math.inf, 1e308): False,
        (math.inf, -math.inf): False,
    }
    pair_type = "struct<a:double,b:double>"
    assert_expression_results(
        spark, lambda pair: is_close(pair.a, pair.b, 1e-5, 1e-8), cases, pair_type
    )


def test_today_uses_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "-12:00"}):
        western_date = today(spark)
    with settings(spark, {"spark.sql.session.timeZone": "+14:00"}):
        assert today(spark) > western_date
