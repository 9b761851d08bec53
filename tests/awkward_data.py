"""A small dataset of edge-case rows that conform to the schemas.

All values are synthetic, and the CSV lines are intentionally malformed.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.sources.dataset import TABLES
from tests.support import july, view

HOT_EMAIL = "kiosk@example.test"

_EDGE_CASE_EMAILS = [
    None,
    "",
    " ",
    "@",
    "null",
    "a@@example.test",
    "KIOSK@example.test",
    " kiosk@example.test ",
    "kiosk@example.test\N{NO-BREAK SPACE}",
    "é@example.test",
    "e\N{COMBINING ACUTE ACCENT}@example.test",
    "É@example.test",
    "ｚ@example.test",
    "\U00020bb7@example.test",
    "x" * 200 + "@example.test",
]
_USERS = [f"user{number}@example.test" for number in range(60)]
_PAGES = [
    None,
    "",
    " home",
    "home",
    "Home",
    "a,b",
    "p" * 3000,
    *(f"page{n}" for n in range(9)),
]
_COUNTS = [None, 0, -5, 1, 9, 10, 999, 2**33, 10**15 - 1]
_STORED_DATES = [
    None,
    datetime.date(1970, 1, 1),
    july(-200),
    july(-40),
    july(3),
    july(400),
]
_VIEW_DAYS = [-30, -29, -22, -14, -13, 1, 5, 6, 13, 21]
_DATE_ARGS = [
    None,
    "",
    "2020-07-01",
    "2020-07-09",
    "2020-06-02",
    "2020-7-4",
    " 2020-07-05 ",
    "2020-07-06T23:59:59+14:00",
    "2020-07-07x",
    "2020-02-30",
    "07/08/2020",
]
_SCORES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    5e-9,
    1.0,
    1.000005,
    1.00002,
    -3.5,
    1e300,
]
_TAGS = [None, [], [None], ["a"], ["a", "b"], ["b", "a"], ["a", None]]
_SETTINGS = [
    None,
    [],
    [("a", None)],
    [("a", "1"), ("b", "2")],
    [("b", "2"), ("a", "1")],
]
_DEVICES = [None, {"kind": None, "width": None}, {"kind": "phone", "width": 360}]
_HEADERS = [
    "email,pages",
    "pages,email",
    '\N{BYTE ORDER MARK}"EMAIL", Pages',
    f"{HOT_EMAIL},home",
    "who,what,why",
]
_LINES = [
    "",
    "   ",
    ",",
    '"",""',
    " ,home",
    "email,pages",
    "null,null",
    "#note@example.test,home",
    f"{HOT_EMAIL},home",
    f"{HOT_EMAIL}",
    f"{HOT_EMAIL},",
    f"{HOT_EMAIL},home,",
    f" {HOT_EMAIL} ,home",
    f'"{HOT_EMAIL}","a,b"',
    '"a,b@example.test",home,extra',
    "a@@example.test,home",
    "é@example.test,café",
    *(f"{user},home" for user in _USERS[:5]),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for each table, skewed so that about a third of emails are ``HOT_EMAIL``."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_email() -> str | None:
        return choice([HOT_EMAIL, choice(_EDGE_CASE_EMAILS), choice(_USERS)])

    def random_timestamp() -> datetime.datetime:
        return datetime.datetime(2020, 7, rng.randint(1, 4))

    def random_history_values() -> tuple:
        return (choice(_COUNTS), choice(_STORED_DATES), choice(_STORED_DATES))

    def random_traits_row() -> tuple:
        return (
            random_email(),
            choice(_SCORES),
            choice(_TAGS),
            choice(_SETTINGS),
            choice(_DEVICES),
        )

    def make_corrupted_copy(rows: list[tuple], make_row) -> list[tuple]:
        corrupted_rows = [make_row() for _ in range(10)]
        for row in rows:
            col_index = rng.randrange(1, len(row))
            changed_row = (
                *row[:col_index],
                make_row()[col_index],
                *row[col_index + 1 :],
            )
            corrupted_rows += choice(
                [[row], [row], [row], [], [row, row], [changed_row], [changed_row]]
            )
        return corrupted_rows

    views = [
        view(
            random_email(),
            choice(_PAGES),
            choice(_VIEW_DAYS),
            rng.randint(1, 6),
            choice([-2, 0, 0, 1, 9]),
        )
        for _ in range(400)
    ]
    views += [
        view(*row[:2], on=5, batch_id=7, days_late=30) for row in views if row[3] == 2
    ]
    views.append(view(None, on=30, batch_id=8))

    history = [(random_email(), *random_history_values()) for _ in range(120)]
    history += history[:10]
    history_copy = make_corrupted_copy(
        history, lambda: (random_email(), *random_history_values())
    )
    traits = [random_traits_row() for _ in range(150)]

    files = {f"{n}.csv": [*[""] * (n % 2), header] for n, header in enumerate(_HEADERS)}
    files = {
        name: header_lines + rng.choices(_LINES, k=40)
        for name, header_lines in files.items()
    }
    files |= {"blank.csv": ["", "  "], "_header only.csv": ["email,pages"]}

    return {
        "page_views": views,
        "user_pageviews": history,
        "user_pageviews_copy": [
            (*row, choice([None, random_timestamp()])) for row in history_copy
        ],
        "user_page_history": [
            (random_email(), choice(_PAGES), *random_history_values())
            for _ in range(150)
        ],
        "view_lines": [
            (name, line_number, line)
            for name, lines in files.items()
            for line_number, line in enumerate(lines, start=1)
        ],
        "job_runs": [
            (
                run_id,
                rng.randint(2, 9),
                choice(_DATE_ARGS),
                random_timestamp(),
                choice(["succeeded", "succeeded", "Succeeded", "failed", None]),
            )
            for run_id in rng.sample(range(100), 40)
        ],
        "user_traits": traits,
        "user_traits_copy": make_corrupted_copy(traits, random_traits_row),
        "account_changes": [
            (
                change_id,
                choice(["rename", "erase", "Erase", None]),
                random_email(),
                random_email(),
                random_timestamp(),
            )
            for change_id in range(90)
        ],
    }


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
