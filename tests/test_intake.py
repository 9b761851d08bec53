"""Tests for batch validation and archiving. The CSV lines are synthetic and deliberately malformed."""

import itertools

import pytest

from footfall import schemas
from footfall.plans.intake.deliveries import archive_batches, read_archived_day
from footfall.plans.intake.monitoring import (
    check_daily_volume,
    find_duplicate_batches,
    measure_redelivery,
)
from footfall.plans.intake.spelling import match_misspelled_emails
from footfall.plans.intake.validation import quarantine_bad_lines
from footfall.sources.catalog import drop_table
from footfall.sources.files import OverlapError
from footfall.sources.lines import read_numbered_lines
from tests import brute_force
from tests.support import (
    row_multiset,
    make_history_df,
    july,
    table,
    view,
    make_views_df,
    write_file,
)

VALID_LINES = {
    "a@x,home": ("a@x", "home"),
    " a@x ,": (" a@x ", None),
    '"a,b@x","c,d"': ("a,b@x", "c,d"),
    '"a@x",""': ("a@x", None),
}
INVALID_LINES = {
    'a"b@x,home': "stray_quote",
    '"a@x" ,home': "stray_quote",
    '"a""b@x",home': "stray_quote",
    'a@x,"open,ended': "stray_quote",
    '"a,b@x"': "too_few_fields",
    "a@x,home,": "too_many_fields",
    "a@x" + ',"p"' * 30_000: "too_many_fields",
    '" ",home': "missing_email",
    "email,pages": "bad_email",
    " @x,home": "bad_email",
}


def test_every_data_line_is_accepted_or_quarantined(spark, tmp_path):
    input_dir = write_file(
        tmp_path / "raw" / "1.csv", " ", "header", *INVALID_LINES, "", *VALID_LINES
    )
    lines_df = read_numbered_lines(spark, input_dir)
    for _ in range(2):
        quarantine_df = quarantine_bad_lines(
            lines_df, f"{tmp_path}/good", f"{tmp_path}/bad"
        )
    assert row_multiset(quarantine_df.drop("file_name")) == row_multiset(
        (line_number, *rejection)
        for line_number, rejection in enumerate(INVALID_LINES.items(), start=3)
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/good")
    assert accepted_df.schema == schemas.BATCH
    assert row_multiset(accepted_df) == row_multiset(VALID_LINES.values())


def test_validation_matches_reference_parser_for_all_short_lines(spark, tmp_path):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a@ ,"', repeat=n)
    ]
    lines = [line for line in lines if line.strip()]
    numbered_lines = [
        ("1.csv", line_number, line)
        for line_number, line in enumerate(["header", *lines])
    ]
    lines_df = table(spark, numbered_lines, schemas.LINES)
    quarantine_df = quarantine_bad_lines(
        lines_df, f"{tmp_path}/good", f"{tmp_path}/bad"
    )

    reasons = {line: brute_force.expected_rejection_reason(line) for line in lines}
    assert row_multiset(quarantine_df.select("line", "reason")) == row_multiset(
        (line, reason) for line, reason in reasons.items() if reason
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/good")) == row_multiset(
        [field or None for field in brute_force.fields(line)]
        for line in lines
        if not reasons[line]
    )


def test_rejects_quarantine_path_inside_output_path(spark, tmp_path):
    with pytest.raises(OverlapError):
        quarantine_bad_lines(
            table(spark, [], schemas.LINES), str(tmp_path), f"{tmp_path}/bad"
        )


def test_archiving_overwrites_only_the_incoming_batches(spark, database, tmp_path):
    table_name = f"{database}.archive"

    def archive_rows(rows: list[tuple]):
        archive_df = archive_batches(
            make_views_df(spark, rows), table_name, f"{tmp_path}/the archive"
        )
        return row_multiset(archive_df.select(*schemas.VIEWS.names))

    initial_rows = [view("a"), view("a"), view(None, None), view("b", on=2, batch_id=2)]
    late_rows = [view("c", batch_id=3, days_late=5), view("c", on=2, batch_id=3)]
    replacement_rows = [view("d", on=2, batch_id=3), view("d", on=3, batch_id=3)]
    assert (
        archive_rows(initial_rows)
        == archive_rows(initial_rows)
        == row_multiset(initial_rows)
    )
    assert archive_rows(late_rows) == row_multiset(initial_rows + late_rows)
    assert archive_rows(replacement_rows) == row_multiset(
        initial_rows + replacement_rows
    )
    assert archive_rows(late_rows) == row_multiset(initial_rows + late_rows)
    drop_table(spark, table_name)
    assert archive_rows(initial_rows[-1:]) == row_multiset(initial_rows + late_rows)
    assert row_multiset(
        read_archived_day(spark, table_name, july(2)).select("email")
    ) == row_multiset([("b",), ("c",)])


def test_archiving_rejects_null_process_date(spark, database, tmp_path):
    null_date_df = make_views_df(spark, [view("a"), ("b", "home", None, 1, None)])
    with pytest.raises(ValueError, match="process_date"):
        archive_batches(null_date_df, f"{database}.archive", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_archiving_interleaved_batches_writes_one_file_per_batch(
    spark, database, tmp_path
):
    interleaved_df = make_views_df(
        spark, [view("a", batch_id=i % 6) for i in range(600)]
    )
    archive_df = archive_batches(
        interleaved_df.repartition(12), f"{database}.archive", str(tmp_path)
    )
    assert archive_df.count() == 600
    assert len(list(tmp_path.rglob("*.parquet"))) == 6


def test_misspelled_emails_match_the_stored_variant_with_most_views(spark):
    view_counts = {
        "éva.b@x.test": 9,
        "Éva.b@x.test": 2,
        "bo@x.test": None,
        "": 1,
        None: 1,
    }
    typos = [
        "e\N{COMBINING ACUTE ACCENT}va,b@x.test",
        " EVA.B@x.test\N{NO-BREAK SPACE}",
    ]
    other_emails = ["Éva.b@x.test", "Bo@x.test", "Bo@x.test", "cy@x.test", " ", None]
    matches_df = match_misspelled_emails(
        make_views_df(spark, map(view, typos + other_emails)),
        make_history_df(
            spark, [(email, count, None, None) for email, count in view_counts.items()]
        ),
    )
    expected = [
        ("Bo@x.test", 2, "bo@x.test"),
        *((typo, 1, "éva.b@x.test") for typo in typos),
    ]
    assert row_multiset(matches_df) == row_multiset(expected)


def test_distinguishes_partial_redeliveries_from_duplicate_batches(spark):
    original_rows = [(f"user{n}", f"page{n}") for n in range(30)]
    batches = {
        9: original_rows,
        2: original_rows[::-1],
        3: original_rows[:20],
        4: [("user0", "page1"), ("user1", "page0"), *original_rows[2:]],
        5: [original_rows[0], original_rows[0], ("other", "page0")],
    }
    views_df = make_views_df(
        spark,
        [
            view(*row, batch_id=batch_id, days_late=arrival_index)
            for arrival_index, (batch_id, rows) in enumerate(batches.items())
            for row in rows
        ],
    )
    duplicates_df = find_duplicate_batches(views_df).filter("is_repeat")
    assert duplicates_df.select("batch_id", "original_id").collect() == [(2, 9)]
    assert row_multiset(measure_redelivery(views_df).drop("views")) == row_multiset(
        [(9, 0, False), (2, 30, True), (3, 20, True), (4, 28, True), (5, 1, False)]
    )


def test_daily_volume_is_compared_to_same_weekday_baseline(spark):
    volumes = {day: 2 if day % 7 == 5 else 10 for day in range(1, 22)} | {
        15: 0,
        16: 6,
        17: 16,
    }
    views_df = make_views_df(
        spark, [view("a", on=day) for day, n in volumes.items() for _ in range(n)]
    )
    alerts_df = check_daily_volume(views_df).filter("verdict NOT IN ('ok', 'unknown')")
    assert row_multiset(alerts_df) == row_multiset(
        [
            (july(15), 0, 10.0, "missing"),
            (july(16), 6, 10.0, "low"),
            (july(17), 16, 10.0, "high"),
        ]
    )
