"""Tests for reading and parsing CSV lines. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal

import hypothesis
from hypothesis import strategies as st

from adtally import schemas
from adtally.session import settings
from adtally.sources.csv_lines import parse_lines, read_lines, typed_rows
from adtally.sources.scratch import create_small_dataframe
from tests.support import parse_timestamp, make_csv_lines, to_tuples


def parse_csv_lines(spark, schema, *lines):
    rows = [line.values() for line in make_csv_lines("file.csv", *lines)]
    return parse_lines(
        create_small_dataframe(spark, rows, schemas.CSV_LINES.toDDL()), schema
    )


def parse_field_values(spark, data_type, *fields):
    """Return each field's parsed value, or its rejection reason if parsing fails."""
    parsed = parse_csv_lines(
        spark,
        schemas.build_schema(value=data_type),
        *[f'"{field}"' for field in fields],
    )
    return [
        reason or value for value, reason in to_tuples(parsed.select("value", "reason"))
    ]


FIELD = st.text(
    st.sampled_from('a",\\N \t\r#é\0\ufeff\uffff\u2028\U0001f30d'), max_size=5
)


@hypothesis.settings(max_examples=25, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=40, max_size=80),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_arbitrary_text_round_trips_through_csv(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    schema = schemas.build_schema(a=schemas.TEXT, b=schemas.TEXT, c=schemas.TEXT)
    actual = to_tuples(
        typed_rows(parse_csv_lines(spark, schema, *buffer.getvalue().split("\n")))
    )
    assert actual == [
        tuple(None if field in ("", r"\N") else field for field in record)
        for record in records
    ]


def test_long_fields_are_not_truncated(spark):
    text = 'a,"b" ' * 50_000
    assert parse_field_values(spark, schemas.TEXT, text.replace('"', '""')) == [text]


def test_only_headers_and_empty_lines_are_skipped(spark):
    schema = schemas.build_schema(a=schemas.TEXT, b=schemas.TEXT)
    parsed = parse_csv_lines(
        spark,
        schema,
        "",
        "\r",
        " ",
        "\r\r",
        "x",
        "x,",
        "x,y,",
        ",",
        "#x,y",
        "," * 30_000,
    )
    field_count_error = "wrong_field_count"
    assert to_tuples(parsed.select("line_no", "reason")) == [
        (4, field_count_error),
        (5, field_count_error),
        (6, field_count_error),
        (7, None),
        (8, field_count_error),
        (9, None),
        (10, None),
        (11, field_count_error),
    ]


def test_stray_quotes_are_rejected(spark):
    schema = schemas.build_schema(a=schemas.TEXT, b=schemas.TEXT)
    parsed = parse_csv_lines(spark, schema, 'a"b,c', '"a"b,c', '"a,c', ' "a",c')
    assert to_tuples(parsed.select("reason")) == [("stray_quote",)] * 4


def test_integers_must_be_ascii_digits_within_range(spark):
    valid = {"+5": 5, "-0": 0, "007": 7, "-2147483648": -(2**31), "": None, r"\N": None}
    invalid = ["2147483648", " 1", "1 ", "1\r", "1.0", "1e3", "٣", "-", "1L"]
    assert parse_field_values(spark, schemas.INT, *valid, *invalid) == [
        *valid.values(),
        *["bad_value"] * len(invalid),
    ]


def test_budgets_are_rounded_half_away_from_zero(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004" + "9" * 60: "0",
        "0" * 50 + "1": "1",
    }
    invalid = ["999999999999.995", "1.", ".5", "1,000.00", "1e2", "NaN"]
    expected = [*map(Decimal, valid.values()), *["bad_value"] * len(invalid)]
    assert parse_field_values(spark, schemas.MONEY, *valid, *invalid) == expected


def test_dates_must_be_valid_and_day_first(spark):
    valid = {
        "5-3-2026": date(2026, 3, 5),
        "29-02-2024": date(2024, 2, 29),
        "1-1-0001": date.min,
    }
    invalid = [
        "29-02-2026",
        "2026-03-05",
        "5-3-26",
        "0-1-2026",
        "1-13-2026",
        "1-1-0000",
    ]
    expected = [*valid.values(), *["bad_value"] * len(invalid)]
    assert parse_field_values(spark, schemas.DATE, *valid, *invalid) == expected


def test_timestamps_must_match_exact_format(spark):
    valid = "2026-03-08 02:30:00"
    invalid = [
        f"2026-05-03{suffix}"
        for suffix in ("", "T14:07:09", " 24:00:00", " 23:59:60", " 14:07:09Z")
    ]
    assert parse_field_values(spark, schemas.TIME, valid, *invalid) == [
        parse_timestamp(valid),
        *["bad_value"] * len(invalid),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        name: [f"{name} {'x' * (n % 40)}\r" for n in range(900)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = to_tuples(read_lines(spark, str(tmp_path)))
    assert sorted(
        (path.rpartition("/")[2], line_no, text) for path, line_no, text in actual
    ) == [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
