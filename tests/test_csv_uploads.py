"""Tests for CSV ingestion. All records and malformed lines are synthetic."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.comparison import assert_rows_equal
from tests.made_up import HEADER, csv_line, registration
from voltscope.registry.schema import REGISTRY_SCHEMA, UPLOAD_LAYOUT
from voltscope.sources import csv_uploads
from voltscope.sources.stored import StoredTable

FIELDS = [
    StructField("id", LongType()),
    *(StructField(name, StringType()) for name in "ab"),
]
SHORT_LAYOUT = csv_uploads.CsvLayout(
    StructType(FIELDS), {"id": "The ID", "a": "A", "b": "B.b"}
)


@pytest.fixture
def lines(table):
    return lambda texts: table([(text,) for text in texts], "line_text string")


def test_lines_are_classified_by_first_matching_rule(lines):
    lines_by_status = {
        "empty": [""],
        "header": ["The ID,A,B", 'The ID,"'],
        "bad_quotes": ['1,a,"b', '1,a"a,b', '1,"a" ,b', '1, "a",b', '"', '1,"a""'],
        "bad_width": [" ", "1,a", "1,a,b,", "1;a;b", '1,"a,b"'],
        "bad_id": [
            ",a,b",
            "1.0,a,b",
            f"{2**63},a,b",
            '"1""",a,b',
            '"The ID",A,B',
            "\t1,a,b",
        ],
        "accepted": [
            "1,,",
            '" +1 ","a,""b""",',
            f"{-(2**63)},a,b",
            '1,a,"' + '""x' * 50_000 + '"',
        ],
    }
    expected = [
        (text, status) for status, texts in lines_by_status.items() for text in texts
    ]

    classified = csv_uploads.classify_lines(
        lines(text for text, _ in expected), SHORT_LAYOUT
    )

    assert_rows_equal(classified, expected)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_random_text_round_trips_through_csv(lines, quoting):
    rng = random.Random(5)
    alphabet = ['"', '"', ",", " ", "\\", "#", "\t", "'", "a", "é", "\x00", " ", "﻿"]

    def make_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(6))) or None

    records = [{"id": i, "a": make_text(), "b": make_text()} for i in range(4000)]

    lines_df = lines(csv_line(record, quoting) for record in records)
    parsed_df = csv_uploads.parse_accepted_records(lines_df, SHORT_LAYOUT)

    assert_rows_equal(parsed_df, [record.values() for record in records])


def test_load_is_idempotent(spark, tmp_path):
    valid = registration(1, city='Old "Town", East')
    malformed = registration(
        2, electric_range="215.0", registered_on="2021-02-29", county=""
    )
    uploads = tmp_path / "uploads"
    (uploads / "June").mkdir(parents=True)
    (uploads / "a.csv").write_text(
        "\r\n".join([HEADER, csv_line(valid), "", "see note", HEADER])
    )
    second_file_lines = [csv_line(valid), csv_line(malformed), '3,"cut']
    (uploads / "June" / "b +1.csv").write_text("\n".join(second_file_lines))

    for _ in range(2):
        table = StoredTable(spark, str(tmp_path / "table"), "uploaded")
        quarantine = StoredTable(spark, str(tmp_path / "quarantine"))
        csv_uploads.load_uploads(spark, str(uploads), UPLOAD_LAYOUT, table, quarantine)

    nullified = malformed | dict.fromkeys(["electric_range", "registered_on", "county"])
    assert spark.table("uploaded").schema == REGISTRY_SCHEMA
    assert_rows_equal(
        spark.table("uploaded"), [valid.values(), valid.values(), nullified.values()]
    )
    assert_rows_equal(
        quarantine.read(),
        [("a.csv", "see note", "bad_width"), ("b +1.csv", '3,"cut', "bad_quotes")],
    )


def test_files_skipped_by_spark_are_listed_in_quarantine(spark, tmp_path):
    skipped_files = ["_a.csv", ".b.csv", "June/c.csv._COPYING_"]
    (tmp_path / "uploads" / "June").mkdir(parents=True)
    for name in [*skipped_files, "_SUCCESS", "d.csv"]:
        (tmp_path / "uploads" / name).write_text(csv_line(registration()))
    table, quarantine = (
        StoredTable(spark, str(tmp_path / name)) for name in ("table", "rejects")
    )

    csv_uploads.load_uploads(
        spark, str(tmp_path / "uploads"), UPLOAD_LAYOUT, table, quarantine
    )

    assert table.read().count() == 1
    assert_rows_equal(
        quarantine.read(),
        [(n.split("/")[-1], None, "unread_file") for n in skipped_files],
    )
