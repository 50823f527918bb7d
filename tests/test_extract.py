"""Extraction of CSV exports into RAW. All personal data in these tests is synthetic."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chartlake.ingest.birth_dates import (
    find_birth_date_columns,
    detect_birth_date_formats,
)
from chartlake.sources.connectors import CsvTable
from chartlake.sources.csv_files import read_csv, write_csv
from chartlake.sources.lake import RAW
from tests.odd_tables import ADDRESSES
from tests.support import assert_same_rows, frame, settings, collect_sorted_tuples

SMALL_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": "4000"}


def write_csv_table(directory, name, text, **options):
    (directory / f"{name}.csv").write_bytes(text.encode())
    return CsvTable(
        source="shop", name=name, path=str(directory / f"{name}.csv"), **options
    )


def summarize_reports(reports):
    return [(report.status, report.reason, report.row_count) for report in reports]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        *ADDRESSES,
        '\\"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a\0b",
        "﻿x",
        "null",
        "𝐀 ",
    ]
    input_df = frame(
        spark, "first string, last string", [(a, b) for a in values for b in values]
    )
    write_csv(input_df, str(tmp_path))
    with settings(spark, SMALL_PARTITION_SETTINGS):
        result_df = read_csv(spark, str(tmp_path)).select("first", "last")
    assert_same_rows(
        result_df,
        input_df.select(
            *(F.nullif(name, F.lit("")).alias(name) for name in input_df.columns)
        ),
    )


def test_read_csv_handles_multiline_values_spanning_input_splits(spark, tmp_path):
    note = "a line, that looks like a record\n" * 400
    (tmp_path / "a.csv").write_bytes(
        f'\ufeffid,the.note\r\n1,"{note}"\r\n\r\n2,plain\r\n3,"x\ny"'.encode()
    )
    (tmp_path / "b.csv").write_bytes(b"id,the.note\n4,\n")
    with settings(spark, SMALL_PARTITION_SETTINGS):
        df = read_csv(spark, str(tmp_path))
    assert df.columns == ["id", "the.note", "_source_file"]
    assert collect_sorted_tuples(df.drop("_source_file")) == [
        ("1", note),
        ("2", "plain"),
        ("3", "x\ny"),
        ("4", None),
    ]
    assert collect_sorted_tuples(df.groupBy("_source_file").count()) == [
        ("a.csv", 3),
        ("b.csv", 1),
    ]


def test_read_csv_rejects_malformed_rows_and_mismatched_headers(spark, tmp_path):
    # Both files are intentionally invalid: one has an extra field, the other has reordered columns.
    (tmp_path / "a.csv").write_text("id,name\n1,x,y\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path)).collect()
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,id\ny,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_read_csv_preserves_quotes_in_unquoted_values(spark, tmp_path, line_end):
    values = ['tube 5" long', "plain", 'pad 3"'] * 400
    (tmp_path / "a.csv").write_bytes(line_end.join(["item", *values]).encode())
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert [row.item for row in read_csv(spark, str(tmp_path)).collect()] == values


def test_detects_dominant_birth_date_format_from_all_values(spark):
    values_by_export = {
        "tied": ["01/02/1990"],
        "american": ["01/02/1990"] * 30 + ["12/31/1990"],
        "unreadable": ["1990", None],
        "empty": [],
    }
    exports = {
        name: frame(spark, "dob string", [(value,) for value in values])
        for name, values in values_by_export.items()
    }
    formats = detect_birth_date_formats(exports)
    assert formats == {
        "tied": {"dob": "dd/MM/yyyy"},
        "american": {"dob": "MM/dd/yyyy"},
        "unreadable": {},
        "empty": {},
    }


def test_find_birth_date_columns_ignores_birthplace_columns():
    assert find_birth_date_columns(["ville_naissance", "Date_Naiss"]) == ["Date_Naiss"]
    assert find_birth_date_columns(["id", "birth_place"]) == []
