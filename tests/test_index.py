"""Persistence and validation of the master patient index."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from chartlake.identity.canonical import PatientLayout, PatientTable
from chartlake.index.jobs import (
    care_records_linked,
    patient_cross_reference,
    raw_patient_records,
)
from chartlake.index.masters import upsert_and_compare
from tests.support import assert_same_rows, frame, collect_sorted_tuples

PURCHASE_TABLE = "medicine_purchase"


def pharmacy(spark, *patients):
    """Build a pharmacy source batch of synthetic patients."""
    layout = PatientLayout(local_id="id", line_no=None, full_name="name")
    return [
        PatientTable(
            "pharmacy", frame(spark, "id string, name string", patients), layout
        )
    ]


def test_archiving_raw_records_is_idempotent(spark, odd_dir, lake):
    assert_same_rows(
        raw_patient_records(spark, odd_dir, lake),
        raw_patient_records(spark, odd_dir, lake),
    )


def test_cross_reference_ids_are_unique(spark, odd_dir, odd_expected):
    cross_reference_df = patient_cross_reference(spark, odd_dir)
    assert_same_rows(
        cross_reference_df.drop("id"), odd_expected["cross_reference_entries"]
    )
    assert cross_reference_df.select(F.count_distinct("id") == F.count("*")).first()[0]


def test_upsert_reports_action_per_row(spark, lake):
    table = lake.table("people")
    schema = "id int, name string"
    table.replace(frame(spark, schema, [(1, "kept"), (2, "old"), (3, None)]))
    merged_df = upsert_and_compare(
        table,
        frame(spark, schema, [(2, None), (3, None), (4, "new")]),
        ("id",),
        ("name",),
    )
    assert collect_sorted_tuples(
        merged_df.select("id", "name", "old.name", "action")
    ) == [
        (1, "kept", "kept", "kept"),
        (2, None, "old", "updated"),
        (3, None, None, "unchanged"),
        (4, "new", None, "inserted"),
    ]
