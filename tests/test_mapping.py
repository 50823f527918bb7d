"""Automatic join key discovery and table merging. All personal data in these tests is synthetic."""

from datetime import date

import pytest

from chartlake.mapping.auto_merge import auto_merge
from chartlake.mapping.jobs import join_key_overlap_approx, silver_auto_merge
from chartlake.mapping.joins import JoinKey, discover_join_key, merge_on, outer_merge
from chartlake.operators.profile import estimate_shared_values
from chartlake.sources.lake import QUARANTINE, SILVER
from chartlake.sources.store import MissingTableError
from tests.support import assert_same_rows, frame, collect_sorted_tuples


def test_tables_with_insufficient_key_overlap_are_unioned(spark):
    left_df = frame(spark, "a string", [("1",), ("2",), ("",)])
    right_df = frame(spark, "b string", [("2",), ("",)])
    join_key = discover_join_key(left_df, ["a"], right_df, ["b"])
    assert join_key == JoinKey(None, None, 1)
    assert (
        merge_on(left_df, right_df, join_key, "right").count()
        == outer_merge(left_df, right_df).count()
        == 5
    )


def test_auto_merge_maps_enriches_merges_and_appends_unknown_source(spark, lake):
    source_tables = {
        "people": frame(
            spark,
            "id int, full_name string, birthday string, town_id int",
            [
                (1, "Ana Odil", "1990-01-31", 5),
                (2, "Ivo Velomar", "1985-03-02 10:00", 6),
                (3, "", "?", None),
            ],
        ),
        "towns": frame(
            spark, "id int, birth_place string", [(5, "Emora"), (5, "Emora")]
        ),
        "contacts": frame(
            spark,
            "id int, patient_id int, mail string",
            [(9, 1, "a@mail.example"), (8, 2, None)],
        ),
        "stays": frame(
            spark,
            "id int, patient_id int, start_date date",
            [(70, 2, "2025-01-05"), (71, 99, None)],
        ),
        "old_stays": frame(
            spark, "id int, patient_id int, visit_date date", [(70, 1, "2015-01-05")]
        ),
    }
    for _ in range(2):
        report_df = auto_merge(lake, "ward", source_tables)
    patients_df, encounters_df = (
        lake.table(SILVER, entity).read() for entity in ("patient", "encounter")
    )
    assert collect_sorted_tuples(
        patients_df.select(
            "source_patient_id", "name", "birth_date", "birth_city", "email"
        )
    ) == [
        ("ward_1", "Ana Odil", date(1990, 1, 31), "Emora", "a@mail.example"),
        ("ward_2", "Ivo Velomar", date(1985, 3, 2), None, None),
        ("ward_3", None, None, None, None),
    ]
    admissions_df = encounters_df.join(patients_df, "patient_uuid").select(
        "name", "admission_date"
    )
    assert collect_sorted_tuples(admissions_df) == [
        ("Ana Odil", date(2015, 1, 5)),
        ("Ivo Velomar", date(2025, 1, 5)),
    ]
    assert lake.table(QUARANTINE, "ward_encounter").read().count() == 1
    assert (
        "Patient",
        "birth_city",
        "towns.birth_place",
        3,
        1,
    ) in collect_sorted_tuples(report_df)


def test_auto_merge_rejects_source_without_patient_table(spark, lake):
    with pytest.raises(MissingTableError):
        auto_merge(lake, "ward", {"counts": frame(spark, "parity int", [(1,)])})


def test_auto_merge_matches_explicit_clinic_mapping(spark, odd_dir, odd_expected, lake):
    silver_auto_merge(spark, odd_dir, lake)
    patient_uuids = {row["patient_uuid"] for row in odd_expected["silver_patient"]}
    for entity in ("condition", "observation"):
        expected_rows = [
            row
            for row in odd_expected[f"silver_{entity}"]
            if row["patient_uuid"] in patient_uuids
        ]
        assert_same_rows(lake.table(SILVER, entity).read(), expected_rows)


def test_overlap_estimates_are_exact_on_small_tables(spark, odd_dir, odd_expected):
    exact_counts = {
        tuple(row.values())[:3]: row["shared_values"]
        for row in odd_expected["column_overlap"]
    }
    estimates = join_key_overlap_approx(spark, odd_dir).collect()
    assert len(estimates) == 5 * (8 + 8 + 7)
    assert {
        row[:3]: row.shared_values for row in estimates if row.shared_values
    } == exact_counts


def test_overlap_estimates_are_close_on_large_tables_and_zero_on_empty_ones(spark):
    left_df = spark.range(300_000).selectExpr("id", "string(NULL) AS blank")
    right_df = spark.range(200_000, 400_000)
    blank_estimate, id_estimate = collect_sorted_tuples(
        estimate_shared_values(left_df, left_df.columns, right_df, ["id"])
    )
    assert id_estimate[2:] == pytest.approx((300_000, 200_000, 100_000), rel=0.04)
    assert (blank_estimate[2], blank_estimate[4]) == (0, 0)
    assert collect_sorted_tuples(
        estimate_shared_values(left_df.limit(0), ["id"], right_df.limit(0), ["id"])
    ) == [("id", "id", 0, 0, 0)]


def test_auto_merge_maps_and_parses_non_iso_dates(spark, lake):
    patients = [
        (1, "Ana Odil", "31/01/1990"),
        (2, "Ivo Velomar", " 02/03/1985 10:00"),
        (3, "Bo Tiska", "unknown"),
    ]
    auto_merge(
        lake,
        "ward",
        {"patients": frame(spark, "id int, name string, birth_date string", patients)},
    )
    birth_dates = (
        lake.table(SILVER, "patient")
        .read()
        .orderBy("source_patient_id")
        .select("birth_date")
        .collect()
    )
    assert birth_dates == [(date(1990, 1, 31),), (date(1985, 3, 2),), (None,)]
