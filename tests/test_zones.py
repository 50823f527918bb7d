"""Tests for side effects and missing-input handling in the SILVER and GOLD jobs."""

from datetime import date

import pytest

from chartlake.mapping.entities import ENCOUNTER, PATIENT
from chartlake.sources.lake import QUARANTINE, SILVER
from chartlake.sources.store import MissingTableError
from chartlake.sources.tables import read_optional_table
from chartlake.zones.gold import CONSENT_COLUMNS, build_consent, build_events
from chartlake.zones.jobs import silver_encounter
from chartlake.zones.silver import enrich_stored_patients, entity_schema
from tests.support import frame, collect_sorted_tuples

DECISION_SCHEMA = "patient_key string, master_patient_id string, match_method string, match_score double"


def test_rows_without_a_patient_are_quarantined(spark, odd_dir, odd_expected, lake):
    silver_encounter(spark, odd_dir, lake)
    rejected_counts_df = (
        lake.table(QUARANTINE, "silver_encounter")
        .read()
        .groupBy("_source_system", "_source_table")
        .count()
    )
    assert collect_sorted_tuples(rejected_counts_df) == sorted(
        (row["source_system"], row["source_table"], row["rejected_rows"])
        for row in odd_expected["volume_reconciliation"]
        if row["source_table"] in ("care_records", "visits")
    )


def test_patient_enrichment_is_idempotent(spark, lake):
    patients_df = frame(
        spark,
        "source_patient_id string, is_duplicate boolean",
        [("a", False), ("b", True)],
    )
    lake.table(SILVER, "patient").replace(patients_df)
    for _ in range(2):
        enriched_df = enrich_stored_patients(
            lake, frame(spark, DECISION_SCHEMA, [("a", "PAT-0001", "exact", 1.0)])
        )
        assert collect_sorted_tuples(enriched_df) == [
            ("a", True, "PAT-0001", "exact", 1.0),
            ("b", None, None, None, None),
        ]


def test_build_events_requires_only_patient_entity(spark):
    patients_df = frame(
        spark,
        entity_schema(PATIENT),
        [{"patient_uuid": "u", "birth_date": "2020-01-01"}],
    )
    encounters_df = frame(
        spark, entity_schema(ENCOUNTER), [("u", "e1"), ("stranger", "e2")]
    )
    events_df = build_events(
        {PATIENT: patients_df, ENCOUNTER: encounters_df}, as_of=date(2024, 1, 1)
    )
    assert collect_sorted_tuples(
        events_df.select("encounter_id", "age", "age_tranche", "diagnosis_code")
    ) == [
        ("e1", 4.0, "1-4 ans", None),
        ("e2", None, None, None),
    ]
    assert build_events({PATIENT: patients_df}, date(2024, 1, 1)).count() == 0
    with pytest.raises(MissingTableError):
        build_events({ENCOUNTER: encounters_df}, date(2024, 1, 1))


def test_missing_consent_source_yields_empty_table_or_masters_without_consent_records(
    spark, tmp_path
):
    empty_log_df = read_optional_table(spark, str(tmp_path), "consent_log")
    decisions_df = frame(spark, DECISION_SCHEMA, [("lab_1", "PAT-0001")])
    masters_df = decisions_df.selectExpr(
        "*", "'lab' AS source_system", "'' AS full_name"
    )
    consent_df = build_consent(empty_log_df, decisions_df, masters_df)
    assert (tuple(consent_df.columns), consent_df.count()) == (CONSENT_COLUMNS, 0)
    all_masters_consent_df = build_consent(
        empty_log_df, decisions_df, masters_df, list_silent_masters=True
    )
    assert collect_sorted_tuples(
        all_masters_consent_df.select("master_patient_id", "name", "purpose")
    ) == [("PAT-0001", None, None)]
