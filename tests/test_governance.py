"""Consent filters and their audit trail. All personal data in these tests is synthetic."""

import hashlib
import json

import pytest
from chartlake.governance.access import (
    EXTRACT_COLUMNS,
    PatientSearch,
    disclosure_log,
    export_events,
    search_patients,
)
from chartlake.governance.jobs import consent_seed_missing
from chartlake.governance.requests import request_trail
from chartlake.index.masters import MASTER_FIELDS
from chartlake.sources.tables import SCHEMAS
from tests.support import frame, collect_sorted_tuples

EARLY = "2025-01-01T00:00:00Z"
LATE = "2025-06-01T00:00:00Z"


@pytest.fixture
def decisions(spark):
    assignments = [
        ("a1", "PAT-0001"),
        ("a2", "PAT-0001"),
        ("b1", "PAT-0002"),
        ("b2", "PAT-0002"),
        ("c1", "PAT-0003"),
    ]
    return frame(spark, "patient_key string, master_patient_id string", assignments)


@pytest.fixture
def consent_log(spark):
    """PAT-0001 revoked research consent under another key, PAT-0002 granted it, and PAT-0003 allows only analytics."""
    history = [
        (1, "a2", "research", False, LATE),
        (2, "a1", "research", True, EARLY),
        (3, "b1", "research", True, EARLY),
        (4, "c1", "analytics", True, EARLY),
    ]
    return frame(spark, SCHEMAS["consent_log"], history)


@pytest.fixture
def masters(spark):
    schema = ", ".join(
        f"{name} string"
        for name in ("master_patient_id", "founder_key", *MASTER_FIELDS)
    )
    patients = [
        ("PAT-0001", "shop_1", "Ana 5%"),
        ("PAT-0002", "lab_8", "Bo 5%"),
        ("PAT-0003", "lab_9", "Ivo 50"),
    ]
    return frame(
        spark,
        schema,
        [
            (master_id, founder_key, None, None, name)
            for master_id, founder_key, name in patients
        ],
    )


def disclosures(lake):
    return collect_sorted_tuples(
        disclosure_log(lake)
        .read()
        .select("operation", "purpose", "disclosed", "withheld")
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"purpose": "marketing"},
        {"purpose": "Research"},
        {"page": 0},
        {"size": 0},
        {"size": 101},
    ],
)
def test_patient_search_rejects_invalid_arguments(wrong):
    with pytest.raises(ValueError):
        PatientSearch(**{"purpose": "research"} | wrong)


def test_search_excludes_and_audits_patients_without_consent(
    lake, masters, decisions, consent_log
):
    for term, hidden_count in (("5%", 1), ("", 2)):
        page_df = search_patients(
            lake, masters, decisions, consent_log, PatientSearch("research", term)
        )
        result_df = page_df.select("list_rank", "master_patient_id", "total", "hidden")
        assert collect_sorted_tuples(result_df) == [(1, "PAT-0002", 1, hidden_count)]
    assert disclosures(lake) == [
        ("patient_search", "research", 1, 1),
        ("patient_search", "research", 1, 2),
    ]


def test_export_audits_withheld_events(spark, lake, decisions, consent_log):
    schema = ", ".join(
        f"{name} string" for name in ("source_patient_id", *EXTRACT_COLUMNS[1:])
    )
    events_df = frame(
        spark,
        schema,
        [(key, "uuid", f"seen {key}") for key in ("a1", "b1", "b2", "c1", None)],
    )
    extract_df = export_events(lake, events_df, decisions, consent_log, "research")
    result_df = extract_df.select("master_patient_id", "encounter_id")
    assert collect_sorted_tuples(result_df) == [
        ("PAT-0002", "seen b1"),
        ("PAT-0002", "seen b2"),
    ]
    assert (
        export_events(lake, events_df, decisions, consent_log, "api_access").count()
        == 0
    )
    assert disclosures(lake) == [
        ("event_extract", "api_access", 0, 5),
        ("event_extract", "research", 2, 3),
    ]
