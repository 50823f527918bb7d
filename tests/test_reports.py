"""Tests for report parameters, approximate counts, and partition and column pruning."""

import re
from datetime import date
from functools import partial

import pytest

from chartlake.reports import activity
from chartlake.reports.activity import Scope
from chartlake.reports.jobs import (
    active_patients_approx,
    mortality_by_diagnosis,
    top_diagnoses,
)
from chartlake.reports.stored import LakeReports
from chartlake.sources.lake import Lake
from chartlake.zones.gold import read_events
from chartlake.zones.jobs import REPORT_DATE, gold_events
from tests.support import (
    assert_same_rows,
    executed_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def built_lake(spark, odd_dir):
    lake = Lake.fresh(spark)
    gold_events(spark, odd_dir, lake)
    return lake


@pytest.fixture(scope="module")
def events(built_lake):
    return read_events(built_lake)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (LakeReports.admissions, "admissions_summary"),
        (LakeReports.top_diagnoses, "top_diagnoses"),
        (LakeReports.diagnosis_heatmap, "diagnosis_age_heatmap"),
        (partial(LakeReports.diagnosis_page, page=2), "diagnosis_list_page"),
        (LakeReports.mortality, "mortality_by_diagnosis"),
        (LakeReports.maternity, "maternity_monthly"),
    ],
)
def test_stored_gold_report_matches_reference_query(
    built_lake, odd_expected, report, statement
):
    assert_same_rows(
        report(LakeReports(built_lake, Scope.up_to(REPORT_DATE))),
        odd_expected[statement],
    )


def test_stored_report_prunes_year_partitions(built_lake):
    plan = executed_plan(
        LakeReports(built_lake, Scope(date(2025, 3, 1), REPORT_DATE)).mortality()
    )
    assert re.search(r"PartitionFilters: \[.*admission_year#\d+ = 2025", plan)


def test_report_from_sources_matches_stored_gold_report(spark, odd_dir, events):
    scope = Scope(date(2025, 3, 20), date(2025, 6, 15), "female")
    gold_report_df = activity.mortality(scope.of(events))
    assert 0 < gold_report_df.count() < activity.mortality(events).count()
    assert_same_rows(
        mortality_by_diagnosis(spark, odd_dir, scope.start, scope.end, scope.sex),
        gold_report_df,
    )


def test_period_without_admissions_keeps_total_rows(events):
    empty_df = Scope.up_to(date(1999, 1, 1)).of(events)
    assert collect_sorted_tuples(activity.admissions(empty_df)) == [
        (sex, 0, None, None) for sex in ("all", "female", "male")
    ]
    assert collect_sorted_tuples(activity.maternity(empty_df)) == [
        ("all", 0, 0, 0, 0, 0.0)
    ]


@pytest.mark.parametrize("wrong", [{"sex": "F"}, {"start": date(2030, 1, 1)}])
def test_invalid_scope_raises_value_error(wrong):
    with pytest.raises(ValueError):
        Scope.up_to(date(2025, 12, 31), **wrong)


def test_diagnosis_reports_scan_all_systems_and_prune_notes(spark, odd_dir):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = executed_plan(top_diagnoses(spark, odd_dir))
    assert all(
        f"{system}_patients" in plan
        for system in ("pharmacy", "consultation", "imaging", "clinic")
    )
    assert "info:string" not in plan and "EqualTo(source_system" not in plan


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_approximate_active_patient_counts_are_within_tolerance(spark, request, data):
    exact_rows = request.getfixturevalue(f"{data}_expected")["active_patients_exact"]
    estimates_df = active_patients_approx(spark, request.getfixturevalue(f"{data}_dir"))
    estimates_by_key = {row[:2]: row for row in estimates_df.collect()}
    assert len(estimates_by_key) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates_by_key[row["source_system"], row["month"]]
        assert (estimate.row_count, estimate.patients) == (
            row["row_count"],
            pytest.approx(row["patients"], 0.03, 1),
        )
