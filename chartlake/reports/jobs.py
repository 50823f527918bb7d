"""Report jobs that run directly on a directory of input tables.

If given an already built ``lake``, the activity reports read its GOLD events, which is much cheaper. ``start``,
``end`` and ``sex`` filter the admissions; the default is all patients over the 365 days up to the report date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.identity.canonical import PATIENT_LAYOUTS, patient_rows
from chartlake.identity.jobs import read_patients, read_resolution
from chartlake.ingest.systems import CARE_RECORDS, CLINIC_ENTITY_TABLES
from chartlake.mapping.entities import ENCOUNTER, ENTITY_FIELDS, PATIENT
from chartlake.operators.groups import stack
from chartlake.reports import activity, duplicates, quality
from chartlake.reports.activity import Scope
from chartlake.reports.stored import read_gold_events
from chartlake.session import run_concurrently
from chartlake.sources.connectors import SOURCE_SYSTEM
from chartlake.sources.lake import GOLD, Lake
from chartlake.sources.tables import (
    CLINIC,
    EXPORT_SYSTEMS,
    read_patient_tables,
    read_table,
)
from chartlake.zones.feeds import read_feeds
from chartlake.zones.gold import build_events, with_age
from chartlake.zones.jobs import REPORT_DATE, read_entities
from chartlake.zones.silver import union_feeds, with_match_decisions


def _events(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None,
    scope: Scope,
    diagnosed_only: bool = False,
) -> DataFrame:
    """Return in-scope GOLD events for all systems, read from ``lake`` if available or else built from the input.

    An encounter uses its latest admission date, so versions before the period can safely be filtered out early.
    """
    if lake and lake.table(GOLD, "events").exists():
        return read_gold_events(lake, scope)
    entities = read_entities(spark, data_dir)
    entities[ENCOUNTER] = entities[ENCOUNTER].filter(
        F.col("admission_date") >= scope.start
    )
    return scope.of(build_events(entities, scope.end, diagnosed_only))


def admissions_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = REPORT_DATE,
    sex: str | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Report admissions with infant and maternal mortality rates, overall and by sex."""
    return activity.admissions(
        _events(spark, data_dir, lake, Scope.up_to(end, start, sex))
    )


def top_diagnoses(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = REPORT_DATE,
    sex: str | None = None,
    limit: int = activity.RANKED_DIAGNOSES,
    lake: Lake | None = None,
) -> DataFrame:
    """Return the most frequent diagnoses in the period."""
    events = _events(
        spark, data_dir, lake, Scope.up_to(end, start, sex), diagnosed_only=True
    )
    return activity.diagnosis_ranking(events, limit)


def diagnosis_age_heatmap(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = REPORT_DATE,
    sex: str | None = None,
    limit: int = activity.HEATMAP_DIAGNOSES,
    lake: Lake | None = None,
) -> DataFrame:
    """Return heatmap cells for the most frequent diagnoses by age at admission."""
    events = _events(
        spark, data_dir, lake, Scope.up_to(end, start, sex), diagnosed_only=True
    )
    return activity.diagnosis_heatmap(events, limit)


def diagnosis_list_page(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = REPORT_DATE,
    sex: str | None = None,
    page: int = 2,
    size: int = activity.PAGE_DIAGNOSES,
    lake: Lake | None = None,
) -> DataFrame:
    """Return one page of diagnosis counts by age group."""
    events = _events(
        spark, data_dir, lake, Scope.up_to(end, start, sex), diagnosed_only=True
    )
    return activity.diagnosis_page(events, page, size)


def mortality_by_diagnosis(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = REPORT_DATE,
    sex: str | None = None,
    lake: Lake | None = None,
) -> DataFrame:
    """Report cases, deaths and death rate by service and diagnosis."""
    return activity.mortality(
        _events(
            spark, data_dir, lake, Scope.up_to(end, start, sex), diagnosed_only=True
        )
    )


def maternity_monthly(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = REPORT_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Report female admissions, deliveries, maternal deaths and live births by month, with period totals."""
    return activity.maternity(_events(spark, data_dir, lake, Scope.up_to(end, start)))


def lab_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positivity and treatment rates for each lab test."""
    return activity.positivity_rates(read_table(spark, data_dir, "clinic_observations"))


def active_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per system, by month and overall."""
    return activity.active_patients(read_table(spark, data_dir, CARE_RECORDS))


def patient_age_bands(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    close_gaps: bool = False,
) -> DataFrame:
    """Report SILVER patient counts and mean age by system, gender and age band."""
    patients = with_age(
        union_feeds(read_feeds(spark, data_dir, PATIENT)), as_of, close_gaps
    )
    return patients.groupBy(
        F.col(SOURCE_SYSTEM).alias("source_system"), "gender", "age_tranche"
    ).agg(F.count("*").alias("patient_rows"), F.avg("age").alias("mean_age"))


def dedup_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplication KPIs: patient and master counts, duplicate rate and each match method's share."""
    patients, resolution = run_concurrently(
        spark,
        lambda: union_feeds(read_feeds(spark, data_dir, PATIENT)),
        lambda: read_resolution(spark, data_dir),
    )
    return duplicates.duplicate_metrics(
        with_match_decisions(patients, resolution.decisions())
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count master patients for each combination of source systems."""
    return duplicates.count_source_overlap(read_resolution(spark, data_dir).decisions())


def source_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source against the index constraints: non-empty unique ids, known genders, no orphan records."""
    tables = read_patient_tables(spark, data_dir)
    care_records = read_table(spark, data_dir, CARE_RECORDS)
    patient_ids = {
        system: df.select(
            F.lit(system).alias("system"),
            F.expr(f"string({PATIENT_LAYOUTS[system].local_id}) AS id"),
        )
        for system, df in tables.items()
    }
    results = [
        quality.check_ids(f"{system}_patients", patient_ids[system])
        for system in EXPORT_SYSTEMS
    ]
    for system, df in tables.items():
        results.append(
            quality.check_genders(
                f"{system}_patients", df.select(PATIENT_LAYOUTS[system].gender)
            )
        )
    results.append(
        quality.check_ids(
            CARE_RECORDS, care_records.select("source_system", "record_id")
        )
    )
    care_references = care_records.select("source_system", "patient_ref")
    results.append(
        quality.check_patient_references(
            CARE_RECORDS, care_references, stack(patient_ids.values())
        )
    )
    for table_name in (f"{CLINIC}_{table}" for table in CLINIC_ENTITY_TABLES.values()):
        references = read_table(spark, data_dir, table_name).select(
            F.lit(CLINIC), "patient_id"
        )
        results.append(
            quality.check_patient_references(
                table_name, references, patient_ids[CLINIC]
            )
        )
    return stack(results)


def identity_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of matching fields per system, to show where better source data would help most."""
    return quality.field_completeness(patient_rows(read_patients(spark, data_dir)))


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between each source table and SILVER, accounting for every dropped row."""
    return quality.reconcile_volumes(
        feed for entity in ENTITY_FIELDS for feed in read_feeds(spark, data_dir, entity)
    )
