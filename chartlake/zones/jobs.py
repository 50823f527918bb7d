"""Jobs that each build one SILVER or GOLD table directly from a folder of input tables.

Each job overwrites its table in ``lake``, or in a new lake if none is given, and returns it as read from storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartlake.identity.jobs import read_resolution
from chartlake.mapping.entities import (
    CONDITION,
    ENCOUNTER,
    ENTITY_FIELDS,
    OBSERVATION,
    PATIENT,
)
from chartlake.operators.groups import stack
from chartlake.session import map_concurrently, run_concurrently
from chartlake.sources.lake import GOLD, Lake
from chartlake.sources.tables import read_optional_table
from chartlake.zones.feeds import read_feeds
from chartlake.zones.gold import build_consent, write_events
from chartlake.zones.silver import conform, enrich_stored_patients, store_entity

# Last day of the reporting year: the as-of date for ages and the end of the one-year lookback window.
REPORT_DATE = date(2025, 12, 31)


def read_entities(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the conformed rows of each entity, including duplicates, for consumers that deduplicate downstream."""

    def conform_entity(entity: str) -> DataFrame:
        return stack(map(conform, read_feeds(spark, data_dir, entity)))

    return dict(
        zip(ENTITY_FIELDS, map_concurrently(spark, conform_entity, ENTITY_FIELDS))
    )


def read_enriched_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the GOLD consent DataFrame without writing it."""
    resolution = read_resolution(spark, data_dir, carried=["full_name"])
    consent_log = read_optional_table(spark, data_dir, "consent_log")
    return build_consent(
        consent_log, resolution.decisions(), resolution.founding_records()
    )


def _write_silver_entity(
    spark: SparkSession, data_dir: str, lake: Lake | None, entity: str
) -> DataFrame:
    return store_entity(
        lake or Lake.fresh(spark), entity, read_feeds(spark, data_dir, entity)
    )


def silver_patient(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Conform patients from all four source systems to one schema and flag potential duplicates."""
    return _write_silver_entity(spark, data_dir, lake, PATIENT)


def silver_encounter(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the encounter table from purchases, consultations, exams and clinic visits."""
    return _write_silver_entity(spark, data_dir, lake, ENCOUNTER)


def silver_condition(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the patient condition table from the clinic's diagnoses."""
    return _write_silver_entity(spark, data_dir, lake, CONDITION)


def silver_observation(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the observation table from the clinic's mortality and birth observations."""
    return _write_silver_entity(spark, data_dir, lake, OBSERVATION)


def silver_patient_enriched(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the patient table, then rewrite it with each row's master patient ID and match method."""
    lake = lake or Lake.fresh(spark)
    _, resolution = run_concurrently(
        spark,
        lambda: silver_patient(spark, data_dir, lake),
        lambda: read_resolution(spark, data_dir),
    )
    return enrich_stored_patients(lake, resolution.decisions())


def gold_events(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Build the base table for all activity reports: encounters with patient, age band, diagnoses and observations."""
    return write_events(
        lake or Lake.fresh(spark), read_entities(spark, data_dir), as_of
    )


def gold_consent(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the consent history with master patient IDs and names. The table is empty if there is no consent source."""
    return (
        (lake or Lake.fresh(spark))
        .table(GOLD, "consent")
        .replace(read_enriched_consent(spark, data_dir))
    )
