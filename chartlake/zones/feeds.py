"""Map the tables of the four source systems to the SILVER entities."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chartlake.ingest.birth_dates import normalize_birth_dates
from chartlake.ingest.systems import (
    CARE_COLUMNS,
    CARE_PATIENT_COLUMN,
    CARE_RECORDS,
    CLINIC_ENTITY_TABLES,
    PATIENTS,
)
from chartlake.mapping.entities import ENCOUNTER, ENTITY_FIELDS, PATIENT, SYNONYMS
from chartlake.sources.connectors import SOURCE_SYSTEM
from chartlake.sources.tables import (
    CLINIC,
    EXPORT_SYSTEMS,
    read_patient_tables,
    read_table,
)
from chartlake.zones.silver import Feed

# Source column names that match neither the target field name nor its standard synonyms.
_EXTRA_SYNONYMS = {"address": ("adresse",)}


def columns_by_name(entity: str, source_cols: list[str]) -> dict[str, str]:
    """Map each entity field to its highest-priority matching source column, omitting unmatched fields."""
    column_mapping = {}
    for field in ENTITY_FIELDS[entity]:
        matches = [
            col
            for col in (
                *SYNONYMS.get(field, ()),
                field,
                *_EXTRA_SYNONYMS.get(field, ()),
            )
            if col in source_cols
        ]
        if matches:
            column_mapping[field] = matches[0]
    return column_mapping


def read_feeds(spark: SparkSession, data_dir: str, entity: str) -> list[Feed]:
    """Read the source feeds for ``entity``."""
    return (
        _patient_feeds(spark, data_dir)
        if entity == PATIENT
        else _activity_feeds(spark, data_dir, entity)
    )


def _activity_feeds(spark: SparkSession, data_dir: str, entity: str) -> list[Feed]:
    table = CLINIC_ENTITY_TABLES[entity]
    clinic_df = read_table(spark, data_dir, f"{CLINIC}_{table}").withColumn(
        SOURCE_SYSTEM, F.lit(CLINIC)
    )
    feeds = [
        Feed(
            entity,
            table,
            clinic_df,
            "patient_id",
            columns_by_name(entity, clinic_df.columns),
        )
    ]
    if entity == ENCOUNTER:
        care_df = read_table(spark, data_dir, CARE_RECORDS).withColumn(
            SOURCE_SYSTEM, F.col("source_system")
        )
        feeds.append(
            Feed(entity, CARE_RECORDS, care_df, CARE_PATIENT_COLUMN, CARE_COLUMNS)
        )
    return feeds


def _patient_feeds(spark: SparkSession, data_dir: str) -> list[Feed]:
    tables = read_patient_tables(spark, data_dir)
    tables |= normalize_birth_dates(
        {system: tables[system] for system in EXPORT_SYSTEMS}
    )
    feeds = []
    for system, df in tables.items():
        column_mapping = columns_by_name(PATIENT, df.columns)
        df = df.withColumn(SOURCE_SYSTEM, F.lit(system))
        feeds.append(
            Feed(
                PATIENT,
                PATIENTS,
                df,
                column_mapping["source_patient_id"],
                column_mapping,
            )
        )
    return feeds
