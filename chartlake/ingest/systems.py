"""Table definitions for the four known source systems."""

from __future__ import annotations

from chartlake.mapping.entities import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from chartlake.sources.connectors import CsvTable, TypedTable
from chartlake.sources.tables import CLINIC, EXPORT_SYSTEMS, SCHEMAS, table_path

PATIENTS = "patients"
CARE_RECORDS = "care_records"

# Clinic table name for each child entity of a patient.
CLINIC_ENTITY_TABLES = {
    ENCOUNTER: "visits",
    CONDITION: "diagnoses",
    OBSERVATION: "observations",
}

# Care export columns are mapped explicitly because their names are not synonyms of the target fields.
CARE_PATIENT_COLUMN = "patient_ref"
CARE_COLUMNS = {"encounter_id": "record_id", "admission_date": "record_date"}


def export_tables(exports_dir: str) -> list[CsvTable]:
    """Return CSV table definitions for ``patients`` and ``care_records`` under each ``<exports_dir>/<system>``."""
    tables = []
    for system in EXPORT_SYSTEMS:
        system_dir = f"{exports_dir}/{system}"
        tables.append(
            CsvTable(
                source=system,
                name=PATIENTS,
                path=f"{system_dir}/{PATIENTS}",
                is_main=True,
            )
        )
        tables.append(
            CsvTable(
                source=system,
                name=CARE_RECORDS,
                path=f"{system_dir}/{CARE_RECORDS}",
                entity=ENCOUNTER,
                patient_column=CARE_PATIENT_COLUMN,
                columns=CARE_COLUMNS,
            )
        )
    return tables


def clinic_dump_tables(data_dir: str) -> list[TypedTable]:
    """Return table definitions for the clinic's database dumps in ``data_dir``."""
    return [
        TypedTable(
            source=CLINIC,
            name=name,
            path=table_path(data_dir, f"{CLINIC}_{name}"),
            schema=SCHEMAS[f"{CLINIC}_{name}"],
            entity=entity,
            is_main=entity == PATIENT,
        )
        for entity, name in {PATIENT: PATIENTS, **CLINIC_ENTITY_TABLES}.items()
    ]
