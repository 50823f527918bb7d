"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.files import Folder
from chartlake.sources.store import empty_frame

SCHEMAS = {
    "pharmacy_patients": """line_no bigint, client_id string, nom_complet string, naissance string, cin string,
        ville_naissance string, adresse string, sexe string, telephone string""",
    "consultation_patients": """line_no bigint, patient_code string, prenom string, nom string, date_naiss string,
        no_cin string, ville_nai string, genre string, phone_number string""",
    "imaging_patients": """line_no bigint, id_personne string, patient_name string, dob string, cin_number string,
        birth_place string, sex string, tel string""",
    "care_records": """line_no bigint, source_system string, source_file string, landed_at timestamp,
        record_id string, patient_ref string, item string, quantity string, record_date string""",
    "clinic_patients": """id bigint, name string, gender string, birth_date string, phone string, email string,
        address string, city string""",
    "clinic_visits": """id bigint, patient_id bigint, admission_date string, discharge_date string,
        create_date string, visit_type string""",
    "clinic_diagnoses": """id bigint, patient_id bigint, diagnosis string, diagnosis_code string, category string,
        code string, info string, name string""",
    "clinic_observations": """id bigint, patient_id bigint, mortality int, parity int, gravida int, live_births int,
        lab_test string, lab_positive int, treated int""",
    "clinic_civil_records": """id bigint, patient_id bigint, full_name string, dob string, numero_cin string,
        birth_place bigint, verified boolean, write_date timestamp""",
    "identity_labels": "patient_key string, ground_truth_id bigint",
    "consent_log": "consent_id bigint, patient_key string, purpose string, granted boolean, recorded_at timestamp",
    "access_audit": """audit_id bigint, user_id bigint, username string, endpoint string, method string,
        response_status int, ip_address string, purpose string, refusal_reason string, accessed_at timestamp""",
    "source_scans": """scan_id bigint, source_name string, source_type string, table_name string,
        scanned_at timestamp, run_mode string, ingest_mode string, signature string, size_bytes bigint,
        row_count bigint, error_text string, is_main boolean, is_listed boolean, declared_entity string,
        declared_fk string, table_columns array<struct<name: string, data_type: string, fk: string>>""",
}

# Source systems that deliver CSV exports, and the tables in the clinic database.
EXPORT_SYSTEMS = ("pharmacy", "consultation", "imaging")
CLINIC = "clinic"
CLINIC_TABLES = ("patients", "visits", "diagnoses", "observations")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table is missing."""
    if Folder(spark, table_path(data_dir, name)).exists():
        return read_table(spark, data_dir, name)
    return empty_frame(spark, SCHEMAS[name])


def read_patient_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the patient tables, keyed by source system."""
    return {
        system: read_table(spark, data_dir, f"{system}_patients")
        for system in (*EXPORT_SYSTEMS, CLINIC)
    }


def read_clinic_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the clinic tables, keyed by their names in the source database."""
    return {
        table: read_table(spark, data_dir, f"{CLINIC}_{table}")
        for table in CLINIC_TABLES
    }
