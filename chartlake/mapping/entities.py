"""The four health entities of the SILVER zone, and the source table and column names that map to them."""

from __future__ import annotations

PATIENT = "Patient"
ENCOUNTER = "Encounter"
CONDITION = "Condition"
OBSERVATION = "Observation"

# The fields populated from sources, in order, with their types. Every entity also gets a derived patient_uuid.
ENTITY_FIELDS = {
    PATIENT: {
        "source_patient_id": "string",
        "name": "string",
        "birth_date": "date",
        "gender": "string",
        "address": "string",
        "cin": "string",
        "birth_city": "string",
        "email": "string",
    },
    ENCOUNTER: {
        "encounter_id": "string",
        "admission_date": "date",
        "discharge_date": "date",
        "create_date": "date",
        "visit_type": "string",
    },
    CONDITION: {
        "diagnosis": "string",
        "diagnosis_code": "string",
        "category": "string",
        "code": "string",
        "info": "string",
        "name": "string",
    },
    OBSERVATION: {
        "mortality": "int",
        "parity": "int",
        "gravida": "int",
        "live_births": "int",
    },
}

# Known source column names for each field, in priority order.
SYNONYMS = {
    "birth_date": ("birth_date", "dob", "birthday", "bdate", "naissance", "date_naiss"),
    "gender": ("gender", "sex", "sexe", "genre"),
    "name": ("name", "full_name", "nom_complet", "patient_name", "nom", "prenom"),
    "cin": ("cin", "no_cin", "cin_number", "numero_cin", "number_cin"),
    "birth_city": (
        "birth_city",
        "ville_naissance",
        "ville_nai",
        "birth_place",
        "ville_naiss",
    ),
    "email": ("email", "mail"),
    "diagnosis": ("disease", "pathology", "diagnostic"),
    "admission_date": (
        "start_date",
        "visit_date",
        "purchase_date",
        "consultation_date",
        "exam_date",
    ),
    "discharge_date": ("end_date", "leave_date"),
    "source_patient_id": (
        "patient_id",
        "id_patient",
        "id",
        "client_id",
        "patient_code",
        "id_personne",
    ),
    "encounter_id": ("id", "visit_id", "consultation_id", "purchase_id", "exam_id"),
}

# Keywords used to infer a table's entity from its name; the first matching entity wins.
TABLE_KEYWORDS = {
    CONDITION: ("pathology", "disease", "diagnosis"),
    OBSERVATION: (
        "observation",
        "measurement",
        "death",
        "register",
        "maternity",
        "family",
    ),
    ENCOUNTER: ("encounter", "visit", "consultation", "admission", "appointment"),
}

# Common primary key names, most likely first.
PRIMARY_KEY_NAMES = (
    "patient_id",
    "id",
    "id_patient",
    "source_patient_id",
    "client_id",
    "patient_code",
    "id_personne",
)

# Columns that record who edited a row and when. They contain no patient data.
AUDIT_COLUMNS = ("write_date", "create_date", "create_uid", "write_uid")

# Column name substrings that indicate a birth date.
BIRTH_COLUMN_HINTS = ("naissance", "date_naiss", "dob", "birth")
