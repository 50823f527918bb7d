"""Generate small input tables in which nearly every row is an edge case.

All people, numbers and addresses are synthetic. Values are sampled from short lists so that ties,
duplicates, conflicts and near matches are common.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

GIVEN_NAMES = [
    "Ana",
    "Anna",
    "ANNA",
    "Änna",
    "Änna",
    "Hanna",
    "A.",
    "Ｂｏ",
    "Bo",
    "Иво",
    "",
    " ",
    None,
    "Jo El",
]
FAMILY_NAMES = [
    "Velomar",
    "Velomara",
    "Velomarah",
    "Velonar",
    "Vélomar",
    " Velomar\t",
    "O'Dil",
    "Odil",
    "Кир",
    "",
    None,
    "?",
]
LONG_FAMILY_NAME = "Velomar (" + "seen again at the desk, " * 4 + ")"
BIRTH_DATES = [(1990, 1, 1)] * 4 + [
    (2025, 12, 10),
    (2025, 3, 4),
    (2021, 6, 30),
    (1950, 11, 2),
    (2026, 2, 1),
    (1500, 5, 5),
]
BAD_DATES = [
    None,
    "",
    "0000-00-00",
    "0000-01-01",
    "2023-02-29",
    "1990-1-1",
    "about 1990",
    "12/31/1990",
    "1990-01-01\n",
]
NATIONAL_IDS = [
    None,
    None,
    "",
    "123 456 789",
    "123456789",
    "No 987-654-321",
    "555555",
    "55555",
    "1234567890123",
]
PHONES = [
    None,
    "",
    "091 11 222 33",
    "+261 91 11 222 33",
    "26191112223",
    "2619111222",
    "0930000000",
    "none",
]
TOWNS = [None, "", " ", "Émora", "emora", "EMORA ", "Tiska", "Кир"]
GENDERS = [
    None,
    "",
    " ",
    "H",
    "m",
    " Homme ",
    "F",
    "f",
    "femme",
    "female",
    "Féminin",
    "MASCULIN",
    "f\t",
    "x",
]
ADDRESSES = [
    None,
    "",
    " 4, rue Haute ",
    'Lot "7"\\',
    "line one\nline two",
    "one\r\ntwo\rthree",
    "#12",
    "é" * 3000,
    '"',
]
EVENT_DATES = [
    "2025-12-31",
    "2024-12-31",
    "2024-12-30",
    "2025-06-15 08:00:00",
    "2025-03-20",
    "2026-01-01",
    "15/06/2025",
    "",
    None,
]
DIAGNOSIS_CODES = [None, "", "O80", "o80", "O14", "A09", "B54", "J18", "K35", "é1"]
PURPOSES = ["api_access", "research", "analytics"] * 3 + [
    "Research",
    "research ",
    "all",
    "",
]
TABLE_NAMES = [
    "patients",
    "Patients",
    "visits",
    "disease_register",
    "family",
    "partners",
    "x.y",
]
COLUMN_NAMES = [
    "id",
    "ID",
    "uuid",
    "patient_id",
    "old_patient_id",
    "patientref_id",
    "nom",
    "prenom",
    "name",
    " name",
    "dob",
    "date birth",
    "birthdate",
    "sexe",
    "adresse",
    "create_date",
    "visit_date",
    "code",
    "parite",
    "mortality",
    "",
    None,
]
DATA_TYPES = [
    None,
    "",
    "integer",
    "INT",
    "text",
    "Date",
    "datetime",
    "real",
    "timestamp without time zone",
    "numeric(4,2)",
]
FOREIGN_KEY_TARGETS = [
    None,
    None,
    None,
    "",
    "patients",
    "patients.id",
    "partners.uuid",
    "gone.id",
    "x.y.id",
    "visits.",
]

_SMALL_INT_COLUMNS = {
    "mortality",
    "parity",
    "gravida",
    "live_births",
    "lab_positive",
    "treated",
    "response_status",
}


def write_edge_case_tables(folder: Path, seed: int = 1, size: int = 120) -> str:
    """Write all input tables to ``folder``; ``size`` is the number of rows in each patient table."""
    rng = random.Random(seed)
    choice = rng.choice
    source_systems = ["pharmacy", "consultation", "imaging"]

    def random_id() -> int:
        return choice([0, rng.randrange(size), rng.randrange(size)])

    def random_local_id() -> str | None:
        return choice(
            [f"P{rng.randrange(size)}"] * 8
            + [None, "", " ", f" P{random_id()}", f"P{random_id()} ", "p1", "É1"]
        )

    def random_patient_key() -> str:
        return choice(
            [f"{choice(source_systems)}_P{random_id()}"] * 3
            + [f"clinic_{random_id()}", "nobody"]
        )

    def random_name() -> str | None:
        given = choice(GIVEN_NAMES)
        family = choice([*FAMILY_NAMES, LONG_FAMILY_NAME])
        return (
            family
            if given is None
            else choice(["{0} {1}"] * 5 + ["{1} {0}"]).format(given, family or "")
        )

    def random_birth_date(default_format: str) -> str | None:
        year, month, day = choice(
            [*BIRTH_DATES, *[(1960 + rng.randrange(40), 7, 8)] * 5]
        )
        date_format = choice(
            [default_format] * 6
            + [f" {default_format} ", "{d}-{m}-{y}", "{y}-{m}-{d} 10:00"]
        )
        return choice(
            [date_format.format(y=year, m=f"{month:02}", d=f"{day:02}")] * 4
            + [choice(BAD_DATES)]
        )

    def random_timestamp() -> datetime:
        offset = timedelta(
            days=choice([-1, 0, 7, 8, 30, 31, 45]), microseconds=choice([0, 0, -1, 1])
        )
        return datetime(2026, 1, 1, tzinfo=UTC) - offset

    def random_columns() -> list[dict] | None:
        columns = [
            {
                "name": choice(COLUMN_NAMES),
                "data_type": choice(DATA_TYPES),
                "fk": choice(FOREIGN_KEY_TARGETS),
            }
            for _ in range(choice([0, 3, 9]))
        ]
        return choice([columns] * 6 + [None, [*columns, None]])

    def random_patient_id() -> int | None:
        return choice([random_id()] * 8 + [None, -5])

    def generate_rows(num_rows: int, id_column: str, **column_specs) -> list[dict]:
        return [
            {id_column: row_id}
            | {
                column: spec() if callable(spec) else choice(spec)
                for column, spec in column_specs.items()
            }
            for row_id in rng.sample(range(num_rows), num_rows)
        ]

    counts = [None, -1, 0, 1, 1, 3, 99]
    texts = [None, "", "Autre", "Ward", "ward "]
    tables = {
        "pharmacy_patients": generate_rows(
            size,
            "line_no",
            client_id=random_local_id,
            nom_complet=random_name,
            naissance=lambda: random_birth_date("{y}-{m}-{d}"),
            cin=NATIONAL_IDS,
            ville_naissance=TOWNS,
            adresse=ADDRESSES,
            sexe=GENDERS,
            telephone=PHONES,
        ),
        "consultation_patients": generate_rows(
            size,
            "line_no",
            patient_code=random_local_id,
            prenom=GIVEN_NAMES,
            nom=FAMILY_NAMES,
            date_naiss=lambda: random_birth_date("{d}/{m}/{y}"),
            no_cin=NATIONAL_IDS,
            ville_nai=TOWNS,
            genre=GENDERS,
            phone_number=PHONES,
        ),
        "imaging_patients": generate_rows(
            size,
            "line_no",
            id_personne=random_local_id,
            patient_name=random_name,
            dob=lambda: random_birth_date("{y}/{m}/{d}"),
            cin_number=NATIONAL_IDS,
            birth_place=TOWNS,
            sex=GENDERS,
            tel=PHONES,
        ),
        "clinic_patients": generate_rows(
            size,
            "id",
            name=random_name,
            gender=GENDERS,
            birth_date=lambda: random_birth_date("{y}-{m}-{d}"),
            phone=PHONES,
            email=[None, "", "a@mail.example"],
            address=ADDRESSES,
            city=TOWNS,
        ),
        "care_records": generate_rows(
            4 * size,
            "line_no",
            source_system=source_systems,
            source_file=["a.csv", "b.csv", "c.csv", "d.csv"],
            landed_at=random_timestamp,
            record_id=random_local_id,
            patient_ref=lambda: choice(["P0", random_local_id(), random_local_id()]),
            item=ADDRESSES,
            quantity=[None, "", "2", "-1"],
            record_date=EVENT_DATES,
        ),
        "clinic_visits": generate_rows(
            2 * size,
            "id",
            patient_id=random_patient_id,
            admission_date=EVENT_DATES,
            discharge_date=EVENT_DATES,
            create_date=BAD_DATES,
            visit_type=texts,
        ),
        "clinic_diagnoses": generate_rows(
            2 * size,
            "id",
            patient_id=random_patient_id,
            diagnosis=texts,
            diagnosis_code=DIAGNOSIS_CODES,
            category=texts,
            code=DIAGNOSIS_CODES,
            info=ADDRESSES,
            name=texts,
        ),
        "clinic_observations": generate_rows(
            size // 2,
            "id",
            patient_id=random_patient_id,
            mortality=counts,
            parity=counts,
            gravida=[None, 2],
            live_births=counts,
            lab_test=texts,
            lab_positive=counts,
            treated=counts,
        ),
        "consent_log": generate_rows(
            12 * size,
            "consent_id",
            patient_key=random_patient_key,
            purpose=PURPOSES,
            granted=[True, True, True, False],
            recorded_at=random_timestamp,
        ),
        "access_audit": generate_rows(
            4 * size,
            "audit_id",
            user_id=[None, 1],
            username=["desk"],
            endpoint=lambda: choice(
                [f"/patients/{random_patient_key()}"] * 5
                + ["/patients", "/patients/", "", "a/b/c", "//"]
            ),
            method=["GET"],
            response_status=[None, 200, 200, 401, 403],
            ip_address=[None, "192.0.2.1"],
            purpose=[*PURPOSES, None],
            refusal_reason=[None, "", "no consent"],
            accessed_at=lambda: choice([random_timestamp()] * 9 + [None]),
        ),
        "source_scans": generate_rows(
            6 * size,
            "scan_id",
            source_name=lambda: f"s{random_id() % 30}",
            source_type=["csv", "postgres", "sqlite"],
            table_name=["patients"] * 3 + TABLE_NAMES,
            scanned_at=random_timestamp,
            run_mode=["resume"] * 5 + [None, "", "FULL", "Since", "from"],
            ingest_mode=["signature"] * 6 + [None, "Full"],
            signature=[None, "", "a", "a", "a", "b"],
            size_bytes=[None, 7],
            row_count=[None, 0, 5],
            error_text=[None] * 5 + ["", "timeout"],
            is_main=[True, False, False],
            is_listed=[True, False],
            declared_entity=[
                None,
                "patient",
                "Patient",
                "Encounter",
                "Condition",
                "Observation",
            ],
            declared_fk=[None, None, "", "owner"],
            table_columns=random_columns,
        ),
    }
    tables["care_records"] += tables["care_records"][: size // 2]
    labelled_keys = sorted({random_patient_key() for _ in range(8 * size)})
    tables["identity_labels"] = [
        {"patient_key": key, "ground_truth_id": random_id() % 40}
        for key in labelled_keys
    ]
    tables["clinic_civil_records"] = generate_rows(
        size,
        "id",
        patient_id=random_patient_id,
        full_name=random_name,
        dob=lambda: random_birth_date("{d}/{m}/{y}"),
        numero_cin=NATIONAL_IDS,
        birth_place=[None, 1],
        verified=[True, False],
        write_date=random_timestamp,
    )[size // 4 :]
    patient_names = {row["id"]: row["name"] for row in tables["clinic_patients"]}
    for record in tables["clinic_civil_records"][::2]:
        record["full_name"] = (
            patient_names[record["id"]] and patient_names[record["id"]].upper()
        )

    for table_name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        fields = [
            field.with_type(pa.int32()) if field.name in _SMALL_INT_COLUMNS else field
            for field in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), folder / f"{table_name}.parquet")
    return str(folder)
