"""Normalize patient records from all source systems to a canonical schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import parse_birth_date
from chartlake.functions.identifiers import (
    gender_letter,
    national_id,
    patient_key,
    phone_number,
)
from chartlake.functions.text import quoted, tidy
from chartlake.operators.groups import first_per_key, last_per_key, stack
from chartlake.operators.key_filter import KeyFilter

CANONICAL_FIELDS = (
    "first_name",
    "last_name",
    "full_name",
    "birth_date",
    "cin",
    "phone",
    "birth_city",
    "address",
    "gender",
)
CANONICAL_SCHEMA = """patient_key string, source_system string, source_patient_id string, first_name string,
    last_name string, full_name string, birth_date date, cin string, phone string, birth_city string,
    address string, gender string"""


@dataclass(frozen=True)
class PatientLayout:
    """Column mapping for a source system's patient table. Fields with no source column are None.

    ``line_no`` orders rows with the same id. ``dotted_initials`` marks a system that formats names as "J. Doe".
    """

    local_id: str
    line_no: str | None = "line_no"
    full_name: str | None = None
    given_name: str | None = None
    family_name: str | None = None
    birth_text: str | None = None
    cin: str | None = None
    phone: str | None = None
    birth_city: str | None = None
    address: str | None = None
    gender: str | None = None
    dotted_initials: bool = False

    def within(self, columns: Collection[str]) -> PatientLayout:
        """Return a copy of the layout with fields set to None if their source column is not in ``columns``."""
        missing = (
            field
            for field, name in vars(self).items()
            if isinstance(name, str) and name not in columns
        )
        return replace(self, **dict.fromkeys(missing))


@dataclass(frozen=True)
class PatientTable:
    """Raw patient ``rows`` from a source ``system``, with their column ``layout``."""

    system: str
    rows: DataFrame
    layout: PatientLayout

    def source_of(self, field: str) -> str:
        """Return the quoted source column for a layout field, or SQL ``NULL`` if it is unmapped."""
        column = getattr(self.layout, field)
        return quoted(column) if column else "NULL"

    @property
    def delivery(self) -> str:
        """SQL sort key for rows with the same id: the line number if mapped, otherwise a deterministic row hash."""
        return (
            f"try_cast({self.source_of('line_no')} AS bigint)"
            if self.layout.line_no
            else "xxhash64(*)"
        )


# Source column names per system, listed in ingestion order, which determines each master's founding record.
PATIENT_LAYOUTS = {
    "pharmacy": PatientLayout(
        local_id="client_id",
        full_name="nom_complet",
        birth_text="naissance",
        cin="cin",
        phone="telephone",
        birth_city="ville_naissance",
        address="adresse",
        gender="sexe",
    ),
    "consultation": PatientLayout(
        local_id="patient_code",
        given_name="prenom",
        family_name="nom",
        birth_text="date_naiss",
        cin="no_cin",
        phone="phone_number",
        birth_city="ville_nai",
        gender="genre",
    ),
    "imaging": PatientLayout(
        local_id="id_personne",
        full_name="patient_name",
        birth_text="dob",
        cin="cin_number",
        phone="tel",
        birth_city="birth_place",
        gender="sex",
        dotted_initials=True,
    ),
    "clinic": PatientLayout(
        local_id="id",
        line_no="id",
        full_name="name",
        birth_text="birth_date",
        phone="phone",
        address="address",
        gender="gender",
    ),
}

_SOURCE_FIELDS = (
    "local_id",
    "full_name",
    "given_name",
    "family_name",
    "birth_text",
    "cin",
    "phone",
    "birth_city",
    "address",
    "gender",
)


def patient_rows(tables: Iterable[PatientTable]) -> DataFrame:
    """Union the source patient tables under common column names, without cleaning their values."""
    return stack(
        table.rows.selectExpr(
            f"try_cast({table.source_of('line_no')} AS bigint) AS line_no",
            f"{table.delivery} AS delivery",
            *(
                f"string({table.source_of(field)}) AS {field}"
                for field in _SOURCE_FIELDS
            ),
            f"{table.layout.dotted_initials} AS dotted_initials",
        ).withColumn("source_system", F.lit(table.system))
        for table in tables
    )


def with_clean_fields(df: DataFrame) -> DataFrame:
    """Standardize the birth date, national id, phone and gender of raw rows."""
    return df.withColumn("birth_text", tidy("birth_text")).withColumns(
        {
            "birth_date": parse_birth_date("birth_text"),
            "cin": national_id("cin"),
            "phone": phone_number("phone"),
            "gender": gender_letter("gender"),
        }
    )


def rows_without_id(df: DataFrame) -> DataFrame:
    """Return the raw rows that are rejected because their id is null or blank."""
    return df.filter(tidy("local_id") == "").drop("delivery", "dotted_initials")


def build_canonical_records(
    df: DataFrame, latest: bool = False, few_repeats: bool = False
) -> DataFrame:
    """Build one cleaned record per system and local id from its first row, or its last if ``latest`` is set.

    Missing text becomes '' and only the birth date is nullable. The full name is split at its first space,
    or built from the given and family names if missing. Deduplication runs before cleaning to avoid
    cleaning discarded rows. With ``few_repeats``, ids are counted eagerly so that rows with a unique id
    can skip the shuffle.
    """
    valid = df.withColumn("local_id", tidy("local_id")).filter("local_id != ''")
    key_cols = ["local_id", "source_system"]
    deduplicate = partial(
        last_per_key if latest else first_per_key, key=key_cols, order=["delivery"]
    )
    if few_repeats:
        deduplicated = KeyFilter.of_repeats(valid, key_cols).apply_to_passing(
            valid, deduplicate
        )
    else:
        deduplicated = deduplicate(valid)

    text_cols = ("full_name", "given_name", "family_name", "birth_city", "address")
    cleaned = with_clean_fields(deduplicated).withColumns(
        {field: tidy(field) for field in text_cols}
    )
    keyed_records = cleaned.withColumns(
        {
            "patient_key": patient_key("source_system", "local_id"),
            "whole": F.expr(
                "if(dotted_initials, replace(full_name, '.', ''), full_name)"
            ),
        }
    )
    return keyed_records.selectExpr(
        "patient_key",
        "source_system",
        "local_id AS source_patient_id",
        "if(whole = '', given_name, substring_index(whole, ' ', 1)) AS first_name",
        "if(whole = '', family_name, substr(whole, length(substring_index(whole, ' ', 1)) + 2)) AS last_name",
        "if(whole = '', trim(concat(given_name, ' ', family_name)), whole) AS full_name",
        *CANONICAL_FIELDS[3:],
    )
