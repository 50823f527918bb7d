"""Silver layer: conform source tables of any schema to four entities with stable patient keys and lineage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import leading_date
from chartlake.functions.identifiers import (
    gender_word,
    patient_key,
    patient_uuid,
    uuid_seed,
)
from chartlake.functions.text import quoted
from chartlake.mapping.entities import ENCOUNTER, ENTITY_FIELDS, PATIENT
from chartlake.operators.groups import stack
from chartlake.operators.joins import lookup
from chartlake.operators.key_filter import KeyFilter
from chartlake.session import run_concurrently
from chartlake.sources.connectors import SOURCE_SYSTEM, SOURCE_TABLE
from chartlake.sources.lake import SILVER, Lake
from chartlake.sources.store import StoredTable

MATCH_COLUMNS = ("master_patient_id", "match_method", "match_score")

# Rows identify their patient by the UUID seed until they are written. Unlike the UUID's 64 random digits,
# the seed is short and compresses well in a shuffle.
UUID_SEED = "_uuid_seed"

_DUPLICATE_KEY = ("name", "birth_date", "gender")


@dataclass(frozen=True)
class Feed:
    """A source table and its mapping to a target entity.

    ``rows`` must include a ``_source_system`` column. ``patient_column`` names the column with the source's
    patient ID, and ``columns`` maps entity fields to source columns.
    """

    entity: str
    table: str
    rows: DataFrame
    patient_column: str | None
    columns: Mapping[str, str]

    @property
    def local_id(self) -> Column:
        """The patient ID in the source system, or null if it is missing or empty."""
        return _to_nullable_string(self.patient_column)


def _to_nullable_string(column: str | None) -> Column:
    return F.expr(f"nullif(string({quoted(column)}), '')" if column else "string(NULL)")


def entity_schema(entity: str) -> str:
    """Return the DDL schema of an entity's table."""
    fields = ", ".join(
        f"{field} {data_type}" for field, data_type in ENTITY_FIELDS[entity].items()
    )
    return (
        f"patient_uuid string, {fields}, {SOURCE_TABLE} string, {SOURCE_SYSTEM} string"
    )


def entity_table(lake: Lake, entity: str) -> StoredTable:
    """Return the silver table for an entity."""
    return lake.table(SILVER, entity.lower())


def conform(feed: Feed) -> DataFrame:
    """Map the feed's rows that have a patient ID to the entity's fields, without applying :func:`pseudonymize`.

    Values that cannot be cast to the target type become null.
    """
    key = patient_key(SOURCE_SYSTEM, feed.local_id)

    def conform_field(field: str, data_type: str) -> Column:
        if field == "source_patient_id":
            return key
        if field not in feed.columns:
            return F.expr(f"cast(NULL AS {data_type})")
        if data_type == "int":
            return F.col(quoted(feed.columns[field])).try_cast(data_type)
        text = _to_nullable_string(feed.columns[field])
        if data_type == "date":
            return leading_date(text)
        return gender_word(text) if field == "gender" else text

    return feed.rows.filter(feed.local_id.isNotNull()).select(
        uuid_seed(SOURCE_SYSTEM, key).alias(UUID_SEED),
        *(
            conform_field(field, data_type).alias(field)
            for field, data_type in ENTITY_FIELDS[feed.entity].items()
        ),
        F.lit(feed.table).alias(SOURCE_TABLE),
        SOURCE_SYSTEM,
    )


def pseudonymize(df: DataFrame) -> DataFrame:
    """Replace the UUID seed column of conformed rows with ``patient_uuid``."""
    return df.withColumn(UUID_SEED, patient_uuid(UUID_SEED)).withColumnRenamed(
        UUID_SEED, "patient_uuid"
    )


def rejected_rows(feed: Feed) -> DataFrame:
    """Return the feed's rows that have no patient ID, each serialized as a JSON payload."""
    payload = F.to_json(
        F.struct(*(quoted(name) for name in feed.rows.columns if name != SOURCE_SYSTEM))
    )
    rejected = feed.rows.filter(feed.local_id.isNull())
    return rejected.select(
        SOURCE_SYSTEM, F.lit(feed.table).alias(SOURCE_TABLE), payload.alias("payload")
    )


def union_feeds(feeds: Iterable[Feed]) -> DataFrame:
    """Conform, union, deduplicate and pseudonymize the feeds of one entity."""
    return pseudonymize(stack(map(conform, feeds)).distinct())


def flag_duplicates(patients: DataFrame) -> DataFrame:
    """Add ``is_duplicate``, true if another row has the same name, birth date and gender (null-safe equality)."""
    duplicate_keys = patients.groupBy(*_DUPLICATE_KEY).count().filter("count > 1")
    joined = lookup(patients, duplicate_keys, _DUPLICATE_KEY, nulls_match=True)
    return joined.withColumn("is_duplicate", F.col("count").isNotNull()).drop("count")


def with_match_decisions(patients: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join match decisions to patients, setting ``is_duplicate`` on rows that did not create a master record.

    Existing match columns are replaced, so the operation is idempotent.
    """
    match_results = decisions.selectExpr(
        "patient_key AS source_patient_id",
        "match_method != 'new_master' AS is_duplicate",
        *MATCH_COLUMNS,
    )
    return lookup(
        patients.drop("is_duplicate", *MATCH_COLUMNS),
        match_results,
        ["source_patient_id"],
    )


def store_entity(
    lake: Lake, entity: str, feeds: Sequence[Feed], decisions: DataFrame | None = None
) -> DataFrame:
    """Overwrite an entity's table in a single write, quarantine rejected rows, and return the stored table.

    UUIDs are computed after the shuffles, and encounters are clustered by patient so their UUIDs compress well.
    """
    df = stack(map(conform, feeds))
    df = KeyFilter.of_repeats(df, df.columns).apply_to_passing(
        df, lambda candidates: candidates.distinct()
    )
    if entity == PATIENT:
        df = (
            flag_duplicates(df)
            if decisions is None
            else with_match_decisions(df, decisions)
        )
    elif entity == ENCOUNTER:
        df = df.orderBy(F.xxhash64(UUID_SEED), *ENTITY_FIELDS[entity])
    stored, _ = run_concurrently(
        lake.spark,
        lambda: entity_table(lake, entity).replace(pseudonymize(df)),
        lambda: lake.quarantine(
            f"silver_{entity.lower()}", stack(map(rejected_rows, feeds))
        ),
    )
    return stored


def enrich_stored_patients(lake: Lake, decisions: DataFrame) -> DataFrame:
    """Rewrite the patient table with match decisions added. The table remains readable during the write."""
    table = entity_table(lake, PATIENT)
    return table.replace(with_match_decisions(table.read(), decisions))
