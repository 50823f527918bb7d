"""GOLD layer: denormalized tables for reporting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.ages import age_band, age_in_years
from chartlake.functions.identifiers import uuid_seed
from chartlake.functions.text import empty_to_null
from chartlake.mapping.entities import (
    CONDITION,
    ENCOUNTER,
    ENTITY_FIELDS,
    OBSERVATION,
    PATIENT,
)
from chartlake.operators.groups import greatest_per_key, stack
from chartlake.operators.joins import lookup, salted_lookup, shuffled
from chartlake.operators.key_filter import KeyFilter
from chartlake.sources.lake import GOLD, Lake
from chartlake.sources.store import MissingTableError, empty_frame
from chartlake.zones.silver import UUID_SEED, entity_schema, pseudonymize

# Skew threshold: a patient with more encounters than this is salted across multiple tasks.
BUSY_ENCOUNTERS = 10_000

_YEAR_COLUMN = "admission_year"
_PATIENT_COLUMNS = ("source_patient_id", "name", "gender", "birth_date")
_ENCOUNTER_COLUMNS = ("admission_date", "discharge_date", "visit_type")
_CONDITION_COLUMNS = ("category", "diagnosis")
_OBSERVATION_COLUMNS = tuple(ENTITY_FIELDS[OBSERVATION])

EVENT_COLUMNS = (
    "patient_uuid",
    *_PATIENT_COLUMNS,
    "age",
    "age_tranche",
    "encounter_id",
    *_ENCOUNTER_COLUMNS,
    "diagnosis_code",
    *_CONDITION_COLUMNS,
    *_OBSERVATION_COLUMNS,
)
CONSENT_COLUMNS = (
    "consent_id",
    "master_patient_id",
    "patient_uuid",
    "name",
    "purpose",
    "granted",
    "recorded_at",
)


def with_age(patients: DataFrame, as_of: date, close_gaps: bool = False) -> DataFrame:
    """Add ``age`` on the ``as_of`` date and the corresponding age band, ``age_tranche``."""
    with_age_df = patients.withColumn("age", age_in_years("birth_date", as_of))
    return with_age_df.withColumn("age_tranche", age_band("age", close_gaps))


def build_events(
    entities: Mapping[str, DataFrame], as_of: date, diagnosed_only: bool = False
) -> DataFrame:
    """Join the SILVER ``entities`` into one row per patient, encounter and diagnosis code of that patient.

    Conflicting rows are resolved by keeping the maximum tuple of values. This is equivalent to taking the maximum
    row of each entity, so entities are deduplicated before joining and the joins produce no redundant rows. All
    joins use the patient key, so they need only one shuffle of the encounters.

    The entities must be either all read from storage or all freshly conformed. Patients are required; any other
    missing entity is treated as empty. ``diagnosed_only`` keeps only rows with a diagnosis code.
    """
    if PATIENT not in entities:
        raise MissingTableError("GOLD events need the SILVER patient entity")
    spark = entities[PATIENT].sparkSession
    join_key = UUID_SEED if UUID_SEED in entities[PATIENT].columns else "patient_uuid"

    def get_entity(entity: str) -> DataFrame:
        if entity in entities:
            return entities[entity]
        return empty_frame(spark, entity_schema(entity)).withColumnRenamed(
            "patient_uuid", join_key
        )

    def build_lookups(
        load_entity: Callable[[str], DataFrame],
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        patients = with_age(
            greatest_per_key(load_entity(PATIENT), [join_key], _PATIENT_COLUMNS), as_of
        )
        observations = greatest_per_key(
            load_entity(OBSERVATION), [join_key], _OBSERVATION_COLUMNS
        )
        conditions = greatest_per_key(
            load_entity(CONDITION), ["diagnosis_code", join_key], _CONDITION_COLUMNS
        )
        return (
            (
                conditions.filter("diagnosis_code IS NOT NULL")
                if diagnosed_only
                else conditions
            ),
            patients,
            observations,
        )

    def join_salted(
        df: DataFrame,
        conditions: DataFrame,
        patients: DataFrame,
        observations: DataFrame,
    ) -> DataFrame:
        profiles = patients.join(observations, join_key, "full")
        profiles = conditions.join(
            profiles, join_key, "left" if diagnosed_only else "full"
        )
        return salted_lookup(
            df,
            profiles,
            [join_key],
            how,
            spread_by="encounter_id",
            counted_in=get_entity(ENCOUNTER),
        )

    encounter_key = ["encounter_id", join_key]
    how = "inner" if diagnosed_only else "left"
    encounters = get_entity(ENCOUNTER).select(*encounter_key, *_ENCOUNTER_COLUMNS)
    deduplicate = partial(
        greatest_per_key, key=encounter_key, values=_ENCOUNTER_COLUMNS
    )
    if join_key == UUID_SEED:
        return pseudonymize(
            join_salted(deduplicate(encounters), *build_lookups(get_entity))
        ).select(*EVENT_COLUMNS)

    # Stored rows are cheap to rescan but their UUIDs are expensive to shuffle, so shuffle only duplicate
    # encounters for deduplication, and salt only the lookup rows of skewed patient keys.
    encounters = KeyFilter.of_repeats(encounters, encounter_key).apply_to_passing(
        encounters, deduplicate
    )
    hot_keys = KeyFilter.of_repeats(get_entity(ENCOUNTER), [join_key], BUSY_ENCOUNTERS)
    conditions, patients, observations = map(shuffled, build_lookups(get_entity))
    unsalted_df = (
        hot_keys.failing(encounters)
        .join(patients, join_key, "left")
        .join(observations, join_key, "left")
    )
    unsalted_df = unsalted_df.join(conditions, join_key, how)
    salted_df = join_salted(
        hot_keys.passing(encounters),
        *build_lookups(lambda name: hot_keys.passing(get_entity(name))),
    )
    return unsalted_df.unionByName(salted_df).select(*EVENT_COLUMNS)


def write_events(
    lake: Lake, entities: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Overwrite the events table, partitioned by admission year, and return it as read from storage."""
    events = build_events(entities, as_of).withColumn(
        _YEAR_COLUMN, F.year("admission_date")
    )
    return (
        lake.table(GOLD, "events")
        .replace(events, partition_by=_YEAR_COLUMN)
        .drop(_YEAR_COLUMN)
    )


def read_events(lake: Lake, years: Iterable[int] | None = None) -> DataFrame:
    """Read the events table, pruning partitions to the admission ``years`` if given."""
    events = lake.table(GOLD, "events").read()
    return (
        events if years is None else events.filter(F.col(_YEAR_COLUMN).isin(*years))
    ).drop(_YEAR_COLUMN)


def _select_master_names(seed_records: DataFrame) -> DataFrame:
    return seed_records.select(
        "master_patient_id",
        uuid_seed("source_system", "patient_key").alias(UUID_SEED),
        empty_to_null("full_name").alias("name"),
    )


def build_consent(
    consent_log: DataFrame,
    match_decisions: DataFrame,
    seed_records: DataFrame,
    list_silent_masters: bool = False,
) -> DataFrame:
    """Enrich the full consent history with the master patient ID and the UUID and name of the master's seed record.

    ``list_silent_masters`` adds a row with a null purpose for each master that has no consent decisions.
    """
    masters = _select_master_names(seed_records)
    master_lookup = lookup(
        match_decisions.select("patient_key", "master_patient_id"),
        masters,
        ["master_patient_id"],
    )
    enriched_df = salted_lookup(
        consent_log, master_lookup, ["patient_key"], "left", spread_by="consent_id"
    )
    history = pseudonymize(enriched_df).select(*CONSENT_COLUMNS)
    if not list_silent_masters:
        return history
    unmatched_masters = masters.join(
        history.select("master_patient_id").distinct(), "master_patient_id", "left_anti"
    )
    return history.unionByName(
        pseudonymize(unmatched_masters), allowMissingColumns=True
    )
