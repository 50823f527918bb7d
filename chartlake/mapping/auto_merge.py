"""Build SILVER entities from a source that has no mapping configuration.

1. Infer column types, treating string columns that mostly hold dates in a known format as dates.
2. Match every table against every entity by column type and name, and assign it to the best match.
3. Treat ``<table>_id`` columns as foreign keys. A referenced table with no patient foreign key is a lookup
   table, which supplies the fields that the referencing table is missing.
4. Resolve each row's patient through the foreign key to the main patient table.
5. Join tables of the same entity if overlapping values indicate a join key; otherwise union them.
6. Append the rows that are not already in the entity's SILVER table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chartlake.functions.dates import parse_date
from chartlake.functions.text import quoted
from chartlake.ingest.birth_dates import detect_date_formats
from chartlake.mapping.catalog import (
    as_scans,
    catalog_columns,
    current_tables,
    detect_keys,
)
from chartlake.mapping.columns import map_by_type_and_name
from chartlake.mapping.entities import ENCOUNTER, ENTITY_FIELDS, PATIENT
from chartlake.mapping.joins import discover_join_key, lookup_foreign_key
from chartlake.operators.groups import first_per_key, stack
from chartlake.operators.joins import merge_tables
from chartlake.operators.profile import profile_columns
from chartlake.session import map_concurrently, metadata_frame, run_concurrently
from chartlake.sources.connectors import SOURCE_SYSTEM
from chartlake.sources.lake import Lake
from chartlake.sources.store import MissingTableError
from chartlake.zones.silver import (
    Feed,
    conform,
    entity_table,
    pseudonymize,
    rejected_rows,
)

_PATIENT_ID = "_patient_id"

# Target field for a table's primary key, regardless of its data type.
_KEY_FIELDS = {PATIENT: "source_patient_id", ENCOUNTER: "encounter_id"}


@dataclass(frozen=True, eq=False)
class _ClassifiedTable:
    """A source table with its candidate field-to-column mapping for each entity."""

    name: str
    rows: DataFrame
    own_key: str
    patient_fk: str | None
    entity: str | None
    mappings: Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class _MappedFrame:
    """A DataFrame mapped to entity fields. ``origins`` records the lineage of each field as table.column."""

    name: str
    rows: DataFrame
    origins: Mapping[str, str]


def auto_merge(lake: Lake, source: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Append a source's tables to SILVER and return the lineage and completeness of each entity field."""
    tables = _classify_tables(lake, source, _parse_date_columns(frames))
    patient_tables = [table for table in tables if table.entity == PATIENT]
    if not patient_tables:
        raise MissingTableError(f"no table of {source} looks like a patient table")
    main_table = max(
        patient_tables,
        key=lambda table: (
            "patient" in table.name.lower(),
            not table.patient_fk,
            len(table.mappings[PATIENT]),
        ),
    )
    other_tables = [table for table in tables if table is not main_table]
    lookups = [
        table
        for table in other_tables
        if not table.patient_fk
        and any(_find_foreign_key(table, child) for child in tables)
    ]
    input_tables = [
        main_table,
        *(table for table in other_tables if table not in lookups),
    ]

    def build_entity(entity: str) -> DataFrame:
        merged = reduce(
            _merge,
            (
                _map_to_fields(table, main_table, lookups)
                for table in input_tables
                if table.entity == entity
            ),
        )
        return _append_and_profile(lake, source, entity, merged)

    matched_entities = [
        entity
        for entity in ENTITY_FIELDS
        if any(table.entity == entity for table in input_tables)
    ]
    return stack(map_concurrently(lake.spark, build_entity, matched_entities))


def _parse_date_columns(frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Parse each string column as dates if most of its values start with a date in the same format."""

    def get_date_prefixes(df: DataFrame) -> dict[str, Column]:
        return {
            name: F.trim(quoted(name)).substr(1, 10)
            for name, data_type in df.dtypes
            if data_type == "string"
        }

    def parse_dates(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
        dates = {
            name: parse_date(prefix, formats[name])
            for name, prefix in get_date_prefixes(df).items()
            if name in formats
        }
        return df.withColumns(dates)

    prefixes = {
        table: df.withColumns(get_date_prefixes(df)).select(
            *map(quoted, get_date_prefixes(df))
        )
        for table, df in frames.items()
    }
    return {
        table: parse_dates(frames[table], formats)
        for table, formats in detect_date_formats(prefixes, min_share=0.5).items()
    }


def _classify_tables(
    lake: Lake, source: str, frames: Mapping[str, DataFrame]
) -> list[_ClassifiedTable]:
    """Classify each table by entity, cataloging it as a SQLite source since Spark's type names are valid there."""
    schemas = [
        [{"name": name, "data_type": data_type} for name, data_type in df.dtypes]
        for df in frames.values()
    ]
    scans = as_scans(
        lake.spark,
        (
            {
                "source_name": source,
                "source_type": "sqlite",
                "table_name": name,
                "table_columns": columns,
            }
            for name, columns in zip(frames, schemas)
        ),
    )
    columns = catalog_columns(current_tables(scans))
    entity_columns = columns.withColumn("entity", F.explode(F.lit(list(ENTITY_FIELDS))))
    matches, keys = run_concurrently(
        lake.spark,
        map_by_type_and_name(entity_columns).collect,
        detect_keys(columns).collect,
    )
    return [
        _classify_table(
            frames[key.table_name],
            key,
            [match for match in matches if match.table_name == key.table_name],
        )
        for key in sorted(keys)
    ]


def _classify_table(df: DataFrame, keys: Row, matches: list[Row]) -> _ClassifiedTable:
    """Map each column to its best-matching field and select the entity with the most matches, weighted by confidence."""
    mappings: dict[str, dict[str, str]] = {entity: {} for entity in ENTITY_FIELDS}
    entity_scores = dict.fromkeys(ENTITY_FIELDS, 0)
    for match in sorted(
        matches,
        key=lambda match: (
            match.score is not None,
            -(match.score or 0),
            match.field_order,
        ),
    ):
        if match.column_name not in mappings[match.entity].values():
            mappings[match.entity][match.field_name] = match.column_name
            if match.field_name not in _KEY_FIELDS.values():
                entity_scores[match.entity] += 1 if match.score else 2
    entity = (
        max(entity_scores, key=entity_scores.get)
        if any(entity_scores.values())
        else None
    )
    primary_key = next(
        (name for name in df.columns if name.lower() == "id"), keys.primary_key
    )
    return _ClassifiedTable(
        keys.table_name, df, primary_key, keys.patient_fk, entity, mappings
    )


def _find_foreign_key(parent: _ClassifiedTable, child: _ClassifiedTable) -> str | None:
    candidate_names = {
        f"{stem}_id"
        for stem in (parent.name.lower(), parent.name.lower().removesuffix("s"))
    }
    return next(
        (
            name
            for name in child.rows.columns
            if name.lower() in candidate_names and child is not parent
        ),
        None,
    )


def _map_to_fields(
    table: _ClassifiedTable,
    main_table: _ClassifiedTable,
    lookups: list[_ClassifiedTable],
) -> _MappedFrame:
    df, columns = table.rows, dict(table.mappings[table.entity])
    if table.entity in _KEY_FIELDS:
        columns.setdefault(_KEY_FIELDS[table.entity], table.own_key)
    origins = {field: f"{table.name}.{column}" for field, column in columns.items()}

    for lookup in lookups:
        missing_fields = {
            field: column
            for field, column in lookup.mappings[table.entity].items()
            if field not in columns
        }
        if missing_fields and (foreign_key := _find_foreign_key(lookup, table)):
            deduplicated_df = first_per_key(
                lookup.rows, [lookup.own_key], list(missing_fields.values())
            )
            lookup_columns = {
                f"_{field}": F.col(quoted(column))
                for field, column in missing_fields.items()
            }
            df = lookup_foreign_key(
                df, foreign_key, deduplicated_df, lookup.own_key, lookup_columns
            )
            columns |= {field: f"_{field}" for field in missing_fields}
            origins |= {
                field: f"{lookup.name}.{column}"
                for field, column in missing_fields.items()
            }

    if table is not main_table and table.patient_fk:
        patients = main_table.rows.select(quoted(main_table.own_key)).distinct()
        df = lookup_foreign_key(
            df,
            table.patient_fk,
            patients,
            main_table.own_key,
            {_PATIENT_ID: F.col(quoted(main_table.own_key))},
        )
    else:
        df = df.withColumn(
            _PATIENT_ID,
            F.col(quoted(table.own_key)) if table.entity == PATIENT else F.lit(None),
        )
    columns[_PATIENT_ID] = _PATIENT_ID
    renamed_df = df.selectExpr(
        *(f"string({quoted(column)}) AS {field}" for field, column in columns.items())
    )
    return _MappedFrame(table.name, renamed_df, origins)


def _merge(first: _MappedFrame, second: _MappedFrame) -> _MappedFrame:
    """Join the frames if ``second`` adds new fields and they share a join key; otherwise union them."""
    join_key = "encounter_id" if "encounter_id" in first.origins else _PATIENT_ID
    has_new_fields = not set(second.origins) <= set(first.origins)
    if (
        has_new_fields
        and discover_join_key(
            first.rows, [join_key], second.rows, [join_key]
        ).left_column
    ):
        df = merge_tables(
            first.rows, second.rows, sorted({join_key, _PATIENT_ID}), keep_right=True
        )
    else:
        df = stack([first.rows, second.rows])
    return _MappedFrame(
        f"{first.name}+{second.name}", df, {**second.origins, **first.origins}
    )


def _append_and_profile(
    lake: Lake, source: str, entity: str, mapped: _MappedFrame
) -> DataFrame:
    df = mapped.rows.withColumn(SOURCE_SYSTEM, F.lit(source))
    feed = Feed(
        entity, mapped.name, df, _PATIENT_ID, {field: field for field in mapped.origins}
    )
    table, new_df = entity_table(lake, entity), pseudonymize(conform(feed).distinct())
    source_filter = F.col(SOURCE_SYSTEM) == source
    if table.exists():
        new_df = new_df.subtract(
            table.read().filter(source_filter).select(*new_df.columns)
        )
    stored_df, _ = run_concurrently(
        lake.spark,
        lambda: table.append(new_df),
        lambda: lake.quarantine(f"{source}_{entity.lower()}", rejected_rows(feed)),
    )

    origins = [
        {"column_name": field, "origin": origin}
        for field, origin in mapped.origins.items()
    ]
    return (
        profile_columns(
            stored_df.filter(source_filter).select(
                "patient_uuid", *ENTITY_FIELDS[entity]
            )
        )
        .join(
            metadata_frame(lake.spark, origins, "column_name string, origin string"),
            "column_name",
            "left",
        )
        .selectExpr(
            f"'{entity}' AS entity",
            "column_name AS field_name",
            "origin",
            "row_count",
            "filled_count",
        )
    )
