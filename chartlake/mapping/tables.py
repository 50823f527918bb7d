"""Build the table mappings for a lake run from source declarations, filling gaps by name matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from chartlake.ingest.extract import TableReport
from chartlake.mapping.catalog import (
    as_scans,
    catalog_columns,
    current_tables,
    detect_keys,
)
from chartlake.mapping.columns import map_by_name
from chartlake.mapping.entities import ENTITY_FIELDS, PATIENT
from chartlake.session import run_concurrently
from chartlake.sources.connectors import SourceTable


@dataclass(frozen=True)
class TableMapping:
    """Mapping from a RAW table to its entity: the patient id column and the source column of each field."""

    source: str
    table: str
    entity: str
    patient_column: str | None
    columns: Mapping[str, str]


def map_tables(
    spark: SparkSession, tables: Sequence[SourceTable], reports: Sequence[TableReport]
) -> list[TableMapping]:
    """Map every RAW table that has an entity. Declared mappings take precedence over inferred ones.

    Main tables are returned first so that they take priority when another patient table uses the same id.
    """
    schemas = {
        (report.source_name, report.table_name): report.table_columns
        for report in reports
        if report.path
    }
    tables = [
        table
        for table in tables
        if (table.source, table.name) in schemas and (table.entity or table.is_main)
    ]
    tables.sort(key=lambda table: not table.is_main)
    scans = as_scans(
        spark,
        (
            {
                "source_name": table.source,
                "source_type": table.source_type,
                "table_name": table.name,
                "is_main": table.is_main,
                "declared_entity": table.entity,
                "declared_fk": table.patient_column,
                "table_columns": schemas[table.source, table.name],
            }
            for table in tables
        ),
    )
    columns = catalog_columns(current_tables(scans))
    matches, key_rows = run_concurrently(
        spark, map_by_name(columns).filter("kept").collect, detect_keys(columns).collect
    )
    keys = {(row.source_name, row.table_name): row for row in key_rows}
    inferred: dict[tuple[str, str], dict[str, str]] = {
        table_id: {} for table_id in keys
    }
    for row in sorted(matches, key=lambda row: row.field_order):
        inferred[row.source_name, row.table_name][row.field_name] = row.column_name

    mappings = []
    for table in tables:
        table_id, entity = (table.source, table.name), table.entity or PATIENT
        if entity not in ENTITY_FIELDS:
            raise ValueError(
                f"{table.source}.{table.name} declares the unknown entity {entity!r}"
            )
        fields = {
            field: column
            for field, column in inferred[table_id].items()
            if column not in table.columns.values()
        }
        fields |= table.columns
        id_column = table.patient_column or fields.get(
            "source_patient_id", keys[table_id].primary_key
        )
        mappings.append(
            TableMapping(
                *table_id,
                entity,
                id_column if entity == PATIENT else keys[table_id].patient_fk,
                fields,
            )
        )
    return mappings
