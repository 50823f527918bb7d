"""Read a lake's RAW tables using the column mapping saved by its last run."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.identity.canonical import PATIENT_LAYOUTS, PatientLayout, PatientTable
from chartlake.identity.collisions import prefix_colliding_ids, find_shared_ids
from chartlake.ingest.extract import DELIVERED
from chartlake.mapping.entities import PATIENT
from chartlake.mapping.tables import TableMapping
from chartlake.sources.connectors import SOURCE_SYSTEM
from chartlake.sources.csv_files import SOURCE_FILE
from chartlake.sources.lake import METADATA, RAW, Lake
from chartlake.sources.store import MissingTableError, StoredTable
from chartlake.zones.silver import Feed

log = logging.getLogger(__name__)

_JOURNAL_NAME = "column_mapping"


@dataclass(frozen=True)
class MappedTable:
    """The ``rows`` of a RAW table, paired with its entity and column ``mapping``."""

    mapping: TableMapping
    rows: DataFrame

    def as_feed(self) -> Feed:
        """Return the table as a feed for its SILVER entity."""
        mapping = self.mapping
        return Feed(
            mapping.entity,
            mapping.table,
            self.rows,
            mapping.patient_column,
            mapping.columns,
        )

    def as_patients(self) -> PatientTable:
        """Return the table for patient matching.

        Restores the original birth dates, because normalization drops those not in the dominant format.
        """
        delivered_cols = [
            name for name in self.rows.columns if name.startswith(DELIVERED)
        ]
        restored = self.rows.withColumns(
            {
                name.removeprefix(DELIVERED): F.col(quoted(name))
                for name in delivered_cols
            }
        )
        patients = restored.drop(SOURCE_SYSTEM, *delivered_cols)
        return PatientTable(
            self.mapping.source, patients, self._layout().within(patients.columns)
        )

    def as_care_records(self) -> DataFrame:
        """Add the care record columns to encounters. If ``line_no`` is absent, a row hash is used for ordering."""
        columns = self.rows.columns
        column_map = self.mapping.columns
        source_cols = {
            "source_system": SOURCE_SYSTEM,
            "source_file": "source_file" if "source_file" in columns else SOURCE_FILE,
            "record_id": column_map.get("encounter_id"),
            "patient_ref": self.mapping.patient_column,
            "item": "item",
            "quantity": "quantity",
            "record_date": column_map.get("admission_date"),
        }
        exprs = {
            name: f"string({quoted(col) if col in columns else 'NULL'})"
            for name, col in source_cols.items()
        }
        exprs["line_no"] = (
            "try_cast(line_no AS bigint)" if "line_no" in columns else "xxhash64(*)"
        )
        care_records = self.rows.withColumns(
            {name: F.expr(expr) for name, expr in exprs.items()}
        )
        return care_records.drop(SOURCE_SYSTEM, SOURCE_FILE)

    def _layout(self) -> PatientLayout:
        """Return the source's predefined layout if its id and name columns exist, else derive one from the mapping."""
        if layout := PATIENT_LAYOUTS.get(self.mapping.source):
            if {layout.local_id, layout.full_name or layout.family_name} <= set(
                self.rows.columns
            ):
                return layout
        get_column = self.mapping.columns.get
        return PatientLayout(
            local_id=self.mapping.patient_column,
            full_name=get_column("name"),
            birth_text=get_column("birth_date"),
            cin=get_column("cin"),
            phone=get_column("phone", "phone"),
            birth_city=get_column("birth_city"),
            address=get_column("address"),
            gender=get_column("gender"),
        )


def save_mapping(lake: Lake, mappings: Iterable[TableMapping]) -> None:
    """Persist ``mappings`` for subsequent reads of the RAW tables."""
    lake.journal(_JOURNAL_NAME).save({"tables": list(map(asdict, mappings))})


def read_mapped_tables(lake: Lake, entity: str) -> list[MappedTable]:
    """Return the RAW tables mapped to ``entity``, or an empty list if no mapping has been saved."""
    document = lake.journal(_JOURNAL_NAME).latest() or {"tables": []}
    mappings = (
        TableMapping(**table)
        for table in document["tables"]
        if table["entity"] == entity
    )
    return [
        MappedTable(mapping, lake.table(RAW, mapping.source, mapping.table).read())
        for mapping in mappings
    ]


def require_patient_tables(lake: Lake) -> list[MappedTable]:
    """Return the RAW patient tables with id collisions resolved.

    Raises ``MissingTableError`` if there are none, since all downstream tables depend on them.
    """
    if tables := read_mapped_tables(lake, PATIENT):
        return resolve_id_collisions(lake, tables)
    raise MissingTableError("no RAW table is mapped to the patient entity")


def shared_id_report(lake: Lake, source: str) -> StoredTable:
    """Return the report of ids shared by a source's patient tables, flagging those that refer to different people."""
    return lake.table(METADATA, "shared_patient_ids", source)


def resolve_id_collisions(
    lake: Lake, tables: Sequence[MappedTable]
) -> list[MappedTable]:
    """Re-key patient tables so that no two tables of a source use the same id for different people.

    The earlier table keeps a colliding id and the later table's row gets a new key. Every collision is reported.
    """
    resolved_tables = []
    for source in dict.fromkeys(table.mapping.source for table in tables):
        main_table, *other_tables = source_tables = [
            table for table in tables if table.mapping.source == source
        ]
        resolved_tables.append(main_table)
        if other_tables:
            shared_ids = find_shared_ids(
                {table.mapping.table: table.as_patients() for table in source_tables}
            )
            report = shared_id_report(lake, source).replace(shared_ids)
            if collision_count := report.filter("is_collision").count():
                log.warning(
                    "the patient tables of %s give %d ids to different people",
                    source,
                    collision_count,
                )
            for table in other_tables:
                rekeyed = prefix_colliding_ids(
                    table.rows,
                    source,
                    table.mapping.table,
                    table.mapping.patient_column,
                    report,
                )
                resolved_tables.append(replace(table, rows=rekeyed))
    return resolved_tables
