"""The lake pipeline: ingest sources into RAW, map columns, build SILVER with master patients, then build GOLD.

Each step reads only the persisted output of earlier steps, and the run state is saved after every step. A
failed run can therefore be resumed by another process, and any step can be rerun independently.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.identity.canonical import build_canonical_records, patient_rows
from chartlake.identity.resolve import resolve
from chartlake.identity.settings import BY_NATIONAL_ID, MatchSettings
from chartlake.ingest.extract import extract, latest_report
from chartlake.mapping.entities import ENTITY_FIELDS, PATIENT
from chartlake.mapping.tables import map_tables
from chartlake.operators.groups import stack
from chartlake.plans.mapped_raw import (
    MappedTable,
    read_mapped_tables,
    require_patient_tables,
    save_mapping,
)
from chartlake.session import map_concurrently, metadata_frame, run_concurrently
from chartlake.sources.connectors import SourceTable
from chartlake.sources.files import utc_now
from chartlake.sources.lake import GOLD, IDENTITY, RAW, Lake
from chartlake.sources.store import MissingTableError, empty_frame
from chartlake.sources.tables import SCHEMAS
from chartlake.zones.gold import build_consent, write_events
from chartlake.zones.silver import entity_schema, entity_table, store_entity

# Steps in execution order, mapped to their target zones.
STEP_ZONES = {"extract": "RAW", "map": None, "silver": "SILVER", "gold": "GOLD"}
MODES = ("full", "resume", "since", "from")
OK = "ok"
PARTIAL = "partial"
FAILED = "failed"
PENDING = "pending"
SKIPPED = "skipped"


class StepFailedError(RuntimeError):
    """Raised when a step fails. The saved run state records the step so that 'resume' mode can restart from it."""


@dataclass
class RunState:
    """Persisted run state: the status of every step, and which steps this run ``executed``."""

    run_id: str
    mode: str
    steps: dict[str, str]
    executed: list[str] = field(default_factory=list)
    last_error: str | None = None

    @classmethod
    def latest(cls, lake: Lake) -> RunState | None:
        saved = lake.journal("run_state").latest()
        return cls(**saved) if saved else None

    @property
    def unfinished(self) -> list[str]:
        return [step for step in STEP_ZONES if self.steps[step] != OK]


@dataclass(frozen=True)
class LakeRun:
    """The lake pipeline for the source ``tables``. Ages are computed at ``as_of``; the gold step reads ``consent``."""

    lake: Lake
    tables: Sequence[SourceTable]
    as_of: date
    consent: SourceTable | None = None
    settings: MatchSettings = BY_NATIONAL_ID

    def run(
        self, mode: str = "full", first_step: str | None = None, dry_run: bool = False
    ) -> RunState:
        """Run the steps in order and stop at the first failure.

        'full' and 'since' re-extract every table. 'resume' skips unchanged tables and, after a
        failed run, the steps that already completed. 'from' starts at ``first_step``; earlier steps keep
        their saved status, or are marked 'skipped' if they never ran. A ``dry_run`` writes nothing and returns the
        planned state, with the steps to run marked 'pending'.
        """
        state = self._plan(mode, first_step)
        if dry_run:
            return state
        actions = {
            "extract": lambda: self.extract(mode),
            "map": self.map,
            "silver": self.silver,
            "gold": self.gold,
        }
        for step in [step for step, status in state.steps.items() if status == PENDING]:
            state.executed.append(step)
            self._save(state)
            try:
                outcome = actions[step]()
            except Exception as error:
                state.steps[step], state.last_error = (
                    FAILED,
                    f"{type(error).__name__}: {error}",
                )
                self._save(state, STEP_ZONES[step], FAILED)
                raise StepFailedError(
                    f"step {step} of run {state.run_id} failed"
                ) from error
            state.steps[step] = OK
            self._save(state, STEP_ZONES[step], outcome or OK)
        return state

    def _plan(self, mode: str, first_step: str | None) -> RunState:
        steps = list(STEP_ZONES)
        if mode not in MODES:
            raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
        if first_step not in (steps if mode == "from" else [None]):
            raise ValueError(
                f"mode 'from', and no other, starts at one of the steps {', '.join(steps)}"
            )
        previous = RunState.latest(self.lake)
        if mode == "resume" and previous:
            first_step = next(iter(previous.unfinished), None)
        start = steps.index(first_step) if first_step else 0
        saved = (
            {
                step: status
                for step, status in previous.steps.items()
                if status != PENDING
            }
            if previous
            else {}
        )
        statuses = {
            step: saved.get(step, SKIPPED) if index < start else PENDING
            for index, step in enumerate(steps)
        }
        return RunState(uuid.uuid4().hex[:12], mode, statuses)

    def _save(
        self, state: RunState, zone: str | None = None, status: str | None = None
    ) -> None:
        if zone:
            zone_update = {zone: {"zone_status": status, "synced_at": utc_now()}}
            self.lake.journal("zone_status").save(
                {**zone_status(self.lake), **zone_update}
            )
        self.lake.journal("run_state").save(asdict(state))

    def extract(self, mode: str) -> str:
        """Ingest the sources into RAW. Return 'partial' if some tables are unreadable, and raise if all of them are."""
        reports = extract(self.lake, self.tables, mode)
        errors = [report.error_text for report in reports if report.error_text]
        if len(errors) == len(reports):
            raise MissingTableError(
                f"no source table could be read: {'; '.join(errors)}"
            )
        return PARTIAL if errors else OK

    def map(self) -> None:
        """Map RAW columns to entity fields using the latest extract report, and save the mapping."""
        save_mapping(
            self.lake,
            map_tables(self.lake.spark, self.tables, latest_report(self.lake)),
        )

    def silver(self) -> None:
        """Write each entity once from all of its mapped RAW tables, and truncate entities that no longer have any."""
        sources = {PATIENT: require_patient_tables(self.lake)}
        sources |= {
            entity: read_mapped_tables(self.lake, entity)
            for entity in ENTITY_FIELDS
            if entity != PATIENT
        }
        mapped_entities = [entity for entity, tables in sources.items() if tables]
        map_concurrently(
            self.lake.spark,
            lambda entity: self.write_entity(entity, sources[entity]),
            mapped_entities,
        )
        for entity in sources.keys() - mapped_entities:
            if (stale_table := entity_table(self.lake, entity)).exists():
                stale_table.replace(empty_frame(self.lake.spark, entity_schema(entity)))

    def write_entity(self, entity: str, tables: Sequence[MappedTable]) -> None:
        """Write one SILVER table. For the patient entity, resolve master patients first."""
        decisions = self._resolve(tables) if entity == PATIENT else None
        store_entity(
            self.lake, entity, [table.as_feed() for table in tables], decisions
        )

    def _resolve(self, tables: Sequence[MappedTable]) -> DataFrame:
        """Resolve identities and return the match decisions, saving them and the founding records for the gold step."""
        records = build_canonical_records(
            patient_rows(table.as_patients() for table in tables), few_repeats=True
        )
        resolution = resolve(records, self.settings, carried=["full_name"])
        columns = ("master_patient_id", "source_system", "patient_key", "full_name")
        decisions, _ = run_concurrently(
            self.lake.spark,
            lambda: self.lake.table(IDENTITY, "decisions").replace(
                resolution.decisions()
            ),
            lambda: self.lake.table(IDENTITY, "founders").replace(
                resolution.founding_records().select(*columns)
            ),
        )
        return decisions

    def gold(self) -> None:
        """Build the events and consent tables from the persisted SILVER tables."""
        lake = self.lake
        silver_tables = {entity: entity_table(lake, entity) for entity in ENTITY_FIELDS}
        entities = {
            entity: table.read()
            for entity, table in silver_tables.items()
            if table.exists()
        }
        consent_log = (
            self.consent.read(lake.spark)
            if self.consent
            else empty_frame(lake.spark, SCHEMAS["consent_log"])
        )
        decisions, founders = (
            lake.table(IDENTITY, name).read() for name in ("decisions", "founders")
        )
        run_concurrently(
            lake.spark,
            lambda: write_events(lake, entities, self.as_of),
            lambda: lake.table(GOLD, "consent").replace(
                build_consent(consent_log, decisions, founders)
            ),
        )


def zone_status(lake: Lake) -> Mapping[str, Mapping[str, str]]:
    """Return the latest ``zone_status`` and ``synced_at`` timestamp for each zone that a run has reached."""
    return lake.journal("zone_status").latest() or {}


def inventory(lake: Lake) -> DataFrame:
    """Scan each existing RAW, SILVER and GOLD table and report its row count, distinct patients and zone status."""
    tables = {
        ("RAW", f"{report.source_name}.{report.table_name}"): lake.table(
            RAW, report.source_name, report.table_name
        )
        for report in latest_report(lake)
    }
    tables |= {
        ("SILVER", entity.lower()): entity_table(lake, entity)
        for entity in ENTITY_FIELDS
    }
    tables |= {("GOLD", name): lake.table(GOLD, name) for name in ("events", "consent")}

    statuses = zone_status(lake)
    entries = []
    patient_dfs = [empty_frame(lake.spark, "line int, patient_uuid string")]
    for index, ((zone, name), table) in enumerate(tables.items()):
        if table.exists():
            entries.append(
                {
                    "line": index,
                    "zone": zone,
                    "table_name": name,
                    **statuses.get(zone, {}),
                }
            )
            patient_dfs.append(
                table.read().selectExpr(
                    f"{index} AS line", *([] if zone == "RAW" else ["patient_uuid"])
                )
            )
    counts = (
        stack(patient_dfs)
        .groupBy("line")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.unhex("patient_uuid")).alias("patients"),
        )
    )
    metadata = metadata_frame(
        lake.spark,
        entries,
        "line int, zone string, table_name string, zone_status string",
    )
    return metadata.join(counts, "line", "left").selectExpr(
        "zone",
        "table_name",
        "coalesce(row_count, 0) AS row_count",
        "if(zone = 'RAW', NULL, coalesce(patients, 0)) AS patient_count",
        "zone_status",
    )
