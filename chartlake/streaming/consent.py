"""Maintain the current consent state from a stream of consent decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.governance.consent import (
    consent_table,
    has_valid_purpose,
    store_decisions,
)
from chartlake.sources.lake import GOVERNANCE, QUARANTINE, Lake
from chartlake.sources.tables import SCHEMAS
from chartlake.streaming.batches import COMPACT_AFTER, RunningSummary, consume_files

_STATE_SCHEMA = """patient_key string, purpose string, consent_id bigint, granted boolean, recorded_at timestamp,
    decisions bigint, refusals bigint"""


def _merge_states(states: DataFrame) -> DataFrame:
    """Sum counts per patient and purpose, keeping the latest decision by ``recorded_at``, not by arrival order."""
    merged_df = states.groupBy("patient_key", "purpose").agg(
        F.max(F.struct("recorded_at", "consent_id", "granted")).alias("latest"),
        F.sum("decisions").alias("decisions"),
        F.sum("refusals").alias("refusals"),
    )
    return merged_df.select(
        "patient_key",
        "purpose",
        "latest.consent_id",
        "latest.granted",
        "latest.recorded_at",
        "decisions",
        "refusals",
    )


def follow_consent(
    lake: Lake, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Ingest pending decisions, quarantine invalid purposes, and return the state per patient key and purpose.

    Decisions are first written to the history that access checks read, so a withdrawal applies from its batch on.
    A decision whose patient key is not yet in the index takes effect once that patient is indexed.
    """
    state = RunningSummary(
        lake.table(GOVERNANCE, "consent_state"), _STATE_SCHEMA, _merge_states
    )
    quarantine_table = lake.table(QUARANTINE, "streamed_consent")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(has_valid_purpose())
        store_decisions(lake, valid_df)
        consent_table(lake).compact(COMPACT_AFTER)
        if not quarantine_table.holds_batch(batch_id):
            quarantine_table.compact(COMPACT_AFTER)
            quarantine_table.append(
                batch_df.filter(~has_valid_purpose() | F.isnull("purpose")), batch_id
            )
        state.add(
            _merge_states(
                valid_df.selectExpr(
                    "*", "1 AS decisions", "int(NOT granted) AS refusals"
                )
            ),
            batch_id,
        )

    consume_files(
        lake, "consent", inbox, SCHEMAS["consent_log"], process_batch, files_per_batch
    )
    return state.read()
