"""Ingest care files as they arrive, writing each line exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.sources.lake import METADATA, RAW, Lake
from chartlake.sources.store import StoredTable, serial_bucket
from chartlake.sources.tables import SCHEMAS
from chartlake.streaming.batches import COMPACT_AFTER, RunningSummary, consume_files

_LEDGER_SCHEMA = """source_system string, source_file string, row_count bigint, first_line_no bigint,
    last_line_no bigint, last_landed_at timestamp, unlinked_rows bigint"""


def _aggregate_by_file(entries: DataFrame) -> DataFrame:
    return entries.groupBy("source_system", "source_file").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
        F.max("last_landed_at").alias("last_landed_at"),
        F.sum("unlinked_rows").alias("unlinked_rows"),
    )


def _ledger_entries(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "source_system",
        "source_file",
        "1 AS row_count",
        "line_no AS first_line_no",
        "line_no AS last_line_no",
        "landed_at AS last_landed_at",
        "int(coalesce(patient_ref, '') = '') AS unlinked_rows",
    )


def care_lines(lake: Lake) -> StoredTable:
    """Return the stream's RAW target table, range-bucketed by ``line_no`` so a batch reads only affected buckets."""
    return lake.table(RAW, "streamed", "care_records", bucket=serial_bucket("line_no"))


def ingest_care_files(
    lake: Lake, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append new lines from pending files to RAW and return the ingestion ledger, one row per source file.

    Deduplication assumes that a redelivered line is an exact duplicate with the same ``line_no``.
    """
    raw_table = care_lines(lake)
    ledger = RunningSummary(
        lake.table(METADATA, "care_file_ledger"), _LEDGER_SCHEMA, _aggregate_by_file
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not raw_table.holds_batch(batch_id):
            raw_table.compact(COMPACT_AFTER)
            raw_table.insert_new(batch_df.distinct(), ["line_no"], batch_id)
        ledger.add(
            _aggregate_by_file(_ledger_entries(raw_table.last_written())), batch_id
        )

    consume_files(
        lake,
        "care_records",
        inbox,
        SCHEMAS["care_records"],
        process_batch,
        files_per_batch,
    )
    return ledger.read()
