"""Incrementally match incoming records against the master patient index, without re-resolving existing records.

Links are bucketed by patient ID and records by ``island``, the blocking key that matching records always share. A batch
therefore reads only the buckets for its own keys, and gets the next master number from the links' commit metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.identifiers import master_number
from chartlake.identity.canonical import CANONICAL_FIELDS, CANONICAL_SCHEMA
from chartlake.identity.graph import with_blocking_tokens
from chartlake.identity.resolve import Resolution, resolve, resolve_arrivals
from chartlake.identity.settings import BY_NATIONAL_ID, MatchSettings
from chartlake.index.masters import LINK_KEY, LINK_SCHEMA, links_to_decisions
from chartlake.index.tables import (
    LINKS,
    MASTERS,
    RECORDS,
    identity_tables,
    loaded_settings,
)
from chartlake.operators.groups import first_per_key
from chartlake.operators.key_filter import KeyFilter
from chartlake.session import map_concurrently, materialize
from chartlake.sources.files import Document
from chartlake.sources.lake import INDEX, Lake
from chartlake.sources.store import StoredTable, hash_bucket
from chartlake.streaming.batches import COMPACT_AFTER, consume_files

INDEX_BUCKETS = 16

_MAX_MASTER = "highest_master"
_PATIENT_KEY = ("patient_key",)


def match_arrivals(
    lake: Lake,
    inbox: str,
    files_per_batch: int | None = None,
    settings: MatchSettings = BY_NATIONAL_ID,
    num_buckets: int = INDEX_BUCKETS,
) -> DataFrame:
    """Add pending canonical records to the index and return the full identity map.

    Each record matches an existing master or creates one with the next available number. The stream is append-only,
    so a master's ``record_count`` is stale until the next load, and redelivered records are ignored. ``settings``
    apply only until the index is first loaded; after that, the load's settings take precedence.

    Bucket pruning reduces reads to the extent that ``num_buckets`` exceeds the number of records in a batch. An index
    that is unbucketed or has a different bucket count is rewritten once.
    """
    links = lake.table(INDEX, LINKS, bucket=hash_bucket(LINK_KEY, num_buckets))
    records = lake.table(INDEX, RECORDS, bucket=hash_bucket(["island"], num_buckets))
    tables = {MASTERS: lake.table(INDEX, MASTERS), LINKS: links, RECORDS: records}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Index one micro-batch. Links are the source of truth and are written last, so replays are deterministic."""
        if links.holds_batch(batch_id):
            return
        batch_df = _deduplicate_patients(batch_df)
        active_settings = loaded_settings(lake) or settings
        if links.exists():
            map_concurrently(
                lake.spark, StoredTable.deal_into_buckets, (links, records)
            )
            max_master = links.notes().get(_MAX_MASTER) or _max_or_zero(
                links.read(), master_number("master_patient_id")
            )
            resolution = _resolve_new_records(
                batch_df, links, records, max_master, active_settings
            )
        else:
            max_master = 0
            resolution = resolve(batch_df, active_settings, CANONICAL_FIELDS)
        new_rows = identity_tables(resolution)

        def append_batch(name: str, notes: Document | None = None) -> None:
            if not tables[name].holds_batch(batch_id):
                tables[name].compact(COMPACT_AFTER)
                tables[name].append(new_rows[name], batch_id, notes)

        map_concurrently(lake.spark, append_batch, (MASTERS, RECORDS))
        append_batch(
            LINKS,
            {
                _MAX_MASTER: max(
                    max_master,
                    _max_or_zero(resolution.founders, F.col("master_number")),
                )
            },
        )

    consume_files(
        lake, "patient_records", inbox, CANONICAL_SCHEMA, process_batch, files_per_batch
    )
    return links_to_decisions(links.read(LINK_SCHEMA))


def _deduplicate_patients(batch_df: DataFrame) -> DataFrame:
    duplicate_keys = KeyFilter.of_repeats(batch_df, _PATIENT_KEY)
    return duplicate_keys.apply_to_passing(
        batch_df, lambda df: first_per_key(df, _PATIENT_KEY, CANONICAL_FIELDS)
    )


def _resolve_new_records(
    batch_df: DataFrame,
    links: StoredTable,
    records: StoredTable,
    max_master: int,
    settings: MatchSettings,
) -> Resolution:
    """Resolve unindexed records, ignoring masters above ``max_master`` left by an interrupted attempt at this batch."""
    linked_df = links_to_decisions(links.read_near(batch_df))
    known_keys = KeyFilter.of(
        batch_df.select(*_PATIENT_KEY).join(linked_df, "patient_key", "left_semi"),
        _PATIENT_KEY,
    )
    new_df = known_keys.apply_to_passing(
        batch_df, lambda df: df.join(linked_df, "patient_key", "left_anti")
    )
    keyed_df = materialize(with_blocking_tokens(new_df, settings, CANONICAL_FIELDS))
    masters = records.read_near(keyed_df).filter(F.col("master_number") <= max_master)
    return resolve_arrivals(
        keyed_df,
        with_blocking_tokens(masters, settings, ["master_number"]),
        max_master,
        settings,
    )


def _max_or_zero(df: DataFrame, column: Column) -> int:
    return df.agg(F.max(column)).first()[0] or 0
