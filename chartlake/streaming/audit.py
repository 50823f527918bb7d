"""Incrementally update hourly access counts from the audit stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.governance.audit import HOURLY_COUNTS, HOURLY_KEY, count_requests_by_hour
from chartlake.sources.lake import GOVERNANCE, Lake
from chartlake.sources.tables import SCHEMAS
from chartlake.streaming.batches import RunningSummary, consume_files

_COUNTS_SCHEMA = "window_start timestamp, route string, purpose string, " + ", ".join(
    f"{name} bigint" for name in HOURLY_COUNTS
)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*HOURLY_KEY).agg(
        *(F.sum(name).alias(name) for name in HOURLY_COUNTS)
    )


def follow_audit(
    lake: Lake, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Aggregate pending requests by event-time hour, including all late data, and return the counts to date."""
    counts = RunningSummary(
        lake.table(GOVERNANCE, "hourly_access"), _COUNTS_SCHEMA, _sum_hourly_counts
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.add(count_requests_by_hour(batch_df), batch_id)

    consume_files(
        lake,
        "access_audit",
        inbox,
        SCHEMAS["access_audit"],
        process_batch,
        files_per_batch,
    )
    return counts.read()
