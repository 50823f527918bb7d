"""Ingest jobs that run on a directory of input tables.

Jobs that persist data write to ``lake``, or to a new lake if none is given.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.ingest import ledger
from chartlake.ingest.birth_dates import (
    find_birth_date_columns,
    detect_birth_date_formats,
    with_iso_dates,
)
from chartlake.ingest.extract import extract, profile_raw
from chartlake.ingest.ledger import TABLE_KEY
from chartlake.ingest.systems import clinic_dump_tables
from chartlake.operators.groups import stack
from chartlake.sources.lake import METADATA, Lake
from chartlake.sources.raw import capture_schemas
from chartlake.sources.tables import CLINIC, EXPORT_SYSTEMS, read_table

# End of the reporting year, used as the default reference time for freshness checks.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=UTC)


def _read_scan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.with_extraction_decisions(read_table(spark, data_dir, "source_scans"))


def birth_dates_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's birth date in ISO format, along with the detected source format."""
    exports = {
        system: read_table(spark, data_dir, f"{system}_patients")
        for system in EXPORT_SYSTEMS
    }
    formats = detect_birth_date_formats(exports)
    return stack(
        with_iso_dates(df, formats[system]).select(
            F.lit(system).alias("source_system"),
            "line_no",
            F.lit(formats[system].get(column)).cast("string").alias("date_format"),
            F.col(column).alias("birth_text"),
        )
        for system, df in exports.items()
        for column in find_birth_date_columns(df.columns)
    )


def raw_extract_typed(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the clinic's tables into registered RAW tables with their declared types, and profile the result."""
    lake = lake or Lake.fresh(spark)
    profile_df = profile_raw(
        lake, extract(lake, clinic_dump_tables(data_dir)), count_distinct=True
    )
    join_keys = ["table_name", "column_name"]
    counts_df = profile_df.select(
        *join_keys, "row_count", "filled_count", "distinct_count"
    )
    return capture_schemas(lake, CLINIC).join(counts_df, join_keys)


def ingest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction decision and its reason for each scan of a source table."""
    return _read_scan_decisions(spark, data_dir).select(
        "scan_id", *TABLE_KEY, "reason", "needs_extract", "is_batch"
    )


def ledger_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the ledger, retaining the latest 50 extracted batches per table."""
    batches_df = ledger.get_recent_batches(
        _read_scan_decisions(spark, data_dir).filter("is_batch")
    ).selectExpr(
        *TABLE_KEY,
        "batch_rank",
        "scan_id",
        "scanned_at AS extracted_at",
        "signature",
        "size_bytes",
        "row_count",
    )
    return (
        (lake or Lake.fresh(spark))
        .table(METADATA, "ledger_history")
        .replace(batches_df)
    )


def extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each source table. Skipped and failed tables show their last extracted batch."""
    return ledger.get_latest_table_states(_read_scan_decisions(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each source's tracked table count, last extraction time and freshness status (green, amber or red)."""
    return ledger.freshness(_read_scan_decisions(spark, data_dir), as_of)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, removed and retyped source columns, to catch schema drift before it breaks a mapping."""
    return ledger.detect_schema_changes(read_table(spark, data_dir, "source_scans"))
