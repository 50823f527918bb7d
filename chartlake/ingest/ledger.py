"""Change detection and the ingest ledger, built from a log of *scans*: one row per check of a source table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.groups import top_per_key
from chartlake.operators.ordering import with_previous_value
from chartlake.session import materialize

TABLE_KEY = ("source_name", "table_name")
SCAN_ORDER = ("scanned_at", "scan_id")
MAX_RETAINED_BATCHES = 50

# A source gets the first status whose threshold exceeds the age of its last extraction, or 'red' if none does.
FRESHNESS_THRESHOLDS = {"green": timedelta(days=7), "amber": timedelta(days=30)}


def extraction_reason() -> Column:
    """Derive the extraction reason, or 'unchanged', from the modes, ``signature`` and the previous ``remembered``."""
    return F.expr("""CASE WHEN lower(ingest_mode) = 'full' THEN 'config:full'
                WHEN coalesce(lower(run_mode), '') IN ('full', '') THEN 'pipeline:full'
                WHEN lower(run_mode) = 'since' THEN 'pipeline:since'
                WHEN coalesce(remembered, '') = '' THEN 'initial'
                WHEN remembered = signature THEN 'unchanged'
                ELSE 'changed' END""")


def with_extraction_decisions(scans_df: DataFrame) -> DataFrame:
    """Add ``reason``, ``needs_extract`` and ``is_batch`` (successfully extracted) to each scan.

    Each scan is compared with the table's previous successful scan, even if that scan had no signature.
    The column list is reduced to ``column_count`` first to keep the shuffle small.
    """
    counted_df = scans_df.withColumn(
        "column_count", F.array_size("table_columns")
    ).drop("table_columns")
    readable_signature = F.expr("if(error_text IS NULL, coalesce(signature, ''), NULL)")
    with_previous_df = with_previous_value(
        counted_df, TABLE_KEY, SCAN_ORDER, readable_signature, "remembered"
    )
    return with_previous_df.withColumn("reason", extraction_reason()).selectExpr(
        "* EXCEPT (remembered)",
        "reason != 'unchanged' AS needs_extract",
        "reason != 'unchanged' AND error_text IS NULL AS is_batch",
    )


def get_recent_batches(
    batches_df: DataFrame, max_batches: int = MAX_RETAINED_BATCHES
) -> DataFrame:
    """Return the latest ``max_batches`` batches per table, with ``batch_rank`` 1 for the most recent."""
    return top_per_key(
        batches_df,
        TABLE_KEY,
        [F.desc(name) for name in SCAN_ORDER],
        max_batches,
        "batch_rank",
    )


def get_latest_table_states(decisions_df: DataFrame) -> DataFrame:
    """Return each table's latest scan status and latest batch metadata, so skipped tables are still reported."""
    sort_key = f"struct({', '.join(SCAN_ORDER)})"
    status = "CASE WHEN NOT needs_extract THEN 'skipped' WHEN is_batch THEN 'extracted' ELSE 'failed' END"
    batch_fields = "scanned_at AS last_extracted_at, signature, row_count, column_count"
    latest_df = decisions_df.groupBy(*TABLE_KEY).agg(
        F.expr(f"max_by(struct({status} AS status, reason), {sort_key}) AS scan"),
        F.expr(
            f"max_by(struct({batch_fields}), {sort_key}) FILTER (WHERE is_batch) AS batch"
        ),
    )
    return latest_df.select(*TABLE_KEY, "scan.*", "batch.*")


def freshness(decisions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each source's count of tables ever extracted, last extraction and status, plus the total table count."""
    per_table_df = decisions_df.groupBy(*TABLE_KEY).agg(
        F.expr("max(scanned_at) FILTER (WHERE is_batch) AS extracted_at")
    )
    per_source_df = materialize(
        per_table_df.groupBy("source_name").agg(
            F.count("extracted_at").alias("table_count"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
    )
    cases = (
        F.when(F.col("last_extracted_at") > as_of - age, status)
        for status, age in FRESHNESS_THRESHOLDS.items()
    )
    return per_source_df.withColumns(
        {
            "freshness": F.coalesce(*cases, F.lit("red")),
            "all_tables": per_source_df.agg(F.sum("table_count")).scalar(),
        }
    )


def detect_schema_changes(scans_df: DataFrame) -> DataFrame:
    """Return the columns added, removed or retyped between consecutive successful scans of each table.

    Only scans whose column list changed are exploded. The old and new schemas are compared as name-to-type maps.
    """

    def type_map_sql(columns: str) -> str:
        names = f"array_distinct(array_compact({columns}.name))"
        first_type = (
            f"{columns}[int(array_position({columns}.name, name)) - 1].data_type"
        )
        return f"map_from_arrays({names}, transform({names}, name -> {first_type}))"

    readable_df = scans_df.filter("error_text IS NULL AND table_columns IS NOT NULL")
    readable_df = readable_df.select(*TABLE_KEY, *SCAN_ORDER, "table_columns")
    return (
        with_previous_value(
            readable_df, TABLE_KEY, SCAN_ORDER, F.col("table_columns"), "before"
        )
        .filter("before != table_columns")
        .selectExpr(
            "scan_id",
            *TABLE_KEY,
            f"{type_map_sql('before')} AS old",
            f"{type_map_sql('table_columns')} AS new",
        )
        .withColumn(
            "column_name", F.expr("explode(array_union(map_keys(old), map_keys(new)))")
        )
        .selectExpr(
            "scan_id",
            *TABLE_KEY,
            "column_name",
            """CASE WHEN NOT map_contains_key(old, column_name) THEN 'added'
                    WHEN NOT map_contains_key(new, column_name) THEN 'removed'
                    WHEN NOT old[column_name] <=> new[column_name] THEN 'retyped' END AS change""",
            "old[column_name] AS old_type",
            "new[column_name] AS new_type",
        )
        .filter("change IS NOT NULL")
    )
