"""Jobs that each build one part of the central index from a directory of input tables.

Jobs that persist output write to ``lake``, or to a new lake if none is given. If the lake already contains an
index, the patients go through a full index load so that masters are never renumbered in just one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.identity.jobs import read_patients, read_records, read_resolution
from chartlake.index.archive import describe_payloads, patient_payloads
from chartlake.index.care import (
    CARE_TABLES,
    OTHER_CARE,
    PlacedCare,
    care_per_master,
    store_care,
    unmapped_care,
)
from chartlake.index.masters import (
    IMMUTABLE_FIELDS,
    LINK_KEY,
    MASTER_FIELDS,
    cross_reference,
    find_field_conflicts,
    build_golden_records,
    with_record_count,
)
from chartlake.index.tables import (
    ARCHIVE,
    LINKS,
    MASTERS,
    loaded_settings,
    read_index_table,
)
from chartlake.operators.groups import stack
from chartlake.plans.index_load import load_index
from chartlake.session import map_concurrently, materialize, run_concurrently
from chartlake.sources.lake import INDEX, Lake
from chartlake.sources.tables import read_table


def _reload_index_if_exists(
    spark: SparkSession, data_dir: str, lake: Lake | None
) -> bool:
    """Load the patients into the lake's existing index, if any. Return whether an index exists."""
    settings = loaded_settings(lake) if lake else None
    if settings:
        load_index(lake, read_patients(spark, data_dir), settings=settings)
    return settings is not None


def master_patients(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write each master's golden record with its source record count."""
    if _reload_index_if_exists(spark, data_dir, lake):
        return read_index_table(lake, MASTERS)
    resolution = read_resolution(spark, data_dir, carried=MASTER_FIELDS)
    masters_df = with_record_count(
        build_golden_records(resolution), resolution.decisions()
    )
    return (lake or Lake.fresh(spark)).table(INDEX, MASTERS).replace(masters_df)


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return masters with conflicting national IDs or genders (likely namesakes or twins) for manual review."""
    return find_field_conflicts(
        read_resolution(spark, data_dir, carried=IMMUTABLE_FIELDS), IMMUTABLE_FIELDS
    )


def raw_patient_records(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Archive the first record received for each patient ID as JSON, and summarize the stored payloads."""
    archive_table = (lake or Lake.fresh(spark)).table(INDEX, ARCHIVE)
    return describe_payloads(
        archive_table.insert_new(
            patient_payloads(read_patients(spark, data_dir)), LINK_KEY
        )
    )


def patient_cross_reference(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish the cross-reference table that maps source system IDs to numeric master IDs."""
    table = (lake or Lake.fresh(spark)).table(INDEX, "cross_reference")
    resolution = read_resolution(spark, data_dir, carried=("cin", "full_name"))
    return table.replace(cross_reference(resolution)).drop("created_at")


def care_records_linked(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write deduplicated care records with their master IDs, one table per type, and quarantine unmapped rows."""
    lake = lake or Lake.fresh(spark)
    care_df = read_table(spark, data_dir, "care_records")
    if _reload_index_if_exists(spark, data_dir, lake):
        decisions_df = read_index_table(lake, LINKS)
    else:
        decisions_df = materialize(
            read_resolution(spark, data_dir)
            .decisions()
            .select(*LINK_KEY, "master_patient_id")
        )
    routed_care = PlacedCare.of(care_df, decisions_df)
    table_names = [*CARE_TABLES.values(), OTHER_CARE]

    def write_table(table_name: str) -> DataFrame:
        return store_care(
            lake.table(INDEX, table_name), routed_care.linked(table_name), decisions_df
        )

    stored_dfs, _ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, write_table, table_names),
        lambda: lake.quarantine("unmapped_care", routed_care.unmapped()),
    )
    return stack(stored_dfs).drop("payload")


def care_records_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return care records that map to no patient, with the reason, so the source system can correct them."""
    return unmapped_care(
        read_table(spark, data_dir, "care_records"), read_records(spark, data_dir)
    )


def care_counts_per_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, consultations and exams per master, across all of its local IDs."""
    resolution = read_resolution(spark, data_dir)
    care_df = read_table(spark, data_dir, "care_records")
    return care_per_master(resolution.master_ids(), care_df, resolution.decisions())
