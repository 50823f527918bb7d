"""Identity resolution jobs that read from a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.text import tidy
from chartlake.identity.canonical import (
    CANONICAL_FIELDS,
    PATIENT_LAYOUTS,
    PatientTable,
    build_canonical_records,
    patient_rows,
    rows_without_id,
    with_clean_fields,
)
from chartlake.identity.comparison import (
    VECTOR_COLUMNS,
    compare_pairs,
    generate_candidate_pairs,
)
from chartlake.identity.graph import MatchGraph
from chartlake.identity.keys import with_exact_cluster, with_match_keys
from chartlake.identity.name_search import suggest_matches_by_name
from chartlake.identity.resolve import (
    DECISION_COLUMNS,
    Resolution,
    resolve,
    resolve_by_cluster,
)
from chartlake.identity.settings import (
    BY_NATIONAL_ID,
    BY_PHONE,
    MatchSettings,
    load_settings,
)
from chartlake.operators.compare import field_changes
from chartlake.operators.joins import lookup
from chartlake.operators.ordering import with_row_number
from chartlake.session import materialize
from chartlake.sources.lake import Lake
from chartlake.sources.tables import EXPORT_SYSTEMS, read_patient_tables


def read_patients(spark: SparkSession, data_dir: str) -> list[PatientTable]:
    """Read each source system's patient table and pair it with its layout."""
    tables = read_patient_tables(spark, data_dir)
    return [
        PatientTable(system, df, PATIENT_LAYOUTS[system])
        for system, df in tables.items()
    ]


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patients of all source systems as canonical records."""
    return build_canonical_records(patient_rows(read_patients(spark, data_dir)))


def read_resolution(
    spark: SparkSession,
    data_dir: str,
    settings: MatchSettings = BY_NATIONAL_ID,
    carried: Sequence[str] = (),
) -> Resolution:
    """Read and resolve the records of all source systems, passing through the ``carried`` columns."""
    return resolve(read_records(spark, data_dir), settings, carried)


def clean_identity_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the birth date, national ID, phone and gender of every source patient row."""
    cleaned_df = with_clean_fields(patient_rows(read_patients(spark, data_dir)))
    return cleaned_df.select(
        "source_system", "line_no", "birth_date", "cin", "phone", "gender"
    )


def canonical_patients(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return one canonical record per source system and local ID, and quarantine rows without an ID."""
    patients_df = patient_rows(read_patients(spark, data_dir))
    (lake or Lake.fresh(spark)).quarantine(
        "patients_without_id", rows_without_id(patients_df)
    )
    return build_canonical_records(patients_df)


def canonical_field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that changed between the first and latest version of each source patient record."""
    patients_df = patient_rows(read_patients(spark, data_dir)).filter(
        F.col("source_system").isin(*EXPORT_SYSTEMS)
    )
    patients_df = patients_df.withColumn("local_id", tidy("local_id"))
    key_columns = ["source_system", "local_id"]
    duplicates_df = lookup(
        patients_df,
        patients_df.groupBy(*key_columns).count().filter("count > 1"),
        key_columns,
        "left_semi",
    )
    first_df = build_canonical_records(duplicates_df)
    latest_df = build_canonical_records(duplicates_df, latest=True)
    return field_changes(first_df, latest_df, ["patient_key"], CANONICAL_FIELDS)


def matching_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's row number in ingest order, with its matching and blocking keys."""
    key_columns = [
        "name_key",
        "name_prefix",
        "birth_date",
        "cin",
        "city_key",
        "has_identity",
    ]
    keyed_df = materialize(
        with_match_keys(read_records(spark, data_dir)).select(
            "patient_key", "order_key", *key_columns
        )
    )
    return with_row_number(keyed_df, ["order_key"], "ingest_order").select(
        "patient_key", "ingest_order", *key_columns
    )


def exact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records by matching key and return each record's anchor (earliest record) and cluster size."""
    required_columns = [
        "patient_key",
        "order_key",
        "birth_date",
        "cin",
        "name_key",
        "has_identity",
    ]
    clustered_df = with_exact_cluster(
        materialize(
            with_match_keys(read_records(spark, data_dir)).select(*required_columns)
        )
    )
    return clustered_df.selectExpr(
        "patient_key",
        "anchor_key",
        "cluster_size",
        "patient_key = anchor_key AS is_anchor",
    )


def match_pairs(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Return all record pairs that match exactly or by weighted score."""
    return MatchGraph.of(
        read_records(spark, data_dir), load_settings(settings_file)
    ).pairs()


def identity_components(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Return the connected components of the match graph, the broadest grouping of possible duplicates."""
    return MatchGraph.of(
        read_records(spark, data_dir), load_settings(settings_file)
    ).components()


def resolve_identities(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Resolve each record to a master patient, with the match method, score and explanation."""
    return (
        read_resolution(spark, data_dir, load_settings(settings_file))
        .decisions()
        .select(*DECISION_COLUMNS)
    )


def resolve_identities_clustered(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Resolve records to masters, always assigning exact duplicates to the master of their earliest record."""
    return resolve_by_cluster(
        read_records(spark, data_dir), load_settings(settings_file)
    ).select(*DECISION_COLUMNS)


def resolve_identities_phone(
    spark: SparkSession, data_dir: str, settings_file: str | None = None
) -> DataFrame:
    """Resolve records using the phone number as the identifier, for sources with unreliable national IDs."""
    settings = load_settings(settings_file, BY_PHONE)
    return (
        read_resolution(spark, data_dir, settings).decisions().select(*DECISION_COLUMNS)
    )


def comparison_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level agreement for each candidate pair, as input for manual review and ML-based matching."""
    return compare_pairs(
        generate_candidate_pairs(with_match_keys(read_records(spark, data_dir)))
    ).select(*VECTOR_COLUMNS)


def similar_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely duplicates for records without a birth date, which the weighted score can never merge."""
    return suggest_matches_by_name(read_records(spark, data_dir))
