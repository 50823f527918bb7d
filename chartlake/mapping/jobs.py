"""Schema matching jobs over a directory of input tables.

Jobs that persist output write to ``lake``, or to a new lake if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.identifiers import patient_key, patient_uuid, uuid_seed
from chartlake.ingest.ledger import TABLE_KEY
from chartlake.ingest.systems import CARE_RECORDS, CLINIC_ENTITY_TABLES, PATIENTS
from chartlake.mapping import catalog, columns, joins
from chartlake.mapping.auto_merge import auto_merge
from chartlake.operators.groups import stack
from chartlake.operators.profile import estimate_shared_values
from chartlake.session import map_concurrently
from chartlake.sources.lake import METADATA, Lake
from chartlake.sources.tables import (
    CLINIC,
    EXPORT_SYSTEMS,
    read_clinic_tables,
    read_table,
)

# The source-system columns of a care export, any of which could be the join key to the patient table.
CARE_KEY_CANDIDATES = ("record_id", "patient_ref", "item", "quantity", "record_date")

_MAPPING_COLUMNS = (*TABLE_KEY, "entity", "field_name", "column_name")


def _read_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.current_tables(read_table(spark, data_dir, "source_scans"))


def _read_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_columns(_read_catalog_tables(spark, data_dir))


def _read_care_and_patients(
    spark: SparkSession, data_dir: str, system: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return a system's care records, its patient export, and the names of that export's string columns."""
    patients = read_table(spark, data_dir, f"{system}_patients")
    care_records = read_table(spark, data_dir, CARE_RECORDS).filter(
        F.col("source_system") == system
    )
    return (
        care_records,
        patients,
        [name for name, data_type in patients.dtypes if data_type == "string"],
    )


def lake_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current columns of all source tables with their lake types."""
    output_columns = (
        "position",
        "column_name",
        "data_type",
        "lake_type",
        "is_birth_column",
    )
    return _read_catalog_columns(spark, data_dir).select(*TABLE_KEY, *output_columns)


def foreign_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys of all source tables and whether each can be resolved."""
    return catalog.foreign_keys(_read_catalog_tables(spark, data_dir))


def tables_to_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables to extract per source: the main table, the tables it references, and those explicitly listed."""
    return catalog.extraction_list(read_table(spark, data_dir, "source_scans"))


def table_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's configured entity and the entity inferred from its name."""
    return _read_catalog_tables(spark, data_dir).select(
        *TABLE_KEY, "is_main", "entity", "guessed_entity"
    )


def table_key_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each source table's primary key and patient foreign key."""
    return catalog.detect_keys(_read_catalog_columns(spark, data_dir))


def column_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source columns whose names are known synonyms of entity fields."""
    return columns.synonym_matches(_read_catalog_columns(spark, data_dir))


def entity_mapping_plan(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the column-to-field mapping as one JSON document per source, entity and table."""
    documents = (
        columns.mapping_plan(_read_catalog_columns(spark, data_dir))
        .groupBy("source_name", "entity", "table_name")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(field_name, column_name, qualified_name))) AS fields"
            )
        )
    )
    stored = (
        (lake or Lake.fresh(spark))
        .table(METADATA, "entity_mapping", file_format="json")
        .replace(documents)
    )
    return stored.select(*TABLE_KEY, "entity", F.inline("fields"))


def column_mapping_fuzzy(
    spark: SparkSession, data_dir: str, threshold: int = columns.FUZZY_THRESHOLD
) -> DataFrame:
    """Map columns to fields by synonym, exact name or fuzzy match, keeping at most one field per column."""
    return columns.map_by_name(
        _read_catalog_columns(spark, data_dir), threshold
    ).select(*_MAPPING_COLUMNS, "match_kind", "score", "kept")


def column_mapping_typed(
    spark: SparkSession, data_dir: str, threshold: int = columns.FUZZY_THRESHOLD
) -> DataFrame:
    """Map columns to fields by name, considering only non-audit columns of a compatible type."""
    matches = columns.map_by_type_and_name(
        _read_catalog_columns(spark, data_dir), threshold
    )
    return matches.select(*_MAPPING_COLUMNS, "lake_type", "match_kind", "score")


def column_mapping_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a draft mapping without configuration, using the best column for every field of every table."""
    matches = columns.map_every_field(
        _read_catalog_columns(spark, data_dir).withColumn(
            "entity", F.col("guessed_entity")
        )
    )
    return matches.select(*_MAPPING_COLUMNS, "similarity").withColumnRenamed(
        "entity", "guessed_entity"
    )


def join_key_discovery(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Infer each system's join key between care records and patients from value overlap, and write the merged table."""
    lake = lake or Lake.fresh(spark)

    def merge_system_tables(system: str) -> DataFrame:
        care_records, patients, string_columns = _read_care_and_patients(
            spark, data_dir, system
        )
        join_key = joins.discover_join_key(
            care_records, CARE_KEY_CANDIDATES, patients, string_columns
        )
        merged = lake.table("merged", system).replace(
            joins.merge_on(care_records, patients, join_key, PATIENTS)
        )
        return merged.select(
            F.lit(system).alias("source_system"),
            F.lit(join_key.left_column).cast("string").alias("care_column"),
            F.lit(join_key.right_column).cast("string").alias("patient_column"),
            F.lit(join_key.shared_values).cast("long").alias("shared_values"),
            F.count("*").alias("merged_rows"),
            F.count(
                f"line_no_{PATIENTS}" if join_key.left_column else F.lit(None)
            ).alias("matched_rows"),
        )

    return stack(map_concurrently(spark, merge_system_tables, EXPORT_SYSTEMS))


def join_key_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap of all candidate key columns, to shortlist join keys when exact counts are too expensive."""

    def estimate_overlap(system: str) -> DataFrame:
        care_records, patients, string_columns = _read_care_and_patients(
            spark, data_dir, system
        )
        overlap = estimate_shared_values(
            care_records, CARE_KEY_CANDIDATES, patients, string_columns
        )
        return overlap.select(F.lit(system).alias("source_system"), "*")

    names = (
        "source_system",
        "care_column",
        "patient_column",
        "care_distinct",
        "patient_distinct",
        "shared_values",
    )
    return stack(map(estimate_overlap, EXPORT_SYSTEMS)).toDF(*names)


def fk_attribute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the clinic's visits, diagnoses and observations with the patient's uuid, name, birth date and email."""
    tables = read_clinic_tables(spark, data_dir)
    child_records = stack(
        tables[name].select(F.lit(name).alias("table_name"), "id", "patient_id")
        for name in CLINIC_ENTITY_TABLES.values()
    )
    key = patient_key(F.lit(CLINIC), F.col("id").cast("string"))
    patient_attributes = {
        "patient_uuid": patient_uuid(uuid_seed(F.lit(CLINIC), key)),
        "patient_name": F.col("name"),
        "birth_text": F.col("birth_date"),
        "email": F.col("email"),
    }
    return joins.lookup_foreign_key(
        child_records, "patient_id", tables[PATIENTS], "id", patient_attributes
    )


def clinical_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the clinic's diagnoses and observations on the patient id."""
    tables = read_clinic_tables(spark, data_dir)
    diagnoses = tables["diagnoses"].select(
        "patient_id", "id", "diagnosis_code", "diagnosis"
    )
    observations = tables["observations"].select(
        "patient_id", "id", "mortality", "parity", "gravida", "live_births"
    )
    return joins.outer_merge(diagnoses, observations)


def silver_auto_merge(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build SILVER from the clinic's tables using only inferred mappings, and return each field's lineage."""
    return auto_merge(
        lake or Lake.fresh(spark), CLINIC, read_clinic_tables(spark, data_dir)
    )
