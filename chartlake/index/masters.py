"""Golden records and the identity links that map source records to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.identifiers import master_number, patient_key
from chartlake.identity.resolve import Resolution
from chartlake.operators.compare import diff_rows
from chartlake.operators.joins import shuffled
from chartlake.session import materialize
from chartlake.sources.store import StoredTable

MASTER_KEY = ("master_patient_id",)
MASTER_FIELDS = (
    "first_name",
    "last_name",
    "full_name",
    "birth_date",
    "cin",
    "birth_city",
    "address",
    "gender",
)
IMMUTABLE_FIELDS = ("cin", "gender")
LINK_KEY = ("source_system", "source_patient_id")
LINK_FIELDS = ("master_patient_id", "match_method", "match_score")
LINK_SCHEMA = """source_system string, source_patient_id string, master_patient_id string, match_method string,
    match_score decimal(4, 3), explanation string"""


def build_golden_records(resolution: Resolution) -> DataFrame:
    """Build each master's golden record and ``founder_key`` from its founder, without filling missing values.

    The resolution must include ``MASTER_FIELDS`` as pass-through columns.
    """
    return resolution.founding_records().selectExpr(
        *MASTER_KEY, *MASTER_FIELDS, "patient_key AS founder_key"
    )


def with_record_count(masters_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Add ``record_count``, the number of records resolved to each master."""
    return masters_df.join(
        decisions_df.groupBy(*MASTER_KEY).agg(F.count("*").alias("record_count")),
        list(MASTER_KEY),
    )


def find_field_conflicts(resolution: Resolution, fields: tuple[str, ...]) -> DataFrame:
    """Return one row per master and pass-through string field that has conflicting non-empty values."""
    members_df = resolution.decisions().join(
        shuffled(resolution.records), "patient_key"
    )
    values_df = members_df.unpivot(
        list(MASTER_KEY), list(fields), "field_name", "value"
    ).filter("value != ''")
    return (
        values_df.groupBy(*values_df.columns)
        .count()
        .groupBy(*MASTER_KEY, "field_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("count").alias("records"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("highest_value"),
        )
        .filter("distinct_values > 1")
    )


def identity_links(decisions_df: DataFrame) -> DataFrame:
    """Convert match decisions to the index's link schema, casting the score to a decimal."""
    score_sql = "cast(match_score AS decimal(4, 3)) AS match_score"
    return decisions_df.selectExpr(
        *LINK_KEY, "master_patient_id", "match_method", score_sql, "explanation"
    )


def links_to_decisions(links_df: DataFrame) -> DataFrame:
    """Convert stored links back to match decisions; the inverse of :func:`identity_links`."""
    scored_df = links_df.withColumn("match_score", F.col("match_score").cast("double"))
    return scored_df.select(patient_key(*LINK_KEY).alias("patient_key"), "*")


def aggregate_links_by_master(
    decisions_df: DataFrame, include_explanations: bool = False
) -> DataFrame:
    """Collect each master's ``identity_links``, and optionally their ``explanations``, sorted by system and ID."""
    link = F.struct(*LINK_KEY, "match_method", "match_score").alias("link")
    entries = F.sort_array(
        F.collect_list(
            F.struct(link, *(["explanation"] if include_explanations else []))
        )
    )
    explanations = (
        [entries["explanation"].alias("explanations")] if include_explanations else []
    )
    return decisions_df.groupBy(*MASTER_KEY).agg(
        entries["link"].alias("identity_links"), *explanations
    )


def cross_reference(resolution: Resolution) -> DataFrame:
    """Return each source record with a surrogate ``id``, its preferred secondary identifier and numeric master ID.

    Rows are materialized before IDs are generated so that a retried task produces the same IDs.
    """
    identifiers_df = resolution.records.selectExpr(
        "patient_key",
        "coalesce(nullif(cin, ''), nullif(full_name, '')) AS source_identifier",
    )
    xref_df = (
        resolution.decisions()
        .join(shuffled(identifiers_df), "patient_key")
        .select(
            "source_system",
            F.col("source_patient_id").alias("source_record_id"),
            "source_identifier",
            master_number("master_patient_id").alias("master_patient_id"),
        )
    )
    return materialize(xref_df).selectExpr(
        "monotonically_increasing_id() + 1 AS id", "*", "now() AS created_at"
    )


def upsert_and_compare(
    table: StoredTable,
    updates_df: DataFrame,
    key: tuple[str, ...],
    fields: tuple[str, ...],
) -> DataFrame:
    """Upsert ``updates_df`` into ``table`` and return the stored rows with each key's ``old`` values and ``action``."""
    updates_df = materialize(updates_df)
    changes_df = diff_rows(
        table.read(updates_df.schema.toDDL()), updates_df, key, fields
    ).drop("new")
    return table.upsert(updates_df, key).join(changes_df, list(key))
