"""Sort, blocking and exact-match keys for canonical records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import fold
from chartlake.identity.canonical import PATIENT_LAYOUTS
from chartlake.identity.settings import BY_NATIONAL_ID, MatchSettings
from chartlake.operators.joins import lookup, shuffled

INGEST_ORDER = tuple(PATIENT_LAYOUTS)


def order_key() -> Column:
    """Build the ingest-order sort key: one letter for the source system's rank, followed by the patient key.

    This avoids a global row numbering. Systems not in ``INGEST_ORDER`` sort last, by name.
    """
    rank_cases = " ".join(
        f"WHEN '{system}' THEN '{chr(ord('A') + rank)}'"
        for rank, system in enumerate(INGEST_ORDER)
    )
    return F.expr(f"concat(CASE source_system {rank_cases} ELSE '~' END, patient_key)")


def extract_patient_key(order_key_column: str) -> Column:
    """Extract the patient key from an order key."""
    return F.expr(f"substr({order_key_column}, 2)")


def with_match_keys(
    records: DataFrame, settings: MatchSettings = BY_NATIONAL_ID
) -> DataFrame:
    """Add ``order_key``, ``lower_name``, ``name_key``, ``name_prefix``, ``city_key`` and ``has_identity``."""
    normalized_df = records.withColumns(
        {
            "order_key": order_key(),
            "lower_name": F.lower("full_name"),
            "name_key": fold("full_name"),
            "city_key": F.when(F.col("birth_city") != "", fold("birth_city")),
        }
    )
    return normalized_df.selectExpr(
        "*",
        f"left(name_key, {settings.prefix_length}) AS name_prefix",
        f"birth_date IS NOT NULL OR {settings.identifier} != '' OR name_key != '' AS has_identity",
    )


def with_exact_cluster(
    keyed_df: DataFrame, settings: MatchSettings = BY_NATIONAL_ID
) -> DataFrame:
    """Cluster records by matching key, adding ``anchor_key`` (the earliest record) and ``cluster_size``.

    The matching key is birth date, identifier and normalized name. A record missing all three is a singleton cluster.
    """
    labelled_df = keyed_df.withColumn(
        "cluster",
        F.expr(f"""if(has_identity,
                   concat_ws('|', name_key, coalesce(string(birth_date), ''), {settings.identifier}),
                   concat('!', patient_key))"""),
    )
    clusters_df = labelled_df.groupBy("cluster").agg(
        F.min("order_key").alias("anchor"), F.count("*").alias("cluster_size")
    )
    anchors_df = clusters_df.select(
        "cluster", extract_patient_key("anchor").alias("anchor_key"), "cluster_size"
    )
    return lookup(labelled_df, shuffled(anchors_df), ["cluster"], "inner").drop(
        "cluster"
    )
