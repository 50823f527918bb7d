"""Detect ids shared across a source's patient tables, and disambiguate those that refer to different people."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import parse_birth_date
from chartlake.functions.identifiers import patient_key
from chartlake.functions.text import fold, quoted, tidy
from chartlake.identity.canonical import PatientTable, patient_rows
from chartlake.operators.groups import first_per_key, stack
from chartlake.operators.joins import lookup, shuffled


def find_shared_ids(tables: Mapping[str, PatientTable]) -> DataFrame:
    """Return one row per table and id for ids that also appear earlier in ``tables``.

    The earliest table containing an id is its *main* table. The id's first row there is compared with its first
    row in each later table. They collide unless the normalized names are equal and non-empty and the birth
    dates don't conflict; a null date never conflicts.
    """
    patients = stack(
        patient_rows([table]).select(
            patient_key("source_system", F.nullif(tidy("local_id"), F.lit(""))).alias(
                "patient_key"
            ),
            F.lit(rank).alias("rank"),
            F.lit(name).alias("table_name"),
            "delivery",
            F.expr(
                "coalesce(full_name, nullif(concat_ws(' ', given_name, family_name), '')) AS name"
            ),
            parse_birth_date(tidy("birth_text")).alias("birth_date"),
        )
        for rank, (name, table) in enumerate(tables.items())
    ).filter("patient_key IS NOT NULL")
    main_rows = first_per_key(
        patients, ["patient_key"], ["rank", "delivery"]
    ).selectExpr("patient_key", "struct(*) AS main")
    other_rows = first_per_key(
        patients.filter("rank > 0"), ["patient_key", "rank"], ["delivery"]
    )
    is_same_name = (fold("name") == fold("main.name")) & (fold("name") != "")
    is_same_person = F.coalesce(is_same_name, F.lit(False)) & F.expr(
        "(birth_date != main.birth_date) IS NOT TRUE"
    )
    return (
        other_rows.join(shuffled(main_rows), "patient_key")
        .filter("rank > main.rank")
        .select(
            "patient_key",
            F.col("main.name").alias("main_name"),
            F.col("name").alias("other_name"),
            F.col("main.birth_date").alias("main_birth_date"),
            F.col("birth_date").alias("other_birth_date"),
            (~is_same_person).alias("is_collision"),
            "table_name",
        )
    )


def prefix_colliding_ids(
    df: DataFrame, system: str, table: str, id_column: str, shared_ids: DataFrame
) -> DataFrame:
    """Prefix each id with ``<table>:`` if ``shared_ids`` flags it as a collision for this table."""
    local_id = F.col(quoted(id_column)).cast("string")
    collisions = shared_ids.filter(
        F.col("is_collision") & (F.col("table_name") == table)
    )
    keyed = df.withColumn("_key", patient_key(F.lit(system), tidy(local_id)))
    flagged = lookup(
        keyed,
        collisions.selectExpr("patient_key AS _key", "true AS _collides"),
        ["_key"],
    )
    resolved_id = F.when(
        F.col("_collides"), F.concat(F.lit(f"{table}:"), tidy(local_id))
    ).otherwise(local_id)
    return flagged.withColumn(id_column, resolved_id).drop("_key", "_collides")
