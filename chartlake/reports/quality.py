"""Data quality: source constraint checks and source-to-SILVER row count reconciliation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.identifiers import gender_letter
from chartlake.functions.rates import percent
from chartlake.functions.text import tidy
from chartlake.identity.canonical import with_clean_fields
from chartlake.operators.groups import stack
from chartlake.sources.connectors import SOURCE_SYSTEM, SOURCE_TABLE
from chartlake.zones.silver import Feed, conform

# Maps each field standardized for matching to its source column.
_STANDARDIZED_FIELDS = {
    "birth_date": "birth_text",
    "cin": "cin",
    "phone": "phone",
    "gender": "gender",
}


def _summarize_violations(
    table_name: str, value_counts: DataFrame, rules: Mapping[str, str]
) -> DataFrame:
    """Return one summary row per rule.

    ``value_counts`` has a ``count`` per group of identical rows. ``rules`` maps each rule name to a SQL expression
    for the number of violations in a group.
    """
    totals = value_counts.selectExpr(
        "coalesce(sum(count), 0) AS checked_rows",
        *(f"coalesce(sum({expr}), 0) AS {rule}" for rule, expr in rules.items()),
    )
    per_rule = totals.unpivot("checked_rows", list(rules), "rule", "violations")
    return per_rule.select(
        F.lit(table_name).alias("table_name"),
        "rule",
        "checked_rows",
        "violations",
        F.expr("violations = 0 AS passed"),
    )


def _count_by_id(ids: DataFrame) -> DataFrame:
    return (
        ids.toDF("system", "id")
        .groupBy("system", F.expr("nullif(string(id), '') AS id"))
        .count()
    )


def check_ids(table_name: str, ids: DataFrame) -> DataFrame:
    """Check that ids are non-empty and unique within their system. ``ids`` has two columns: system and id."""
    rules = {
        "id_required": "if(id IS NULL, count, 0)",
        "id_unique": "if(id IS NULL, 0, count - 1)",
    }
    return _summarize_violations(table_name, _count_by_id(ids), rules)


def check_patient_references(
    table_name: str, references: DataFrame, patients: DataFrame
) -> DataFrame:
    """Check that each row references a patient in its system. Both inputs have two columns: system and patient id."""
    known_ids = _count_by_id(patients).selectExpr("system", "id", "true AS is_known")
    rules = {
        "patient_required": "if(id IS NULL, count, 0)",
        "patient_exists": "if(id IS NOT NULL AND is_known IS NULL, count, 0)",
    }
    return _summarize_violations(
        table_name,
        _count_by_id(references).join(known_ids, ["system", "id"], "left"),
        rules,
    )


def check_genders(table_name: str, genders: DataFrame) -> DataFrame:
    """Check that all gender values are recognized. ``genders`` has a single column."""
    value_counts = (
        genders.toDF("gender")
        .groupBy("gender")
        .count()
        .withColumn("letter", gender_letter("gender"))
    )
    return _summarize_violations(
        table_name, value_counts, {"gender_known": "if(letter = '', count, 0)"}
    )


def field_completeness(raw_patients: DataFrame) -> DataFrame:
    """Count patient rows with blank, unparseable and usable values, per system and standardized field."""
    blank_flags = {
        f"{field}_is_blank": tidy(column) == ""
        for field, column in _STANDARDIZED_FIELDS.items()
    }
    stack_args = ", ".join(
        f"'{field}', {field}_is_blank, string({field}) != ''"
        for field in _STANDARDIZED_FIELDS
    )
    counts = (
        with_clean_fields(raw_patients.withColumns(blank_flags))
        .selectExpr(
            "source_system",
            f"stack({len(blank_flags)}, {stack_args}) AS (field_name, is_blank, is_usable)",
        )
        .groupBy("source_system", "field_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_blank").alias("blank_rows"),
            F.expr(
                "count_if(NOT is_blank AND is_usable IS NOT TRUE) AS unreadable_rows"
            ),
            F.count_if("is_usable").alias("usable_rows"),
        )
    )
    return counts.withColumn("usable_rate", percent("usable_rows", "row_count", 1))


def reconcile_volumes(feeds: Iterable[Feed]) -> DataFrame:
    """Count each source table's rows: total, rejected (no patient id), merged as duplicates, and kept in SILVER."""
    dfs = []
    for feed in feeds:
        lineage_cols = (
            F.col(SOURCE_SYSTEM).alias("source_system"),
            F.lit(feed.table).alias("source_table"),
        )
        dfs.append(
            feed.rows.select(*lineage_cols, feed.local_id.isNull().alias("is_rejected"))
        )
        dfs.append(conform(feed).drop(SOURCE_TABLE).distinct().select(*lineage_cols))
    counts = (
        stack(dfs)
        .groupBy("source_system", "source_table")
        .agg(
            F.count("is_rejected").alias("source_rows"),
            F.count_if("is_rejected").alias("rejected_rows"),
            F.expr("count_if(is_rejected IS NULL) AS silver_rows"),
        )
    )
    return counts.selectExpr(
        "* EXCEPT (silver_rows)",
        "source_rows - rejected_rows - silver_rows AS merged_rows",
        "silver_rows",
        "if(silver_rows = source_rows, 'ok', 'warn') AS status",
    )
