"""Map source columns to entity fields. All functions operate on the output of ``catalog_columns``."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.similarity import lcs_length_column
from chartlake.functions.text import sort_words
from chartlake.ingest.ledger import TABLE_KEY
from chartlake.mapping.entities import AUDIT_COLUMNS, ENTITY_FIELDS, SYNONYMS
from chartlake.operators.groups import first_per_key
from chartlake.operators.joins import lookup

FUZZY_THRESHOLD = 60

# The lake types that can be mapped to each field type.
COMPATIBLE_TYPES = {
    "date": ("DATE", "TIMESTAMP"),
    "int": ("INT", "BIGINT", "SMALLINT"),
    "string": ("STRING",),
}

_FIELD_KEY = (*TABLE_KEY, "entity", "field_name")


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def synonym_matches(columns: DataFrame) -> DataFrame:
    """Return one row per column and field that match by synonym, with the ``synonym_rank``."""
    fields_by_synonym: dict[str, list[dict]] = {}
    for field, synonyms in SYNONYMS.items():
        for rank, synonym in enumerate(synonyms, start=1):
            fields_by_synonym.setdefault(synonym, []).append(
                {"field_name": field, "synonym_rank": rank}
            )
    synonym_map = _json_literal(
        fields_by_synonym,
        "map<string, array<struct<field_name: string, synonym_rank: int>>>",
    )
    return columns.select(
        *TABLE_KEY,
        "position",
        "column_name",
        F.inline(synonym_map[F.col("lower_name")]),
    )


def _candidates(columns: DataFrame) -> DataFrame:
    """Pair each column with every field of its table's ``entity``. An entity has at most eight fields."""
    fields = {
        entity: [
            {
                "field_name": field,
                "field_order": order,
                "field_type": data_type,
                "synonyms": SYNONYMS.get(field, ()),
            }
            for order, (field, data_type) in enumerate(field_types.items())
        ]
        for entity, field_types in ENTITY_FIELDS.items()
    }
    schema = "field_name: string, field_order: int, field_type: string, synonyms: array<string>"
    paired = columns.select(
        "*",
        F.inline(
            _json_literal(fields, f"map<string, array<struct<{schema}>>>")[
                F.col("entity")
            ]
        ),
    )
    return paired.selectExpr(
        "* EXCEPT (synonyms)",
        "nullif(array_position(synonyms, lower_name), 0) AS synonym_rank",
    )


def _with_name_similarity(candidates: DataFrame, normalized_name: Column) -> DataFrame:
    """Add ``common`` and ``letters``, whose ratio is the name similarity. Repeated name pairs are scored only once."""
    name_pairs = (
        candidates.select("lower_name", "field_name")
        .distinct()
        .withColumn("compared", normalized_name)
    )
    similarities = name_pairs.select(
        "lower_name",
        "field_name",
        (lcs_length_column("compared", "field_name") * 2).alias("common"),
        (F.length("compared") + F.length("field_name")).alias("letters"),
    )
    return lookup(candidates, similarities, ["lower_name", "field_name"], "inner")


def _select_best_candidates(
    candidates: DataFrame, order_by: Sequence[str], extra_columns: Sequence[str]
) -> DataFrame:
    """Return each field's first candidate in ascending ``order_by`` order, breaking ties by column position."""
    rank_expr = f"struct({', '.join(order_by)}, position) AS preference"
    ranked = candidates.selectExpr(
        *_FIELD_KEY, "field_order", "column_name", *extra_columns, rank_expr
    )
    return first_per_key(ranked, _FIELD_KEY, ["preference"]).drop("preference")


def _match_by_name(candidates: DataFrame, threshold: int) -> DataFrame:
    match_kind = "CASE WHEN synonym_rank > 0 THEN 'synonym' WHEN lower_name = field_name THEN 'exact' ELSE 'fuzzy' END"
    scored = (
        _with_name_similarity(candidates, sort_words("lower_name"))
        .withColumn("match_kind", F.expr(match_kind))
        .withColumn(
            "score",
            F.expr("if(match_kind = 'fuzzy', int(100 * common div letters), NULL)"),
        )
        .filter(f"score IS NULL OR score >= {threshold}")
    )
    return _select_best_candidates(
        scored,
        ["synonym_rank IS NULL", "synonym_rank", "-score"],
        ["lake_type", "match_kind", "score"],
    )


def map_by_name(columns: DataFrame, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """Match each field to a column by synonym, then exact name, then a fuzzy ``score`` of at least ``threshold``.

    A column maps to at most one field: ``kept`` is false if an earlier field already matched it.
    """
    first_field_order = F.min("field_order").over(
        Window.partitionBy(*TABLE_KEY, "entity", "column_name")
    )
    return _match_by_name(_candidates(columns), threshold).withColumn(
        "kept", F.col("field_order") == first_field_order
    )


def map_by_type_and_name(
    columns: DataFrame, threshold: int = FUZZY_THRESHOLD
) -> DataFrame:
    """Match fields as in :func:`map_by_name`, considering only non-audit columns of a compatible type."""
    allowed_types = _json_literal(COMPATIBLE_TYPES, "map<string, array<string>>")[
        F.col("field_type")
    ]
    candidates = _candidates(columns.filter(~F.col("lower_name").isin(*AUDIT_COLUMNS)))
    return _match_by_name(
        candidates.filter(F.array_contains(allowed_types, F.col("lake_type"))),
        threshold,
    )


def map_every_field(columns: DataFrame) -> DataFrame:
    """Map every field to a column, with no threshold. Rank by type compatibility, then synonym, then ``similarity``."""
    scored = _with_name_similarity(
        _candidates(columns), F.col("lower_name")
    ).withColumn(
        "similarity", F.expr("if(synonym_rank IS NULL, common / letters, NULL)")
    )
    type_mismatch = "contains(lower(data_type), field_type) IS NOT TRUE"
    return _select_best_candidates(
        scored,
        [type_mismatch, "synonym_rank IS NULL", "synonym_rank", "-similarity"],
        ["similarity"],
    )


def mapping_plan(columns: DataFrame) -> DataFrame:
    """Map each field to the leftmost column matching its name or a synonym. The patient id falls back to ``uuid``.

    ``qualified_name`` is prefixed with the table name if the source already uses that column name elsewhere.
    """
    name_matches = "(synonym_rank IS NOT NULL OR lower_name = field_name)"
    candidates = _candidates(columns).filter(
        f"{name_matches} OR field_name = 'source_patient_id' AND lower_name = 'uuid'"
    )
    matches = _select_best_candidates(
        candidates,
        [f"NOT {name_matches}"],
        ["struct(NOT is_main AS minor, table_name, field_order) AS turn"],
    )
    first_uses = matches.groupBy("source_name", "column_name").agg(
        F.min("turn").alias("first_turn")
    )
    return lookup(
        matches, first_uses, ["source_name", "column_name"], "inner"
    ).selectExpr(
        *_FIELD_KEY,
        "column_name",
        "if(turn = first_turn, column_name, table_name || '.' || column_name) AS qualified_name",
    )
