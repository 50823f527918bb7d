"""Blocking and field-by-field comparison of candidate record pairs.

Two records form a candidate pair if they share a national id, a phone, or both birth date and name prefix. Each
pair is kept only under the first blocking rule it matches, so deduplication needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.similarity import lcs_length_column
from chartlake.identity.keys import extract_patient_key
from chartlake.identity.scoring import FULL_POINTS, points, units
from chartlake.identity.settings import BY_NATIONAL_ID, MatchSettings
from chartlake.operators.joins import tiled_pairs
from chartlake.session import materialize

# Maps each agreement flag to the column it compares. Missing values never match.
AGREEMENT_FLAGS = {
    "same_name": "name_key",
    "same_birth": "birth_date",
    "same_cin": "cin",
    "same_city": "city_key",
    "same_phone": "phone",
}
VECTOR_COLUMNS = ("left_key", "right_key", *AGREEMENT_FLAGS, "name_similarity", "score")
BLOCK_KEY = ("block", "rule")


def select_comparison_fields(
    keyed_records: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the comparison fields, with missing values as null, and pass ``extra_cols`` through."""
    text_exprs = (
        f"nullif({name}, '') AS {name}"
        for name in ("name_key", "cin", "phone", "name_prefix")
    )
    return keyed_records.selectExpr(
        "order_key", "lower_name", "birth_date", "city_key", *text_exprs, *extra_cols
    )


def explode_blocking_keys(records: DataFrame) -> DataFrame:
    """Emit each record as struct ``a``, once per blocking ``rule`` that yields a non-null ``block`` key.

    Expects the output of :func:`select_comparison_fields`.
    """
    blocking_expr = "posexplode(array(cin, phone, string(birth_date) || name_prefix)) AS (rule, block)"
    return records.selectExpr("struct(*) AS a", blocking_expr).filter(
        "block IS NOT NULL"
    )


def with_agreement_flags(
    pairs: DataFrame, flags: Mapping[str, str] = AGREEMENT_FLAGS
) -> DataFrame:
    """Add the agreement ``flags`` to pairs of records ``a`` and ``b``."""
    flag_exprs = (
        f"coalesce(a.{column} = b.{column}, false) AS {flag}"
        for flag, column in flags.items()
    )
    return pairs.selectExpr("*", *flag_exprs)


def filter_first_matching_rule(flagged_pairs: DataFrame) -> DataFrame:
    """Keep rows whose ``rule`` is the first blocking rule satisfied by their agreement flags."""
    return flagged_pairs.filter(
        "rule = CASE WHEN same_cin THEN 0 WHEN same_phone THEN 1 ELSE 2 END"
    )


def generate_candidate_pairs(
    keyed_records: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each candidate pair once, with the earlier record as ``a``, the later as ``b``, and agreement flags."""
    pairs = tiled_pairs(
        explode_blocking_keys(
            materialize(select_comparison_fields(keyed_records, extra_cols))
        ),
        BLOCK_KEY,
        "order_key",
    )
    return filter_first_matching_rule(with_agreement_flags(pairs)).drop(*BLOCK_KEY)


def with_name_overlap(pairs: DataFrame) -> DataFrame:
    """Add the two names' combined length (``letters``) and longest common subsequence length (``common``)."""
    total_length = F.expr("length(a.lower_name) + length(b.lower_name)")
    return pairs.withColumns(
        {
            "common": lcs_length_column("a.lower_name", "b.lower_name"),
            "letters": total_length,
        }
    )


def agreement_bonus(settings: MatchSettings) -> Column:
    """Return the weighted contribution of a pair's agreement flags to its match score, in score units."""
    return F.expr(
        f"""int(same_birth) * {units(settings.birth_weight)} + int(same_city) * {units(settings.city_weight)}
            + int(same_{settings.identifier}) * {units(settings.identifier_weight)}"""
    )


def compare_pairs(
    pairs: DataFrame, settings: MatchSettings = BY_NATIONAL_ID
) -> DataFrame:
    """Add the remaining ``VECTOR_COLUMNS`` to candidate pairs."""
    vector_cols = {
        "left_key": extract_patient_key("a.order_key"),
        "right_key": extract_patient_key("b.order_key"),
        "name_similarity": F.expr("if(letters = 0, 1D, common * 2 / letters)"),
        "score": points(
            F.col("common"), F.col("letters"), agreement_bonus(settings), settings
        )
        / FULL_POINTS,
    }
    return with_name_overlap(pairs).withColumns(vector_cols).drop("common", "letters")
