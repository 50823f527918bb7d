"""Suggest duplicates by name alone, for records that have no birth date to block on.

Identical names are matched with an equi-join. The rest are blocked on *gapped keys*: the normalized name with one
substring removed, leaving a prefix and a suffix. Two names share a key when they differ only in accents,
punctuation and one contiguous region, such as a typo, an initial or a different given name. The search is
approximate: a pair with typos at both ends is missed. Every candidate that shares a key is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.similarity import similarity
from chartlake.functions.text import fold
from chartlake.operators.groups import greatest_per_key
from chartlake.operators.joins import lookup, tiled_join
from chartlake.operators.key_filter import KeyFilter
from chartlake.session import materialize

MIN_SIMILARITY = 0.85
MIN_KEY_FRACTION = 0.67
KEY_LENGTH_RATIO = 1.125
GAP_POSITIONS = 9


def suggest_matches_by_name(
    records: DataFrame,
    minimum: float = MIN_SIMILARITY,
    min_key_fraction: float = MIN_KEY_FRACTION,
) -> DataFrame:
    """For each record without a birth date, return the most similarly named candidate that has one.

    Candidates with a similarity below ``minimum`` are dropped. Each key retains at least ``min_key_fraction``
    of a name's characters; lowering it improves recall at the cost of more comparisons.
    """
    named_records_df = materialize(
        records.filter("full_name != ''").selectExpr(
            "patient_key", "lower(full_name) AS name", "birth_date IS NULL AS searches"
        )
    )
    names_df = materialize(
        named_records_df.groupBy("name").agg(
            F.expr("min(patient_key) FILTER (WHERE NOT searches) AS candidate_key")
        )
    )
    candidates_df = names_df.filter("candidate_key IS NOT NULL")

    query_keys_df = _generate_gapped_keys(
        names_df.filter("candidate_key IS NULL").select("name"), min_key_fraction
    )
    candidate_keys_df = _generate_gapped_keys(
        candidates_df, min_key_fraction
    ).withColumnRenamed("name", "other")
    candidate_keys_df = materialize(
        KeyFilter.of(query_keys_df, ["gap_key"]).passing(candidate_keys_df)
    )
    # Candidate pairs outnumber the names, so score them in the join stage and shuffle only each task's best matches.
    scored_df = tiled_join(query_keys_df, candidate_keys_df, ["gap_key"]).withColumn(
        "name_similarity", similarity("name", "other")
    )
    similar_df = scored_df.filter(F.col("name_similarity") >= minimum)
    best_matches_df = greatest_per_key(
        similar_df, ["name"], ["name_similarity", "candidate_key"]
    )
    matches_df = best_matches_df.unionByName(
        candidates_df.withColumn("name_similarity", F.lit(1.0))
    )
    return lookup(
        named_records_df.filter("searches"), matches_df, ["name"], "inner"
    ).select("patient_key", "candidate_key", "name_similarity")


def _generate_gapped_keys(names_df: DataFrame, min_key_fraction: float) -> DataFrame:
    """Generate one row per name and gapped key, using the same rule for names of any length.

    Key lengths follow a geometric sequence so that names of similar length can share a key. Each name uses the
    first two lengths that retain ``min_key_fraction`` of its characters, with the gap at evenly spaced positions.
    """
    exponent_sql = (
        f"ceil(log({KEY_LENGTH_RATIO}, length(letters) * {min_key_fraction}))"
    )
    key_lengths_sql = ", ".join(
        f"int(ceil(pow({KEY_LENGTH_RATIO}, {exponent_sql} + {offset})))"
        for offset in range(2)
    )
    prefix_lengths_sql = ", ".join(
        f"int(round(kept * {position} / {GAP_POSITIONS - 1}))"
        for position in range(GAP_POSITIONS)
    )
    return (
        names_df.withColumn("letters", fold("name"))
        .withColumn("letters", F.expr("if(letters = '', name, letters)"))
        .withColumn(
            "kept", F.expr(f"explode(array_distinct(array({key_lengths_sql})))")
        )
        .withColumn(
            "head", F.expr(f"explode(array_distinct(array({prefix_lengths_sql})))")
        )
        .selectExpr(
            *names_df.columns,
            "xxhash64(left(letters, head), right(letters, kept - head)) AS gap_key",
        )
    )
