"""Count candidate pairs by agreement pattern, without enumerating the pairs in oversized blocks.

Grouping a block by a subset of its fields counts the pairs that agree on at least those fields. By
inclusion-exclusion, the pairs that differ on a field are those counted without it, minus those counted with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.rates import pairs_among
from chartlake.identity.comparison import (
    BLOCK_KEY,
    explode_blocking_keys,
    filter_first_matching_rule,
    with_agreement_flags,
)
from chartlake.operators.groups import find_hot_keys
from chartlake.operators.joins import lookup, shuffled

BLOCK_RECORDS = 500


def build_weighted_pairs(
    records_df: DataFrame, flags: Mapping[str, str], max_block_size: int = BLOCK_RECORDS
) -> DataFrame:
    """Return rows of agreement ``flags`` with a signed weight, ``pairs``, that sums to the candidate pair count.

    ``flags`` maps each flag to the field it compares. Pairs are enumerated only for blocks up to ``max_block_size``.
    """
    blocked_df = explode_blocking_keys(records_df)
    hot_keys_df = find_hot_keys(blocked_df, BLOCK_KEY, max_block_size)
    if hot_keys_df is None:
        return _enumerate_pairs(blocked_df, flags)
    small_blocks_df, large_blocks_df = (
        lookup(blocked_df, hot_keys_df, BLOCK_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    group_sizes_df = (
        _explode_field_subsets(large_blocks_df, flags)
        .groupBy("group", "rule", *flags)
        .count()
    )
    subset_counts_df = group_sizes_df.groupBy("rule", *flags).agg(
        F.sum(pairs_among("count")).alias("pairs")
    )
    signed_counts_df = filter_first_matching_rule(
        _apply_inclusion_exclusion(subset_counts_df, flags)
    )
    return signed_counts_df.unionByName(
        _enumerate_pairs(small_blocks_df, flags).select(*signed_counts_df.columns)
    )


def _enumerate_pairs(blocked_df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    joined_df = blocked_df.join(
        shuffled(blocked_df.withColumnRenamed("a", "b")), list(BLOCK_KEY)
    )
    pairs_df = filter_first_matching_rule(
        with_agreement_flags(joined_df.filter("a.order_key < b.order_key"), flags)
    )
    return pairs_df.withColumn("pairs", F.lit(1))


def _explode_field_subsets(
    blocked_df: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Explode each record into one group key per subset of its non-null fields; the flags identify the subset."""
    for flag, field in flags.items():
        blocked_df = blocked_df.withColumn(
            flag, F.expr(f"explode(array_distinct(array(NULL, a.{field})))")
        )
    group_key = F.to_json(F.struct(*BLOCK_KEY, *flags)).alias("group")
    return blocked_df.select(
        "rule", group_key, *(F.col(flag).isNotNull().alias(flag) for flag in flags)
    )


def _apply_inclusion_exclusion(counts_df: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Convert counts of pairs that agree on at least the flagged fields into signed counts per exact pattern."""
    for flag in flags:
        signed_df = counts_df.withColumn(
            "sign", F.expr(f"explode(if({flag}, array(1, -1), array(1)))")
        )
        counts_df = signed_df.withColumns(
            {flag: F.expr(f"{flag} AND sign = 1"), "pairs": F.expr("pairs * sign")}
        )
    return counts_df.drop("sign")
