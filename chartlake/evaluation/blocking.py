"""Evaluate the cost and recall of blocking rules from block sizes, without generating record pairs."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.rates import pairs_among, ratio_or_zero
from chartlake.session import metadata_frame

# Rule name -> SQL expression for its blocking key. A null key excludes the record from that rule.
BLOCKING_RULES = {
    "name_prefix": "name_prefix",
    "birth_date": "string(birth_date)",
    "cin": "nullif(cin, '')",
}
ANY_RULE = "any"

_RULE_SETS = [
    rules
    for size in range(len(BLOCKING_RULES) + 1)
    for rules in combinations(BLOCKING_RULES, size)
]
_SCHEMA = "block_rule string, blocks bigint, largest_block bigint, candidate_pairs bigint, true_pairs bigint"


class _BlockStats(NamedTuple):
    blocks: int | None = 0
    largest_block: int | None = 0
    candidate_pairs: int = 0
    true_pairs: int = 0


def evaluate_blocking_rules(keyed_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return block statistics, candidate pair counts and pair recall for each blocking rule and their union.

    The union is counted by inclusion-exclusion: pairs matching each rule, minus the pairwise
    intersections, plus the intersection of all three.
    """
    stats_by_rule_set = _measure_rule_sets(
        keyed_df.join(labels_df, "patient_key", "left")
    )
    signed_stats = [
        (1 if len(rules) % 2 else -1, stats)
        for rules, stats in stats_by_rule_set.items()
        if rules
    ]
    stats_by_rule = {rule: stats_by_rule_set[(rule,)] for rule in BLOCKING_RULES}
    stats_by_rule[ANY_RULE] = _BlockStats(
        blocks=None,
        largest_block=None,
        candidate_pairs=sum(
            sign * stats.candidate_pairs for sign, stats in signed_stats
        ),
        true_pairs=sum(sign * stats.true_pairs for sign, stats in signed_stats),
    )
    rows = (
        {"block_rule": rule, **stats._asdict()} for rule, stats in stats_by_rule.items()
    )
    recall = ratio_or_zero("true_pairs", F.lit(stats_by_rule_set[()].true_pairs))
    return metadata_frame(keyed_df.sparkSession, rows, _SCHEMA).withColumn(
        "pair_recall", recall
    )


def _measure_rule_sets(records_df: DataFrame) -> dict[tuple[str, ...], _BlockStats]:
    """Compute block statistics for the conjunction of each rule set. The empty set puts all records in one block.

    Each record is counted once with a null ``person`` and, if labelled, again under its ground truth id.
    """
    key_exprs = (
        " || '|' || ".join(map(BLOCKING_RULES.get, rules)) or "''"
        for rules in _RULE_SETS
    )
    blocked_df = records_df.selectExpr(
        "ground_truth_id",
        f"posexplode(array({', '.join(key_exprs)})) AS (rule_set, block)",
    )
    totals_df = (
        blocked_df.filter("block IS NOT NULL")
        .withColumn(
            "person", F.expr("explode(array_distinct(array(NULL, ground_truth_id)))")
        )
        .groupBy("rule_set", "block", "person")
        .count()
        .withColumn("pairs", pairs_among("count"))
        .groupBy("rule_set")
        .agg(
            F.expr("count_if(person IS NULL) AS blocks"),
            F.expr("max(if(person IS NULL, count, 0)) AS largest_block"),
            F.expr("sum(if(person IS NULL, pairs, 0)) AS candidate_pairs"),
            F.expr("sum(if(person IS NULL, 0, pairs)) AS true_pairs"),
        )
    )
    stats_by_rule_set = {
        _RULE_SETS[index]: _BlockStats(*metrics)
        for index, *metrics in totals_df.collect()
    }
    return dict.fromkeys(_RULE_SETS, _BlockStats()) | stats_by_rule_set
