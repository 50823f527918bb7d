"""Precision-recall curve of the pairwise matching rule across score thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.evaluation.pair_metrics import with_precision_recall_f1
from chartlake.functions.rates import pairs_among, total
from chartlake.identity.comparison import (
    AGREEMENT_FLAGS,
    BLOCK_KEY,
    agreement_bonus,
    select_comparison_fields,
    explode_blocking_keys,
    filter_first_matching_rule,
    with_agreement_flags,
    with_name_overlap,
)
from chartlake.identity.scoring import FULL_POINTS, points
from chartlake.identity.settings import BY_NATIONAL_ID
from chartlake.operators.groups import sum_by_label
from chartlake.operators.joins import tiled_pairs
from chartlake.session import materialize

THRESHOLD_PERCENTS = range(50, 101, 5)

# Name similarity is computed for every pair in a tile, so tiles are smaller than for a plain join.
TILE_RECORDS = 200

_FLAGS = {flag: field for flag, field in AGREEMENT_FLAGS.items() if flag != "same_name"}
_FLAGS["same_person"] = "ground_truth_id"
_EXACT_MATCH_CONDITION = "same_birth AND same_cin"


def compute_calibration_curve(
    keyed_df: DataFrame,
    labels_df: DataFrame,
    threshold_pcts: Sequence[int] = THRESHOLD_PERCENTS,
    tile_rows: int = TILE_RECORDS,
) -> DataFrame:
    """Compute pairwise metrics at each threshold, given in percent.

    Pairs with the same birth date and national id match at any threshold. Equivalent records within a block
    are compared once, and the result is weighted by the number of pairs they represent.
    """
    labelled_df = materialize(
        select_comparison_fields(
            keyed_df.join(labels_df, "patient_key"), ["ground_truth_id"]
        )
    )
    groups_df = _group_equivalent_records(explode_blocking_keys(labelled_df), tile_rows)
    cross_group_df = tiled_pairs(
        groups_df, BLOCK_KEY, "order_key", tile_rows
    ).selectExpr("*", "a.count * b.count AS pairs")
    within_group_df = groups_df.filter("a.count > 1").withColumns(
        {"b": F.col("a"), "pairs": pairs_among("a.count")}
    )
    score = points(
        F.col("common"),
        F.col("letters"),
        agreement_bonus(BY_NATIONAL_ID),
        BY_NATIONAL_ID,
    )
    predicted_df = (
        with_name_overlap(
            filter_first_matching_rule(
                with_agreement_flags(
                    cross_group_df.unionByName(within_group_df), _FLAGS
                )
            )
        )
        .groupBy(
            F.when(F.expr(_EXACT_MATCH_CONDITION), FULL_POINTS)
            .otherwise(score)
            .alias("points")
        )
        .agg(
            F.expr("sum(if(same_person, pairs, 0)) AS tp"),
            F.expr("sum(if(same_person, 0, pairs)) AS fp"),
        )
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .filter(f"points * 100 >= threshold_pct * {FULL_POINTS}")
    )
    true_pair_count_df = (
        labelled_df.groupBy("ground_truth_id").count().agg(total(pairs_among("count")))
    )
    curve_df = sum_by_label(
        predicted_df.drop("points"), "threshold_pct", threshold_pcts
    )
    return with_precision_recall_f1(
        curve_df.withColumn("fn", true_pair_count_df.scalar() - F.col("tp"))
    )


def _group_equivalent_records(blocked_df: DataFrame, tile_rows: int) -> DataFrame:
    """Deduplicate each block on the comparison fields, returning one struct ``a`` per group with its ``count``.

    A value that is unique within its block never matches, so it is equivalent to null. If any block exceeds the tile
    size and has many repeated names, such values are nulled first, so duplicates with distinct ids still form one group.
    """
    fields = ["lower_name", *_FLAGS.values()]
    records_df = blocked_df.select(*BLOCK_KEY, "a.*")
    block_sizes_df = records_df.groupBy(*BLOCK_KEY).agg(
        F.count("*").alias("size"), F.count_distinct("lower_name").alias("names")
    )
    if not block_sizes_df.filter(f"size > {tile_rows} AND size >= 2 * names").isEmpty():
        exploded_fields = F.posexplode(
            F.array(*(F.col(name).cast("string") for name in _FLAGS.values()))
        )
        by_value = records_df.select(*BLOCK_KEY, "order_key", exploded_fields).groupBy(
            *BLOCK_KEY, "pos", "col"
        )
        singletons_df = by_value.agg(
            F.count("*").alias("count"), F.min("order_key").alias("order_key")
        ).filter("count = 1")
        singletons_df = singletons_df.groupBy("order_key", "rule").agg(
            F.collect_set("pos").alias("lone")
        )
        masked_cols = {
            name: F.expr(f"if(array_contains(lone, {i}), NULL, {name})")
            for i, name in enumerate(fields[1:])
        }
        records_df = records_df.join(
            singletons_df, ["order_key", "rule"], "left"
        ).withColumns(masked_cols)
    representative = F.struct(
        F.min("order_key").alias("order_key"), F.count("*").alias("count"), *fields
    )
    return materialize(
        records_df.groupBy(*BLOCK_KEY, *fields)
        .agg(representative.alias("a"))
        .drop(*fields)
    )
