"""Pairwise precision and recall computed from group sizes, without generating record pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.rates import pairs_among, ratio_or_zero
from chartlake.operators.joins import lookup
from chartlake.session import materialize

METRIC_COLUMNS = ("tp", "fp", "fn", "pair_precision", "pair_recall", "f1")


def with_precision_recall_f1(counts_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 columns from ``tp``, ``fp`` and ``fn``; each is 0 where undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts_df.withColumns(
        {
            "pair_precision": ratio_or_zero(tp, tp + fp),
            "pair_recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(tp * 2, tp * 2 + fp + fn),
        }
    )


def compute_pair_metrics(labelled_df: DataFrame) -> DataFrame:
    """Compute pairwise clustering metrics for each segment of each dimension.

    ``labelled_df`` has one row per record and ``dimension``, with the record's ``segment``,
    ``master_patient_id`` and ``ground_truth_id``. A pair counts towards a segment if at least one of its
    records belongs to it, so each group contributes its total pairs minus those entirely outside the segment.
    """
    groups_df = labelled_df.selectExpr(
        "dimension",
        "segment",
        """stack(3, 'both', master_patient_id, ground_truth_id, 'master', master_patient_id, NULL,
                 'person', NULL, ground_truth_id) AS (level, master, person)""",
    )
    segment_sizes_df = groups_df.groupBy(*groups_df.columns).agg(
        F.count("*").alias("inside")
    )
    group_size = F.sum("inside").over(
        Window.partitionBy("dimension", "level", "master", "person")
    )
    pair_counts_df = segment_sizes_df.withColumn("whole", group_size).withColumn(
        "pairs", pairs_among("whole") - pairs_among(F.col("whole") - F.col("inside"))
    )
    counts_df = pair_counts_df.groupBy("dimension", "segment").agg(
        F.expr("sum(inside) FILTER (WHERE level = 'both') AS records"),
        F.expr("count_if(level = 'master') AS masters"),
        F.expr("count_if(level = 'person') AS persons"),
        F.expr("sum(pairs) FILTER (WHERE level = 'both') AS tp"),
        F.expr("sum(pairs) FILTER (WHERE level = 'master') AS predicted"),
        F.expr("sum(pairs) FILTER (WHERE level = 'person') AS actual"),
    )
    return with_precision_recall_f1(
        counts_df.selectExpr(
            "* EXCEPT (predicted, actual)", "predicted - tp AS fp", "actual - tp AS fn"
        )
    )


def build_contingency_table(labelled_df: DataFrame) -> DataFrame:
    """Count records per master patient and ground truth identity, flagging false merges and splits."""
    counts_df = materialize(
        labelled_df.groupBy("master_patient_id", "ground_truth_id").agg(
            F.count("*").alias("records")
        )
    )
    contingency_df = counts_df
    for key, total_col in (
        ("master_patient_id", "master_records"),
        ("ground_truth_id", "person_records"),
    ):
        contingency_df = lookup(
            contingency_df,
            counts_df.groupBy(key).agg(F.sum("records").alias(total_col)),
            [key],
            "inner",
        )
    return contingency_df.selectExpr(
        "*",
        "master_records > records AS is_mixed",
        "person_records > records AS is_split",
    )
