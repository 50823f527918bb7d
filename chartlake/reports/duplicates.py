"""Deduplication metrics from identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.rates import percent
from chartlake.identity.resolve import MATCH_METHODS


def duplicate_metrics(patients: DataFrame) -> DataFrame:
    """Summarize enriched SILVER patients in one row: master and duplicate counts, and each match method's share."""
    counts = patients.agg(
        F.count("*").alias("total_patients"),
        F.count_distinct("master_patient_id").alias("total_masters"),
        F.count_if("is_duplicate").alias("duplicates"),
        *(
            F.count_if(F.col("match_method") == method).alias(f"{method}_rows")
            for method in MATCH_METHODS
        ),
    )
    total_decisions = F.expr(" + ".join(f"{method}_rows" for method in MATCH_METHODS))
    metrics = counts.select(
        "total_patients",
        "total_masters",
        "duplicates",
        percent("duplicates", "total_patients", 2).alias("duplicate_rate"),
        *(f"{method}_rows" for method in MATCH_METHODS),
        *(
            percent(f"{method}_rows", total_decisions, 1).alias(f"{method}_share")
            for method in MATCH_METHODS
        ),
    )
    return metrics.fillna(0)


def count_source_overlap(decisions: DataFrame) -> DataFrame:
    """Count master patients and their records by the exact set of source systems they appear in."""
    per_system = decisions.groupBy("master_patient_id", "source_system").count()
    per_master = per_system.groupBy("master_patient_id").agg(
        F.sort_array(F.collect_list("source_system")).alias("systems"),
        F.sum("count").alias("records"),
    )
    group_cols = (
        F.array_join("systems", ",").alias("sources"),
        F.size("systems").alias("source_count"),
    )
    return per_master.groupBy(*group_cols).agg(
        F.count("*").alias("masters"), F.sum("records").alias("records")
    )
