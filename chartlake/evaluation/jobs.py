"""Evaluation jobs over a directory of input tables. Ground truth labels are never passed to the matchers."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.evaluation import pair_model
from chartlake.evaluation.agreement_weights import (
    count_agreement_patterns,
    estimate_weights,
)
from chartlake.evaluation.blocking import evaluate_blocking_rules
from chartlake.evaluation.calibration import compute_calibration_curve
from chartlake.evaluation.pair_metrics import (
    METRIC_COLUMNS,
    build_contingency_table,
    compute_pair_metrics,
)
from chartlake.identity.jobs import read_records, read_resolution
from chartlake.identity.keys import with_match_keys
from chartlake.identity.resolve import resolve, resolve_by_cluster
from chartlake.identity.settings import BY_NATIONAL_ID, BY_PHONE
from chartlake.operators.groups import stack
from chartlake.session import map_concurrently, materialize, metadata_frame
from chartlake.sources.lake import METADATA, Lake
from chartlake.sources.tables import read_table

VARIANT_SETTINGS = {
    "sequential": BY_NATIONAL_ID,
    "clustered": BY_NATIONAL_ID,
    "phone": BY_PHONE,
}

_SETTINGS_SCHEMA = """variant string, settings struct<threshold: double, name_weight: double, birth_weight: double,
    identifier_weight: double, city_weight: double, prefix_length: int, identifier: string>"""


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "identity_labels")


def _read_labelled_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_resolution(spark, data_dir)
        .decisions()
        .join(_read_labels(spark, data_dir), "patient_key")
    )


def _decisions_by_variant(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Run the matcher variants concurrently and return their decisions in ``VARIANT_SETTINGS`` order."""
    records_df = materialize(
        read_records(spark, data_dir).drop(
            "first_name", "last_name", "address", "gender"
        )
    )

    def run_variant(variant: str) -> DataFrame:
        settings = VARIANT_SETTINGS[variant]
        if variant == "clustered":
            decisions_df = resolve_by_cluster(records_df, settings)
        else:
            decisions_df = resolve(records_df, settings).decisions()
        return decisions_df.withColumn("variant", F.lit(variant))

    return map_concurrently(spark, run_variant, VARIANT_SETTINGS)


def match_evaluation_report(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return precision, recall and F1 per matcher variant. The stored table also includes the settings."""
    labelled_df = stack(_decisions_by_variant(spark, data_dir)).join(
        _read_labels(spark, data_dir), "patient_key"
    )
    metrics_df = compute_pair_metrics(
        labelled_df.selectExpr("*", "variant AS dimension", "'all' AS segment")
    )
    settings_rows = [
        {"variant": variant, "settings": asdict(settings)}
        for variant, settings in VARIANT_SETTINGS.items()
    ]
    report_df = metadata_frame(spark, settings_rows, _SETTINGS_SCHEMA).join(
        metrics_df.withColumnRenamed("dimension", "variant").drop("segment"),
        "variant",
        "left",
    )
    return (
        (lake or Lake.fresh(spark))
        .table(METADATA, "match_evaluation")
        .replace(report_df.fillna(0))
        .drop("settings")
    )


def decision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions that differ from the baseline variant. Master ids can shift, so ``founder_key`` is compared."""
    base_df, *other_dfs = _decisions_by_variant(spark, data_dir)
    fields = {
        "founder": "founder_key",
        "method": "match_method",
        "score": "match_score",
    }

    def select_prefixed(
        decisions_df: DataFrame, prefix: str, *key_cols: str
    ) -> DataFrame:
        return decisions_df.selectExpr(
            *key_cols,
            *(f"{column} AS {prefix}_{field}" for field, column in fields.items()),
        )

    joined_df = select_prefixed(
        stack(other_dfs), "other", "variant", "patient_key"
    ).join(select_prefixed(base_df, "base", "patient_key"), "patient_key")
    output_cols = [
        f"{prefix}_{field}" for field in fields for prefix in ("base", "other")
    ]
    diff_condition = " OR ".join(f"base_{field} != other_{field}" for field in fields)
    return joined_df.filter(diff_condition).select(
        "variant", "patient_key", *output_cols
    )


def match_quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 by match method and by source system, for error analysis."""
    segment_expr = "stack(2, 'method', match_method, 'source', source_system) AS (dimension, segment)"
    metrics_df = compute_pair_metrics(
        _read_labelled_decisions(spark, data_dir).selectExpr("*", segment_expr)
    )
    return metrics_df.select("dimension", "segment", *METRIC_COLUMNS)


def pair_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate master patients against ground truth identities to find false merges and splits."""
    return build_contingency_table(_read_labelled_decisions(spark, data_dir))


def blocking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candidate pair count and the recall of true duplicates for each blocking rule."""
    return evaluate_blocking_rules(
        with_match_keys(read_records(spark, data_dir)), _read_labels(spark, data_dir)
    )


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve used to tune the match threshold."""
    return compute_calibration_curve(
        with_match_keys(read_records(spark, data_dir)), _read_labels(spark, data_dir)
    )


def match_weights_unsupervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Fellegi-Sunter agreement weight of each field without labels."""
    return estimate_weights(
        count_agreement_patterns(with_match_keys(read_records(spark, data_dir)))
    )


def match_model_supervised(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, retrain: bool = True
) -> DataFrame:
    """Train a matching model on the training split, save it to the lake, and score all candidate pairs.

    If ``retrain`` is False, score with the model already saved in the lake.
    """
    lake = lake or Lake.fresh(spark)
    pairs_df = materialize(
        pair_model.build_labelled_pairs(
            with_match_keys(read_records(spark, data_dir)),
            _read_labels(spark, data_dir),
        )
    )
    if retrain and (model := pair_model.train(pairs_df.filter("split = 'train'"))):
        pair_model.save_model(lake, model)
    scored_df = pair_model.score(pairs_df, pair_model.load_model(lake))
    return scored_df.select("left_key", "right_key", "split", "probability", "is_match")
