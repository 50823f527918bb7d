"""Tests for the learned matching models and for estimates that have no exact reference SQL."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from chartlake.evaluation import pair_model
from chartlake.evaluation.agreement_weights import (
    count_agreement_patterns,
    estimate_weights,
)
from chartlake.evaluation.calibration import compute_calibration_curve
from chartlake.evaluation.jobs import match_model_supervised, match_weights_unsupervised
from chartlake.identity.canonical import CANONICAL_SCHEMA
from chartlake.identity.comparison import AGREEMENT_FLAGS
from chartlake.identity.jobs import read_records
from chartlake.identity.keys import with_match_keys
from chartlake.sources.tables import read_table
from tests.support import assert_same_rows, frame, collect_sorted_tuples


def test_model_is_accurate_on_test_split_and_can_be_reloaded(
    spark, sample_dir, sample_expected, lake
):
    scored_df = match_model_supervised(spark, sample_dir, lake)
    rows = scored_df.collect()
    expected_pairs = {
        (row["left_key"], row["right_key"])
        for row in sample_expected["comparison_vectors"]
    }
    assert sorted(row[:2] for row in rows) == sorted(expected_pairs)

    ground_truth = {
        row["patient_key"]: row["ground_truth_id"]
        for row in sample_expected.query("FROM identity_labels")
    }
    for row in rows:
        is_labelled = row.left_key in ground_truth and row.right_key in ground_truth
        assert row.split == (
            "unlabelled"
            if not is_labelled
            else "train" if ground_truth[row.left_key] % 5 else "test"
        )
    test_rows = (row for row in rows if row.split == "test")
    confusion_matrix = Counter(
        (ground_truth[row.left_key] == ground_truth[row.right_key], row.is_match)
        for row in test_rows
    )
    tp = confusion_matrix[True, True]
    fn = confusion_matrix[True, False]
    fp = confusion_matrix[False, True]
    assert 2 * tp / (2 * tp + fn + fp) >= 0.97
    assert confusion_matrix[False, False] / (confusion_matrix[False, False] + fp) >= 0.9

    assert_same_rows(
        match_model_supervised(spark, sample_dir, lake, retrain=False), scored_df
    )


def test_scores_pairs_in_session_with_observed_metrics(spark, odd_dir, odd_expected):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert len(match_model_supervised(spark, odd_dir).collect()) == len(
        odd_expected["comparison_vectors"]
    )


def test_falls_back_to_rule_when_training_data_has_one_class(spark, odd_dir):
    pairs_df = pair_model.build_pair_features(
        with_match_keys(read_records(spark, odd_dir))
    ).selectExpr("*", "1D AS label")
    assert pair_model.train(pairs_df) is None
    assert all(
        None not in row and row.is_match == row.by_rule
        for row in pair_model.score(pairs_df, None).collect()
    )


def test_agreement_weights_match_em_fit_on_individual_pairs(
    spark, odd_dir, odd_expected
):
    flags = np.array(
        [
            [row[flag] for flag in AGREEMENT_FLAGS]
            for row in odd_expected["comparison_vectors"]
        ]
    )
    m = np.full(5, 0.9)
    u = np.full(5, 0.1)
    prior = 0.5
    for _ in range(25):
        joint_match_prob = prior * np.where(flags, m, 1 - m).prod(axis=1)
        posterior = joint_match_prob / (
            joint_match_prob + (1 - prior) * np.where(flags, u, 1 - u).prod(axis=1)
        )
        estimates = (
            np.average(flags, 0, posterior),
            np.average(flags, 0, 1 - posterior),
            posterior.mean(),
        )
        m, u, prior = (np.clip(estimate, 0.000001, 0.999999) for estimate in estimates)

    actual = {
        name: values
        for name, *values in match_weights_unsupervised(spark, odd_dir).collect()
    }
    for i, flag in enumerate(AGREEMENT_FLAGS):
        assert actual[flag] == pytest.approx([m[i], u[i], prior, np.log2(m[i] / u[i])])


@pytest.mark.parametrize("block_records", [0, 10])
def test_pattern_counts_from_group_sizes_match_pairwise_counts(
    spark, odd_dir, odd_expected, block_records
):
    expected = Counter(
        tuple(row[flag] for flag in AGREEMENT_FLAGS)
        for row in odd_expected["comparison_vectors"]
    )
    counts_df = count_agreement_patterns(
        with_match_keys(read_records(spark, odd_dir)), block_records
    )
    assert {row[:-1]: row.pairs for row in counts_df.collect()} == expected


@pytest.mark.parametrize("tile_rows", [2, 10])
def test_calibration_from_group_sizes_matches_reference_sql(
    spark, odd_dir, odd_expected, tile_rows
):
    keyed_df = with_match_keys(read_records(spark, odd_dir))
    labels = read_table(spark, odd_dir, "identity_labels")
    curve = compute_calibration_curve(keyed_df, labels, tile_rows=tile_rows)
    assert_same_rows(curve, odd_expected["threshold_calibration"])


def test_evaluates_large_duplicate_group_without_materializing_pairs(spark):
    # 100,000 records of one synthetic person, each with a different phone, split across two ground-truth IDs.
    column_exprs = (
        "'Ana Odil' AS full_name",
        "DATE '1990-05-12' AS birth_date",
        "'555555' AS cin",
        "string(id) AS phone",
    )
    duplicates_df = spark.range(100_000).selectExpr(
        "'lab_' || id AS patient_key",
        "'lab' AS source_system",
        *column_exprs,
        "'' AS birth_city",
        "id % 2 AS person",
    )
    keyed_df = with_match_keys(duplicates_df.drop("person"))
    labels = duplicates_df.selectExpr("patient_key", "person AS ground_truth_id")
    assert collect_sorted_tuples(count_agreement_patterns(keyed_df)) == [
        (True, True, True, False, False, 100_000 * 99_999 // 2)
    ]
    curve = compute_calibration_curve(keyed_df, labels, [80])
    assert collect_sorted_tuples(curve.select("tp", "fp", "fn")) == [
        (50_000 * 49_999, 50_000 * 50_000, 0)
    ]


def test_returns_initial_weights_when_there_are_no_pairs(spark):
    empty_counts_df = count_agreement_patterns(
        with_match_keys(frame(spark, CANONICAL_SCHEMA, []))
    )
    assert {
        row[1:4] for row in collect_sorted_tuples(estimate_weights(empty_counts_df))
    } == {(0.9, 0.1, 0.5)}
