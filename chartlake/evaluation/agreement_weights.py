"""Unsupervised estimation of per-field agreement weights for record linkage.

Fits the Fellegi-Sunter (1969) model by expectation-maximization (EM). Five flags allow only 32 agreement
patterns, so Spark aggregates all pairs into at most 32 counts once and EM runs cheaply on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.evaluation.pair_counts import BLOCK_RECORDS, build_weighted_pairs
from chartlake.identity.comparison import AGREEMENT_FLAGS, select_comparison_fields
from chartlake.session import materialize, metadata_frame

EM_ITERATIONS = 25
START_M, START_U, START_SHARE = 0.9, 0.1, 0.5
LOWEST, HIGHEST = 0.000001, 0.999999

_SCHEMA = (
    "field_name string, m_probability double, u_probability double, match_share double"
)


def count_agreement_patterns(
    keyed_df: DataFrame, max_block_size: int = BLOCK_RECORDS
) -> DataFrame:
    """Return the candidate pair count, ``pairs``, for each observed combination of agreement flags."""
    records_df = materialize(select_comparison_fields(keyed_df).drop("lower_name"))
    weighted_pairs_df = build_weighted_pairs(
        records_df, AGREEMENT_FLAGS, max_block_size
    )
    return (
        weighted_pairs_df.groupBy(*AGREEMENT_FLAGS)
        .agg(F.sum("pairs").alias("pairs"))
        .filter("pairs > 0")
    )


def estimate_weights(pattern_counts_df: DataFrame) -> DataFrame:
    """Estimate each flag's probability among matches (m) and non-matches (u), the match prior, and log2(m/u)."""
    patterns = sorted(pattern_counts_df.select(*AGREEMENT_FLAGS, "pairs").collect())
    m, u, match_prior = _fit_em(
        [row[:-1] for row in patterns], [row[-1] for row in patterns]
    )
    rows = [
        {
            "field_name": flag,
            "m_probability": m[i],
            "u_probability": u[i],
            "match_share": match_prior,
        }
        for i, flag in enumerate(AGREEMENT_FLAGS)
    ]
    estimates_df = metadata_frame(pattern_counts_df.sparkSession, rows, _SCHEMA)
    return estimates_df.selectExpr(
        "*", "log2(m_probability / u_probability) AS agreement_weight"
    )


def _clamp_probability(probability: float) -> float:
    return min(max(probability, LOWEST), HIGHEST)


def _fit_em(
    patterns: Sequence[Sequence[bool]], counts: Sequence[int]
) -> tuple[list[float], list[float], float]:
    def likelihood(pattern: Sequence[bool], probabilities: Sequence[float]) -> float:
        return math.prod(
            p if agrees else 1 - p for agrees, p in zip(pattern, probabilities)
        )

    def agreement_rates(weights: Sequence[float]) -> list[float]:
        return [
            _clamp_probability(
                math.fsum(w for w, agrees in zip(weights, flag_values) if agrees)
                / sum(weights)
            )
            for flag_values in zip(*patterns)
        ]

    m, u, prior = (
        [START_M] * len(AGREEMENT_FLAGS),
        [START_U] * len(AGREEMENT_FLAGS),
        START_SHARE,
    )
    for _ in range(EM_ITERATIONS if patterns else 0):
        joint_probs = [
            (prior * likelihood(pattern, m), (1 - prior) * likelihood(pattern, u))
            for pattern in patterns
        ]
        matches = [
            count * match / (match + nonmatch)
            for count, (match, nonmatch) in zip(counts, joint_probs)
        ]
        nonmatches = [
            count * nonmatch / (match + nonmatch)
            for count, (match, nonmatch) in zip(counts, joint_probs)
        ]
        m, u, prior = (
            agreement_rates(matches),
            agreement_rates(nonmatches),
            _clamp_probability(sum(matches) / sum(counts)),
        )
    return m, u, prior
