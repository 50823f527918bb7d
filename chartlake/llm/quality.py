"""A quality classifier with per-site priors learned by hierarchical empirical Bayes.

A logistic regression on text features gives each document a likelihood ratio. Its prior odds come from the other
documents under the same path, shrunk towards the host rate, which is in turn shrunk towards the corpus rate. The
shrinkage strength at each level is estimated from the between-group variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.rates import total
from chartlake.llm import arrays
from chartlake.llm.corpus import hash_sample, select_documents
from chartlake.llm.units import Words
from chartlake.operators.joins import lookup, salted_lookup
from chartlake.session import materialize

# Byte classes whose relative frequency in a text is used as a feature.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
WORD_FEATURES = (
    "short_words",
    "long_words",
    "stutters",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
)
FEATURES = (*BYTE_CLASSES, *WORD_FEATURES, "brevity")

# Prior odds that a text is high quality, before any labels are observed.
PRIOR_ODDS = 4

RIDGE_PENALTY = 1.0
NEWTON_ITERATIONS = 50

# Upper bound on the parent rate's weight (pseudo-count), in documents. The lower bound is 1.
MAX_PRIOR_WEIGHT = 10_000


@dataclass(frozen=True)
class TextQualityModel:
    """Linear model where ``weights @ features + bias`` is the log-likelihood ratio of high to low quality."""

    weights: np.ndarray
    bias: float
    prior_log_odds: float

    def evidence(self) -> Column:
        return sum(
            (
                F.col(name) * float(weight)
                for name, weight in zip(FEATURES, self.weights)
            ),
            F.lit(self.bias),
        )


def extract_host_and_folder(url: Column) -> tuple[Column, Column]:
    """Return the host of a URL and the top-level folder of its path."""
    folder = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), folder


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Estimate the probability that each document is high quality from its text, ``host`` and ``path``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for high, 0 for low). The text model is fitted on at most
    ``max_training_rows`` labelled documents, sampled by id hash; the site statistics cover all documents.
    Returns one row per input row: ``doc_id``, the text's log-likelihood ratio ``evidence``, the posterior
    ``host_rate``, the leave-one-out ``path_rate``, ``quality``, and ``keep`` (``quality >= threshold``).

    Null or blank texts get quality 0 and are excluded from the site statistics. A null host or path forms its own
    group. Conflicting labels resolve to the minimum, and values other than 0 and 1 are ignored. Unless both classes
    are present, ``evidence`` is 0. Duplicate rows are scored and counted individually; rows with a null id are
    dropped. Other columns are ignored.
    """
    site_keys = {
        name: F.xxhash64(value.cast("string"))
        for name, value in (("host", host), ("path", path))
    }
    schema = ", ".join(
        [
            "doc_id long, host long, path long, blank boolean",
            *(f"{name} float" for name in FEATURES),
        ]
    )
    features = select_documents(docs, id_col, text_col, **site_keys).mapInArrow(
        _extract_features, schema
    )
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
    )
    features = materialize(lookup(features, doc_labels, ["doc_id"]))

    labelled = features.filter("label IS NOT NULL AND NOT blank")
    sample = hash_sample(
        labelled, "doc_id", max_training_rows, labelled.count()
    ).toArrow()
    model = fit_text_model(
        np.column_stack([sample[name] for name in FEATURES]), sample["label"].to_numpy()
    )

    scored = features.select(
        "doc_id", "host", "path", "blank", "label", model.evidence().alias("evidence")
    )
    vote = F.coalesce(
        "label", _quality_probability(F.col("evidence") + model.prior_log_odds)
    )
    with_rates = with_site_rates(
        scored.withColumn("vote", F.when(~F.col("blank"), vote))
    )
    quality = _quality_probability(
        F.col("evidence") + F.log("path_rate") - F.log1p(-F.col("path_rate"))
    )
    return with_rates.select(
        "doc_id",
        "evidence",
        "host_rate",
        "path_rate",
        quality.alias("quality"),
        (quality >= threshold).alias("keep"),
    )


def _quality_probability(log_odds: Column) -> Column:
    return F.when(F.col("blank"), 0.0).otherwise(1 / (1 + F.exp(-log_odds)))


def with_site_rates(votes: DataFrame) -> DataFrame:
    """Add beta-binomial posterior means ``host_rate`` and ``path_rate`` from votes in [0, 1], ignoring null votes."""
    paths = materialize(
        votes.groupBy("host", "path").agg(
            F.count("vote").alias("n"), total("vote").alias("good")
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "good")]
    n, positives = paths.agg(*sum_exprs).first()
    corpus_rate = ((positives or 0) + 1) / ((n or 0) + 2)

    hosts = paths.groupBy("host").agg(*sum_exprs)
    weight = _estimate_prior_weight(hosts, F.lit(corpus_rate))
    hosts = hosts.select(
        "host",
        _posterior_mean(F.col("good"), F.col("n"), F.lit(corpus_rate), weight).alias(
            "host_rate"
        ),
    )
    paths = salted_lookup(paths, hosts, ["host"], "inner", spread_by="path")
    weight = _estimate_prior_weight(paths, F.col("host_rate"))
    loo_rate = _posterior_mean(
        F.expr("good - nvl(vote, 0)"),
        F.expr("n - nvl2(vote, 1, 0)"),
        F.col("host_rate"),
        weight,
    )
    return salted_lookup(
        votes, paths, ["host", "path"], "inner", spread_by="doc_id"
    ).withColumn("path_rate", loo_rate)


def _posterior_mean(
    positives: Column, n: Column, prior: Column, weight: float
) -> Column:
    """Return the posterior mean, clipped away from 0 and 1 so that its log-odds stay finite."""
    return F.greatest(
        F.lit(1e-6),
        F.least(F.lit(1 - 1e-6), (positives + weight * prior) / (n + weight)),
    )


def _estimate_prior_weight(groups: DataFrame, prior: Column) -> float:
    """Estimate the weight (pseudo-count) of the ``prior`` rate by the method of moments.

    With weight ``w``, a group's variance is ``1 + (n - 1) / (w + 1)`` times that of independent votes.
    """
    n = F.col("n")
    variance_ratio = (F.col("good") - n * prior) ** 2 / (n * prior * (1 - prior))
    excess, dof = (
        groups.filter(n > 1).agg(F.sum(variance_ratio - 1), F.sum(n - 1)).first()
    )
    return (
        float(np.clip(dof / excess - 1, 1, MAX_PRIOR_WEIGHT))
        if dof and excess > 0
        else MAX_PRIOR_WEIGHT
    )


def fit_text_model(features: np.ndarray, labels: np.ndarray) -> TextQualityModel:
    """Fit a ridge logistic regression on standardized features using Newton's method."""
    prior_log_odds = float(
        np.log((labels.sum() + PRIOR_ODDS) / (len(labels) - labels.sum() + 1))
    )
    if len(np.unique(labels)) < 2:
        return TextQualityModel(np.zeros(len(FEATURES)), 0.0, prior_log_odds)
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + 0.01
    design = np.column_stack(((features - mean) / scale, np.ones(len(labels))))
    coefs = np.zeros(design.shape[1])
    for _ in range(NEWTON_ITERATIONS):
        predicted = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (
            design.T * predicted * (1 - predicted)
        ) @ design + RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - RIDGE_PENALTY * coefs
        )
        coefs += step
        if np.abs(step).max() < 1e-8:
            break
    weights = coefs[:-1] / scale
    return TextQualityModel(
        weights, float(coefs[-1] - weights @ mean) - prior_log_odds, prior_log_odds
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the text features, applying a square-root transform to spread out small ratios."""
    for block in arrays.blocks(batches, "text"):
        words = Words.spaced(block["text"])
        ratios = _byte_class_ratios(words) | _word_ratios(words)
        features = {name: np.sqrt(ratios[name], dtype=np.float32) for name in FEATURES}
        passthrough_cols = {name: block[name] for name in ("doc_id", "host", "path")}
        yield pa.record_batch(
            passthrough_cols | {"blank": np.diff(words.offsets) == 0} | features
        )


def _byte_class_ratios(words: Words) -> dict[str, np.ndarray]:
    sizes = np.diff(words.text.offsets)
    bins = np.repeat(256 * np.arange(len(sizes)), sizes) + words.text.data
    ratios = (
        np.bincount(bins, minlength=256 * len(sizes)).reshape(-1, 256)
        / np.maximum(sizes, 1)[:, None]
    )
    return {
        name: ratios[:, list(byte_values)].sum(axis=1)
        for name, byte_values in BYTE_CLASSES.items()
    }


def _word_ratios(words: Words) -> dict[str, np.ndarray]:
    """Compute features normalized by word count. Phrases are word trigrams; ``stutters`` are adjacent duplicates."""
    sizes = np.diff(words.offsets)
    rows = arrays.offsets_to_parent_indices(words.offsets)
    lengths = words.ends - words.starts
    count_per_text = partial(np.bincount, minlength=len(sizes))
    hashes = words.hashes()
    terms = rows << 40 | (hashes >> 24).view(np.int64)
    starts = np.flatnonzero(arrays.window_start_mask(words.offsets, 3))
    trigrams = np.sort(
        rows[starts] << 40
        | (arrays.ngram_hashes(hashes, 3)[starts] >> 24).view(np.int64)
    )

    run_starts = np.flatnonzero(arrays.run_start_mask(np.sort(terms)))
    max_repeats = np.zeros_like(sizes)
    np.maximum.at(
        max_repeats, rows[run_starts], np.diff(run_starts, append=len(terms)) - 1
    )
    counts = {
        "short_words": count_per_text(rows[lengths <= 3]),
        "long_words": count_per_text(rows[lengths >= 20]),
        "stutters": count_per_text(rows[~arrays.run_start_mask(terms)]),
        "commonest_word": max_repeats,
        "repeated_words": sizes - count_per_text(rows[run_starts]),
        "repeated_phrases": count_per_text(
            trigrams[~arrays.run_start_mask(trigrams)] >> 40
        ),
        "brevity": 1,
    }
    return {name: count / np.maximum(sizes, 1) for name, count in counts.items()}
