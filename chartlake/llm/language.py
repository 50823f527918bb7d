"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, TACL 2014).

A word's likelihood in a language is computed from its byte n-grams. Each document is modelled as a mixture that
draws every word from one of its languages. Expectation-maximisation estimates the proportions, and a language is
added to the mixture only if its log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.llm import arrays
from chartlake.llm.corpus import select_documents
from chartlake.llm.counting import BucketUpdate, hashes_to_buckets, count_buckets
from chartlake.llm.units import Words

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
NGRAM_HASH_BITS = 17
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
SMOOTHING = 0.05

# Floor on a word's likelihood relative to its most likely language, which limits the impact of loanwords.
LIKELIHOOD_FLOOR = 1e-4
MAX_EM_ITERATIONS = 50
EM_TOLERANCE = 1e-3

# How much a task processes at once, measured as text bytes times number of languages.
BLOCK_CELLS = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Each language's log prior (from its share of the training text) and n-gram bucket log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_grams: np.ndarray


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit an n-gram model on all rows with a non-null id and language; the model takes 0.5 MB per language."""
    labelled_df = select_documents(
        docs, id_col, text_col, lang=F.col(quoted(lang_col)).cast("string")
    ).filter("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    counts_by_lang = count_buckets(
        labelled_df, _count_ngrams, NGRAM_HASH_BITS, block=4 * arrays.BLOCK_BYTES
    )
    languages = sorted(counts_by_lang)
    counts = np.array(
        [counts_by_lang.pop(lang) for lang in languages], np.float32
    ).reshape(-1, 1 << NGRAM_HASH_BITS)
    totals = counts.sum(axis=1)
    ngram_log_probs = np.log(
        (1 - SMOOTHING) * counts / totals[:, None] + SMOOTHING / (1 << NGRAM_HASH_BITS)
    )
    return LanguageModel(languages, np.log(totals / totals.sum()), ngram_log_probs)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 2.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Identify the languages of each document from its text alone.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count.
    Returns one row per input row: ``doc_id``, ``languages`` with their word shares in descending order, the top
    language as ``lang_pred``, and ``score``: its share times its posterior against the unselected languages.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model is empty. Ties
    go to the language that sorts first. Duplicate rows are preserved, rows with a null id are dropped, and other
    columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    block_bytes = BLOCK_CELLS // max(len(model.languages), 2)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _identify_block_languages(block, broadcast_model.value, penalty)
            for block in arrays.blocks(batches, "text", block_bytes)
        )

    schema = "doc_id long, score double, languages array<struct<lang: string, share: double>>"
    mixtures_df = select_documents(docs, id_col, text_col).mapInArrow(
        predict_partition, schema
    )
    top_lang = F.coalesce(F.get("languages", 0)["lang"], F.lit(UNDETERMINED))
    return mixtures_df.select(
        "doc_id", top_lang.alias("lang_pred"), "score", "languages"
    )


def _hash_char_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hash buckets of the n-grams of each order, padding words with a space on each side."""
    data, offsets = arrays.flatten_to_bytes(
        pc.binary_join_element_wise(b" ", vocabulary, b" ", b"")
    )
    word_ids = arrays.offsets_to_parent_indices(offsets)
    for order in NGRAM_ORDERS:
        starts = np.flatnonzero(arrays.window_start_mask(offsets, order))
        yield word_ids[starts], hashes_to_buckets(
            arrays.ngram_hashes(data, order)[starts], NGRAM_HASH_BITS
        )


def _count_ngrams(block: pa.RecordBatch) -> Iterator[BucketUpdate]:
    for language in block["lang"].unique():
        word_ids, vocabulary = Words.folded(
            block["text"].filter(pc.equal(block["lang"], language)), False
        ).numbered()
        word_counts = np.bincount(word_ids)
        for ngram_word_ids, buckets in _hash_char_ngrams(vocabulary):
            yield language.as_py(), buckets, word_counts[ngram_word_ids]


def _word_log_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return (languages, words) log-likelihoods, averaged over n-gram orders and relative to each word's maximum."""
    log_prob_sums = np.zeros((len(model.languages), len(vocabulary)))
    for word_ids, buckets in _hash_char_ngrams(vocabulary):
        for lang_index, ngram_log_probs in enumerate(model.log_grams):
            log_prob_sums[lang_index] += np.bincount(
                word_ids, ngram_log_probs[buckets], len(vocabulary)
            )
    return np.maximum(
        (log_prob_sums - log_prob_sums.max(axis=0)) / len(NGRAM_ORDERS),
        np.log(LIKELIHOOD_FLOOR),
    ).astype(np.float32)


def _identify_block_languages(
    block: pa.RecordBatch, model: LanguageModel, penalty: float
) -> pa.RecordBatch:
    shares = np.zeros((len(block), len(model.languages)))
    scores = np.zeros(len(block))
    rows_with_letters = np.flatnonzero(pc.match_substring_regex(block["text"], r"\pL"))
    if len(rows_with_letters) and model.languages:
        words = Words.folded(block["text"].take(rows_with_letters), digits=False)
        word_ids, vocabulary = words.numbered()
        word_loglik = _word_log_likelihoods(vocabulary, model).take(word_ids, axis=1)
        monolingual_scores = (
            np.add.reduceat(word_loglik, words.offsets[:-1], axis=1, dtype=float)
            + model.log_priors[:, None]
        )
        mixtures = select_mixtures(
            word_loglik, words.offsets, monolingual_scores.argmax(axis=0), penalty
        )
        top_scores = np.take_along_axis(
            monolingual_scores, mixtures.argmax(axis=0)[None], axis=0
        )[0]
        unselected_scores = np.logaddexp.reduce(
            np.where(mixtures > 0, -np.inf, monolingual_scores), axis=0
        )
        shares[rows_with_letters] = mixtures.T
        scores[rows_with_letters] = np.minimum(mixtures.max(axis=0), 1) * np.exp(
            top_scores - np.logaddexp(top_scores, unselected_scores)
        )
    rows, lang_indices = np.nonzero(shares)
    lang_indices = lang_indices[np.lexsort((-shares[rows, lang_indices], rows))]
    lang_names = pa.array(model.languages, pa.string()).take(lang_indices)
    lang_shares = arrays.to_struct_lists(
        rows, len(block), lang=lang_names, share=shares[rows, lang_indices]
    )
    return pa.record_batch(
        {"doc_id": block["doc_id"], "score": scores, "languages": lang_shares}
    )


def select_mixtures(
    word_loglik: np.ndarray,
    offsets: np.ndarray,
    initial_langs: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return (languages, documents) shares, greedily extending ``initial_langs`` while the penalised likelihood rises.

    Each step tries the language with the largest total gain on the words it fits better than the current mixture.
    """
    shares = np.zeros((len(word_loglik), len(initial_langs)))
    active_docs = np.arange(len(initial_langs))
    selected = initial_langs[None]
    doc_lengths = np.diff(offsets)
    shares[initial_langs, active_docs] = 1
    current_loglik = np.take_along_axis(
        word_loglik, np.repeat(selected, doc_lengths, axis=1), axis=0
    )[0]
    while len(active_docs) and len(selected) < len(word_loglik):
        starts = arrays.lengths_to_offsets(doc_lengths)[:-1]
        potential_gains = np.add.reduceat(
            np.maximum(word_loglik - current_loglik, 0), starts, axis=1
        )
        np.put_along_axis(potential_gains, selected, -1, axis=0)
        selected = np.vstack((selected, potential_gains.argmax(axis=0)))
        likelihoods = np.exp(
            np.take_along_axis(
                word_loglik, np.repeat(selected, doc_lengths, axis=1), axis=0
            )
        )
        proportions = estimate_proportions(likelihoods, doc_lengths)
        candidate_loglik = np.log(
            (np.repeat(proportions, doc_lengths, axis=1) * likelihoods).sum(axis=0)
        )

        improved = np.add.reduceat(
            candidate_loglik - current_loglik, starts, dtype=float
        ) > penalty * np.log(doc_lengths + 1)
        word_mask = np.repeat(improved, doc_lengths)
        active_docs = active_docs[improved]
        selected = selected[:, improved]
        doc_lengths = doc_lengths[improved]
        word_loglik = word_loglik[:, word_mask]
        current_loglik = candidate_loglik[word_mask]
        shares[selected, active_docs] = proportions[:, improved]
    return shares


def estimate_proportions(
    likelihoods: np.ndarray, doc_lengths: np.ndarray
) -> np.ndarray:
    """Estimate mixture proportions by batched expectation-maximisation, stopping each document once it converges."""
    proportions = np.full(
        (len(likelihoods), len(doc_lengths)), 1 / len(likelihoods), np.float32
    )
    active_docs = np.arange(len(doc_lengths))
    for _ in range(MAX_EM_ITERATIONS):
        joint = (
            np.repeat(proportions[:, active_docs], doc_lengths, axis=1) * likelihoods
        )
        updated = (
            np.add.reduceat(
                joint / joint.sum(axis=0),
                arrays.lengths_to_offsets(doc_lengths)[:-1],
                axis=1,
            )
            / doc_lengths
        )
        unconverged = (
            np.abs(updated - proportions[:, active_docs]).max(axis=0) > EM_TOLERANCE
        )
        proportions[:, active_docs] = updated
        if not unconverged.any():
            break
        if not unconverged.all():
            likelihoods = likelihoods.compress(np.repeat(unconverged, doc_lengths), 1)
            active_docs = active_docs[unconverged]
            doc_lengths = doc_lengths[unconverged]
    return proportions
