"""Detect verbatim or edited benchmark items in a corpus using rare n-gram seeds and Smith-Waterman alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm import arrays
from chartlake.llm.corpus import select_documents
from chartlake.llm.counting import BucketUpdate, hashes_to_buckets, count_buckets
from chartlake.llm.units import Words
from chartlake.operators.joins import lookup, shuffled, tiled_join
from chartlake.session import materialize

# Alignment scores per word.
MATCH, MISMATCH, GAP = 2, -1, -1

WORD_HASH_BITS = 20

# An n-gram is rare if its probability under a unigram model is below 1 in 2 ** RARE_BITS.
RARE_BITS = 22

# Items with at most this many seeds need one hit to trigger alignment; all others need two.
FEW_SEEDS = 16

# Documents with more candidate items than this are split across multiple rows.
ITEMS_PER_ROW = 1000

# Caps the bit filter that drops most n-grams before the join at 32 MB. As it saturates, more n-grams reach the join.
MAX_FILTER_BITS = 28


@dataclass(frozen=True)
class SeedFilter:
    """A single-hash Bloom filter of ``2**bits`` bits. False positives are possible, false negatives are not."""

    bits: int
    flags: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> SeedFilter:
        bits = min(seeds.count().bit_length() + 10, MAX_FILTER_BITS)
        slots_df = seeds.select(
            F.shiftrightunsigned("gram", 64 - bits).cast("int").alias("slot")
        )
        bitmasks = (
            slots_df.groupBy(F.shiftright("slot", 6))
            .agg(F.expr("bit_or(shiftleft(1L, slot & 63))"))
            .toArrow()
        )
        flags = np.zeros(1 << bits - 6, np.int64)
        flags[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
        return cls(bits, flags)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes_to_buckets(hashes, self.bits)
        return self.flags[slots >> 6] >> (slots & 63) & 1 == 1


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seed_words: int = 3,
    min_similarity: float = 0.5,
    min_verbatim_words: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark_df`` (``item_id``, ``text``).

    Words are lowercased runs of letters and digits, or single ideographs. An item's seeds are its rare n-grams of
    ``seed_words`` words. When a document has two seed hits (one for items with few seeds), the surrounding passages
    are aligned with the item. An alignment is a leak if it reaches ``min_similarity`` times the score of a verbatim
    copy, or the score of ``min_verbatim_words`` consecutive matching words. The result has ``doc_id``, ``item_id``,
    the best ``score``, its ``similarity`` and the aligned document span, from ``start_word`` to ``end_word``
    (exclusive). Ties go to the earliest alignment.

    Rarity is estimated from unigram frequencies across all documents, so heavily duplicated leaks are still
    detected. Results for an item are independent of the other items, however much they overlap.

    Null texts and items shorter than ``seed_words`` words never match. Documents with the same id are treated as
    one, with the union of their leaks. Items are deduplicated by id, keeping the lexicographically greatest text.
    Rows with a null id are dropped, and other columns are ignored.
    """
    if seed_words < 1:
        raise ValueError(f"a seed needs at least one word, not {seed_words}")
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    texts_df = select_documents(docs_df, id_col, text_col)
    items_df = select_documents(benchmark_df, "item_id", "text").groupBy(
        F.col("doc_id").alias("item_id")
    )
    items_df = items_df.agg(F.max("text").alias("item"))

    word_counts = count_buckets(texts_df, _count_words, WORD_HASH_BITS)["words"]
    surprisal = np.log2((word_counts.sum() + 1) / (word_counts + 1), dtype=np.float32)
    seeds_df = materialize(
        _select_rare_seeds(
            items_df, seed_words, min_verbatim_words, broadcast(surprisal)
        )
    )

    find_hits = partial(
        _find_candidate_hits, seed_words, broadcast(SeedFilter.of(seeds_df))
    )
    hits_df = tiled_join(
        materialize(
            texts_df.mapInArrow(find_hits, "doc_id long, position long, gram long")
        ),
        seeds_df,
        ["gram"],
    )
    pairs_df = hits_df.groupBy("doc_id", "item_id", "needed").agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )
    pairs_df = lookup(
        pairs_df.filter("size(positions) >= needed"), items_df, ["item_id"], "inner"
    )
    chunk_id = F.ceil(
        F.row_number().over(Window.partitionBy("doc_id").orderBy("item_id"))
        / ITEMS_PER_ROW
    )
    chunks = pairs_df.withColumn("part", chunk_id).groupBy("doc_id", "part")
    items_agg = F.collect_list(F.struct("item_id", "item", "positions")).alias("items")
    candidates_df = texts_df.join(
        shuffled(chunks.agg(items_agg, F.sum(F.octet_length("item")).alias("size"))),
        "doc_id",
    )
    candidates_df = candidates_df.selectExpr(
        "doc_id", "text", "items", "size + octet_length(text) AS size"
    )

    schema = "doc_id long, item_id long, score long, similarity double, start_word long, end_word long"
    aligned_df = candidates_df.mapInArrow(_align_candidates, schema)
    leaks_df = aligned_df.filter(
        (F.col("similarity") >= min_similarity)
        | (F.col("score") >= MATCH * min_verbatim_words)
    )
    best = F.min_by(
        F.struct(*aligned_df.columns[2:]),
        F.struct(-F.col("score"), "end_word", "start_word"),
    )
    return (
        leaks_df.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def _count_words(block: pa.RecordBatch) -> Iterator[BucketUpdate]:
    yield "words", hashes_to_buckets(
        Words.folded(block["text"]).hashes(), WORD_HASH_BITS
    ), 1


def _select_rare_seeds(
    items_df: DataFrame, seed_words: int, window_words: int, surprisal: Broadcast
) -> DataFrame:
    """Select each item's seed n-grams, returning ``item_id``, ``gram`` and the number of hits ``needed``.

    The rarer half of an item's n-grams is always selected, as are the two rarest in each window of ``window_words``
    words. Otherwise, a question made of common words would get no seeds when it appears next to a rare passage.
    """
    window_ngrams = max(window_words - seed_words + 1, 1)

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.blocks(batches, "item"):
            words = Words.folded(block["item"])
            hashes, starts = words.hashes(), np.flatnonzero(
                arrays.window_start_mask(words.offsets, seed_words)
            )
            word_bits = surprisal.value[hashes_to_buckets(hashes, WORD_HASH_BITS)]
            bits = sum(word_bits[starts + offset] for offset in range(seed_words))
            windows = np.flatnonzero(
                arrays.window_start_mask(words.offsets, window_ngrams + seed_words - 1)[
                    starts
                ]
            )[:, None]
            is_anchor = np.zeros(len(starts), bool)
            is_anchor[
                windows
                + np.argsort(-bits[windows + np.arange(window_ngrams)], kind="stable")[
                    :, :2
                ]
            ] = True
            yield pa.record_batch(
                {
                    "item_id": block["item_id"].take(
                        arrays.offsets_to_parent_indices(words.offsets)[starts]
                    ),
                    "gram": arrays.ngram_hashes(hashes, seed_words)[starts].view(
                        np.int64
                    ),
                    "bits": bits,
                    "is_anchor": is_anchor,
                }
            )

    ngrams_df = items_df.mapInArrow(
        extract_ngrams, "item_id long, gram long, bits float, is_anchor boolean"
    )
    ngrams_df = ngrams_df.groupBy("item_id", "gram", "bits").agg(
        F.max("is_anchor").alias("is_anchor")
    )
    item_window = Window.partitionBy("item_id")
    rarity_rank = F.percent_rank().over(item_window.orderBy(F.desc("bits")))
    ranked_df = ngrams_df.withColumn(
        "is_rare", (F.col("bits") >= RARE_BITS) | (rarity_rank <= 0.5)
    )
    ranked_df = ranked_df.withColumn(
        "needed",
        F.when(F.count_if("is_rare").over(item_window) > FEW_SEEDS, 2).otherwise(1),
    )
    return ranked_df.filter("is_rare OR is_anchor").select("item_id", "gram", "needed")


def _find_candidate_hits(
    seed_words: int, seeds: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.blocks(batches, "text"):
        words = Words.folded(block["text"])
        ngrams = arrays.ngram_hashes(words.hashes(), seed_words)
        within_doc = arrays.window_start_mask(words.offsets, seed_words)[: len(ngrams)]
        starts = np.flatnonzero(within_doc & seeds.value.may_hold(ngrams))
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "position": starts - words.offsets[rows],
                "gram": ngrams[starts].view(np.int64),
            }
        )


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.blocks(batches, "size"):
        rows = pc.list_parent_indices(block["items"]).to_numpy()
        item_ids, item_texts, positions = block["items"].flatten().flatten()
        texts, items = _hash_words(block["text"]), _hash_words(item_texts)
        alignments = map(
            _best_alignment_near_hits,
            positions.to_numpy(zero_copy_only=False),
            items,
            (texts[row] for row in rows),
        )
        scores, starts, ends = np.array(list(alignments)).T
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "item_id": item_ids,
                "score": scores,
                "similarity": scores / [MATCH * len(item) for item in items],
                "start_word": starts,
                "end_word": ends,
            }
        )


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = Words.folded(texts)
    return np.split(words.hashes(), words.offsets[1:-1])


def _best_alignment_near_hits(
    hits: np.ndarray, item: np.ndarray, text: np.ndarray
) -> tuple[int, int, int]:
    """Return the best alignment around the hits, searching as far as a positive-scoring alignment can extend."""
    max_span = len(item) * (1 - MATCH // GAP)
    best = (0, 0, 0)
    for passage_start, passage_end in zip(
        *arrays.merge_intervals(np.maximum(hits - max_span, 0), hits + max_span)
    ):
        score, start, end = smith_waterman(item, text[passage_start:passage_end])
        if score > best[0]:
            best = score, passage_start + start, passage_start + end
    return best


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment, and its start and end in ``passage``.

    The scoring matrix is filled row by row. Each cell packs its score into the upper 32 bits and its alignment
    start into the lower 32, so no traceback is needed. Gaps along a row are computed with a running maximum.
    """
    row = best = zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = zero_score_row * (GAP << 32)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row = np.maximum(row + (GAP << 32), zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int((best >> 32).argmax())
    return *divmod(int(best[end]), 1 << 32), end
