"""Packs documents into training sequences so that each sequence contains lexically related texts.

Documents are sharded by their top term, and each shard gets an inverted index with BM25 weights (Robertson and
Zaragoza, 2009) based on corpus-wide statistics. Each window starts with a seed document, whose terms retrieve the
unused neighbours that fill the window. The neighbour that overflows it is split and seeds the next window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import arrays
from chartlake.llm.corpus import estimate_num_partitions, select_documents
from chartlake.llm.counting import BucketUpdate, hashes_to_buckets, count_buckets
from chartlake.llm.token_ids import ID_TYPE, load_encoder
from chartlake.llm.units import Words

TERM_HASH_BITS = 20
K1, B = 1.2, 0.75

# Bytes of text per index shard and per encoder call; the encoder is more efficient on large batches.
SHARD_BYTES = 2 << 20
ENCODED_BYTES = 8 << 20


@dataclass(frozen=True)
class TermStatistics:
    """Corpus-wide totals and the document frequency (``holders``) of each hashed term."""

    documents: int
    words: int
    size: int
    holders: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> TermStatistics:
        counts = count_buckets(texts.select("text"), _count_terms, TERM_HASH_BITS)
        return cls(*counts["totals"][:3].tolist(), counts["holders"].astype(np.float32))


@dataclass(frozen=True)
class Postings:
    """Term frequencies per (term, row) pair, sorted by term and row, plus each row's word count."""

    terms: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        words = Words.folded(texts)
        term_row_keys = np.sort(
            hashes_to_buckets(words.hashes(), TERM_HASH_BITS) << 32
            | arrays.offsets_to_parent_indices(words.offsets)
        )
        run_starts = np.flatnonzero(arrays.run_start_mask(term_row_keys))
        unique_keys = term_row_keys[run_starts]
        return cls(
            unique_keys >> 32,
            unique_keys & 0xFFFFFFFF,
            np.diff(run_starts, append=len(term_row_keys)),
            np.diff(words.offsets),
        )

    def bm25(self, corpus: TermStatistics) -> np.ndarray:
        """Return each posting's contribution to the BM25 score of its row."""
        doc_freqs = corpus.holders[self.terms]
        idf = np.log((corpus.documents + 1) / (doc_freqs + 0.5))
        length_norm = K1 * (
            1 - B + B * self.lengths * corpus.documents / max(corpus.words, 1)
        )
        return idf * self.counts * (K1 + 1) / (self.counts + length_norm[self.rows])


class ShardIndex:
    """An inverted index over one shard that can be queried with any of the shard's documents."""

    def __init__(self, texts: pa.Array, corpus: TermStatistics):
        postings = Postings.of(texts)
        self.size = len(texts)
        self.rows = postings.rows
        self.weights = postings.bm25(corpus)
        starts = np.flatnonzero(arrays.run_start_mask(postings.terms))
        sizes = np.diff(starts, append=len(self.rows))
        starts = np.repeat(starts, sizes)
        sizes = np.repeat(sizes, sizes)
        shared_postings = np.flatnonzero(sizes > 1)
        postings_by_row = shared_postings[
            np.argsort(
                self.rows[shared_postings].astype(np.min_scalar_type(self.size)),
                kind="stable",
            )
        ]
        self.list_starts = starts[postings_by_row]
        self.list_sizes = sizes[postings_by_row]
        self.row_offsets = arrays.lengths_to_offsets(
            np.bincount(self.rows[shared_postings], minlength=self.size)
        )

    def scores(self, seed: int) -> np.ndarray:
        """Return the BM25 score of every other row, using the distinct terms of row ``seed`` as the query."""
        query_terms = slice(self.row_offsets[seed], self.row_offsets[seed + 1])
        hits = arrays.concat_ranges(
            self.list_starts[query_terms], self.list_sizes[query_terms]
        )
        return np.bincount(self.rows[hits], self.weights[hits], self.size)


def pack_related_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences of ``window`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``; only
    the driver needs it. Returns one row per chunk: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id``, the ``offset`` in that sequence, the token ``ids`` as little-endian uint32, and
    the ``seed_id`` that retrieved the document with its ``bm25`` score. A shard's first document is its own seed.
    All sequences are full except the last in each partition; sequence ids are unique but not consecutive.

    Null text produces only ``end_id``, and long text spans multiple sequences. Ties go to the row that comes first
    in the shard. Duplicate rows are packed once per occurrence, rows with a null id are dropped, and other
    columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one token, not {window}")
    spark = docs.sparkSession
    texts = select_documents(docs, id_col, text_col)
    encoder = load_encoder(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    statistics = TermStatistics.of(texts)
    corpus = spark.sparkContext.broadcast(statistics)
    num_partitions = estimate_num_partitions(spark, statistics.size)

    # Salt the terms to limit skew. Document frequency bounds how many documents share a top term, and each assumes the
    # others match its length. Whatever the real lengths, a salted key's expected size is at most 1/4 of a partition.
    top_terms_df = texts.mapInArrow(
        partial(_with_top_term, corpus),
        "doc_id long, text string, term long, holders float",
    )
    total_bytes = max(statistics.size + arrays.ROW_BYTES * statistics.documents, 1)
    term_fraction = (
        F.col("holders") * (F.octet_length("text") + arrays.ROW_BYTES) / total_bytes
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(term_fraction * 4 * num_partitions))
    partitioned_df = top_terms_df.withColumn("salt", salt).repartition(
        num_partitions, "term", "salt"
    )
    pack_partition = partial(
        _pack_shards, corpus, spark.sparkContext.broadcast(encoder), window, end_id
    )
    schema = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary,
        seed_id long, bm25 double"""
    return (
        partitioned_df.sortWithinPartitions("term", "doc_id", "text")
        .select("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def _count_terms(block: pa.RecordBatch) -> Iterator[BucketUpdate]:
    postings = Postings.of(block["text"])
    num_bytes = pc.sum(pc.binary_length(block["text"]), min_count=0).as_py()
    yield "holders", postings.terms, 1
    yield "totals", np.arange(3), np.array(
        [len(block), postings.lengths.sum(), num_bytes]
    )


def _with_top_term(
    corpus: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each row's top shared term by BM25 and its document frequency, or -1 and the document count if none."""
    doc_freqs = corpus.value.holders
    for block in arrays.blocks(batches, "text"):
        postings = Postings.of(block["text"])
        score_term_keys = (postings.bm25(corpus.value) * 2**20).astype(
            np.int64
        ) << 32 | postings.terms
        max_keys = np.full(len(block), -1)
        np.maximum.at(
            max_keys,
            postings.rows,
            np.where(doc_freqs[postings.terms] > 1, score_term_keys, -1),
        )
        top_terms = np.where(max_keys < 0, -1, max_keys & 0xFFFFFFFF)
        top_doc_freqs = np.where(
            top_terms < 0, corpus.value.documents, doc_freqs[top_terms]
        )
        yield block.append_column("term", pa.array(top_terms)).append_column(
            "holders", pa.array(top_doc_freqs, pa.float32())
        )


def _pack_shards(
    corpus: Broadcast,
    encoder: Broadcast,
    window: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack a partition shard by shard, carrying any partially filled window over to the next shard."""
    base_sequence_id = TaskContext.get().partitionId() << 32
    num_packed = 0
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()
    for block in arrays.blocks(batches, "text", ENCODED_BYTES):
        token_ids = pc.binary_join_element_wise(
            encoder.value.encode(block["text"]), end_id_bytes, b""
        )
        for shard in arrays.blocks(
            [block.append_column("ids", token_ids)], "text", SHARD_BYTES
        ):
            lengths = pc.binary_length(shard["ids"]).to_numpy() // ID_TYPE.itemsize
            order, seeds, scores = fill_windows(
                ShardIndex(shard["text"], corpus.value), lengths, window, num_packed
            )
            data, offsets = arrays.flatten_to_bytes(shard["ids"].take(order))
            offsets = offsets // ID_TYPE.itemsize
            boundaries = np.union1d(
                offsets, np.arange(-num_packed % window, offsets[-1], window)
            )
            doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"].take(order[doc_indices]),
                    "start": boundaries[:-1] - offsets[doc_indices],
                    "length": np.diff(boundaries),
                    "doc_tokens": np.diff(offsets)[doc_indices],
                    "sequence_id": base_sequence_id
                    + (num_packed + boundaries[:-1]) // window,
                    "offset": (num_packed + boundaries[:-1]) % window,
                    "ids": arrays.to_binary_array(data, boundaries * ID_TYPE.itemsize),
                    "seed_id": shard["doc_id"].take(seeds[doc_indices]),
                    "bm25": scores[doc_indices],
                }
            )
            num_packed += int(offsets[-1])


def fill_windows(
    index: ShardIndex, lengths: np.ndarray, window: int, num_packed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows in packing order with their seeds and scores, starting after ``num_packed`` earlier tokens."""
    order = np.zeros(index.size, int)
    seeds = np.zeros(index.size, int)
    scores = np.zeros(index.size)
    remaining = np.arange(1, index.size)
    next_slot = 1
    num_packed = num_packed + int(lengths[0])
    while len(remaining):
        seed = order[next_slot - 1]
        candidate_scores = index.scores(seed)[remaining]
        ranking = np.argsort(-candidate_scores, kind="stable")
        selected = ranking[
            : np.searchsorted(
                np.cumsum(lengths[remaining[ranking]]), window - num_packed % window
            )
            + 1
        ]
        slots = slice(next_slot, next_slot + len(selected))
        order[slots], seeds[slots], scores[slots] = (
            remaining[selected],
            seed,
            candidate_scores[selected],
        )
        remaining = np.delete(remaining, selected)
        next_slot = slots.stop
        num_packed = num_packed + int(lengths[order[slots]].sum())
    return order, seeds, scores
