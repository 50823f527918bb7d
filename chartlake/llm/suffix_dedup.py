"""Exact substring deduplication at the byte level using suffix arrays.

Suffix arrays are built by two-stage sorting (Itoh and Tanaka, SPIRE 1999, with the suffix types of Ko and Aluru,
CPM 2003), one per block of passages grouped by :mod:`chartlake.llm.repeats`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartlake.llm import arrays
from chartlake.llm.corpus import select_documents
from chartlake.llm.repeats import RepeatSearch, remove_repeats
from chartlake.llm.units import Bytes

BLOCK_BYTES = 256 << 10
SUFFIX_CHUNK_SIZE = 4096


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the same document.
    Duplicates are detected on the original input, may overlap, and never cross document boundaries. Returns one
    row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets, end exclusive) and the
    ``kept`` bytes, which may end in the middle of a character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows are deduplicated by
    id, keeping the maximum text, and rows with a null id are dropped. Other columns are ignored.
    """
    search = RepeatSearch(
        window=min_bytes,
        anchor=(min_bytes + 2) // 3,
        within_document=True,
        block_bytes=BLOCK_BYTES,
        split=Bytes.of,
        find=lambda passages, _: mark_repeated_substrings(passages, min_bytes),
        cut=_remove_byte_spans,
    )
    return remove_repeats(
        select_documents(docs, id_col, text_col), search
    ).withColumnRenamed("units", "n_bytes")


def mark_repeated_substrings(passages: Bytes, length: int) -> np.ndarray:
    """Return a mask of the start positions of ``length``-byte substrings that have an earlier occurrence.

    Substrings that cross a passage boundary are ignored. Equal substrings are adjacent in the suffix array, so
    they form runs whose longest common prefix (LCP) reaches ``length``.
    """
    num_bytes = len(passages.data)
    suffixes = suffix_array(passages.data, length)
    group_ids = np.cumsum(lcp_array(passages.data, suffixes, length) < length)
    within_passage = arrays.window_start_mask(passages.offsets, length)[suffixes]
    suffixes = suffixes[within_passage]
    group_ids = group_ids[within_passage]
    is_duplicate = np.zeros(num_bytes, bool)
    is_duplicate[suffixes] = True
    is_duplicate[
        np.minimum.reduceat(suffixes, np.flatnonzero(arrays.run_start_mask(group_ids)))
    ] = False
    return is_duplicate


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes of a non-empty ``text``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are comparison-sorted; they fill the tail of
    their first byte's bucket. L-type suffixes are then induced: the buckets are scanned in ascending order, and
    each suffix's predecessor, if L-type, is written to the next free slot of the predecessor's bucket.
    """
    run_starts = np.flatnonzero(arrays.run_start_mask(text))
    run_lengths = np.diff(run_starts, append=len(text))
    is_s_run = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    s_suffixes = np.flatnonzero(np.repeat(is_s_run, run_lengths))
    s_suffixes = s_suffixes[np.argsort(text[s_suffixes], kind="stable")]

    bucket_offsets = arrays.lengths_to_offsets(np.bincount(text, minlength=256))
    s_offsets = arrays.lengths_to_offsets(np.bincount(text[s_suffixes], minlength=256))
    suffixes = np.empty(len(text), np.int64)
    prefixes = _prefixes(text, depth)
    for byte in np.flatnonzero(np.diff(s_offsets)):
        s_bucket = s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]
        sort_keys = pa.py_buffer(prefixes[s_bucket].view(np.uint8))
        order = pc.array_sort_indices(
            pa.Array.from_buffers(pa.binary(depth), len(s_bucket), [None, sort_keys])
        )
        suffixes[
            bucket_offsets[byte + 1] - len(s_bucket) : bucket_offsets[byte + 1]
        ] = s_bucket[order.to_numpy()]

    bucket_heads = bucket_offsets[:-1].copy()
    run_length_by_position = np.repeat(run_lengths, run_lengths)
    _induce(suffixes, bucket_heads, text, np.array([len(text) - 1]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        l_suffixes = _unroll_runs(
            suffixes[bucket_offsets[byte] : bucket_heads[byte]], run_length_by_position
        )
        suffixes[bucket_offsets[byte] : bucket_offsets[byte] + len(l_suffixes)] = (
            l_suffixes
        )
        predecessors = suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        _induce(
            suffixes,
            bucket_heads,
            text,
            predecessors[(predecessors >= 0) & (text[predecessors] > byte)],
        )
    return suffixes


def _induce(
    suffixes: np.ndarray,
    bucket_heads: np.ndarray,
    text: np.ndarray,
    positions: np.ndarray,
) -> None:
    """Append ``positions`` to the buckets of their first bytes, preserving order."""
    first_bytes = text[positions]
    counts = np.bincount(first_bytes, minlength=256)
    suffixes[arrays.concat_ranges(bucket_heads, counts)] = positions[
        np.argsort(first_bytes, kind="stable")
    ]
    bucket_heads += counts


def _unroll_runs(
    run_ends: np.ndarray, run_length_by_position: np.ndarray
) -> np.ndarray:
    """Return the suffixes induced within one bucket: the run ends first, then their predecessors, and so on."""
    lengths = run_length_by_position[run_ends]
    steps = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    return (np.repeat(run_ends, lengths) - steps)[np.argsort(steps, kind="stable")]


def lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP length with the previous suffix, capped at ``depth``. The text is zero-padded."""
    prefixes = _prefixes(text, depth + 1)
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), SUFFIX_CHUNK_SIZE):
        chunk = (
            prefixes[suffixes[start - 1 : start + SUFFIX_CHUNK_SIZE]]
            .view(np.uint8)
            .reshape(-1, depth + 1)
        )
        mismatches = chunk[1:] != chunk[:-1]
        mismatches[:, depth] = True
        lcp[start : start + SUFFIX_CHUNK_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` bytes of each suffix as a strided view over a zero-padded buffer."""
    padded = np.concatenate((text, np.zeros(depth, np.uint8)))
    return np.ndarray(len(text), f"V{depth}", padded, strides=(1,))


def _remove_byte_spans(texts: Bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offset_shifts = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    remaining_bytes = texts.data[~arrays.interval_mask(len(texts.data), starts, ends)]
    return arrays.to_binary_array(remaining_bytes, texts.offsets - offset_shifts)
