"""Remove passages duplicated from earlier documents using relative Lempel-Ziv parsing.

See Kuruppu, Puglisi and Zobel, SPIRE 2010. :mod:`chartlake.llm.repeats` partitions the corpus into reference blocks
and routes each passage to every block in which it could have a long factor. Within a block, the passage is parsed
against the text of the documents with smaller ids.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartlake.llm import arrays
from chartlake.llm.corpus import select_documents
from chartlake.llm.repeats import RepeatSearch, remove_repeats
from chartlake.llm.units import Words

BLOCK_BYTES = 512 << 10

# Parsing is vectorized over lanes of this many words; each lane starts a new factor.
LANE_WORDS = 32


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = 13,
    keep_layout: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and matched against the original input without normalization. Returns one
    row per document: ``doc_id``, ``n_words``, the maximal removed ``spans`` (word offsets, end exclusive) and
    the remaining ``text``. With ``keep_layout``, each remaining word keeps its trailing whitespace; otherwise,
    words are joined by a single space.

    A null text has no words, and passages repeated only within one document are kept. Rows with the same id are
    deduplicated, keeping the lexicographically greatest text; rows with a null id are dropped. Other columns
    are ignored.
    """
    search = RepeatSearch(
        window=min_words,
        anchor=max(1, min_words // 2),
        within_document=False,
        block_bytes=BLOCK_BYTES,
        split=Words.spaced,
        find=partial(copied_windows, length=min_words),
        cut=partial(_remove_word_spans, keep_layout),
    )
    deduplicated = remove_repeats(select_documents(docs, id_col, text_col), search)
    return deduplicated.selectExpr(
        "doc_id", "units AS n_words", "spans", "CAST(kept AS string) AS text"
    )


class ReferenceIndex:
    """A word-level suffix array over a block, used to find the longest match in an earlier document.

    Suffixes are sorted by prefix doubling, with enough rounds to measure matches of up to ``depth`` words exactly.
    """

    def __init__(self, passages: Words, doc_ids: np.ndarray, depth: int):
        lengths = np.diff(passages.offsets)
        positions = np.arange(passages.offsets[-1])
        self.room = np.repeat(passages.offsets[1:], lengths) - positions
        self.reference_end = np.repeat(
            passages.offsets[np.searchsorted(doc_ids, doc_ids)], lengths
        )

        # names[k] gives equal ranks to positions whose next 2**k words (truncated at the passage end) are equal.
        self.names = [passages.numbered()[0].astype(np.int64) + 1]
        for level in range(max(1, (depth - 1).bit_length())):
            ranks, width = self.names[-1], 1 << level
            rank_pairs = ranks << 32 | np.where(
                self.room > width, ranks.take(positions + width, mode="clip"), 0
            )
            self.suffixes = np.argsort(rank_pairs)
            self.names.append(np.empty_like(ranks))
            self.names[-1][self.suffixes] = np.cumsum(
                arrays.run_start_mask(rank_pairs[self.suffixes])
            )
        self.places = np.empty_like(positions)
        self.places[self.suffixes] = positions
        self.upwards, self.downwards = _range_minima(self.suffixes), _range_minima(
            self.suffixes[::-1]
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match in an earlier document.

        Checks the nearest such suffix on each side in the suffix array and takes the longer common prefix.
        """
        limits = self.reference_end[positions]
        ranks = self.places[positions]
        successors = _next_below(self.upwards, ranks, limits)
        predecessors = _next_below(
            self.downwards, len(self.suffixes) - 1 - ranks, limits
        )
        return np.maximum(
            self._common_words(positions, successors),
            self._common_words(positions, predecessors),
        )

    def _common_words(self, positions: np.ndarray, sources: np.ndarray) -> np.ndarray:
        lcp = np.zeros_like(positions)
        for level, ranks in reversed(list(enumerate(self.names))):
            is_equal = ranks.take(positions + lcp, mode="clip") == ranks.take(
                sources + lcp, mode="clip"
            )
            lcp += is_equal << level
        return np.where(
            sources < 0,
            0,
            np.minimum(lcp, np.minimum(self.room[positions], self.room[sources])),
        )


def _range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Build a sparse table: level ``k`` holds the minimum of the ``2**k`` values from each index, padded with -1."""
    levels = [np.append(values, -1).astype(np.int32)]
    for level in range(len(values).bit_length() - 1):
        minima = np.full_like(levels[-1], -1)
        width = 1 << level
        np.minimum(levels[-1][:-width], levels[-1][width:], out=minima[:-width])
        levels.append(minima)
    return levels


def _next_below(
    sparse_table: list[np.ndarray], indices: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first value at or after each index that is below its limit, or -1 if there is none."""
    for level in reversed(range(len(sparse_table))):
        indices = indices + ((sparse_table[level][indices] >= limits) << level)
    return sparse_table[0][indices]


def greedy_factors(
    index: ReferenceIndex, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted factor starts and their lengths, taking the longest match where the previous factor ends.

    A word missing from the reference is a factor of length 0.
    """
    num_lanes = -(-np.diff(offsets) // LANE_WORDS)
    cursors = np.repeat(offsets[:-1], num_lanes) + LANE_WORDS * arrays.concat_ranges(
        np.zeros_like(num_lanes), num_lanes
    )
    ends = np.minimum(cursors + LANE_WORDS, np.repeat(offsets[1:], num_lanes))
    lengths = np.full(offsets[-1], -1)
    while len(cursors):
        lengths[cursors] = index.longest_match(cursors)
        cursors = cursors + np.maximum(lengths[cursors], 1)
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]
    starts = np.flatnonzero(lengths >= 0)
    return starts, lengths[starts]


def copied_windows(passages: Words, doc_ids: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions whose next ``length`` words also occur in a passage with a smaller document id.

    A window contained in a factor is a duplicate. One that extends past the next factor cannot be, or that factor
    would be longer. Only windows that cross a single factor boundary are ambiguous and need an index lookup.
    """
    index = ReferenceIndex(passages, doc_ids, LANE_WORDS + length)
    starts, lengths = greedy_factors(index, passages.offsets)
    window_ends = np.arange(passages.offsets[-1]) + length
    factor_idx = arrays.offsets_to_parent_indices(
        np.append(starts, passages.offsets[-1])
    )
    factor_ends = np.append(starts + lengths, 0)
    is_duplicate = window_ends <= factor_ends[factor_idx]
    ambiguous = np.flatnonzero(
        ~is_duplicate
        & (window_ends <= factor_ends[factor_idx + 1])
        & (index.room >= length)
    )
    is_duplicate[ambiguous] = index.longest_match(ambiguous) >= length
    return is_duplicate


def _remove_word_spans(
    keep_layout: bool, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    keep_idx = np.flatnonzero(~arrays.interval_mask(len(words.starts), starts, ends))
    word_ends = words.ends
    if keep_layout:
        text_ends = np.repeat(words.text.offsets[1:], np.diff(words.offsets))
        word_ends = np.minimum(
            np.append(words.starts, len(words.text.data))[1:], text_ends
        )
    remaining = Words(
        words.text,
        words.starts[keep_idx],
        word_ends[keep_idx],
        np.searchsorted(keep_idx, words.offsets),
    )
    word_lists = pa.ListArray.from_arrays(
        remaining.offsets.astype(np.int32), remaining.to_arrow()
    )
    return pc.binary_join(word_lists, b"" if keep_layout else b" ")
