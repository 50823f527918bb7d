"""String similarity based on the longest common subsequence (LCS) of Unicode code points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.text import as_column

_LETTER_CLASSES = 32
_WORD_BITS = 64
_PAIR_BATCH_SIZE = 1024


def lcs_length(left: str, right: str) -> int:
    """Return the length of the longest common subsequence.

    Each row of the dynamic programming table is packed into one integer (Hyyrö, "Bit-parallel LCS-length
    computation revisited", 2004), so it takes one step per character, for strings of any length.
    """
    if len(left) > len(right):
        left, right = right, left
    char_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()


class EncodedStrings:
    """Strings encoded as code points for vectorized pairwise comparison, referenced by their index in ``texts``."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._letters = np.frombuffer(
            "".join([*texts, "\0" * _WORD_BITS]).encode("utf-32-le"), "<i4"
        )
        self._windows = sliding_window_view(self._letters, _WORD_BITS)

    @cached_property
    def sketches(self) -> np.ndarray:
        """A 64-bit mask per string, recording whether each character bucket occurs at least once and at least twice.

        Each bit set in one mask but not in another implies a character that cannot be in their LCS,
        so a single popcount prunes most dissimilar pairs.
        """
        bin_indices = np.repeat(
            np.arange(len(self.sizes)) * _LETTER_CLASSES, self.sizes
        )
        bin_indices += self._letters[:-_WORD_BITS] % _LETTER_CLASSES
        counts = np.bincount(
            bin_indices, minlength=len(self.sizes) * _LETTER_CLASSES
        ).reshape(-1, _LETTER_CLASSES)
        return np.packbits(np.hstack((counts > 0, counts > 1))).view(np.uint64)

    def common(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Compute :func:`lcs_length` for each pair, vectorized for strings whose bitmasks fit in a machine word."""
        lcs_lengths = np.zeros(len(left_idx), np.int32)
        max_lengths = np.maximum(self.sizes[left_idx], self.sizes[right_idx])
        for i in np.flatnonzero(max_lengths > _WORD_BITS):
            lcs_lengths[i] = lcs_length(
                self.texts[left_idx[i]], self.texts[right_idx[i]]
            )
        for lower_bound, bits in ((0, _WORD_BITS // 2), (_WORD_BITS // 2, _WORD_BITS)):
            pair_indices = np.flatnonzero(
                (lower_bound < max_lengths) & (max_lengths <= bits)
            )
            for start in range(0, len(pair_indices), _PAIR_BATCH_SIZE):
                batch = pair_indices[start : start + _PAIR_BATCH_SIZE]
                lcs_lengths[batch] = self._common_in_words(
                    left_idx[batch], right_idx[batch], bits
                )
        return lcs_lengths

    def _common_in_words(
        self, left_idx: np.ndarray, right_idx: np.ndarray, bits: int
    ) -> np.ndarray:
        """Run bit-parallel LCS on a batch. Reading past a left string only affects high bits, which are shifted out."""
        word_dtype = np.dtype(f"<u{bits // 8}")
        num_steps = self.sizes[right_idx].max()
        is_equal = (
            self._windows[self._starts[right_idx], :num_steps].T[:, :, None]
            == self._windows[self._starts[left_idx], :bits]
        )
        char_masks = (
            np.packbits(is_equal, bitorder="little")
            .view(word_dtype)
            .reshape(num_steps, len(left_idx))
        )
        unmatched = ~np.zeros(len(left_idx), word_dtype)
        for char_mask in char_masks * (
            np.arange(num_steps)[:, None] < self.sizes[right_idx]
        ):
            matches = unmatched & char_mask
            unmatched = (unmatched + matches) | (unmatched - matches)
        return np.bitwise_count(
            ~unmatched << (bits - self.sizes[left_idx]).astype(word_dtype)
        )


def lcs_length_column(left: Column | str, right: Column | str) -> Column:
    """Compute :func:`lcs_length` for two string columns; null if either is null.

    Equal strings are handled in the JVM, and duplicate pairs within an Arrow batch are computed only once.
    """

    def compute_lcs_lengths(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        texts = (
            pa.concat_arrays([left_texts, right_texts])
            .fill_null("")
            .dictionary_encode()
        )
        codes = texts.indices.to_numpy().astype(np.int64).reshape(2, -1)
        unique_pairs, inverse_indices = np.unique(
            codes.max(axis=0) << 32 | codes.min(axis=0), return_inverse=True
        )
        encoded = EncodedStrings(texts.dictionary.to_numpy(zero_copy_only=False))
        return pa.array(
            encoded.common(*np.divmod(unique_pairs, 1 << 32))[inverse_indices]
        )

    left, right = as_column(left), as_column(right)
    udf_result = F.arrow_udf(compute_lcs_lengths, "int")(
        F.when(left != right, left), F.when(left != right, right)
    )
    return F.when(left == right, F.length(left)).when(left != right, udf_result)


def letter_bitmask(text: Column | str) -> Column:
    """Compute the :attr:`EncodedStrings.sketches` bitmask for a string column; 0 for null."""

    def compute_bitmasks(texts: pa.Array) -> pa.Array:
        return pa.array(
            EncodedStrings(
                texts.fill_null("").to_numpy(zero_copy_only=False)
            ).sketches.view(np.int64)
        )

    return F.arrow_udf(compute_bitmasks, "bigint")(text)


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return twice the LCS length divided by the combined length, from 0 to 1. Two empty strings score 1."""
    total_length = F.length(left) + F.length(right)
    return F.when(total_length == 0, 1.0).otherwise(
        lcs_length_column(left, right) * 2 / total_length
    )
