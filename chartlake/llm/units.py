"""Flattened byte-level and word-level representations of a block of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

IS_LETTER = np.array([chr(code_point).isalpha() for code_point in range(0x10000)])


@dataclass(frozen=True)
class Bytes:
    """Texts in one flat byte buffer, where text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Bytes:
        return cls(*flatten_to_bytes(texts))

    def hashes(self) -> np.ndarray:
        """Return the byte values as their identity hashes."""
        return self.data

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each byte range."""
        text = self.data.tobytes()
        return pa.array(
            [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


@dataclass(frozen=True)
class Words:
    """Words as byte ranges of ``text``, where text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    text: Bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, without normalization."""
        text = Bytes.of(texts)
        return cls._runs(text, ~is_space(text.data), text.offsets)

    @classmethod
    def folded(cls, texts: pa.Array, digits: bool = True) -> Words:
        """Lowercase and tokenize into runs of letters, including digits if ``digits`` is set.

        Non-ASCII characters count as letters, except for common punctuation. Chinese and Japanese don't delimit
        words with spaces, so each ideograph from U+4000 to U+9FFF is a separate word.
        """
        text = Bytes.of(pc.utf8_lower(texts))
        word_mask = (text.data - ord("a") < 26) | (text.data >= 0x80)
        if digits:
            word_mask |= text.data - ord("0") < 10
        word_mask[_find_multibyte_punctuation(text.data)] = False
        ideographs = np.flatnonzero(text.data - 0xE4 <= 0xE9 - 0xE4)
        return cls._runs(
            text, word_mask, np.concatenate((text.offsets, ideographs, ideographs + 3))
        )

    @classmethod
    def _runs(cls, text: Bytes, word_mask: np.ndarray, boundaries: np.ndarray) -> Words:
        starts, ends = find_true_runs(word_mask, boundaries)
        return cls(text, starts, ends, np.searchsorted(starts, text.offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, reading in 8-byte chunks."""
        padded = np.concatenate((self.text.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.text.data), "<u8", padded, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (64 - 8 * np.minimum(ends - starts, 8)).view(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = mix64(read_chunks(self.starts, self.ends) + lengths.view(np.uint64))
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        chunk_idx = concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = mix64(
            read_chunks(self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx])
            ^ mix64(chunk_idx)
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def to_arrow(self) -> pa.Array:
        """Return an Arrow array with one element per word."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.text.data)
        )
        return to_binary_array(self.text.data, boundaries).take(
            np.arange(len(self.starts)) * 2
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each word range. Ranges must be non-empty."""
        return self.text.excerpts(self.starts[starts], self.ends[ends - 1])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def _find_multibyte_punctuation(data: np.ndarray) -> np.ndarray:
    """Return the byte positions of non-letters in U+0080 to U+00BF, U+2000 to U+3FFF and U+F000 to U+FFFF.

    ``data`` must be valid UTF-8.
    """
    two_byte = np.flatnonzero(data == 0xC2)
    two_byte = two_byte[~IS_LETTER[data[two_byte + 1]]]
    three_byte = np.flatnonzero((data - 0xE2 < 2) | (data == 0xEF))
    code_points = (data[three_byte[:, None] + np.arange(3)] & [0x0F, 0x3F, 0x3F]) @ [
        1 << 12,
        1 << 6,
        1,
    ]
    three_byte = three_byte[~IS_LETTER[code_points]]
    return np.concatenate(
        (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
    )
