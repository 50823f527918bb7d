"""Batch tokenization that produces the same token ids as the ``tokenizers`` library for a given tokenizer file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from chartlake.llm import arrays
from chartlake.llm.units import is_space

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex that a byte-level tokenizer applies before the BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Delimits the distinct words of a block. It cannot occur in a word, as a space after "|" is always a word boundary.
SEPARATOR, SEPARATOR_ID = "<| |>", 2**31 - 1


def load_encoder(tokenizer_file: str) -> TextEncoder | WordEncoder:
    """Load a ``tokenizers`` JSON file as a ``WordEncoder`` if supported, otherwise as the slower ``TextEncoder``."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return WordEncoder.of(json.loads(tokenizer_json)) or TextEncoder(tokenizer_json)


@dataclass(frozen=True)
class TextEncoder:
    """Encoder that supports any tokenizer and processes one text at a time."""

    description: str

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian uint32 values."""
        encoded = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.binary()
        )


@dataclass(frozen=True)
class WordEncoder:
    """Encoder that tokenizes each distinct word once, since plain byte-level BPE never merges across words."""

    ranks: dict[bytes, int]
    added_tokens: dict[str, int]

    @classmethod
    def of(cls, config: dict) -> WordEncoder | None:
        """Build an encoder, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain_bpe = (
            (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
            == ("BPE", "ByteLevel", None)
            and (
                pre_tokenizer.get("use_regex", True),
                pre_tokenizer["add_prefix_space"],
            )
            == (True, False)
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            and all(
                token["content"] == f"<|{token['content'].strip('<|>')}|>"
                for token in added_tokens
            )
            and not any(
                character.isspace()
                for token in added_tokens
                for character in token["content"]
            )
        )
        if not is_plain_bpe:
            return None
        merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
        ids = [model["vocab"][token] for token in merged_tokens]
        alphabet = _byte_alphabet()
        if ids != sorted(set(ids)) or alphabet.keys() - model["vocab"].keys():
            return None
        ranks = {
            bytes(map(alphabet.get, token)): model["vocab"][token]
            for token in (*alphabet, *merged_tokens)
        }
        return cls(ranks, {token["content"]: token["id"] for token in added_tokens})

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special = self.added_tokens | {SEPARATOR: SEPARATOR_ID}
        return tiktoken.Encoding(
            "bpe",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed as little-endian uint32 values."""
        data, offsets = arrays.flatten_to_bytes(texts)
        boundaries = _word_boundaries(data, offsets)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        joined_words = (
            SEPARATOR.encode()
            .join([*words.dictionary.to_numpy(zero_copy_only=False), b""])
            .decode()
        )
        ids = self._merger.encode_to_numpy(
            joined_words, allowed_special="all", disallowed_special=()
        )
        separator_positions = np.flatnonzero(ids == SEPARATOR_ID)
        id_offsets = (
            np.append(0, separator_positions - np.arange(len(separator_positions)))
            * ID_TYPE.itemsize
        )
        ids_by_word = arrays.to_binary_array(
            ids[ids != SEPARATOR_ID].astype(ID_TYPE).view(np.uint8), id_offsets
        )
        encoded, word_offsets = arrays.flatten_to_bytes(ids_by_word.take(words.indices))
        return arrays.to_binary_array(
            encoded, word_offsets[np.searchsorted(boundaries, offsets)]
        )


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus the positions of ASCII whitespace that follows visible ASCII or U+00C0 to U+07FF."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data - ord("!") <= ord("~") - ord("!")
    is_boundary[2:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
    is_boundary[:-1] &= is_space(data)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes are encoded from U+0100 up."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }
