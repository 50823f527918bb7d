"""Detect and mask credentials in text.

The trigram index is sharded by document, so each task indexes and searches its own input without a shuffle.
A rule's regex runs only on the candidate documents selected by its posting lists.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.llm.arrays import blocks
from chartlake.llm.corpus import select_documents, sanitize_text
from chartlake.llm.trigrams import TrigramIndexer, trigram_query

SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Rule:
    """Finds leftmost non-overlapping ``pattern`` matches, skipping any whose ``group`` is under ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Password and token assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Match a PEM or PGP key through its END line or, if it is truncated, through its last base64 line.
KEY_LABEL = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
COMPLETE_KEY_PATTERN = rf"(?:[^-]++|-(?!----))*+-----END {KEY_LABEL}"
TRUNCATED_KEY_PATTERN = r"(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{16,})*"

# Other well-known formats: private keys, GitHub and Slack tokens, JSON Web Tokens, and credentials in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN {KEY_LABEL}(?:{COMPLETE_KEY_PATTERN}|{TRUNCATED_KEY_PATTERN})",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"(?<=://)[^\s/:@]+:[^\s/:@]+(?=@)"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and the ``spans`` that ``rules`` match in its full text.

    Each span has a ``kind``, and ``start`` and ``end`` (exclusive) offsets in code points. Spans are sorted by
    start, then by rule order; spans from different rules may overlap. A null text has no spans. Duplicate rows are
    preserved, rows with a null id are dropped, and other columns are ignored.
    """
    return select_documents(docs, id_col, text_col).select(
        "doc_id", secret_spans(F.col("text"), rules).alias("spans")
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    mask: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each run of overlapping secrets with one ``mask``, preserving all rows, columns and null texts."""

    @F.arrow_udf("string")
    def mask_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, matches in _scan(batches, rules):
            masked = [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in zip(texts, matches)
            ]
            yield pa.array(masked, pa.string())

    text = F.col(quoted(text_col))
    return docs.withColumn(text_col, F.coalesce(mask_texts(sanitize_text(text)), text))


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the spans described in :func:`find_secrets` for a column of valid, non-null texts."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(matches, SPANS) for _, matches in _scan(batches, rules))

    return find_spans(text)


def _scan(
    batches: Iterator[pa.Array], rules: Sequence[Rule]
) -> Iterator[tuple[pa.Array, list[list[tuple]]]]:
    """Yield each shard's texts along with the matched spans for each text."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    indexer = TrigramIndexer(queries)
    for batch in batches:
        for shard in filter(len, blocks([pa.record_batch({"text": batch})], "text")):
            texts = shard["text"]
            index, matches = indexer.index(texts), [[] for _ in range(len(texts))]
            for rule, query in zip(rules, queries):
                candidates = index.search(query)
                for row, text in zip(candidates, texts.take(candidates).to_pylist()):
                    matches[row].extend((rule.kind, *span) for span in rule.spans(text))
            yield texts, [sorted(spans, key=lambda span: span[1]) for spans in matches]


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int]], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
