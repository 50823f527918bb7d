"""Trigram queries that prefilter texts for a regular expression, and an inverted index to evaluate them.

See Cox, "Regular Expression Matching with a Trigram Index", 2012. Trigrams are three UTF-8 bytes with A to Z
lowercased, so one index serves patterns with and without ``(?i)``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm import arrays

# Subpatterns with more alternatives than these limits are treated as matching anything.
MAX_CLASS_CHARACTERS = 8
MAX_STRINGS = 64


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Analysis of a subpattern: all strings it can match (None if too many or unknown) and a query every match satisfies.
PatternInfo = tuple[set[bytes] | None, Query]


def all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def trigrams_in(query: Query) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.parts))
    )


def trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches ``pattern`` under ``re.ASCII``.

    Returns ``MATCH_ALL`` if no trigram is required.
    """
    return _to_query(_analyze_sequence(regex_syntax.parse(pattern, re.ASCII)))


def _to_query(known: PatternInfo) -> Query:
    strings, query = known
    string_queries = (
        all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings or [b""]
    )
    return all_of([any_of(string_queries), query])


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> PatternInfo:
    """Expand the cross product of consecutive nodes' strings up to ``MAX_STRINGS``, then convert it to a query."""
    expansions, is_exact, queries = {b""}, True, []
    for opcode, argument in nodes:
        strings, query = _analyze_node(opcode.name, argument)
        queries.append(query)
        if strings and len(expansions) * len(strings) <= MAX_STRINGS:
            expansions = {left + right for left in expansions for right in strings}
        else:
            queries.append(_to_query((expansions, MATCH_ALL)))
            expansions, is_exact = strings or {b""}, False
    return (
        (expansions, all_of(queries))
        if is_exact
        else (None, _to_query((expansions, all_of(queries))))
    )


def _analyze_node(opcode: str, argument: Any) -> PatternInfo:
    match opcode, argument:
        case "LITERAL", code_point:
            return {_to_lowercase_bytes(code_point)}, MATCH_ALL
        case "IN", members:
            return _expand_char_class(members), MATCH_ALL
        case "SUBPATTERN", (_, flags, _, nodes) if not flags & re.UNICODE:
            return _analyze_sequence(nodes)
        case "BRANCH", (_, branches):
            analyses = [_analyze_sequence(branch) for branch in branches]
            if all(strings for strings, _ in analyses):
                return set().union(*(strings for strings, _ in analyses)), any_of(
                    query for _, query in analyses
                )
            return None, any_of(map(_to_query, analyses))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, nodes):
            strings, _ = _analyze_sequence(nodes)
            return strings and strings | {b""}, MATCH_ALL
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (min_repeats, _, nodes):
            return None, _to_query(_analyze_sequence(list(nodes) * min(min_repeats, 3)))
        case "ASSERT", (_, nodes):
            return {b""}, _to_query(_analyze_sequence(nodes))
        case "AT" | "ASSERT_NOT", _:
            return {b""}, MATCH_ALL
    return None, MATCH_ALL


def _expand_char_class(members: Sequence[tuple[Any, Any]]) -> set[bytes] | None:
    strings = set()
    for opcode, argument in members:
        if opcode.name == "LITERAL":
            strings.add(_to_lowercase_bytes(argument))
        elif (
            opcode.name == "RANGE" and argument[1] - argument[0] < MAX_CLASS_CHARACTERS
        ):
            strings.update(
                map(_to_lowercase_bytes, range(argument[0], argument[1] + 1))
            )
        else:
            return None
    return strings if len(strings) <= MAX_CLASS_CHARACTERS else None


def _to_lowercase_bytes(code_point: int) -> bytes:
    return chr(code_point).encode(errors="surrogatepass").lower()


class TrigramIndexer:
    """Builds per-shard posting lists for only the trigrams used by the given queries."""

    def __init__(self, queries: Iterable[Query]):
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[
            [
                int.from_bytes(trigram)
                for query in queries
                for trigram in trigrams_in(query)
            ]
        ] = True

    def index(self, texts: pa.Array) -> TrigramIndex:
        data, offsets = arrays.flatten_to_bytes(pc.ascii_lower(texts))
        data_int32 = data.astype(np.int32)
        codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
        starts = np.flatnonzero(
            self.wanted.take(codes) & arrays.window_start_mask(offsets, 3)[:-2]
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        postings = np.unique(codes[starts].astype(np.int64) << 32 | row_indices)
        return TrigramIndex(len(texts), *np.divmod(postings, 1 << 32))


@dataclass(frozen=True)
class TrigramIndex:
    """Inverted index for a shard of ``size`` texts, as parallel arrays sorted by ``trigrams`` and then ``rows``."""

    size: int
    trigrams: np.ndarray
    rows: np.ndarray

    def search(self, query: Query) -> np.ndarray:
        """Return the indices of the rows that satisfy ``query``, in ascending order."""
        if query == MATCH_ALL:
            return np.arange(self.size)
        if isinstance(query, bytes):
            code = int.from_bytes(query)
            return self.rows[slice(*self.trigrams.searchsorted([code, code + 1]))]
        shortest, *others = sorted(map(self.search, query.parts), key=len)
        if isinstance(query, AnyOf):
            return np.unique(np.concatenate([shortest, *others]))
        return reduce(np.intersect1d, others, shortest) if len(shortest) else shortest
