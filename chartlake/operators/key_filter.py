"""Pre-filter wide rows by key so that only the rows that need a shuffle go through it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.session import materialize

FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on key columns. False positives are possible, so an exact check must follow.

    The bitset is broadcast as at most ``FILTER_WORDS`` 64-bit ``words`` regardless of the key count; more keys only
    raise the false positive rate. ``words`` is None for an empty filter. Null is treated as a regular key.
    """

    key: Sequence[str]
    words: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> KeyFilter:
        """Build a filter from all keys in ``rows``."""
        return cls._of_hashes(rows.selectExpr(f"{_hash(key)} AS _hash"), key)

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, key: Sequence[str], threshold: int = 1
    ) -> KeyFilter:
        """Build a filter from the keys that occur more than ``threshold`` times in ``rows``."""
        counts = rows.selectExpr(f"{_hash(key)} AS _hash").groupBy("_hash").count()
        return cls._of_hashes(counts.filter(F.col("count") > threshold), key)

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, key: Sequence[str]) -> KeyFilter:
        word = F.expr(f"{_word('_hash')} AS _word")
        bits = F.expr(f"bit_or({_bit_mask_sql('_hash')}) AS _bits")
        words = materialize(hashes.groupBy(word).agg(bits))
        return cls(key, None if words.isEmpty() else words)

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Key column types must match those used to build it."""
        return rows.limit(0) if self.words is None else self._sifted(rows, passes=True)

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows if self.words is None else self._sifted(rows, passes=False)

    def apply_to_passing(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the passing rows and union the rest unchanged, with nulls in any added columns.

        ``rows`` is evaluated more than once, so it must be deterministic.
        """
        return self.failing(rows).unionByName(
            transform(self.passing(rows)), allowMissingColumns=True
        )

    def _sifted(self, rows: DataFrame, passes: bool) -> DataFrame:
        hash_sql = _hash(self.key)
        joined = rows.join(
            F.broadcast(self.words), F.expr(f"{_word(hash_sql)} = _word"), "left"
        )
        return joined.filter(
            f"((coalesce(_bits, 0) & {_bit_mask_sql(hash_sql)}) != 0) = {passes}"
        ).drop("_word", "_bits")


def _hash(key: Sequence[str]) -> str:
    """Return SQL for a 40-bit key hash. Hashes do not compress, and five bytes are enough to keep collisions rare."""
    return f"shiftrightunsigned(xxhash64({', '.join(map(quoted, key))}), 24)"


def _word(hash_sql: str) -> str:
    return f"shiftright({hash_sql}, 6) % {FILTER_WORDS}"


def _bit_mask_sql(hash_sql: str) -> str:
    return f"shiftleft(1L, int({hash_sql} % 64))"
