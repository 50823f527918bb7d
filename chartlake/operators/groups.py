"""Per-key aggregations that reduce map-side, so no single task receives all rows of a hot key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.rates import total
from chartlake.functions.text import quoted
from chartlake.session import materialize

BROADCAST_BYTES = 4 << 20


class GroupSizes(NamedTuple):
    """The total number of ``rows`` across all groups, and the row count of the ``largest`` group."""

    rows: int
    largest: int


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, ranked in ``rank_col``. Spark limits each partition before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*map(quoted, key)).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order`` values. Nulls sort lowest."""
    return top_per_key(
        rows, key, [F.col(quoted(name)) for name in order], 1, "_rank"
    ).drop("_rank")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order`` values. Nulls sort lowest."""
    return top_per_key(
        rows, key, [F.desc(quoted(name)) for name in order], 1, "_rank"
    ).drop("_rank")


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``values`` columns for each key. Nulls sort lowest."""
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct(*values)).alias("_row"))
        .selectExpr(*key, "_row.*")
    )


def sum_by_label(
    counts: DataFrame, label_col: str, required_labels: Iterable[object]
) -> DataFrame:
    """Sum all other columns by ``label_col``. Any ``required_labels`` missing from ``counts`` get a row of zeros."""
    labels = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(required_labels))).alias(label_col)
    )
    sums = (total(name).alias(name) for name in counts.columns if name != label_col)
    return stack([counts, labels]).groupBy(label_col).agg(*sums)


def group_sizes(rows: DataFrame, key: Sequence[str]) -> GroupSizes:
    """Return the total row count and the largest group size for ``key``, collecting only those two numbers."""
    total_rows, max_group_size = (
        rows.groupBy(*key).count().agg(F.sum("count"), F.max("count")).first()
    )
    return GroupSizes(total_rows or 0, max_group_size or 0)


def materialize_lookup(hot_keys: DataFrame) -> DataFrame:
    """Materialize a table of hot keys, adding a broadcast hint if its size is at most ``BROADCAST_BYTES``.

    Spark would also detect that it is small, but only after starting to shuffle the large side of the join.
    """
    hot_keys = materialize(hot_keys)
    size_bytes = (
        hot_keys.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    return F.broadcast(hot_keys) if size_bytes <= BROADCAST_BYTES else hot_keys


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than ``threshold`` rows, or None if there are none.

    This lets operators keep a simple plan for unskewed data and pay for skew handling only when needed.
    """
    hot_keys = (
        rows.groupBy(*key).count().filter(F.col("count") > threshold).drop("count")
    )
    return None if hot_keys.isEmpty() else materialize_lookup(hot_keys)
