"""Join tables that have no declared join key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.operators.groups import stack
from chartlake.operators.joins import lookup, merge_tables
from chartlake.operators.profile import unpivot_columns, shared_values

MIN_SHARED_VALUES = 2

# Candidate join keys for merging two tables from the same source, in priority order.
MERGE_KEY_NAMES = ("patient_id", "source_patient_id", "id")


class JoinKey(NamedTuple):
    """The join columns of two tables; both are None if no column pair shares enough values."""

    left_column: str | None = None
    right_column: str | None = None
    shared_values: int = 0


def discover_join_key(
    left: DataFrame,
    left_columns: Sequence[str],
    right: DataFrame,
    right_columns: Sequence[str],
) -> JoinKey:
    """Find the column pair that shares the most distinct values across all rows, breaking ties by column name."""
    overlap = shared_values(
        unpivot_columns(left, left_columns), unpivot_columns(right, right_columns)
    )
    best = overlap.orderBy(
        F.desc("shared_values"), "left_column", "right_column"
    ).first()
    if best is None:
        return JoinKey()
    return (
        JoinKey(*best)
        if best.shared_values >= MIN_SHARED_VALUES
        else JoinKey(shared_values=best.shared_values)
    )


def merge_on(left: DataFrame, right: DataFrame, key: JoinKey, suffix: str) -> DataFrame:
    """Left join on ``key``, or union the tables if no join key was found. Empty key values never match.

    ``suffix`` is appended to right column names that collide with left ones.
    """
    if key.left_column is None:
        return stack([left, right])

    def with_join_key(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("_link", F.expr(f"nullif(string({quoted(column)}), '')"))

    left_names = {name.lower() for name in left.columns}
    renames = {
        name: f"{name}_{suffix}" for name in right.columns if name.lower() in left_names
    }
    renamed_right = with_join_key(right, key.right_column).withColumnsRenamed(renames)
    return merge_tables(
        with_join_key(left, key.left_column), renamed_right, ["_link"]
    ).drop("_link")


def outer_merge(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on the first of ``MERGE_KEY_NAMES`` present in both tables, or union them if there is none."""
    key = next(
        (
            name
            for name in MERGE_KEY_NAMES
            if name in left.columns and name in right.columns
        ),
        None,
    )
    return (
        merge_tables(left, right, [key], keep_right=True)
        if key
        else stack([left, right])
    )


def lookup_foreign_key(
    df: DataFrame,
    foreign_key: str,
    referenced: DataFrame,
    referenced_key: str,
    attributes: Mapping[str, Column],
) -> DataFrame:
    """Add ``attributes`` from the row that ``foreign_key`` references, or nulls if there is no match."""
    attribute_columns = (value.alias(name) for name, value in attributes.items())
    lookup_table = referenced.select(
        F.col(quoted(referenced_key)).cast("string").alias("_link"), *attribute_columns
    )
    return lookup(
        df.withColumn("_link", F.col(quoted(foreign_key)).cast("string")),
        lookup_table,
        ["_link"],
    ).drop("_link")
