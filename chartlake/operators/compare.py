"""Compare two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per key with the ``old`` and ``new`` structs and the ``action`` an upsert would take.

    The action is 'inserted' (only in new), 'kept' (only in old), 'unchanged' or 'updated'. Comparison is null-safe.
    """
    before = old.select(*key, F.struct(*fields).alias("old"))
    after = new.select(*key, F.struct(*fields).alias("new"))
    return before.join(after, list(key), "full").selectExpr(
        "*",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                WHEN old = new THEN 'unchanged' ELSE 'updated' END AS action""",
    )


def field_changes(
    old: DataFrame, new: DataFrame, key: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return ``field_name``, ``old_value`` and ``new_value`` for each changed field of each key in both tables."""
    stack_args = ", ".join(
        f"'{field}', string(old.{field}), string(new.{field})" for field in fields
    )
    return (
        diff_rows(old, new, key, fields)
        .filter("old != new")
        .selectExpr(
            *key,
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )
