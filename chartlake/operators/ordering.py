"""Row numbering, pagination and as-of lookups that avoid a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.groups import find_hot_keys, last_per_key, stack
from chartlake.operators.joins import lookup
from chartlake.session import materialize

WINDOW_ROWS = 20_000


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding the partition ID ``_slice`` and the increasing row ID ``_place``.

    The result is materialized because the range boundaries are sampled and must not change if a task is retried.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number sorted by ``order``, which must be unique per row.

    Only one summary row per partition is collected, to compute the offsets from local to global row numbers.
    """
    partitioned = _range_partition(df, order)
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += row_count
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned.withColumn(
        name, F.expr(f"_place + array({offsets_sql})[_slice]")
    ).drop("_slice", "_place")


def head_per_key(df: DataFrame, key: str, order: str, size: int) -> DataFrame:
    """Return the first ``size`` rows per key by ``order``, for limits too large for Spark's window limit pushdown."""
    numbered = with_row_number(df, [key, order], "_number")
    key_offsets = numbered.groupBy(key).agg(F.min("_number").alias("_start"))
    return (
        lookup(numbered, key_offsets, [key], "inner")
        .filter(f"_number - _start < {size}")
        .select(*df.columns)
    )


def paginate(
    df: DataFrame, order: Sequence[Column | str], size: int, page: int = 1
) -> DataFrame:
    """Return one page of the sorted rows, with their global rank as ``list_rank``.

    Each partition emits only its top ``page * size`` rows, and only that many are ranked. If that is too many
    for a single task, all rows are numbered in parallel instead.
    """
    if page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, not {page} and {size}")
    if page * size > WINDOW_ROWS:
        top_rows = with_row_number(df, order, "list_rank").filter(
            F.col("list_rank") <= page * size
        )
        ranked = top_rows.selectExpr(
            "int(list_rank) AS list_rank", "* EXCEPT (list_rank)"
        )
    else:
        top_rows = df.orderBy(*order).limit(page * size)
        ranked = top_rows.select(
            F.row_number().over(Window.orderBy(*order)).alias("list_rank"), "*"
        )
    return ranked.filter(F.col("list_rank") > (page - 1) * size)


def with_previous_value(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` from the preceding rows of the same key.

    A plain window is used if no key has more than ``window_rows`` rows. Skewed data is range-partitioned
    instead: the window runs within each partition, and a key that spans partitions gets its initial
    value from a summary of one row per partition.
    """

    def lag_non_null(
        column: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(window)

    if find_hot_keys(df, key, window_rows) is None:
        return df.withColumn(name, lag_non_null(value, key, order))

    partitioned = _range_partition(df, [*key, *order])
    non_null = partitioned.select(
        "_slice", "_place", *key, value.alias("_value")
    ).filter("_value IS NOT NULL")
    last_values = last_per_key(non_null, ["_slice"], ["_place"]).withColumn(
        "_closes", F.lit(True)
    )
    first_keys = partitioned.groupBy("_slice").agg(
        F.min(F.struct(*key)).alias("_first")
    )
    bounds = stack(
        [last_values, first_keys.selectExpr("_slice", "_first.*", "false AS _closes")]
    )
    carryover = bounds.withColumn(
        "_carried", lag_non_null(F.col("_value"), key, ["_slice", "_closes"])
    ).filter("NOT _closes")
    windowed = partitioned.withColumn(
        name, lag_non_null(value, ["_slice", *key], order)
    )
    joined = lookup(
        windowed,
        carryover.select("_slice", *key, "_carried"),
        ["_slice", *key],
        nulls_match=True,
    )
    return joined.withColumn(name, F.coalesce(name, "_carried")).drop(
        "_slice", "_place", "_carried"
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    as_of: str,
    valid_from: str,
    tie_break: str,
    name: str,
) -> DataFrame:
    """Add struct column ``name`` with the ``history`` record in effect at each row's ``as_of`` time.

    This is the record with the same key and the latest ``valid_from`` at or before ``as_of``; ties go to the highest
    ``tie_break``. Both tables are unioned into one timeline to avoid joining each row to its key's full history.
    """
    changes = history.selectExpr(
        *key,
        f"{valid_from} AS _time",
        "false AS _asks",
        f"{tie_break} AS _tie",
        "struct(*) AS _change",
    )
    probes = df.selectExpr(
        *key,
        f"{as_of} AS _time",
        "true AS _asks",
        "xxhash64(*) AS _tie",
        "struct(*) AS _row",
    )
    timeline = changes.unionByName(probes, allowMissingColumns=True)
    filled = with_previous_value(
        timeline, key, ["_time", "_asks", "_tie"], F.col("_change"), name
    )
    return filled.filter("_asks").select("_row.*", name)
