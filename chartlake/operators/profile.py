"""Column profiling, and value overlap between the columns of two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import quoted

# 2**15 retained hashes give a standard error of about 0.6%.
SKETCH_BITS = 15


def profile_columns(df: DataFrame, count_distinct: bool = False) -> DataFrame:
    """Return one row per column with its name, position, type, and row, non-null and character counts.

    These are computed in a single scan. ``count_distinct`` adds the exact ``distinct_count``, at the cost of
    shuffling the distinct values.
    """
    counts_sql = ", ".join(
        f"""struct(count({name}) AS filled_count, coalesce(sum(length(string({name}))), 0) AS char_count)"""
        for name in map(quoted, df.columns)
    )
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    totals = df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS counts")
    profile = totals.selectExpr(
        "row_count", "posexplode(counts) AS (place, counts)"
    ).select(
        F.get(names, "place").alias("column_name"),
        (F.col("place") + 1).alias("position"),
        F.get(types, "place").alias("data_type"),
        "row_count",
        "counts.*",
    )
    if not count_distinct:
        return profile
    distinct_counts = (
        unpivot_columns(df, df.columns).distinct().groupBy("column_name").count()
    )
    return profile.join(
        distinct_counts.toDF("column_name", "distinct_count"), "column_name", "left"
    ).fillna(0)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and string ``value``, dropping nulls."""
    as_strings = df.selectExpr(
        *id_columns, *(f"string({name}) AS {name}" for name in map(quoted, columns))
    )
    unpivoted = as_strings.unpivot(
        list(id_columns), list(map(quoted, columns)), "column_name", "value"
    )
    return unpivoted.filter("value IS NOT NULL")


def shared_values(
    left: DataFrame, right: DataFrame, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct non-empty values that each ``left_column`` shares with each ``right_column``.

    Both inputs come from :func:`unpivot_columns`. Values are deduplicated first, so a frequent value joins to
    at most one row per column on the other side. Column pairs with no overlap are omitted.
    """
    sides = [
        df.filter("value != ''").distinct().withColumnRenamed("column_name", name)
        for df, name in ((left, "left_column"), (right, "right_column"))
    ]
    joined = sides[0].join(sides[1], [*id_columns, "value"])
    return joined.groupBy(*id_columns, "left_column", "right_column").agg(
        F.count("*").alias("shared_values")
    )


def estimate_shared_values(
    left: DataFrame,
    left_columns: Sequence[str],
    right: DataFrame,
    right_columns: Sequence[str],
) -> DataFrame:
    """Estimate the number of distinct and shared non-empty values for every pair of left and right columns.

    Each table is reduced in one scan to a fixed-size theta sketch per column; no values are shuffled.
    """

    def build_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        aggs = (
            f"theta_sketch_agg(nullif(string({quoted(name)}), ''), {SKETCH_BITS})"
            for name in columns
        )
        return df.agg(
            F.map_from_arrays(
                F.lit(list(columns)), F.expr(f"array({', '.join(aggs)})")
            ).alias("sketches")
        )

    sketches = build_sketches(left, left_columns).withColumn(
        "others", build_sketches(right, right_columns).scalar()
    )
    return (
        sketches.selectExpr("explode(sketches) AS (left_column, sketch)", "others")
        .selectExpr("left_column", "sketch", "explode(others) AS (right_column, other)")
        .selectExpr(
            "left_column",
            "right_column",
            "theta_sketch_estimate(sketch) AS left_distinct",
            "theta_sketch_estimate(other) AS right_distinct",
            "theta_sketch_estimate(theta_intersection(sketch, other)) AS shared_values",
        )
    )
