"""Equi-joins that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.operators.groups import stack, materialize_lookup
from chartlake.session import shuffle_partitions, repartition_for_compute

TILE_ROWS = 1000

# A key is hot if it has more than 1 / HOT_KEY_DIVISOR of the rows, so this also caps the number of hot keys.
HOT_KEY_DIVISOR = 50

# Salts are hash-partitioned, so an even distribution over a few partitions needs many more salts than partitions.
MIN_SALTS = 256


def shuffled(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side about as large as the other is never broadcast.

    Spark estimates size from the compressed input, which can be far too low after an explode.
    """
    return rows.hint("merge")


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup_table`` with few rows per key.

    No broadcast is forced: Spark broadcasts ``lookup_table`` if it is small enough, and otherwise splits
    skewed partitions of ``rows`` at runtime. It can only do that when both join sides come directly from
    a shuffle, which is not the case after an aggregation or another join on the same key. The join
    condition therefore starts with a hash of the key, seeded per table. This guarantees both shuffles
    and lets the sort compare numbers instead of long, similar strings. The hash is not stored in a
    column, so it adds no shuffle data.
    """
    left_keys = list(map(quoted, on))
    right_keys = [f"_key_{i}" for i in range(len(on))]
    seed = zlib.crc32(",".join(lookup_table.columns).encode())

    def build_terms(keys: Sequence[str]) -> list[str]:
        keys_sql = ", ".join(keys)
        return [
            f"xxhash64({seed}, {keys_sql})",
            *(f"array({name})" if nulls_match else name for name in keys),
        ]

    condition = " AND ".join(
        f"{left} = {right}"
        for left, right in zip(build_terms(left_keys), build_terms(right_keys))
    )
    joined = rows.join(
        lookup_table.withColumnsRenamed(dict(zip(on, right_keys))),
        F.expr(condition),
        how,
    )
    lookup_columns = [
        name
        for name in joined.columns
        if name not in rows.columns and name not in right_keys
    ]
    return joined.selectExpr(*map(quoted, [*rows.columns, *lookup_columns]))


def salted_lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: str,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup` with salted hot keys, which also balances inputs too small for Spark to split.

    Rows with a hot key are salted by the ``spread_by`` column, and the matching rows of ``lookup_table`` are
    replicated for every salt. Hot keys are detected with a fixed-size sketch of ``rows``, or of ``counted_in``,
    an optional cheaper DataFrame with roughly the same keys. Rows with a null key are always salted.
    """
    key_hash = F.xxhash64(*map(quoted, on))
    max_salts = max(shuffle_partitions(rows.sparkSession), MIN_SALTS)
    sketch = F.call_function("approx_top_k", key_hash, F.lit(HOT_KEY_DIVISOR))
    total_rows, top_keys = (
        (rows if counted_in is None else counted_in)
        .select(F.count("*"), sketch)
        .first()
    )
    hot_hashes = [
        hash_value
        for hash_value, count in top_keys
        if count * HOT_KEY_DIVISOR > total_rows
    ]

    num_salts = F.when(key_hash.isin(hot_hashes), max_salts).otherwise(1)
    has_null_key = F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in on))
    salted = rows.withColumn(
        "_salt",
        F.pmod(F.hash(spread_by), F.when(has_null_key, max_salts).otherwise(num_salts)),
    )
    replicated = lookup_table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted, replicated, [*on, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, for cases that need every matching pair.

    Spark balances joins by input size, but such a key has a small input and a huge output.
    Its rows are salted into a grid of tiles of about ``tile_rows`` by ``tile_rows``, which are
    distributed across the cluster. Each pair of rows is joined in exactly one tile.
    """
    keys = list(map(quoted, on))

    def count_salts(df: DataFrame, count_col: str) -> DataFrame:
        counts = (
            df.select(*keys)
            .dropna()
            .groupBy(*keys)
            .agg(F.ceil(F.count("*") / tile_rows).alias(count_col))
        )
        return counts.filter(F.col(count_col) > 1)

    hot_keys = stack([count_salts(left, "_lefts"), count_salts(right, "_rights")])
    if hot_keys.isEmpty():
        return left.join(shuffled(right), list(on))

    salt_counts = (F.max(name).alias(name) for name in ("_lefts", "_rights"))
    grid_sizes = materialize_lookup(hot_keys.groupBy(*keys).agg(*salt_counts))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = f"pmod(xxhash64({', '.join(map(quoted, df.columns))}), coalesce({salt_col}, 1))"
        replicas = f"explode(sequence(0L, coalesce({replica_col}, 1) - 1))"
        salted = (
            lookup(df, grid_sizes, on)
            .withColumn(salt_col, F.expr(salt))
            .withColumn(replica_col, F.expr(replicas))
        )
        return repartition_for_compute(salted, *keys, "_lefts", "_rights")

    left_tiles = assign_tiles(left, "_lefts", "_rights")
    right_tiles = shuffled(assign_tiles(right, "_rights", "_lefts"))
    return left_tiles.join(right_tiles, [*on, "_lefts", "_rights"]).drop(
        "_lefts", "_rights"
    )


def tiled_pairs(
    rows: DataFrame, on: Sequence[str], order: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of rows sharing a key once, as structs ``a`` and ``b``, where ``a`` has the lower ``order``.

    Hot keys are salted as in :func:`tiled_join`, but only over the tiles on and above the diagonal. All
    other keys use a plain self-join, whose two sides share one shuffle.
    """
    keys = list(map(quoted, on))
    grid_sizes = (
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_strips"))
        .filter("_strips > 1")
    )
    ascending = f"a.{order} < b.{order}"

    def self_join(df: DataFrame) -> DataFrame:
        return df.join(shuffled(df.withColumnRenamed("a", "b")), list(on)).filter(
            ascending
        )

    if grid_sizes.isEmpty():
        return self_join(rows)

    grid_sizes = materialize_lookup(grid_sizes)
    tile_key = [*on, "_row", "_column"]
    salt = f"pmod(xxhash64(a.{order}), _strips)"
    salted = lookup(rows, grid_sizes, on, "inner").withColumn("_strip", F.expr(salt))
    left = salted.selectExpr(
        *keys,
        "a",
        "_strip AS _row",
        "explode(sequence(_strip, _strips - 1)) AS _column",
    )
    right = salted.selectExpr(
        *keys, "a AS b", "explode(sequence(0L, _strip)) AS _row", "_strip AS _column"
    )
    joined = repartition_for_compute(left, *tile_key).join(
        shuffled(repartition_for_compute(right, *tile_key)), tile_key
    )
    pairs = joined.filter(f"_row < _column OR {ascending}")
    ordered_pairs = pairs.selectExpr(
        *keys, f"if({ascending}, a, b) AS a", f"if({ascending}, b, a) AS b"
    )
    return ordered_pairs.unionByName(
        self_join(lookup(rows.select(*keys, "a"), grid_sizes, on, "left_anti"))
    )


def merge_tables(
    left: DataFrame, right: DataFrame, on: Sequence[str], keep_right: bool = False
) -> DataFrame:
    """Run a many-to-many left outer join, or a full outer join if ``keep_right`` is set.

    If both tables have the same non-key column, the left one is kept. Spark cannot split a hot key on the
    nullable side of an outer join, so the result is the union of an inner join and the unmatched rows.
    """
    left_names = {name.lower() for name in left.columns}
    right = right.drop(
        *(
            name
            for name in right.columns
            if name.lower() in left_names and name not in on
        )
    )
    keys = list(map(quoted, on))
    parts = [
        lookup(left, right.select(*keys).distinct(), on, "left_anti"),
        tiled_join(left, right, on),
    ]
    if keep_right:
        parts.append(lookup(right, left.select(*keys).distinct(), on, "left_anti"))
    return stack(parts)
