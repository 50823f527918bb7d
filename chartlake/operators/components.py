"""Connected components.

Small islands (independent subgraphs) are resolved in one pass. The rest use alternating star contractions
(Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014): the number of edges never grows, and the number of iterations is logarithmic in the
component size, even for long chains.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup
from chartlake.operators.token_graph import (
    BatchTokens,
    Tiles,
    TokenGraph,
    first_item_per_token,
    explode_tokens,
)
from chartlake.session import materialize


def with_component(graph: TokenGraph) -> DataFrame:
    """Label each item with ``root``, the lowest order key in its component, and drop ``island`` and ``tokens``."""
    if graph.is_crowded:
        small, oversized = graph.split()
        return with_component(small).unionByName(_components_by_contraction(oversized))
    result = graph.items.drop("island", "tokens").withColumn("root", F.col("order_key"))
    return graph.in_batches(_find_roots_in_batch, result.schema)


def _find_roots_in_batch(items: pa.Table, tokens: BatchTokens) -> pa.Table:
    """Run union-find over the tokens and use the first item of each component as its root."""
    parents = list(range(len(tokens.names)))

    def find_root(token: int) -> int:
        while (parent := parents[token]) != token:
            parents[token], token = parents[parent], parent
        return token

    edges = (
        zip(src_ids.tolist(), dst_ids.tolist())
        for src_ids, dst_ids, _ in tokens.blocks.spanning_pairs()
    )
    for first, *others in chain(tokens.held, *edges):
        for other in others:
            parents[find_root(other)] = find_root(first)

    first_item_by_root: dict[int, int] = {}
    roots = [
        first_item_by_root.setdefault(find_root(token_ids[0]), i)
        for i, token_ids in enumerate(tokens.held)
    ]
    return items.append_column("root", items["order_key"].take(roots))


def _components_by_contraction(graph: TokenGraph) -> DataFrame:
    """Link items to each token's first item, add a spanning forest per tile over those first items, and contract."""
    first_items = first_item_per_token(graph.items)
    exact_edges = lookup(
        explode_tokens(graph.items), first_items, ["token"], "inner"
    ).select("order_key", "first")
    fuzzy_edges = graph.in_tiles(
        first_items, first_items, _spanning_edges, exact_edges.schema.toDDL()
    )
    roots = component_roots(exact_edges.union(fuzzy_edges)).toDF("order_key", "root")
    items_with_root = graph.items.drop("island", "tokens").join(
        roots, "order_key", "left"
    )
    return items_with_root.withColumn("root", F.coalesce("root", "order_key"))


def _spanning_edges(tiles: Tiles) -> Iterator[pa.RecordBatch]:
    if pairs := list(tiles.blocks.spanning_pairs()):
        src_ids, dst_ids, _ = map(np.concatenate, zip(*pairs))
        yield pa.record_batch(
            {"order_key": tiles.first.take(src_ids), "first": tiles.first.take(dst_ids)}
        )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest node in its component. Root nodes have no row of their own.

    ``edges`` has two columns of any orderable type. Direction, self-loops and duplicate edges are ignored.
    """
    pointers = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    pointers = materialize(pointers.distinct())
    while not _is_star_forest(pointers):
        pointers = materialize(_compress_paths(materialize(_link_parents(pointers))))
    return pointers


def _min_parents(pointers: DataFrame) -> DataFrame:
    return pointers.groupBy("node").agg(F.min("root").alias("lowest"))


def _link_parents(pointers: DataFrame) -> DataFrame:
    """Keep each node's lowest parent and link its other parents to that one."""
    joined = lookup(pointers, _min_parents(pointers), ["node"], "inner")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Redirect each pointer to the lowest parent of its target, if the target has one."""
    joined = lookup(pointers, _min_parents(pointers).toDF("root", "lowest"), ["root"])
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = pointers.selectExpr("stack(2, node, 1, root, 0) AS (node, parents)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("degree")
    )
    return degrees.filter("parents > 0 AND degree > 1").isEmpty()
