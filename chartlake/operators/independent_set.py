"""Greedy maximal independent set, computed in parallel.

The greedy algorithm visits a graph's items in order and selects each one that has no selected neighbour.
The result is the lexicographically first maximal independent set, which can be computed without a
sequential pass over all items (Blelloch, Fineman and Shun, SPAA 2012).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chartlake.operators.groups import stack
from chartlake.operators.joins import lookup
from chartlake.operators.ordering import head_per_key
from chartlake.operators.token_graph import (
    BatchTokens,
    Tiles,
    TokenGraph,
    first_item_per_token,
    explode_tokens,
)
from chartlake.session import materialize


def greedy_independent_set(graph: TokenGraph) -> DataFrame:
    """Return each item with its earlier selected neighbours in ``rivals``. An item with none is itself selected.

    Each entry is a struct of the ``chosen`` neighbour and this item's matching ``token``. For fuzzy matches, it also
    holds the combined length of the two strings (``letters``) and how many of those characters match (``common``).

    Small islands (independent subgraphs) take one sequential pass each; oversized ones take distributed iterations.
    """
    item = F.struct(*graph.items.drop("island", "tokens").columns)
    graph = replace(
        graph,
        items=graph.items.select("order_key", "island", "tokens", item.alias("item")),
    )
    if not graph.is_crowded:
        return _sweep(graph).select("item.*", "rivals")
    small, oversized = graph.split()
    return (
        _sweep(small)
        .unionByName(
            _with_selected_neighbours(oversized, _select_iteratively(oversized))
        )
        .select("item.*", "rivals")
    )


def _sweep(graph: TokenGraph) -> DataFrame:
    item_type = graph.items.schema["item"].dataType
    match_type = (
        StructType()
        .add("chosen", item_type)
        .add("token", "string")
        .add("common", "integer")
        .add("letters", "integer")
    )
    return graph.in_batches(
        _sweep_batch,
        StructType().add("item", item_type).add("rivals", ArrayType(match_type)),
    )


def _sweep_batch(items: pa.Table, tokens: BatchTokens) -> pa.Table:
    """Greedily select items in order. In large blocks, only selected items trigger a search for similar tokens."""
    blocks = tokens.blocks
    similar_tokens = defaultdict(list)
    matches_by_token = defaultdict(list)
    for pair_batch in blocks.pairs(blocks.in_small_block):
        for token, other, common in zip(*(array.tolist() for array in pair_batch)):
            similar_tokens[token].append((other, common))
            similar_tokens[other].append((token, common))
    lengths = blocks.spellings.sizes.tolist()
    in_large_block = set(np.flatnonzero(~blocks.in_small_block).tolist())

    def record_matches(item_index: int, token: int) -> None:
        matches_by_token[token].append((item_index, token, None, None))
        neighbours = similar_tokens.get(token, ())
        if token in in_large_block:
            block = np.arange(blocks.block_starts[token], blocks.block_ends[token])[
                None
            ]
            neighbours = zip(
                *(
                    array.tolist()
                    for array in blocks.compare(
                        np.array([token]), block, block != token
                    )[1:]
                )
            )
        for other, common in neighbours:
            matches_by_token[other].append(
                (item_index, other, common, lengths[token] + lengths[other])
            )

    matches, offsets = [], [0]
    for item_index, item_tokens in enumerate(tokens.held):
        for token in item_tokens:
            matches += matches_by_token.get(token, ())
        if len(matches) == offsets[-1]:
            for token in item_tokens:
                record_matches(item_index, token)
        offsets.append(len(matches))

    fields = ["chosen", "token", "common", "letters"]
    item_indices, token_ids, *metrics = pa.array(
        matches, pa.struct(dict.fromkeys(fields, pa.int32()))
    ).flatten()
    field_arrays = [
        items["item"].combine_chunks().take(item_indices),
        tokens.names.take(token_ids),
        *metrics,
    ]
    match_lists = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(field_arrays, fields)
    )
    return pa.table({"item": items["item"], "rivals": match_lists})


def _select_iteratively(graph: TokenGraph) -> DataFrame:
    """Repeatedly select items guaranteed to be in the set and drop their neighbours, alternating two strategies.

    Scanning each island's prefix resolves a chain ``island_items`` at a time, and its few selected items eliminate
    a dense block of any size. Selecting every item with no earlier neighbour resolves all sparse regions in parallel.
    """
    selected = [materialize(_select_from_prefixes(graph))]
    while graph.is_crowded:
        resolved = lookup(
            explode_tokens(graph.items),
            _find_covered_tokens(graph, selected[-1], any_one=True),
            ["token"],
            "left_semi",
        )
        remaining = materialize(graph.items.join(resolved, "order_key", "left_anti"))
        graph = TokenGraph.of(remaining, graph.minimums, graph.island_items)
        select_items = (
            _find_local_minima
            if graph.is_crowded and len(selected) % 2
            else _select_from_prefixes
        )
        selected.append(materialize(select_items(graph)))
    return stack(selected)


def _select_from_prefixes(graph: TokenGraph) -> DataFrame:
    prefixes = graph
    if graph.is_crowded:
        prefixes = graph.uncrowded(
            head_per_key(graph.items, "island", "order_key", graph.island_items)
        )
    return graph.items.join(
        _sweep(prefixes).filter("size(rivals) = 0").select("item.order_key"),
        "order_key",
        "left_semi",
    )


def _find_local_minima(graph: TokenGraph) -> DataFrame:
    first_items = first_item_per_token(graph.items)
    earlier_matches = _join_similar_tokens(
        graph, first_items, first_items, any_one=True, earlier=True
    )
    token_minima = first_items.join(
        earlier_matches, "token", "left_anti"
    ).withColumnRenamed("first", "order_key")
    non_minima = explode_tokens(graph.items).join(
        token_minima, ["order_key", "token"], "left_anti"
    )
    return graph.items.join(non_minima, "order_key", "left_anti")


def _find_covered_tokens(
    graph: TokenGraph, selected: DataFrame, any_one: bool = False
) -> DataFrame:
    """Return each ``token`` equal or similar to a selected item's token, with that item's order key as ``first``."""
    selected_tokens = first_item_per_token(selected)
    return stack(
        [
            selected_tokens,
            _join_similar_tokens(
                graph, first_item_per_token(graph.items), selected_tokens, any_one
            ),
        ]
    )


def _join_similar_tokens(
    graph: TokenGraph,
    probe_side: DataFrame,
    build_side: DataFrame,
    any_one: bool,
    earlier: bool = False,
) -> DataFrame:
    schema = f"{build_side.schema.toDDL()}, common int, letters int"
    return graph.in_tiles(
        probe_side, build_side, partial(_search_tiles, any_one, earlier), schema
    )


def _search_tiles(
    any_one: bool, earlier: bool, tiles: Tiles
) -> Iterator[pa.RecordBatch]:
    """Pair each probe token with the first item of each similar build-side token.

    With ``any_one``, one match per probe is enough. With ``earlier``, only earlier items can match.
    """
    blocks = tiles.blocks
    probe_ids = np.flatnonzero(~tiles.is_held)
    build_ids = np.flatnonzero(tiles.is_held)
    sort_keys = tiles.tile << 32 | (
        pc.rank(tiles.first, tiebreaker="dense").to_numpy().astype(int)
        if earlier
        else 0
    )
    tile_starts = np.searchsorted(sort_keys[build_ids], tiles.tile[probe_ids] << 32)
    counts = (
        np.searchsorted(
            sort_keys[build_ids], sort_keys[probe_ids], "left" if earlier else "right"
        )
        - tile_starts
    )
    starts = blocks.block_starts[probe_ids]
    for src_ids, dst_ids, common in blocks.search(
        probe_ids, starts, starts + counts, any_one
    ):
        total_lengths = (
            blocks.spellings.sizes[src_ids] + blocks.spellings.sizes[dst_ids]
        ).astype(np.int32)
        columns = {
            "token": tiles.tokens.take(src_ids),
            "first": tiles.first.take(dst_ids),
        }
        yield pa.record_batch(
            columns | {"common": common, "letters": total_lengths}
        ).filter(2 * common < total_lengths)


def _with_selected_neighbours(graph: TokenGraph, selected: DataFrame) -> DataFrame:
    """Collect each item's earlier selected neighbours into ``rivals``.

    Selected items are never adjacent, so even a token in a dense block matches only a few of them.
    """
    selected_items = selected.selectExpr("order_key AS first", "item AS chosen")
    covered = lookup(
        _find_covered_tokens(graph, selected), selected_items, ["first"], "inner"
    )
    item_tokens = graph.items.select("item", F.explode("tokens").alias("token"))
    match_expr = (
        "if(first < item.order_key, struct(chosen, token, common, letters), NULL)"
    )
    return (
        lookup(item_tokens, covered, ["token"])
        .groupBy("item")
        .agg(F.expr(f"collect_list({match_expr}) AS rivals"))
    )
