"""An implicit graph whose edge list is never materialized.

Each item has a few *tokens*, and two items are adjacent if they share a token or have two *similar* tokens.
A million duplicates or near-duplicate names therefore take a million rows rather than half a trillion edges.
Each item also belongs to an *island*. No edge crosses islands, so small islands can be processed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.groups import GroupSizes, find_hot_keys, group_sizes
from chartlake.operators.joins import lookup, shuffled
from chartlake.operators.similarity_join import tolerates_edits
from chartlake.operators.text_blocks import TOLERANCE, TextBlocks
from chartlake.session import materialize, repartition_for_compute

ISLAND_ITEMS = 5_000
BATCH_ITEMS = 2_000

_TILE_KEY = ("block", "row", "column")


@dataclass(frozen=True)
class TokenGraph:
    """A graph of ``items``, each with a unique ``order_key``, an ``island``, non-empty ``tokens`` and any other columns.

    A token's *text* is the part after its last tab, and the prefix is its *block*. Two tokens in a block are similar
    if their texts meet the threshold in ``minimums`` for the block's first character; without an entry, only exact
    matches count. An island with more than ``island_items`` items is oversized and never processed in a single task.
    """

    items: DataFrame
    minimums: Mapping[str, float]
    islands: GroupSizes
    island_items: int = ISLAND_ITEMS

    @classmethod
    def of(
        cls,
        items: DataFrame,
        thresholds: Mapping[str, float],
        max_island_size: int = ISLAND_ITEMS,
    ) -> TokenGraph:
        """Build the graph and compute its island size statistics."""
        return cls(items, thresholds, group_sizes(items, ["island"]), max_island_size)

    @property
    def is_crowded(self) -> bool:
        return self.islands.largest > self.island_items

    def uncrowded(self, items: DataFrame) -> TokenGraph:
        """Return the subgraph for ``items``. The caller must ensure it has no oversized islands."""
        return replace(
            self, items=items, islands=self.islands._replace(largest=self.island_items)
        )

    def split(self) -> tuple[TokenGraph, TokenGraph]:
        """Split into subgraphs of small and oversized islands, materializing the latter. Requires ``is_crowded``."""
        hot_islands = find_hot_keys(self.items, ["island"], self.island_items)
        small, large = (
            lookup(self.items, hot_islands, ["island"], how)
            for how in ("left_anti", "left_semi")
        )
        return self.uncrowded(small), replace(self, items=materialize(large))

    def in_batches(
        self, transform: Callable[[pa.Table, BatchTokens], pa.Table], schema: StructType
    ) -> DataFrame:
        """Apply ``transform`` to each batch of complete islands, passing its sorted items and their tokens."""
        if self.is_crowded:
            raise ValueError("crowded islands must be split off first")
        thresholds = dict(self.minimums)

        def process_batch(batch: pa.Table) -> pa.Table:
            items = batch.sort_by("order_key")
            return transform(
                items.drop_columns(["tokens", "batch"]),
                BatchTokens(items["tokens"], thresholds),
            )

        batch = F.pmod(
            F.xxhash64("island"), F.lit(self.islands.rows // BATCH_ITEMS + 1)
        )
        batches = repartition_for_compute(
            self.items.withColumn("batch", batch).drop("island"),
            "batch",
            size=self.islands.rows,
        )
        return batches.groupBy("batch").applyInArrow(process_batch, schema)

    def in_tiles(
        self,
        probes: DataFrame,
        targets: DataFrame,
        compare: Callable[[Tiles], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Compare all ``probes`` with all ``targets`` in the same block; both come from :func:`first_item_per_token`.

        Each side of a block is hashed into buckets of about ``island_items`` texts, and ``compare`` receives every
        pair of buckets (a *tile*) once, which bounds task memory regardless of block size.
        """
        sides = [with_token_parts(side, self.minimums) for side in (probes, targets)]
        sides = [side.filter(tolerates_edits("text", "minimum")) for side in sides]
        num_buckets = F.ceil(F.count("*") / self.island_items)
        rows, columns = (
            side.groupBy("block").agg(num_buckets.alias(name))
            for side, name in zip(sides, _TILE_KEY[1:])
        )
        grids = materialize(rows.join(columns, "block"))

        def build_tiles(
            side: DataFrame, axis: str, other_axis: str, name: str
        ) -> DataFrame:
            bucketed = lookup(side, grids, ["block"], "inner").withColumn(
                axis, F.pmod(F.xxhash64("text"), axis)
            )
            texts = F.sort_array(F.collect_list(F.struct("first", "text")))
            grouped = bucketed.groupBy(*_TILE_KEY, "minimum").agg(texts.alias(name))
            return repartition_for_compute(
                grouped.withColumn(
                    other_axis, F.expr(f"explode(sequence(0L, {other_axis} - 1))")
                ),
                *_TILE_KEY,
            )

        left = build_tiles(sides[0], "row", "column", "probing")
        right = build_tiles(sides[1], "column", "row", "held")
        tiles = left.join(shuffled(right.drop("minimum")), list(_TILE_KEY))
        return tiles.mapInArrow(
            lambda batches: (out for batch in batches for out in compare(Tiles(batch))),
            schema,
        )


class Tiles:
    """A batch of tiles as text ``blocks``: each tile's targets (``held``), then its probes, both sorted by ``first``."""

    def __init__(self, batch: pa.RecordBatch):
        sides = [batch["held"], batch["probing"]]
        tile_ids = np.concatenate([pc.list_parent_indices(side) for side in sides])
        order = np.argsort(tile_ids, kind="stable")
        self.tile = tile_ids[order]
        self.is_held = order < len(sides[0].flatten())
        self.first, texts = (
            pa.concat_arrays([side.flatten() for side in sides]).take(order).flatten()
        )
        self.tokens = pc.binary_join_element_wise(
            batch["block"].take(self.tile), texts, ""
        )
        self.blocks = TextBlocks(
            texts.to_numpy(zero_copy_only=False),
            np.bincount(tile_ids),
            batch["minimum"].to_numpy(),
        )


class BatchTokens:
    """A batch's dictionary-encoded tokens. Fuzzy-match candidates get the lowest IDs, which index into ``blocks``."""

    def __init__(self, tokens: pa.ChunkedArray, thresholds: Mapping[str, float]):
        token_lists = tokens.combine_chunks()
        encoded = token_lists.flatten().dictionary_encode()
        blocks, texts = pc.extract_regex(
            encoded.dictionary, r"(?s)(?P<block>.*\t|)(?P<text>.*)"
        ).flatten()
        prefix_idx = pc.index_in(
            pc.utf8_slice_codeunits(blocks, 0, 1),
            pa.array(list(thresholds), blocks.type),
        )
        threshold = np.append(list(thresholds.values()), 1)[prefix_idx.fill_null(-1)]
        block_ids = blocks.dictionary_encode().indices.to_numpy()
        is_fuzzy = (1 - threshold) * (
            2 * pc.utf8_length(texts).to_numpy() + 1
        ) + TOLERANCE >= 1
        is_fuzzy &= np.bincount(block_ids, is_fuzzy)[block_ids] > 1

        order = np.lexsort((block_ids, ~is_fuzzy))
        fuzzy_idx = order[: is_fuzzy.sum()]
        _, starts, sizes = np.unique(
            block_ids[fuzzy_idx], return_index=True, return_counts=True
        )
        token_ids = np.argsort(order)[encoded.indices].tolist()
        self.names = encoded.dictionary.take(order)
        self.held = [
            token_ids[start:end]
            for start, end in pairwise(token_lists.offsets.to_numpy().tolist())
        ]
        self.blocks = TextBlocks(
            texts.take(fuzzy_idx).to_numpy(zero_copy_only=False),
            sizes,
            threshold[fuzzy_idx[starts]],
        )


def with_token_parts(df: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Add the ``text``, ``block`` and ``minimum`` (similarity threshold) columns derived from ``token``."""
    when_clauses = "".join(
        f" WHEN '{prefix}' THEN {threshold!r}D"
        for prefix, threshold in thresholds.items()
    )
    threshold = F.expr(
        f"CASE left(token, 1){when_clauses} END" if when_clauses else "double(NULL)"
    )
    parsed = df.withColumns(
        {"text": F.substring_index("token", "\t", -1), "minimum": threshold}
    )
    return parsed.withColumn(
        "block", F.expr("left(token, length(token) - length(text))")
    )


def explode_tokens(items: DataFrame) -> DataFrame:
    """Explode each item's ``tokens`` into rows of ``order_key`` and ``token``."""
    return items.select("order_key", F.explode("tokens").alias("token"))


def first_item_per_token(items: DataFrame) -> DataFrame:
    """Return each ``token`` with its lowest ``order_key`` as ``first``. The result is materialized."""
    return materialize(
        explode_tokens(items).groupBy("token").agg(F.min("order_key").alias("first"))
    )
