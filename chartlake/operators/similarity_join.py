"""Exact similarity self-join of texts within blocks.

Similarity is twice the length of the longest common subsequence (LCS) divided by the sum of the text lengths.
Small blocks are compared pairwise, which takes a bounded number of comparisons per text.

A large block is split by text length into *cells*, and its large cells are indexed by segment
(Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011): a text that allows ``d`` insertions and deletions is
split into ``d + 1`` segments, one of which must appear unchanged in any similar text, at one of a few positions.
This spreads a skewed block over many join keys without missing any pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.similarity import lcs_length_column, letter_bitmask
from chartlake.operators.groups import find_hot_keys
from chartlake.operators.joins import lookup, shuffled
from chartlake.operators.text_blocks import TOLERANCE, TextBlocks
from chartlake.session import materialize, repartition_for_compute

MAX_BLOCK_TEXTS = 1000
CELL_TEXTS = 256

_CELL_KEY = ("block", "size", "segments")

_MIN_COMMON_CHARS = f"int(ceil(minimum * (size + other_size) / 2 - {TOLERANCE}))"
_SEGMENTS = f"int(2 * (1 - minimum) * length(text) + {TOLERANCE}) + 1"
_SEGMENT_START = "int(segment * size div segments)"
_SEGMENT_SIZE = f"int((segment + 1) * size div segments) - {_SEGMENT_START}"


def tolerates_edits(text: str, threshold: str) -> Column:
    """Return whether a different text can reach the similarity ``threshold``; if not, only exact matches qualify."""
    return F.expr(f"(1 - {threshold}) * (2 * length({text}) + 1) + {TOLERANCE} >= 1")


def similar_texts(
    df: DataFrame,
    max_block_size: int = MAX_BLOCK_TEXTS,
    max_cell_size: int = CELL_TEXTS,
) -> DataFrame:
    """Return each pair of distinct texts that share a block and meet its similarity threshold, exactly once.

    ``df`` has the columns ``block``, ``text`` and ``minimum`` (the block's similarity threshold).
    Any other column must be constant within a block. The result adds ``other`` (the second text) and
    ``common`` (the pair's LCS length).
    """
    deduplicated = materialize(df.filter(tolerates_edits("text", "minimum")).distinct())
    hot_blocks = find_hot_keys(deduplicated, ["block"], max_block_size)
    if hot_blocks is None:
        return similar_texts_in_small_blocks(deduplicated)
    small, large = (
        lookup(deduplicated, hot_blocks, ["block"], how)
        for how in ("left_anti", "left_semi")
    )
    return similar_texts_in_small_blocks(small).unionByName(
        _match_large_blocks(large, max_cell_size)
    )


def similar_texts_in_small_blocks(
    df: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Compute :func:`similar_texts` in a single shuffle. The caller must ensure no block exceeds ``MAX_BLOCK_TEXTS``.

    ``estimated_rows`` is the approximate number of texts, if known.
    """
    block_attrs = df.drop("text")
    blocks = (
        repartition_for_compute(
            df.filter(tolerates_edits("text", "minimum")), "block", size=estimated_rows
        )
        .groupBy(*block_attrs.columns)
        .agg(F.collect_set("text").alias("texts"))
        .filter("size(texts) > 1")
    )
    return blocks.mapInArrow(
        _compare_blocks,
        f"{block_attrs.schema.toDDL()}, text string, other string, common int",
    )


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["texts"].flatten()
        row_idx = pc.list_parent_indices(batch["texts"]).to_numpy()
        blocks = TextBlocks(
            texts.to_numpy(zero_copy_only=False),
            np.bincount(row_idx),
            batch["minimum"].to_numpy(),
        )
        for left_idx, right_idx, lcs_lengths in blocks.pairs(
            among=np.ones(len(texts), bool)
        ):
            attrs = batch.drop_columns("texts").take(row_idx[left_idx])
            pair_columns = [texts.take(left_idx), texts.take(right_idx), lcs_lengths]
            yield pa.record_batch(
                [*attrs.columns, *pair_columns],
                [*attrs.column_names, "text", "other", "common"],
            )


def _match_large_blocks(df: DataFrame, max_cell_size: int) -> DataFrame:
    """Match each text against the cells of equal or slightly greater text length.

    Probing the segment index generates about ``(segments / 2) ** 2`` rows, so smaller cells are joined directly.
    """
    features = {
        "size": F.length("text"),
        "segments": F.expr(_SEGMENTS),
        "bits": letter_bitmask("text"),
    }
    enriched = materialize(df.withColumns(features))
    is_large = F.expr(
        f"count(*) > greatest({max_cell_size}, pow(segments / 2, 2)) AS is_large"
    )
    cells = materialize(enriched.groupBy(*_CELL_KEY).agg(is_large))

    members = lookup(enriched, cells, _CELL_KEY, "inner")
    probe_texts = enriched.selectExpr(
        "block", "minimum", "text AS other", "size AS other_size", "bits AS other_bits"
    )
    probes = lookup(probe_texts, cells, ["block"], "inner").filter(
        f"other_size BETWEEN {_MIN_COMMON_CHARS} AND size"
    )
    direct_pairs = lookup(
        probes.filter("NOT is_large").drop("minimum"),
        members,
        [*_CELL_KEY, "is_large"],
        "inner",
    )
    indexed_pairs = _join_on_segments(
        members.filter("is_large"), probes.filter("is_large")
    )

    candidates = _filter_candidate_pairs(
        direct_pairs.unionByName(indexed_pairs)
    ).select(*df.columns, "size", "other", "other_size")
    scored = materialize(
        candidates.distinct().withColumn("common", lcs_length_column("text", "other"))
    )
    return scored.filter(f"common >= {_MIN_COMMON_CHARS}").select(
        *df.columns, "other", "common"
    )


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Prune pairs by letter bitmask and edit distance, keeping one ordering of each pair (longer text first)."""
    return pairs.filter(
        f"""bit_count(bits & ~other_bits) <= size - {_MIN_COMMON_CHARS}
            AND bit_count(other_bits & ~bits) <= other_size - {_MIN_COMMON_CHARS}
            AND (size > other_size OR size = other_size AND text > other)
            AND levenshtein(text, other, size + other_size - 2 * {_MIN_COMMON_CHARS}) >= 0"""
    )


def _join_on_segments(index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Join indexed texts to texts of equal or shorter length that contain one of their segments at a valid offset.

    ``probe_df`` has one row per text and probed cell. At least one unchanged segment is preceded by exactly
    as many edits as its index, so each combination of deletion and insertion counts determines one
    segment and one offset to check.
    """
    segments = index_df.withColumn(
        "segment", F.expr("explode(sequence(0, segments - 1))")
    ).select(
        *index_df.columns,
        F.expr(
            f"xxhash64(size, segment, substr(text, {_SEGMENT_START} + 1, {_SEGMENT_SIZE})) AS signature"
        ),
    )
    substr_sql = (
        f"substr(other, {_SEGMENT_START} + 1 - deleted + inserted, {_SEGMENT_SIZE})"
    )
    probes = (
        probe_df.withColumn(
            "deleted", F.expr(f"explode(sequence(0, size - {_MIN_COMMON_CHARS}))")
        )
        .withColumn(
            "inserted",
            F.expr(f"explode(sequence(0, other_size - {_MIN_COMMON_CHARS}))"),
        )
        .withColumn("segment", F.expr("deleted + inserted"))
        .selectExpr(
            "block",
            "other",
            "other_size",
            "other_bits",
            f"xxhash64(size, segment, {substr_sql}) AS signature",
        )
    )
    join_key = ["signature", "block"]
    return (
        repartition_for_compute(segments, *join_key)
        .join(shuffled(repartition_for_compute(probes, *join_key)), join_key)
        .drop("signature")
    )
