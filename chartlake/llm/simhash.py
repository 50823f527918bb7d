"""Near-duplicate clustering with SimHash (Charikar, STOC 2002), using deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartlake.llm.arrays import blocks
from chartlake.llm.corpus import estimate_num_partitions, select_documents
from chartlake.operators.components import component_roots
from chartlake.operators.groups import stack, top_per_key
from chartlake.operators.joins import lookup, salted_lookup, shuffled
from chartlake.session import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_CHUNK_SIZE = 50_000

# Above this Hamming distance, segments are too short to be selective on a large corpus.
MAX_DISTANCE = 3

# A signature shared by more fingerprints than this is refined before it is joined.
BUCKET_FINGERPRINTS = 256

# Number of Arrow batches of pairs that a task reduces to a spanning forest at once.
FOREST_BATCHES = 100

_BIT_VALUES = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``, the smallest id
    in its component. Fingerprints are deduplicated before the search, so exact duplicates generate no pairs.

    A null or blank text has fingerprint 0 and is matched like any other. Duplicate rows are preserved, and rows
    with the same id are fingerprinted individually. Rows with a null id are dropped, and other columns
    are ignored.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    texts = select_documents(docs, id_col, text_col)
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_compute_fingerprints, shingle_words),
            "doc_id long, fingerprint long",
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    forest = _spanning_forest(find_hamming_pairs(distinct, max_distance))
    roots = component_roots(forest).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    components = lookup(
        with_roots.drop("doc_id"), component_ids, ["root"], "inner"
    ).drop("root")
    return salted_lookup(
        fingerprints, components, ["fingerprint"], "inner", spread_by="doc_id"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in block["text"].cast(pa.binary()).to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_FINGERPRINTS
) -> DataFrame:
    """Find all (``fingerprint``, ``other``) pairs within ``max_distance`` bits among distinct ``fingerprints``.

    When split into ``max_distance // 2 + 1`` segments, such a pair differs by at most one bit in some segment.
    Each segment is indexed with each of its bits in turn as a wildcard, encoded as 0. The variant that masks the
    differing bit then equals the other fingerprint's unmodified segment, so an equi-join of variants with segments
    finds the candidate pair, and the full Hamming distance verifies it.

    When more than ``bucket_size`` fingerprints share a segment, their remaining bits are recursively split and
    expanded into variants the same way. This caps the candidates per variant at ``bucket_size`` without losing pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE} bits, not {max_distance}"
        )
    num_segments, masks, pairs = max_distance // 2 + 1, [0], []
    variants = fingerprints.selectExpr("fingerprint", "0L AS mask", "0L AS wildcards")
    while not pairs or variants.count():
        segments = {mask: _split_free_bits(mask, num_segments) for mask in masks}
        masks = [mask | segment for mask in segments for segment in segments[mask]]
        segmented = _with_segments(variants, segments)
        free_bits = BITS - (masks[0] % 2**BITS).bit_count()
        limit = bucket_size if free_bits >= num_segments else 2**free_bits

        # Collect at most limit + 1 fingerprints per bucket, which is enough to detect an oversized bucket.
        signatures = segmented.filter("wildcards = 0").selectExpr(
            "fingerprint", "mask", "fingerprint & mask AS signature"
        )
        capped = top_per_key(
            signatures,
            ["mask", "signature"],
            [F.col("fingerprint")],
            limit + 1,
            "place",
        )
        buckets = capped.groupBy("mask", "signature").agg(
            F.collect_list("fingerprint").alias("others")
        )
        join_cond = F.expr(
            "mask = its_mask AND (fingerprint ^ wildcards) & mask = others[0] & its_mask"
        )
        joined = _with_wildcards(segmented).join(
            shuffled(buckets.selectExpr("mask AS its_mask", "others")), join_cond
        )

        matches_sql = f"filter(others, other -> bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance})"
        explode_sql = (
            f"explode(if(size(others) > {limit}, array(NULL), {matches_sql})) AS other"
        )
        verified = materialize(joined.selectExpr(*variants.columns, explode_sql))
        pairs.append(
            verified.filter("other IS NOT NULL").select("fingerprint", "other")
        )
        variants = verified.filter("other IS NULL").drop("other")
    return stack(pairs)


def _spanning_forest(pairs: DataFrame) -> DataFrame:
    """Reduce the pairs while preserving connectivity by replacing each task-local component with a star graph.

    Near-duplicates have many redundant edges, so this cuts both the input size and iterations of connected components.
    """

    def build_star_graphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, FOREST_BATCHES):
            nodes, edges = np.unique(
                np.array(pa.concat_batches(chunk).columns), return_inverse=True
            )
            roots = np.arange(len(nodes))
            while (roots[edges[0]] != roots[edges[1]]).any():
                np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pa.record_batch([nodes, nodes[roots]], chunk[0].schema.names)

    num_partitions = estimate_num_partitions(
        pairs.sparkSession, 2 * BITS // 8 * pairs.count()
    )
    return pairs.coalesce(num_partitions).mapInArrow(
        build_star_graphs, "fingerprint long, other long"
    )


def _split_free_bits(mask: int, num_segments: int) -> list[int]:
    """Split the bits not set in ``mask`` into signed masks with equal bit counts."""
    free_bits = [bit for bit in _BIT_VALUES if not mask & bit]
    return [sum(bits) for bits in batched(free_bits, len(free_bits) // num_segments)][
        :num_segments
    ]


def _with_segments(df: DataFrame, segments: Mapping[int, Sequence[int]]) -> DataFrame:
    """Explode each row into one row per ``segment`` listed for its ``mask``, and add that segment to the mask."""
    cases = " ".join(
        f"WHEN {mask}L THEN array({', '.join(f'{seg}L' for seg in segments[mask])})"
        for mask in segments
    )
    exploded = df.withColumn("segment", F.expr(f"explode(CASE mask {cases} END)"))
    return exploded.withColumn("mask", F.expr("mask | segment"))


def _with_wildcards(df: DataFrame) -> DataFrame:
    """Generate one variant with no new wildcard, plus one for each segment bit in which a match may differ.

    A pair can be found from either side, so the first wildcard only needs to cover set bits.
    """
    exploded = df.withColumn(
        "bit",
        F.expr(f"explode(array(0L, {', '.join(f'{bit}L' for bit in _BIT_VALUES)}))"),
    )
    variants = exploded.filter(
        "if(wildcards = 0, fingerprint & segment, segment) & bit = bit"
    )
    return variants.selectExpr("fingerprint", "mask", "wildcards | bit AS wildcards")
