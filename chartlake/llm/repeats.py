"""Find windows that duplicate earlier ones in a corpus, searching one bounded-size block at a time.

A search such as a suffix array needs identical windows co-located in one block. Spark does this in passes:

1. Each window is represented by its anchor, the n-gram in it with the lowest hash (a minimizer; Schleimer,
   Wilkerson and Aiken, "Winnowing", SIGMOD 2003). Identical windows have identical anchors and adjacent windows
   usually share one, so only a few records per window length are shuffled, and no text.
2. A window whose anchor occurs nowhere else is unique. The others are routed, as passages, to a shard keyed by
   their anchor's first occurrence. A duplicate text thus stays contiguous and is co-located with its original.
3. The search runs on blocks of whole shards and compares the actual text, so hash collisions are harmless.
4. An anchor with too many occurrences is a hot key (flagged ``crowded``) and is split across several shards. Matches
   within a shard are true duplicates, but each shard's first occurrences remain unresolved. They go to the next
   pass, which uses the whole window as the anchor. This separates windows that only share a frequent phrase, and
   shrinks a group of true duplicates by a factor of up to ``SHARD_OCCURRENCES`` per pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import arrays
from chartlake.llm.corpus import total_text_bytes, estimate_num_partitions
from chartlake.llm.units import Bytes, Words
from chartlake.operators.joins import shuffled
from chartlake.session import materialize

# An anchor is a hot key above these occurrence counts: globally, or within a task's buffered anchors, respectively.
SHARD_OCCURRENCES = 128
LOCAL_OCCURRENCES = 16

# Each shard collects the duplicates of a text segment that spans this many window lengths.
SHARD_WINDOWS = 20

# Number of anchors a task sorts at once, and number of windows it hashes at once.
BUCKET_ANCHORS = 500_000
HASH_CHUNK_WINDOWS = 1 << 15

# A run of consecutive windows with the same anchor; ``twice`` means the anchor may recur within the run.
ANCHOR_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("windows", "i4"),
        ("twice", "?"),
        ("crowded", "?"),
    ]
)
LOW_32_MASK = (1 << 32) - 1

Units = Bytes | Words


@dataclass(frozen=True)
class RepeatSearch:
    """Window settings and callbacks for finding duplicate windows in a block and removing them from a text.

    ``split`` tokenizes texts into units; ``window`` and ``anchor`` are lengths in those units. ``find`` takes
    passages in corpus order with their document ids, and returns a mask of the positions where a duplicate window
    starts. ``cut`` returns the texts with the given unit ranges removed.
    """

    window: int
    anchor: int
    within_document: bool
    block_bytes: int
    split: Callable[[pa.Array], Units]
    find: Callable[[Units, np.ndarray], np.ndarray]
    cut: Callable[[Units, np.ndarray, np.ndarray], pa.Array]
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(f"a window must have at least one unit, not {self.window}")


def remove_repeats(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Remove duplicate windows, returning each ``doc_id``'s ``units`` count, merged ``spans`` and ``kept`` bytes.

    Rows with the same id are deduplicated, keeping the lexicographically greatest text.
    """
    contents = texts.groupBy("doc_id").agg(
        F.max(F.col("text").cast("binary")).alias("content")
    )
    pending = contents.selectExpr(
        "doc_id",
        "array(struct(0 AS start, content)) AS passages",
        "length(content) AS size",
    )
    num_bytes = total_text_bytes(texts, "text")
    num_anchors = 4 * num_bytes // (search.window - search.anchor + 4)
    matches, pass_search = [], search
    while not matches or num_bytes:
        result = materialize(
            _search_pass(pending, pass_search, num_bytes, num_anchors),
            release_shuffles=True,
        )
        matches.append(result.filter("content IS NULL"))
        unresolved = result.filter("content IS NOT NULL")
        num_bytes = num_anchors = total_text_bytes(unresolved, "content")
        passages = F.sort_array(F.collect_list(F.struct("start", "content")))
        pending = unresolved.groupBy("doc_id").agg(
            passages.alias("passages"), F.sum(F.length("content")).alias("size")
        )
        pass_search = replace(search, anchor=search.window, seed=len(matches))

    runs = F.sort_array(F.collect_list(F.struct("start", "windows")))
    duplicates = (
        reduce(DataFrame.union, matches).groupBy("doc_id").agg(runs.alias("runs"))
    )
    schema = "doc_id long, units long, spans array<struct<start: long, end: long>>, kept binary"
    return contents.join(shuffled(duplicates), "doc_id", "left").mapInArrow(
        partial(_remove_repeated_spans, search), schema
    )


def _search_pass(
    pending: DataFrame, search: RepeatSearch, num_bytes: int, num_anchors: int
) -> DataFrame:
    """Run one pass and return window runs; ``content`` is null for duplicates and set for unresolved runs."""
    num_partitions = estimate_num_partitions(pending.sparkSession, num_bytes)
    buckets = max(8 * num_partitions, num_anchors // BUCKET_ANCHORS)
    # Sort so that a retried task flags the same anchors as hot keys.
    packed = pending.sortWithinPartitions("doc_id").mapInArrow(
        partial(_pack_anchors, search, buckets), "bucket long, anchors binary"
    )
    routes = (
        packed.repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _assign_shards(search, bucket),
            "doc_id long, start int, windows int, shard long, crowded boolean",
        )
    )
    sorted_routes = F.sort_array(
        F.collect_list(F.struct("start", "windows", "shard", "crowded"))
    )
    routes_by_doc = (
        routes.repartition("doc_id")
        .groupBy("doc_id")
        .agg(sorted_routes.alias("routes"))
    )
    passages = pending.join(shuffled(routes_by_doc), "doc_id").mapInArrow(
        partial(_extract_passages, search),
        "shard long, doc_id long, start int, crowded boolean, content binary",
    )
    shards = passages.repartition(num_partitions, "shard").sortWithinPartitions("shard")
    return shards.mapInArrow(
        partial(_search_blocks, search),
        "doc_id long, start int, windows int, content binary",
    )


def _pack_anchors(
    search: RepeatSearch, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a task's anchors and serialize them as one binary value per bucket instead of one row per anchor."""

    def serialize(chunks: list[np.ndarray]) -> pa.RecordBatch:
        anchors = _salt_hot_keys(search, np.concatenate(chunks))
        bucket = (anchors["key"] % buckets).astype(np.int64)
        order = np.argsort(bucket)
        bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket[order]))
        offsets = np.append(bucket_starts, len(order)) * ANCHOR_DTYPE.itemsize
        values = arrays.to_binary_array(anchors.take(order).view(np.uint8), offsets)
        return pa.record_batch(
            {"bucket": bucket[order[bucket_starts]], "anchors": values}
        )

    buffer = []
    for block in arrays.blocks(batches, "size", arrays.BLOCK_BYTES // 4):
        buffer.append(_compute_anchors(search, block))
        if sum(map(len, buffer)) >= BUCKET_ANCHORS:
            yield serialize(buffer)
            buffer = []
    if buffer:
        yield serialize(buffer)


def _compute_anchors(search: RepeatSearch, block: pa.RecordBatch) -> np.ndarray:
    rows, passage_starts, units = _split_passages(search, block)
    unit_hashes = units.hashes()
    is_window_start = arrays.window_start_mask(units.offsets, search.window)
    if not is_window_start.any():
        return np.empty(0, ANCHOR_DTYPE)

    is_run_start = arrays.run_start_mask(is_window_start)
    is_run_start[units.offsets[units.offsets < len(is_window_start)]] = True
    keys = []
    num_windows = len(unit_hashes) - search.window + 1
    for low in range(0, num_windows, HASH_CHUNK_WINDOWS):
        high = min(low + HASH_CHUNK_WINDOWS, num_windows)
        ngrams = arrays.ngram_hashes(
            unit_hashes[low : high + search.window - 1], search.anchor, search.seed
        )
        indexed_hashes = ngrams << 32 | np.arange(len(ngrams), dtype=np.uint64)
        minimizers = arrays.sliding_minimum(
            indexed_hashes, search.window - search.anchor + 1
        )
        is_run_start[low:high] |= arrays.run_start_mask(minimizers)
        keys.append(ngrams[minimizers[is_run_start[low:high]] & LOW_32_MASK])
    run_starts = np.flatnonzero(is_run_start[:num_windows])
    valid = is_window_start[run_starts]
    run_starts, windows, keys = (
        run_starts[valid],
        np.diff(run_starts, append=num_windows)[valid],
        np.concatenate(keys)[valid],
    )

    passage_idx = np.searchsorted(units.offsets, run_starts, "right") - 1
    starts = run_starts - units.offsets[passage_idx] + passage_starts[passage_idx]
    group_starts = np.flatnonzero(
        arrays.run_start_mask(
            keys, passage_idx, starts // (SHARD_WINDOWS * search.window)
        )
    )
    anchors = np.zeros(len(group_starts), ANCHOR_DTYPE)
    anchors["key"], anchors["start"] = keys[group_starts], starts[group_starts]
    anchors["doc_id"] = block["doc_id"].to_numpy()[rows[passage_idx[group_starts]]]
    anchors["windows"] = np.add.reduceat(windows, group_starts)
    anchors["twice"] = np.diff(group_starts, append=len(keys)) > 1
    return anchors


def _split_passages(
    search: RepeatSearch, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, Units]:
    """Return each passage's row index and start offset in its document, plus the tokenized passages."""
    passages = block["passages"].flatten()
    rows = pc.list_parent_indices(block["passages"]).to_numpy()
    return (
        rows,
        passages.field("start").to_numpy(),
        search.split(passages.field("content")),
    )


def _rank_occurrences(
    search: RepeatSearch, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted anchors and, for each, its key's first index, its rank, and its key's occurrence count.

    An occurrence is a run of windows, or a whole document when duplicates within a document are ignored.
    """
    anchors = anchors.take(np.lexsort((anchors["doc_id"], anchors["key"])))
    group_starts = np.flatnonzero(arrays.run_start_mask(anchors["key"]))
    sizes = np.diff(group_starts, append=len(anchors))
    first = np.repeat(group_starts, sizes)
    last = np.repeat(group_starts + sizes - 1, sizes)
    ordinal = (
        np.arange(len(anchors))
        if search.within_document
        else np.cumsum(arrays.run_start_mask(anchors["doc_id"]))
    )
    return anchors, first, ordinal - ordinal[first], ordinal[last] - ordinal[first] + 1


def _salt_hot_keys(search: RepeatSearch, anchors: np.ndarray) -> np.ndarray:
    """Salt hot keys to avoid bucket skew. The first occurrence stays unsalted to flag the original key as hot."""
    anchors, first, rank, counts = _rank_occurrences(search, anchors)
    anchors["crowded"] = counts > LOCAL_OCCURRENCES
    salted = np.flatnonzero(anchors["crowded"] & (rank > 0))
    anchors["key"][salted] ^= _position_hash(search, anchors.take(first[salted]))
    return anchors


def _position_hash(search: RepeatSearch, anchors: np.ndarray) -> np.ndarray:
    segment_idx = anchors["start"] // (SHARD_WINDOWS * search.window)
    return arrays.mix64(arrays.mix64(anchors["doc_id"]) + segment_idx.astype(np.uint64))


def _assign_shards(search: RepeatSearch, bucket: pa.Table) -> pa.Table:
    """Assign a shard to each run of windows whose anchor is not unique."""
    data, _ = arrays.flatten_to_bytes(bucket["anchors"].combine_chunks())
    anchors, first, rank, counts = _rank_occurrences(search, data.view(ANCHOR_DTYPE))
    is_hot = (counts > SHARD_OCCURRENCES) | (
        np.bincount(first, anchors["crowded"])[first] > 0
    )
    candidates = np.flatnonzero(
        is_hot | (counts > 1) | (anchors["twice"] & search.within_document)
    )
    shard = (
        _position_hash(search, anchors.take(first[candidates])).view(np.int64)
        + rank[candidates] // SHARD_OCCURRENCES
    )
    runs = {name: anchors[name][candidates] for name in ("doc_id", "start", "windows")}
    return pa.table(runs | {"shard": shard, "crowded": is_hot[candidates]})


def _extract_passages(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text of the routed windows, merging adjacent runs for the same shard into one passage.

    The windows of a periodic text may alternate between shards. To avoid shuffling each separately, runs whose
    texts overlap are merged, including the windows between them. Those windows are then searched twice, which is
    safe unless one could match itself or remain unresolved.
    """
    for block in arrays.blocks(batches, "size"):
        passage_rows, passage_starts, units = _split_passages(search, block)
        rows = pc.list_parent_indices(block["routes"]).to_numpy()
        starts, windows, shard, is_hot = map(
            np.asarray, block["routes"].flatten().flatten()
        )
        passage_idx = (
            np.searchsorted(
                passage_rows << 32 | passage_starts, rows << 32 | starts, "right"
            )
            - 1
        )
        run_starts = units.offsets[passage_idx] + starts - passage_starts[passage_idx]
        order = np.lexsort((is_hot, shard, passage_idx))
        run_ends = run_starts + windows
        merge_limits = run_ends + np.where(
            is_hot | search.within_document, 0, search.window - 1
        )
        is_group_start = arrays.run_start_mask(
            passage_idx[order], shard[order], is_hot[order]
        )
        is_group_start[1:] |= run_starts[order[1:]] > merge_limits[order[:-1]]
        first_runs = order[is_group_start]
        last_runs = order[np.roll(is_group_start, -1)]
        yield pa.record_batch(
            {
                "shard": shard[first_runs],
                "doc_id": block["doc_id"].take(rows[first_runs]),
                "start": starts[first_runs],
                "crowded": is_hot[first_runs],
                "content": units.excerpts(
                    run_starts[first_runs], run_ends[last_runs] + search.window - 1
                ),
            }
        )


def _search_blocks(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for unsorted in arrays.blocks(
        batches, "content", search.block_bytes, together="shard"
    ):
        block = unsorted.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        units = search.split(block["content"])
        is_duplicate = search.find(units, block["doc_id"].to_numpy())
        starts, ends = arrays.find_true_runs(is_duplicate, units.offsets)
        yield _window_runs(
            block, units, starts, ends, pa.nulls(len(starts), pa.binary())
        )

        is_hot = np.repeat(np.asarray(block["crowded"]), np.diff(units.offsets))
        is_unresolved = (
            is_hot
            & ~is_duplicate
            & arrays.window_start_mask(units.offsets, search.window)
        )
        starts, ends = arrays.find_true_runs(is_unresolved, units.offsets)
        yield _window_runs(
            block, units, starts, ends, units.excerpts(starts, ends + search.window - 1)
        )


def _window_runs(
    block: pa.RecordBatch,
    units: Units,
    starts: np.ndarray,
    ends: np.ndarray,
    content: pa.Array,
) -> pa.RecordBatch:
    rows = np.searchsorted(units.offsets, starts, "right") - 1
    doc_offsets = starts - units.offsets[rows] + block["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(rows),
            "start": doc_offsets.astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
            "content": content,
        }
    )


def _remove_repeated_spans(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.blocks(batches, "content"):
        units = search.split(block["content"])
        starts, windows = map(np.asarray, block["runs"].flatten().flatten())
        packed_starts = pc.list_parent_indices(block["runs"]).to_numpy() << 32 | starts
        starts, ends = arrays.merge_intervals(
            packed_starts, packed_starts + windows + search.window - 1
        )
        rows = starts >> 32
        starts = starts & LOW_32_MASK
        ends = ends & LOW_32_MASK
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "units": np.diff(units.offsets),
                "spans": arrays.to_struct_lists(
                    rows, len(block), start=starts, end=ends
                ),
                "kept": search.cut(
                    units, units.offsets[rows] + starts, units.offsets[rows] + ends
                ),
            }
        )
