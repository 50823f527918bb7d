"""NumPy and Arrow helpers for vectorized processing of texts concatenated into flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64


def blocks(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int = BLOCK_BYTES,
    together: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows into blocks of about ``target_bytes`` bytes, preserving order.

    ``column`` holds the texts or their sizes. Consecutive rows with the same ``together`` value stay in one block.
    """
    buffered = []
    remaining_bytes = target_bytes
    last_key = None
    for batch in filter(len, batches):
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        byte_offsets = lengths_to_offsets(sizes.to_numpy() + ROW_BYTES)
        splits = np.arange(len(batch))
        if together:
            keys = batch[together].to_numpy()
            splits = np.flatnonzero(run_start_mask(keys))[int(keys[0] == last_key) :]
            last_key = keys[-1]
        start, split_offsets = 0, byte_offsets[splits]
        while (
            split_index := np.searchsorted(
                split_offsets, byte_offsets[start] + remaining_bytes
            )
        ) < len(splits):
            yield pa.concat_batches(
                [*buffered, batch.slice(start, splits[split_index] - start)]
            )
            buffered = []
            remaining_bytes = target_bytes
            start = splits[split_index]
        buffered.append(batch.slice(start))
        remaining_bytes -= byte_offsets[-1] - byte_offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build ``num_lists`` lists of structs. ``parent_indices`` maps each struct to its list and must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions inside the intervals, which must be sorted and disjoint."""
    boundaries = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with a bijective mixing function that uses the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit polynomial hash of each n-gram of ``length`` symbols, computed by doubling the window."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    base = int(mix64(np.array([seed]))[0]) | 1
    hashes = symbols = symbols.astype(np.uint64, copy=False)
    width = 1
    for bit in f"{length:b}"[1:]:
        hashes = hashes[:-width] * pow(base, width, 1 << 64) + hashes[width:]
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + symbols[width:]
            width += 1
    return mix64(hashes)


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``length`` elements fits within one segment."""
    return interval_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])
    )
