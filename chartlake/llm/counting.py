"""Corpus-wide counts in fixed-size tables that are safe to collect and broadcast at any corpus size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.llm import arrays

SLICE_BUCKETS = 1024
SLICE_SCHEMA = "name string, slice long, counts binary"

# (table name, bucket indices, increments)
BucketUpdate = tuple[str, np.ndarray, np.ndarray | int]


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit hash to its index in a table of ``2**bits`` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)


def count_buckets(
    texts_df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[BucketUpdate]],
    bits: int,
    block: int = arrays.BLOCK_BYTES,
) -> dict[str, np.ndarray]:
    """Apply ``count_fn`` to each block of ``texts_df`` and sum the updates into ``2**bits`` buckets per table name.

    Each task aggregates into local tables, whose slices are then summed across the cluster. The caller must bound
    the number of names. Looking up a name that was never counted returns zeros.
    """

    def create_tables() -> dict[str, np.ndarray]:
        return defaultdict(lambda: np.zeros(1 << bits, np.int64))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = create_tables()
        for batch in arrays.blocks(batches, "text", block):
            for name, buckets, increments in count_fn(batch):
                np.add.at(tables[name], buckets, increments)
        return _serialize_slices(tables)

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        tables = create_tables()
        for batch in batches:
            for name, index, counts in zip(*batch.to_pydict().values()):
                tables[name].reshape(-1, SLICE_BUCKETS)[index] += np.frombuffer(
                    counts, np.int64
                )
        return tables

    partial_sums_df = texts_df.mapInArrow(count_partition, SLICE_SCHEMA).repartition(
        "name", "slice"
    )
    return sum_slices(
        partial_sums_df.mapInArrow(
            lambda batches: _serialize_slices(sum_slices(batches)), SLICE_SCHEMA
        )
        .toArrow()
        .to_batches()
    )


def _serialize_slices(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for name, table in tables.items():
        slices = table.reshape(-1, SLICE_BUCKETS)
        nonzero = np.flatnonzero(slices.any(axis=1))
        counts = pa.array([slices[index].tobytes() for index in nonzero], pa.binary())
        yield pa.record_batch(
            {"name": pa.repeat(name, len(nonzero)), "slice": nonzero, "counts": counts}
        )
