"""Shared streaming utilities: a file source, checkpointed execution, and state stored in lake tables.

The jobs must not drop late data, so a watermark could never evict their state. State is therefore stored
in lake tables rather than Spark's state store, which makes it queryable and keeps it out of executor
memory. Each table records its last committed micro-batch, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartlake.sources.lake import METADATA, Lake
from chartlake.sources.store import StoredTable

COMPACT_AFTER = 16

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def consume_files(
    lake: Lake,
    stream_name: str,
    inbox: str,
    schema: str,
    process_batch: Callable[[DataFrame, int], None],
    files_per_batch: int | None = None,
) -> None:
    """Pass each Parquet file in ``inbox`` to ``process_batch`` once, oldest first, and block until all are processed.

    Progress is checkpointed under ``stream_name``, so the next call resumes where this one finished or was interrupted.
    """
    reader = lake.spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(inbox)
        .writeStream.foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=lake.path(METADATA, "streams", stream_name)
    ).awaitTermination()


@dataclass(frozen=True)
class RunningSummary:
    """A stored incremental aggregate whose update cost scales with the micro-batch rather than the table.

    Each batch appends a partial aggregate, and ``merge`` combines the partials on read. Every
    ``compact_after`` batches, they are also compacted in storage.
    """

    table: StoredTable
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = COMPACT_AFTER

    def add(self, partial_df: DataFrame, batch_id: int) -> None:
        if self.table.holds_batch(batch_id):
            return
        if len(self.table.folders()) < self.compact_after:
            self.table.append(partial_df, batch_id)
        else:
            self.table.replace(
                self.merge(partial_df.unionByName(self.table.read())), batch_id
            )

    def read(self) -> DataFrame:
        return self.merge(self.table.read(self.schema))
