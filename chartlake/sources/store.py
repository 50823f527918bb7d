"""Versioned Parquet tables with atomic writes."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence, Set

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.functions.text import quoted
from chartlake.session import PARQUET_CODEC, metadata_frame
from chartlake.sources.files import Document, Folder, Journal

MAX_BUCKETS = 4096
SERIALS_PER_BUCKET = 10_000_000

_BUCKET_COLUMN = "key_bucket"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer modified the data that a write depends on."""


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return metadata_frame(spark, [], schema).limit(0)


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align ``rows`` to ``schema`` by column name: cast types, fill missing columns with null and drop extras."""
    if rows.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return rows
    source_cols = {name.lower(): F.col(quoted(name)) for name in rows.columns}
    return rows.select(
        *(
            source_cols.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


class StoredTable:
    """A versioned table in one folder. Each write creates a subfolder, then commits the list of active subfolders.

    A failed job therefore leaves the previous version intact, and a table can be overwritten by a
    query that reads from it. This class never deletes old subfolders; see :meth:`unused_folders`.

    Writes use optimistic concurrency. Concurrent appends all succeed; a keyed write whose buckets changed while
    it ran raises :class:`WriteConflictError` and commits nothing.

    ``bucket`` is a low-cardinality SQL expression over the table's key. Data is partitioned by its value, so
    a keyed write reads and rewrites only the buckets of the incoming keys. Later writers inherit the expression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        bucket: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._first_bucket = bucket
        self._versions = Journal(spark, f"{path}/_versions")

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def folders(self) -> list[str]:
        """Return the subfolder paths of the current version."""
        version = self._versions.latest()
        return [f"{self.path}/{name}" for name in version["folders"]] if version else []

    def unused_folders(self) -> list[str]:
        """Return subfolders of superseded versions and uncommitted writes, for a retention policy to expire."""
        paths = (
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name.startswith("rows-")
        )
        return sorted(
            set(paths)
            - {folder.partition(f"/{_BUCKET_COLUMN}=")[0] for folder in self.folders()}
        )

    def holds_batch(self, batch: int) -> bool:
        """Return whether a micro-batch is already committed and must be skipped on replay."""
        version = self._versions.latest()
        return (
            version is not None
            and version["batch"] is not None
            and version["batch"] >= batch
        )

    def read(self, if_missing: str | None = None) -> DataFrame:
        """Read the current version. A missing table reads as empty if ``if_missing`` gives a schema, else raises."""
        version = self._versions.latest()
        if version:
            return self._read(version, version["folders"])
        if if_missing is None:
            raise MissingTableError(f"no table at {self.path}")
        return empty_frame(self.spark, if_missing)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the current version, pruned to the buckets that ``rows`` map to."""
        version = self._version_for(rows)
        return self._read(
            version, _bucket_folders(version, _affected_buckets(rows, version))
        )

    def notes(self) -> Document:
        """Return the latest commit's custom metadata. A write without notes clears the previous ones."""
        return (self._versions.latest() or {}).get("notes") or {}

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        version = self._versions.latest()
        return self._read(version, version["written"])

    def replace(
        self, rows: DataFrame, batch: int | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return it as read from storage.

        A table written with ``partition_by`` can be overwritten again, but not appended to.
        """
        bucket = self._first_bucket or (self._versions.latest() or {}).get("bucket")
        new_folders = self._write(rows, bucket, partition_by)
        version = {
            "folders": new_folders,
            "written": new_folders,
            "batch": batch,
            "bucket": bucket,
        }
        self._versions.save(version := version | {"schema": rows.schema.jsonValue()})
        return self._read(version, new_folders)

    def deal_into_buckets(self) -> None:
        """Rebucket the table if this instance specifies a bucket expression that the stored version does not use."""
        version = self._versions.latest()
        if version and self._first_bucket not in (None, version.get("bucket")):
            self.replace(self._read(version, version["folders"]), version["batch"])

    def append(
        self, rows: DataFrame, batch: int | None = None, notes: Document | None = None
    ) -> DataFrame:
        """Append ``rows``, aligned to the table schema, with ``notes`` as commit metadata; return the updated table."""
        return self._commit(self._version_for(rows), rows, batch, notes=notes)

    def insert_new(
        self, rows: DataFrame, key: Sequence[str], batch: int | None = None
    ) -> DataFrame:
        """Insert the rows whose key is not yet in the table. ``rows`` must be unique on ``key``."""
        base_version = self._version_for(rows)
        buckets = _affected_buckets(rows, base_version)
        if affected_folders := _bucket_folders(base_version, buckets):
            rows = rows.join(
                self._read(base_version, affected_folders), list(key), "left_anti"
            )
        return self._commit(base_version, rows, batch, buckets)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert ``rows``, replacing existing rows with the same key. ``rows`` must be unique on ``key``."""
        base_version = self._version_for(rows)
        buckets = _affected_buckets(rows, base_version)
        target_df = self._read(
            base_version, affected_folders := _bucket_folders(base_version, buckets)
        )
        merged_df = align_to_schema(rows, target_df.schema).unionByName(
            target_df.join(rows, list(key), "left_anti")
        )
        return self._commit(
            base_version, merged_df, None, buckets, replaced=affected_folders
        )

    def compact(self, after: int) -> None:
        """Compact each bucket with more than ``after`` subfolders by merging all but the oldest."""
        version = self._versions.latest() or {"folders": []}
        buckets = {
            bucket
            for bucket, count in Counter(map(_parse_bucket, version["folders"])).items()
            if count > after
        }
        if folders_to_merge := [
            name
            for bucket in buckets
            for name in _bucket_folders(version, {bucket})[1:]
        ]:
            self._commit(
                version,
                self._read(version, folders_to_merge),
                None,
                buckets,
                replaced=folders_to_merge,
            )

    def _version_for(self, rows: DataFrame) -> Document:
        """Return the latest version, or an empty version with the schema of ``rows`` for a new table."""
        empty_version = {"folders": [], "batch": None, "bucket": self._first_bucket}
        return self._versions.latest() or empty_version | {
            "schema": rows.schema.jsonValue()
        }

    def _read(self, version: Document, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in folders]
        return self.spark.read.load(
            paths, self.file_format, StructType.fromJson(version["schema"])
        )

    def _write(
        self, rows: DataFrame, bucket: str | None, partition_by: str | None = None
    ) -> list[str]:
        name = _new_folder_name()
        options = (
            {"compression": PARQUET_CODEC} if self.file_format == "parquet" else {}
        )
        if bucket is None:
            rows.write.save(
                f"{self.path}/{name}",
                self.file_format,
                partitionBy=partition_by,
                **options,
            )
            return [name]
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, _bucket_number(bucket)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.save(
            f"{self.path}/{name}",
            self.file_format,
            partitionBy=_BUCKET_COLUMN,
            **options,
        )
        return [
            f"{name}/{part}"
            for part in Folder(self.spark, f"{self.path}/{name}").names()
            if _parse_bucket(part)
        ]

    def _commit(
        self,
        base_version: Document,
        rows: DataFrame,
        batch: int | None,
        read_buckets: Set[str] = frozenset(),
        replaced: Sequence = (),
        notes: Document | None = None,
    ) -> DataFrame:
        """Commit ``rows`` in place of the ``replaced`` subfolders if ``read_buckets`` still match ``base_version``."""
        added = self._write(
            align_to_schema(rows, StructType.fromJson(base_version["schema"])),
            base_version.get("bucket"),
        )

        def get_preconditions(version: Document) -> tuple:
            schema = StructType.fromJson(version["schema"]).simpleString()
            return schema, version.get("bucket"), _bucket_folders(version, read_buckets)

        def build_next_version(latest: Document | None) -> Document:
            latest = latest or base_version
            if get_preconditions(latest) != get_preconditions(base_version):
                raise WriteConflictError(
                    f"{self.path} was changed by another writer; repeat the write"
                )
            retained = [name for name in latest["folders"] if name not in replaced]
            last_batch = latest["batch"] if batch is None else batch
            return latest | {
                "folders": retained + added,
                "written": added,
                "batch": last_batch,
                "notes": notes,
            }

        version = self._versions.update(build_next_version)
        return self._read(version, version["folders"])


class AppendLog:
    """An append-only table. Each write uses its own subfolder, so concurrent writers never conflict."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return them as read from storage."""
        folder = f"{self.path}/{_new_folder_name()}"
        align_to_schema(rows, StructType.fromDDL(self.schema)).write.parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self) -> DataFrame:
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return self.spark.read.load(
            paths, "parquet", self.schema, recursiveFileLookup=True
        )


def hash_bucket(key: Sequence[str], num_buckets: int) -> str:
    """Return a ``bucket`` expression that distributes keys evenly by hash."""
    return f"pmod(xxhash64({', '.join(map(quoted, key))}), {num_buckets})"


def serial_bucket(key: str) -> str:
    """Return a range-based ``bucket`` expression for an increasing key, where batches mostly hold recent values."""
    return f"{quoted(key)} div {SERIALS_PER_BUCKET}"


def _new_folder_name() -> str:
    return f"rows-{uuid.uuid4().hex[:16]}"


def _bucket_number(bucket: str) -> Column:
    return F.expr(f"coalesce(pmod({bucket}, {MAX_BUCKETS}), 0)")


def _parse_bucket(folder: str) -> str:
    return folder.partition(f"{_BUCKET_COLUMN}=")[2]


def _affected_buckets(rows: DataFrame, version: Document) -> set[str]:
    if bucket := version.get("bucket"):
        return {
            str(bucket_id)
            for (bucket_id,) in rows.select(_bucket_number(bucket)).distinct().collect()
        }
    return {""}


def _bucket_folders(version: Document, buckets: Set[str]) -> list[str]:
    return [name for name in version["folders"] if _parse_bucket(name) in buckets]
