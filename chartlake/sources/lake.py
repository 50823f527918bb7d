"""Lake layout: storage paths and catalog names for each zone's tables, reports and run state."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from chartlake.session import new_work_dir
from chartlake.sources.files import Folder, Journal
from chartlake.sources.store import StoredTable

RAW, SILVER, GOLD = "raw", "silver", "gold"
IDENTITY = "identity"
INDEX = "index"
GOVERNANCE = "governance"
QUARANTINE, METADATA = "quarantine", "metadata"


def _escape_path_segment(name: str) -> str:
    """Escape ``name`` into a single safe path segment, since it may come from a source system's catalog."""
    return re.sub(r"[^\w-]", lambda match: f"~{ord(match.group()):x}~", name)


class Lake:
    """A data lake under ``root``. ``prefix`` is prepended to catalog names, so several lakes can share a catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, str(root)).absolute()
        self.prefix = prefix

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared directory. Jobs use this when no lake is provided."""
        root = new_work_dir(spark, "lake")
        return cls(spark, root, prefix=root.rsplit("/", 1)[1] + "_")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *map(_escape_path_segment, parts)])

    def table(
        self, *parts: str, file_format: str = "parquet", bucket: str | None = None
    ) -> StoredTable:
        """Return a table by zone and name, such as ``table(SILVER, "patient")`` or ``table(RAW, source, name)``."""
        return StoredTable(self.spark, self.path(*parts), file_format, bucket)

    def journal(self, name: str) -> Journal:
        return Journal(self.spark, self.path(METADATA, name))

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Overwrite a job's quarantine table with its latest rejected rows and return them read back from storage."""
        return self.table(QUARANTINE, name).replace(rejected_df)

    def catalog_name(self, *parts: str) -> str:
        """Return the catalog identifier for a namespace, a qualified table or an unqualified table."""
        escaped = (
            re.sub(
                r"[^a-z0-9_]", lambda match: f"_{ord(match.group()):x}_", part.lower()
            )
            for part in parts
        )
        return self.prefix + ".".join(escaped)

    def is_registered(self, name: str, namespace: str) -> bool:
        return self.spark.catalog.tableExists(self.catalog_name(namespace, name))

    def register(
        self, table: StoredTable, name: str, namespace: str | None = None
    ) -> str:
        """Register an external catalog table pointing to the data from the last overwrite of ``table``."""
        catalog = self.spark.catalog
        full_name = (
            self.catalog_name(namespace, name) if namespace else self.catalog_name(name)
        )
        if namespace:
            location = self.path(METADATA, "namespaces", namespace).replace("'", r"\'")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.catalog_name(namespace)} LOCATION '{location}'"
            )
        if catalog.tableExists(full_name):
            if catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{full_name} exists and owns its data, so it is not replaced"
                )
            self.spark.sql(f"DROP TABLE {full_name}")
        (data_dir,) = table.folders()
        catalog.createTable(
            full_name, path=data_dir, source="parquet", schema=table.read().schema
        )
        return full_name
