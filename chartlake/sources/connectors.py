"""Source table connectors for CSV exports, typed files and database tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.csv_files import read_csv
from chartlake.sources.database import Database
from chartlake.sources.fingerprint import Fingerprint, fingerprint_files

# Lineage columns added by the pipeline.
SOURCE_SYSTEM = "_source_system"
SOURCE_TABLE = "_source_table"


@dataclass(frozen=True, kw_only=True)
class SourceTable(ABC):
    """A source system table and its declared metadata; anything undeclared is inferred.

    ``is_main`` marks the source's patient table. ``entity``, ``patient_column`` and ``columns`` (field to
    column) override the mapping step. With ``ingest_mode`` 'full' the table is never skipped.
    """

    source: str
    name: str
    is_main: bool = False
    entity: str | None = None
    patient_column: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    ingest_mode: str = "signature"

    @property
    @abstractmethod
    def source_type(self) -> str:
        """The source type, which determines how declared column types are interpreted."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows without transformation."""

    def fingerprint(self, spark: SparkSession) -> Fingerprint:
        """Return a fingerprint for detecting content changes since the last extraction."""
        return Fingerprint()


@dataclass(frozen=True, kw_only=True)
class CsvTable(SourceTable):
    """CSV files with a header. All columns are strings, empty strings are null, and malformed files raise an error.

    Disable ``multi_line`` for exports without embedded line breaks, so large files can be read in parallel.
    """

    path: str
    multi_line: bool = True
    source_type = "csv"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_csv(spark, self.path, self.multi_line)

    def fingerprint(self, spark: SparkSession) -> Fingerprint:
        return fingerprint_files(spark, self.path)


@dataclass(frozen=True, kw_only=True)
class TypedTable(SourceTable):
    """A relational table dump, read with its declared ``schema``."""

    path: str
    schema: str
    file_format: str = "parquet"

    @property
    def source_type(self) -> str:
        return self.file_format

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.file_format, self.schema)


@dataclass(frozen=True, kw_only=True)
class DatabaseTable(SourceTable):
    """A table or view in a live database, read in parallel by range partitioning on ``split_column``."""

    database: Database
    split_column: str | None = None

    @property
    def source_type(self) -> str:
        return self.database.kind

    def read(self, spark: SparkSession) -> DataFrame:
        return self.database.read(self.name, self.split_column)
