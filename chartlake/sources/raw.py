"""Read RAW tables from the catalog or from storage, and capture their catalog schemas."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.operators.groups import stack
from chartlake.session import metadata_frame
from chartlake.sources.files import Folder
from chartlake.sources.lake import RAW, Lake
from chartlake.sources.store import MissingTableError, empty_frame

_COMPLEX_TYPES = ("array", "map", "struct", "binary", "variant")


class RawTable(NamedTuple):
    """A RAW table and where it was found: ``found_in`` is 'qualified', 'bare', 'folder' or 'missing'."""

    rows: DataFrame
    found_in: str


def read_raw(
    lake: Lake, source: str, table: str, if_missing: str | None = None
) -> RawTable:
    """Read a RAW table, trying its source-qualified catalog name, then its unqualified name, then its path.

    If the table is not found, return an empty one with the schema ``if_missing``, or raise if none is given.
    """
    spark = lake.spark
    for found_in, name in (
        ("qualified", lake.catalog_name(source, table)),
        ("bare", lake.catalog_name(table)),
    ):
        if spark.catalog.tableExists(name):
            return RawTable(spark.table(name), found_in)

    stored_table = lake.table(RAW, source, table)
    if stored_table.exists():
        return RawTable(stored_table.read(), "folder")
    if Folder(spark, stored_table.path).exists():
        return RawTable(read_evolving_parquet(spark, stored_table.path), "folder")
    if if_missing is None:
        raise MissingTableError(
            f"{source}.{table} is neither in the catalog nor at {stored_table.path}"
        )
    return RawTable(empty_frame(spark, if_missing), "missing")


def read_evolving_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder with schema merging, casting columns with conflicting types to string."""
    if (merged_df := _try_read_merged(spark, [path])) is not None:
        return merged_df

    dfs = _read_mergeable_parts(spark, sorted(spark.read.parquet(path).inputFiles()))
    col_types: dict[str, set[str]] = {}
    for name, data_type in (column for df in dfs for column in df.dtypes):
        col_types.setdefault(name, set()).add(data_type)
    return stack(
        df.withColumns(
            {
                name: F.col(quoted(name)).cast("string")
                for name in df.columns
                if len(col_types[name]) > 1
            }
        )
        for df in dfs
    )


def _try_read_merged(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    try:
        return spark.read.parquet(*paths, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def _read_mergeable_parts(spark: SparkSession, files: Sequence[str]) -> list[DataFrame]:
    """Bisect the file list until each group's schemas can be merged. This keeps footer reads on the executors."""
    if (merged_df := _try_read_merged(spark, files)) is not None:
        return [merged_df]
    midpoint = len(files) // 2
    return _read_mergeable_parts(spark, files[:midpoint]) + _read_mergeable_parts(
        spark, files[midpoint:]
    )


def capture_schemas(lake: Lake, source: str) -> DataFrame:
    """Return column metadata for a source's catalog tables, excluding complex and binary columns."""
    spark = lake.spark
    namespace = lake.catalog_name(source)
    columns = [
        {
            "table_name": table.name,
            "position": position,
            "column_name": name,
            "data_type": data_type,
        }
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary
        for position, (name, data_type) in enumerate(
            spark.table(f"{namespace}.{table.name}").dtypes, start=1
        )
        if not data_type.startswith(_COMPLEX_TYPES)
    ]
    return metadata_frame(
        spark,
        columns,
        "table_name string, position int, column_name string, data_type string",
    )
