"""Helpers for comparing Spark results with the reference SQL statements run in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Any

import duckdb
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chartlake.session import metadata_frame
from chartlake.sources.tables import SCHEMAS, table_path
from chartlake.statements import Statements

SIGNIFICANT_DIGITS = 11

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class ExpectedResults:
    """Reference SQL results for one directory of input tables, computed on first access and cached."""

    def __init__(self, data_dir: str | Path, statements: Statements | None = None):
        self.statements = statements or Statements()
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )

    def __getitem__(self, name: str) -> list[dict[str, Any]]:
        for step in self.statements.needed_by(name):
            self.database.execute(
                f"CREATE TABLE IF NOT EXISTS {step} AS {self.statements[step]}"
            )
        return self.query(f"SELECT * FROM {name}")

    def query(self, sql: str) -> list[dict[str, Any]]:
        return self.database.sql(sql).to_arrow_table().to_pylist()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return float(f"{value:.{SIGNIFICANT_DIGITS}g}")
    if isinstance(value, Mapping):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, for comparison with a literal list."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that the rows are equal as multisets, with the same column names in the same order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def frame(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a small DataFrame from tuples or mappings. Columns omitted from a mapping are null."""
    column_names = metadata_frame(spark, [], schema).columns
    return metadata_frame(
        spark,
        (
            row if isinstance(row, Mapping) else dict(zip(column_names, row))
            for row in rows
        ),
        schema,
    )


def write_tables(
    spark: SparkSession, folder: Path, tables: Mapping[str, Iterable[tuple | Mapping]]
) -> str:
    """Write all input tables to ``folder`` and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        frame(spark, schema, tables.get(name, [])).write.parquet(
            table_path(folder, name)
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], Any]) -> int:
    """Return the shuffle bytes written by ``job`` in a local session with automatic broadcast joins disabled."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(str(local_dir)) for local_dir in disk_manager.localDirs()]
    file_sizes: dict[Path, int] = {}

    def record_file_sizes() -> None:
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = file_sizes.get(path) or path.stat().st_size

    record_file_sizes()
    baseline_bytes = sum(file_sizes.values())
    with settings(spark, LARGE_DATA_SETTINGS), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        # Poll because Spark may delete shuffle files before the job finishes.
        while not wait([future], timeout=0.5).done:
            record_file_sizes()
        future.result()
    record_file_sizes()
    return sum(file_sizes.values()) - baseline_bytes
