"""Read and write CSV files whose values may contain quotes, backslashes and line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_FILE = "_source_file"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Append ``df`` to the CSV files at ``path``, in a dialect that round-trips through :func:`read_csv`."""
    df.write.options(**DIALECT).csv(
        path, mode="append", header=True, quoteAll=True, compression=compression
    )


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header as string columns and add the source file name. Malformed files raise an error.

    With ``multi_line``, files are not splittable (one task each), so export large tables as multiple files.
    """
    reader = spark.read.options(
        **DIALECT,
        header=True,
        multiLine=multi_line,
        mode="FAILFAST",
        enforceSchema=False,
    )
    return reader.csv(path).selectExpr("*", f"_metadata.file_name AS {SOURCE_FILE}")
