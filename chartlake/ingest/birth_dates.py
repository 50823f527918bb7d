"""Detect the format of each date column in an export and normalize the column to ISO format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import parse_date
from chartlake.functions.text import quoted
from chartlake.mapping.entities import BIRTH_COLUMN_HINTS, SYNONYMS
from chartlake.operators.groups import stack

# Supported export date formats. If two match the same number of values, the earlier one takes precedence.
EXPORT_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd", "MM/dd/yyyy")


def find_birth_date_columns(columns: Sequence[str]) -> list[str]:
    """Return the columns whose names suggest a birth date, excluding known birthplace columns."""
    candidates = (
        name
        for name in columns
        if any(hint in name.lower() for hint in BIRTH_COLUMN_HINTS)
    )
    return [name for name in candidates if name.lower() not in SYNONYMS["birth_city"]]


def detect_date_formats(
    tables: Mapping[str, DataFrame], min_share: float = 0
) -> dict[str, dict[str, str]]:
    """Return the date format that parses the most values for each table and column.

    A column is omitted unless more than ``min_share`` of its non-empty values match that format. All values
    are checked, in a single job for all tables.
    """
    formats: dict[str, dict[str, str]] = {name: {} for name in tables}
    exploded_dfs = [
        df.select(
            F.lit(name).alias("table"),
            F.posexplode(F.array(*(F.trim(quoted(col)) for col in df.columns))),
        )
        for name, df in tables.items()
        if df.columns
    ]
    if exploded_dfs:
        match_count_exprs = (
            F.count(parse_date("col", fmt)) for fmt in EXPORT_DATE_FORMATS
        )
        counts_df = (
            stack(exploded_dfs)
            .groupBy("table", "pos")
            .agg(F.count_if(F.col("col") != ""), *match_count_exprs)
        )
        for name, col_index, non_empty_count, *counts in sorted(counts_df.collect()):
            if max(counts) > min_share * non_empty_count:
                formats[name][tables[name].columns[col_index]] = EXPORT_DATE_FORMATS[
                    counts.index(max(counts))
                ]
    return formats


def detect_birth_date_formats(
    exports: Mapping[str, DataFrame],
) -> dict[str, dict[str, str]]:
    """Return, per export, the most common format of each birth date column with at least one parsable date."""
    birth_dfs = {
        name: df.select(*map(quoted, find_birth_date_columns(df.columns)))
        for name, df in exports.items()
    }
    return detect_date_formats(birth_dfs)


def with_iso_dates(df: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Convert the given columns to yyyy-MM-dd strings. Values that don't match the column's format become null."""
    return df.withColumns(
        {
            name: parse_date(F.trim(quoted(name)), formats[name]).cast("string")
            for name in formats
        }
    )


def normalize_birth_dates(exports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Convert each export's birth date columns to ISO format. Columns with no parsable dates are left unchanged."""
    return {
        name: with_iso_dates(exports[name], formats)
        for name, formats in detect_birth_date_formats(exports).items()
    }
