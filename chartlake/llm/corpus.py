"""Corpus table loading and DataFrame helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.text import quoted
from chartlake.session import shuffle_partitions
from chartlake.sources.tables import table_path

MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(text: Column) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_documents(
    rows: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_cols``, dropping rows with a null id."""
    columns = {
        "doc_id": F.col(quoted(id_col)).cast("long"),
        "text": sanitize_text(F.col(quoted(text_col))),
        **extra_cols,
    }
    return rows.select(
        *(column.alias(name) for name, column in columns.items())
    ).filter("doc_id IS NOT NULL")


def hash_sample(
    rows: DataFrame, key: str, sample_size: int, row_count: int
) -> DataFrame:
    """Sample the ``sample_size`` rows with the lowest ``key`` hashes. A prefilter shuffles only about that many."""
    unit_hash = F.shiftrightunsigned(F.xxhash64(key), 1) / 2.0**63
    return (
        rows.filter(unit_hash * row_count <= sample_size + 10 * sample_size**0.5)
        .orderBy(unit_hash)
        .limit(sample_size)
    )


def total_text_bytes(rows: DataFrame, column: str) -> int:
    """Return the total size of a text column in bytes."""
    return rows.agg(F.sum(F.octet_length(column))).first()[0] or 0


def estimate_num_partitions(spark: SparkSession, total_bytes: int) -> int:
    """Return the session's shuffle partition count, adjusted to avoid undersized or oversized partitions."""
    capped_partitions = min(shuffle_partitions(spark), total_bytes // MIN_TASK_BYTES)
    return max(1, capped_partitions, math.ceil(total_bytes / MAX_TASK_BYTES))
