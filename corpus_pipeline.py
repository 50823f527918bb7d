"""Build packed training sequences from raw documents: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the input schema, including any extra columns. Every stage
drops rows with a null ``doc_id``, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.corpus import read_corpus_table
from chartlake.llm.decontamination import find_leaks
from chartlake.llm.jobs import with_checksums
from chartlake.llm.packing import pack_related_documents
from chartlake.llm.quality import score_quality
from chartlake.llm.secret_scan import mask_secrets
from chartlake.llm.simhash import near_duplicate_groups
from chartlake.operators.groups import top_per_key
from chartlake.session import build_session, materialize, new_work_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank or rejected by the quality classifier, and all rows sharing their IDs."""
    scores = score_quality(
        docs,
        read_corpus_table(spark, sf_dir, "labels"),
        host=F.col("source"),
        path=F.col("lang"),
    )
    return _exclude_rejected(docs, scores.filter("NOT keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group: the lowest ``doc_id``, with ties broken by text in descending order.

    Null and blank texts form one group.
    """
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    rows = docs.selectExpr("doc_id", "struct(*) AS row")
    representatives = rows.join(
        groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"
    )
    return top_per_key(
        representatives, ["doc_id"], [F.desc("row.text")], 1, "copy"
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, and all rows sharing their IDs. Null texts never match."""
    return _exclude_rejected(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each row and recompute ``n_chars``. Rows with null text are left unchanged."""
    masked = mask_secrets(docs.filter("doc_id IS NOT NULL"))
    return masked.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per segment. Null text is treated as empty."""
    return with_checksums(pack_related_documents(docs, window=2048))


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize(rejected.select("doc_id"), release_shuffles=True)
    return docs.filter("doc_id IS NOT NULL").join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, redact and pack a corpus."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
