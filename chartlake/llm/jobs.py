"""Jobs that run each corpus operator with its production parameters over a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.corpus import read_corpus_table
from chartlake.llm.decontamination import find_leaks
from chartlake.llm.html_text import extract_main_text, fit_token_weights
from chartlake.llm.language import fit_language_model, identify_languages
from chartlake.llm.packing import pack_related_documents
from chartlake.llm.quality import score_quality
from chartlake.llm.secret_scan import BASE_RULES, find_secrets
from chartlake.llm.simhash import near_duplicate_groups
from chartlake.llm.substring_dedup import remove_duplicate_passages
from chartlake.llm.suffix_dedup import remove_repeated_bytes
from chartlake.llm.top_k import quantize, top_inner_products


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarise the result per document."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, sf_dir, "documents"), min_bytes=100
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality score and keep flag, using ``source`` as the host and ``lang`` as the path."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute SimHash fingerprints over 3-word shingles and group near duplicates within Hamming distance 2."""
    groups_df = near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights fitted on the pages that have a content container."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets: a count per base kind, a hash of those spans, and the spans of all kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_secrets(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token sequences and return the position of each document chunk."""
    return with_checksums(
        pack_related_documents(
            read_corpus_table(spark, sf_dir, "documents"), window=2048
        )
    ).drop("ids")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, quantized to steps of 1/256."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors_df = embeddings.select(
        "vec_id", quantize(F.col("embedding"), scale=256).alias("vector")
    )
    return top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in earlier documents and summarise the result per document."""
    deduped_df = remove_duplicate_passages(
        read_corpus_table(spark, sf_dir, "documents"), min_words=13, keep_layout=False
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's languages, training on two thirds of the documents; the rest are ``held_out``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.to_json("languages").alias("languages"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a verbatim or edited copy of a benchmark item, with the item and alignment."""
    return find_leaks(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )


JOBS = (
    page_texts,
    document_languages,
    quality_scores,
    simhash_groups,
    suffix_array_dedup,
    substring_dedup,
    benchmark_leaks,
    secret_findings,
    packed_sequences,
    nearest_embeddings,
)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed chunk's token ids so that a data loader can verify them."""
    return chunks.select(
        *chunks.columns[:3], F.crc32("ids").alias("ids_crc32"), *chunks.columns[3:]
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
