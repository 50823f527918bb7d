import random

import pytest
from pyspark.sql import functions as F

from chartlake.llm.corpus import read_corpus_table
from chartlake.llm.quality import (
    score_quality,
    extract_host_and_folder,
    with_site_rates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def null_site_columns():
    return F.lit(None), F.lit(None)


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(
        docs,
        labels.filter("doc_id % 2 = 0"),
        F.col("source"),
        F.col("lang"),
        max_training_rows=150,
    )
    held_out_rows = (
        scores.drop("quality").join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    )
    assert scores.count() == docs.count()
    assert (
        sum(row.keep == row.quality for row in held_out_rows)
        >= 0.98 * len(held_out_rows)
        > 100
    )


def test_site_rates_distinguish_identical_texts(spark):
    rng = random.Random(1)
    site_labels = {
        "http://news.example/world/": 1,
        "http://news.example/ads/": 0,
        "http://spam.example/world/": 0,
    }
    pages = [(site, label) for site, label in site_labels.items() for _ in range(60)]
    rows = [
        (doc_id, f"{site}{doc_id}", generate_text(rng, 80))
        for doc_id, (site, _) in enumerate(pages)
    ]
    same_text = generate_text(rng, 80)
    probe_sites = [*site_labels, "http://SPAM.example/new/"]
    rows += [
        (1000 + i, f"{site}probe", same_text) for i, site in enumerate(probe_sites)
    ]
    docs = with_clashing_columns(
        table(spark, "doc_id long, url string, text string", rows)
    )
    labels = table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, label) for doc_id, (_, label) in enumerate(pages)],
    )
    scores = (
        score_quality(docs, labels, *extract_host_and_folder(F.col("url")))
        .filter("doc_id >= 1000")
        .orderBy("doc_id")
        .collect()
    )
    assert len({row.evidence for row in scores}) == 1
    assert [row.keep for row in scores] == [True, False, False, False]


def test_site_rates_smooth_sparse_sites_more_and_exclude_own_vote(spark):
    host_votes = [(1, 0.0)] * 200 + [(2, 0.0)] + [(3, 1.0)] * 400
    rows = [(doc_id, host, 0, vote) for doc_id, (host, vote) in enumerate(host_votes)]
    rates_df = with_site_rates(
        table(spark, "doc_id long, host long, path long, vote double", rows)
    )
    rates = {row.host: row for row in rates_df.collect()}
    assert (
        rates[1].host_rate
        < 0.05
        < 0.3
        < rates[2].host_rate
        < 401 / 603
        < rates[3].host_rate
    )
    assert rates[2].path_rate == pytest.approx(rates[2].host_rate)


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300_000),
        *(generate_text(rng, 60) for _ in range(20)),
        *["buy$$$ " * 50] * 10,
    ]
    labels = [
        (doc_id, int("$" not in text))
        for doc_id, text in enumerate(texts)
        if doc_id >= len(EDGE_CASE_TEXTS)
    ]
    labels = table(
        spark,
        LABEL_SCHEMA,
        [*labels, (0, 1), (3, None), (4, 7), (None, 1), (len(texts) - 1, 1)],
    )
    scores = score_quality(
        documents(spark, texts, (9, texts[9]), (None, "lost")),
        labels,
        *null_site_columns(),
    ).collect()
    assert sorted(row.doc_id for row in scores) == sorted([9, *range(len(texts))])
    assert all(row.quality == 0 for row in scores if row.doc_id < 3)
    assert all(
        row.keep == ("$" not in texts[row.doc_id])
        for row in scores
        if row.doc_id >= len(EDGE_CASE_TEXTS)
    )


def test_empty_labels_and_empty_corpus(spark):
    labels = table(spark, LABEL_SCHEMA, [])
    scores = (
        score_quality(documents(spark, ["a b", None]), labels, *null_site_columns())
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.evidence, row.keep) for row in scores] == [(0, True), (0, False)]
    assert (
        score_quality(documents(spark, []), labels, *null_site_columns()).collect()
        == []
    )
