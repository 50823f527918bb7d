"""Tests for the corpus pipeline. The documents, benchmark item and password are synthetic."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartlake.llm.corpus import read_corpus_table
from corpus_pipeline import STAGES, run
from tests.llm.corpora import generate_text, table, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = list(range(30))
JUNK = list(range(30, 40))
COPY = 40
LEAK = 41
SECRET = 42
NULL = 43
BLANK = 44


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a test corpus and return its directory and texts. Document 1 is duplicated, and one row has a null ID."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    item = generate_text(rng, 30)
    clean = [generate_text(rng, 100) for _ in CLEAN]
    texts = [
        *clean,
        *(generate_text(rng, 100).replace(" ", "$$$ ") for _ in JUNK),
        clean[0].replace(" ", "  "),
    ]
    texts += [
        f"{generate_text(rng, 80)} {item}",
        f"{generate_text(rng, 100)} password=madeup123 end",
        None,
        " ",
    ]
    rows = [
        (doc_id, text, [None, "aa"][doc_id % 2], [None, "s"][doc_id % 3 > 0], None)
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": with_clashing_columns(
            table(
                spark,
                DOCUMENT_SCHEMA,
                [*rows, rows[1], (None, generate_text(rng, 100), None, None, 5)],
            )
        ),
        "labels": table(
            spark,
            "doc_id long, quality int",
            [(doc_id, int(doc_id in CLEAN)) for doc_id in range(10, 38)],
        ),
        "benchmark": table(spark, "item_id long, text string", [(1, item)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), texts


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", [*JUNK, NULL, BLANK]),
        ("near_duplicates", [1, COPY, BLANK]),
        ("decontamination", [LEAK]),
        ("secrets", []),
    ],
)
def test_stage_drops_expected_rows_and_preserves_schema(spark, corpus, name, dropped):
    data_dir, texts = corpus
    docs = read_corpus_table(spark, data_dir, "documents")
    result = dict(STAGES)[name](spark, docs, data_dir)
    expected = sorted([1, *range(len(texts))])
    for doc_id in dropped:
        expected.remove(doc_id)
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in rows) == expected
    assert {value for row in rows for value in row[5:]} == {"extra"}
    assert all(row.n_chars is None or row.n_chars == len(row.text) for row in rows)


def test_packed_tokens_decode_to_cleaned_corpus(spark, corpus):
    data_dir, texts = corpus
    tokens_by_doc = {}
    for segment in run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = {
        doc_id: texts[doc_id].replace("password=madeup123", "[REDACTED]")
        for doc_id in [*CLEAN, SECRET]
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_empty_input_returns_no_rows(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, corpus[0], name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert run(spark, str(tmp_path)).collect() == []
