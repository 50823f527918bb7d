import random
import zlib

import numpy as np
import pytest

from chartlake.llm.corpus import read_corpus_table
from chartlake.llm.jobs import document_languages
from chartlake.llm.language import (
    estimate_proportions,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import SYLLABLES, documents, generate_text, table

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (doc_id, generate_text(rng, 100, language), language)
        for doc_id, language in enumerate(list(SYLLABLES) * 10)
    ]
    return fit_language_model(
        table(
            spark,
            LABELLED_DOCUMENT_SCHEMA,
            [*rows, (90, None, "aa"), (91, "unlabelled", None), (92, "42", "zz")],
        )
    )


def test_em_finds_maximum_likelihood_proportions():
    likelihoods = np.random.default_rng(1).random((2, 300), np.float32) ** [[4], [8]]
    grid = np.linspace(0.001, 0.999, 999)
    for word_probs, estimate in zip(
        np.split(likelihoods, [100], 1),
        estimate_proportions(likelihoods, np.array([100, 200])).T,
    ):
        best = max(
            grid,
            key=lambda p: np.log(p * word_probs[0] + (1 - p) * word_probs[1]).sum(),
        )
        assert estimate == pytest.approx([best, 1 - best], abs=0.01)


def test_identifies_languages_and_proportions_in_multilingual_documents(spark, model):
    rng = random.Random(10)
    mixtures = [
        {"bb": 200},
        {"aa": 140, "cc": 60},
        {"cc": 100, "bb": 60, "aa": 40},
        {"aa": 199, "bb": 1},
    ]
    texts = [
        " ".join(
            generate_text(rng, count, language) for language, count in mixture.items()
        )
        for mixture in mixtures
    ]
    result = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    for row, mixture in zip(result, [*mixtures[:3], {"aa": 200}]):
        assert [language for language, _ in row.languages] == list(mixture)
        assert [200 * proportion for _, proportion in row.languages] == pytest.approx(
            list(mixture.values()), abs=4
        )
        assert (row.lang_pred, row.score) == pytest.approx(tuple(row.languages[0]))


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(11)
    long_text = (
        generate_text(rng, 1000, "aa") + " " + generate_text(rng, 1000, "cc") * 300
    )
    docs = documents(
        spark,
        [None, "", "12 + 3 \U0001f600 —", long_text, "µ", "ꙮ", "keit"],
        (6, "keit"),
        (None, "keit"),
    )
    result = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in result[:3]] == [("und", 0)] * 3
    assert [row.lang_pred for row in (result[3], *result[6:])] == ["cc", "bb", "bb"]
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in result[3:])


def test_handles_ties_and_empty_inputs(spark):
    tied_model = fit_language_model(
        table(
            spark,
            LABELLED_DOCUMENT_SCHEMA,
            [(1, "same text", "y"), (2, "same text", "x")],
        )
    )
    assert identify_languages(documents(spark, ["same"]), tied_model).first()[1:3] == (
        "x",
        pytest.approx(0.5),
    )
    empty_model = fit_language_model(table(spark, LABELLED_DOCUMENT_SCHEMA, []))
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), tied_model).collect() == []


def test_job_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(-5, 20)
    }
    rows = [
        (doc_id, *(("zzz", "leak") if is_held_out else ("abc", "seen")))
        for doc_id, is_held_out in held_out.items()
    ]
    table(spark, LABELLED_DOCUMENT_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.held_out for row in result} == held_out
    assert {row.lang_pred for row in result} == {"seen"}


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    predictions = (
        document_languages(spark, sample_dir).filter("held_out").join(docs, "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97
