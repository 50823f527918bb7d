import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm import arrays
from chartlake.llm.units import Words

TEXTS = st.lists(st.text("ab \t\n\x0b\x00é ", max_size=40), max_size=6)


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300)), max_size=8),
        max_size=5,
    )
)
def test_blocks_preserve_row_order_and_keep_consecutive_keys_together(inputs):
    schema = pa.schema({"key": pa.int64(), "size": pa.int64()})
    batches = [
        pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for rows in inputs
    ]
    blocks = [
        list(zip(*block.to_pydict().values()))
        for block in arrays.blocks(batches, "size", 400, together="key")
    ]
    assert sum(blocks, []) == sum(inputs, [])
    assert all(blocks)
    assert all(
        previous[-1][0] != current[0][0]
        for previous, current in itertools.pairwise(blocks)
    )
    for block in arrays.blocks(batches, "size", 400):
        assert (block["size"].to_numpy()[:-1] + arrays.ROW_BYTES).sum() < 400


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(symbols, length):
    hashes = arrays.ngram_hashes(np.array(symbols, np.uint8), length).tolist()
    ngrams = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.spaced(pa.array(["skipped", *texts])[1:])
    tokens = words.to_arrow().to_pylist()
    hashes = words.hashes().tolist()
    assert [tokens[start:end] for start, end in itertools.pairwise(words.offsets)] == [
        t.encode().split() for t in texts
    ]
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_normalized_words_ignore_case_and_punctuation():
    texts = pa.array(["“Ça VA”—très bien, 42x。ひらがな"])
    assert Words.folded(texts).to_arrow().cast("string").to_pylist() == [
        "ça",
        "va",
        "très",
        "bien",
        "42x",
        "ひらがな",
    ]
    assert Words.folded(texts, digits=False).to_arrow()[4].as_py() == b"x"


def test_each_cjk_ideograph_is_a_separate_normalized_word():
    words = Words.folded(pa.array(["東京へGo行く", "一", "龥a"]))
    assert words.to_arrow().cast("string").to_pylist() == [
        "東",
        "京",
        "へgo",
        "行",
        "く",
        "一",
        "龥",
        "a",
    ]
    assert words.offsets.tolist() == [0, 5, 6, 8]
