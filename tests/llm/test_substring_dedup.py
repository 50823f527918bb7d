import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm.arrays import to_struct_lists
from chartlake.llm.jobs import substring_dedup
from chartlake.llm.repeats import RepeatSearch, _extract_passages
from chartlake.llm.substring_dedup import (
    ReferenceIndex,
    copied_windows,
    greedy_factors,
    remove_duplicate_passages,
)
from chartlake.llm.units import Words
from tests.llm.corpora import documents, generate_repetitive_texts
from tests.support import collect_sorted_tuples


def brute_force_dedup(texts, length):
    first_seen = {}
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        removal_mask = bytearray(len(words))
        for start in range(len(words) - length + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + length]), doc_id)
                < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        deduped_text = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ).decode()
        yield doc_id, len(words), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], deduped_text


def test_factors_are_longest_matches_and_windows_can_span_two_factors():
    passages = Words.spaced(pa.array(["a b c x", "b c d e", "a b c d e z"]))
    doc_ids = np.arange(3)
    starts, lengths = greedy_factors(
        ReferenceIndex(passages, doc_ids, depth=8), passages.offsets
    )
    assert list(zip(starts[starts >= 8] - 8, lengths[starts >= 8])) == [
        (0, 3),
        (3, 2),
        (5, 0),
    ]
    assert np.flatnonzero(copied_windows(passages, doc_ids, 4)).tolist() == [9]


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("aab", min_size=1, max_size=150)),
        min_size=1,
    ),
    st.integers(1, 40),
)
def test_flags_only_windows_seen_in_earlier_documents(passages, length):
    passages = sorted(passages)
    words = Words.spaced(pa.array([" ".join(letters) for _, letters in passages]))
    expected = [
        start + length <= len(text)
        and any(
            text[start : start + length] in other_text
            for other_id, other_text in passages
            if other_id < doc_id
        )
        for doc_id, text in passages
        for start in range(len(text))
    ]
    assert (
        copied_windows(
            words, np.array([doc_id for doc_id, _ in passages]), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("length", [13, 3])
def test_matches_brute_force_with_frequent_passages_and_edge_cases(spark, length):
    texts = generate_repetitive_texts(length)
    deduped_df = remove_duplicate_passages(
        documents(spark, texts), length, keep_layout=False
    )
    assert collect_sorted_tuples(deduped_df) == list(brute_force_dedup(texts, length))


@pytest.mark.parametrize(
    ("within_document", "crowded", "passages"),
    [(False, False, 2), (False, True, 98), (True, False, 98)],
)
def test_periodic_text_with_alternating_shards_is_not_split_unless_required(
    within_document, crowded, passages
):
    search = RepeatSearch(
        3, 3, within_document, 1 << 20, Words.spaced, find=None, cut=None
    )
    starts, ones = np.arange(98), np.ones(98, int)
    routes = to_struct_lists(
        0 * ones,
        1,
        start=starts,
        windows=ones,
        shard=starts % 2,
        crowded=np.full(98, crowded),
    )
    periodic_doc = {
        "doc_id": [1],
        "passages": [[{"start": 0, "content": b"a b " * 50}]],
        "size": [200],
        "routes": routes,
    }
    (passage_rows,) = (
        batch.to_pylist()
        for batch in _extract_passages(search, [pa.record_batch(periodic_doc)])
    )
    routed_windows = {
        (row["start"] + offset, row["shard"])
        for row in passage_rows
        for offset in range(len(row["content"].split()) - 2)
    }
    assert len(passage_rows) == passages
    assert routed_windows >= set(zip(starts, starts % 2))


def test_periodic_texts_with_windows_first_seen_in_different_documents(spark):
    texts = [
        "a b a",
        "b a b",
        "a b " * 300,
        "x a b a y b a b z",
        "c d e",
        "e c d",
        "c d e " * 50,
        "d e c " * 50,
    ]
    deduped_df = remove_duplicate_passages(
        documents(spark, texts), 3, keep_layout=False
    )
    assert collect_sorted_tuples(deduped_df) == list(brute_force_dedup(texts, 3))


def test_preserves_layout_and_deduplicates_doc_ids(spark):
    docs = documents(
        spark,
        ["a b c a b c", "x\n\na  b c\ty\nz", None],
        (0, "a b c a b c"),
        (None, "x a b"),
    )
    assert collect_sorted_tuples(remove_duplicate_passages(docs, 3)) == [
        (0, 6, [], "a b c a b c"),
        (1, 6, [(1, 4)], "x\n\ny\nz"),
        (2, 0, [], ""),
    ]


def test_empty_corpus(spark):
    assert remove_duplicate_passages(documents(spark, [])).collect() == []


def test_job_hashes_deduplicated_text(spark, tmp_path):
    passage = " ".join("abcdefghijklm")
    documents(spark, [passage, f"x\n{passage}\ny"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(substring_dedup(spark, str(tmp_path))) == [
        (0, 13, 0, hashlib.sha256(passage.encode()).hexdigest()),
        (1, 15, 13, hashlib.sha256(b"x y").hexdigest()),
    ]
