import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm.jobs import suffix_array_dedup
from chartlake.llm.suffix_dedup import lcp_array, remove_repeated_bytes, suffix_array
from tests.llm.corpora import documents, generate_repetitive_texts
from tests.support import collect_sorted_tuples


def brute_force_dedup(texts, length):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], deduped_bytes


@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data, depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert lcp_array(data, suffixes, depth).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize("length", [100, 17])
def test_matches_brute_force_with_frequent_passages_and_edge_cases(spark, length):
    texts = generate_repetitive_texts(length)
    assert collect_sorted_tuples(
        remove_repeated_bytes(documents(spark, texts), length)
    ) == list(brute_force_dedup(texts, length))


def test_respects_document_boundaries_and_deduplicates_doc_ids(spark):
    docs = documents(
        spark,
        ["xab", "cd", "abcd", "abcdabcd"],
        (2, "abcd"),
        (2, "aa"),
        (None, "abcd"),
        (-5, "zzzzzz"),
    )
    assert collect_sorted_tuples(remove_repeated_bytes(docs, 4)) == [
        (-5, 6, [(1, 6)], b"z"),
        (0, 3, [], b"xab"),
        (1, 2, [], b"cd"),
        (2, 4, [], b"abcd"),
        (3, 8, [(0, 8)], b""),
    ]


def test_empty_corpus(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_job_hashes_deduplicated_bytes(spark, tmp_path):
    documents(spark, ["a" * 150, None]).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(suffix_array_dedup(spark, str(tmp_path))) == [
        (0, 150, 149, 1, hashlib.sha256(b"a").hexdigest()),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest()),
    ]
