import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlake.llm.jobs import packed_sequences
from chartlake.llm.packing import B, K1, pack_related_documents
from chartlake.llm.token_ids import TextEncoder, WordEncoder, load_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'s",
    "'",
    "é",
    "the",
    "7",
    "<| |>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=5,
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return load_encoder(tokenizer_file())


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@given(texts=TEXTS)
def test_word_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    assert isinstance(encoder, WordEncoder)
    assert list(map(unpacked, encoder.encode(pa.array(texts)).to_pylist())) == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_fall_back_to_text_encoder():
    path = tokenizer_file("word_bpe_49k.json")
    fallback = load_encoder(path)
    expected = (
        Tokenizer.from_file(path).encode("Two Words", add_special_tokens=False).ids
    )
    assert isinstance(fallback, TextEncoder)
    assert unpacked(fallback.encode(pa.array(["Two Words"]))[0].as_py()) == expected


def test_segments_reconstruct_documents_and_fill_sequences(spark, ids_of):
    rng = random.Random(6)
    duplicate_text = generate_text(rng, 4000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[duplicate_text] * 200,
        *(generate_text(rng, rng.randrange(90)) for _ in range(200)),
    ]
    segments = pack_related_documents(documents(spark, texts), window=512).collect()

    expected = {text: [*ids_of(text), 1] for text in set(texts)}
    rebuilt = {doc_id: [] for doc_id in range(len(texts))}
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.doc_tokens) == (
            len(rebuilt[segment.doc_id]),
            len(expected[texts[segment.doc_id]]),
        )
        rebuilt[segment.doc_id] += unpacked(segment.ids)
    assert list(rebuilt.values()) == [expected[text] for text in texts]

    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_lengths[segment.sequence_id]
            and segment.length == len(segment.ids) // 4 > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
    tasks = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert max(sequence_lengths.values()) == 512 and sum(
        size < 512 for size in sequence_lengths.values()
    ) <= len(tasks)
    assert (
        len(
            {
                segment.sequence_id >> 32
                for segment in segments
                if texts[segment.doc_id] == duplicate_text
            }
        )
        > 2
    )


def test_long_duplicate_documents_do_not_cause_task_skew(spark):
    texts = [*[generate_text(random.Random(8), 12_000)] * 60, *map(str, range(3000))]
    segments = pack_related_documents(documents(spark, texts))
    tokens_per_task = [
        tokens
        for _, tokens in segments.groupBy(F.shiftright("sequence_id", 32))
        .sum("length")
        .collect()
    ]
    assert max(tokens_per_task) < sum(tokens_per_task) / 2


def test_each_seed_selects_best_unused_neighbours_by_bm25(spark):
    rng = random.Random(7)
    topics = [[f"{topic}{word}" for word in range(12)] + ["the"] for topic in "abc"]
    docs = [
        rng.choices(topics[doc_id % 3], k=rng.randrange(5, 20)) for doc_id in range(45)
    ]
    doc_freq = Counter(word for doc in docs for word in set(doc))
    avg_length = sum(map(len, docs)) / len(docs)

    def bm25(seed_id, doc_id):
        length_norm = K1 * (1 - B + B * len(docs[doc_id]) / avg_length)
        term_freq = Counter(docs[doc_id])
        idf = {
            word: math.log(
                1 + (len(docs) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            for word in docs[seed_id]
        }
        return sum(
            weight * term_freq[word] * (K1 + 1) / (term_freq[word] + length_norm)
            for word, weight in idf.items()
        )

    segments = (
        pack_related_documents(documents(spark, map(" ".join, docs)), window=100)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    unused = set(range(len(docs))) - {segments[0].doc_id}
    for segment in (segment for segment in segments[1:] if segment.start == 0):
        assert segment.bm25 == pytest.approx(
            bm25(segment.seed_id, segment.doc_id), rel=1e-5
        )
        assert segment.bm25 == pytest.approx(
            max(bm25(segment.seed_id, doc_id) for doc_id in unused), rel=1e-5
        )
        unused.remove(segment.doc_id)
    assert (
        sum(a.doc_id % 3 != b.doc_id % 3 for a, b in itertools.pairwise(segments)) <= 6
    )


def test_job_checksums_duplicate_rows_and_skips_null_ids(spark, tmp_path, ids_of):
    documents(spark, ["a b", None], (0, "a b"), (None, "c")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = sorted(
        (segment.doc_id, segment.ids_crc32)
        for segment in packed_sequences(spark, str(tmp_path)).collect()
    )
    checksums = [
        zlib.crc32(np.array([*ids_of(text), 1], "<u4").tobytes())
        for text in ("a b", "")
    ]
    assert result == [(0, checksums[0]), (0, checksums[0]), (1, checksums[1])]


def test_handles_empty_input_and_empty_documents(spark):
    assert pack_related_documents(documents(spark, [])).collect() == []
    assert [
        segment.length
        for segment in pack_related_documents(documents(spark, ["", None])).collect()
    ] == [1, 1]
