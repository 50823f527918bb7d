"""Tests for decontamination. The benchmark items and their deliberately corrupted copies are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm.corpus import read_corpus_table
from chartlake.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_leaks,
    smith_waterman,
)
from chartlake.llm.jobs import benchmark_leaks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import collect_sorted_tuples

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_edited_copies_without_flagging_clean_documents(spark):
    rng = random.Random(10)
    instruction = "choose the single best answer below"
    items = [f"{instruction} {generate_text(rng, 40)}" for _ in range(30)]
    words = items[3].split()
    copies = [
        items[0],
        items[1].upper().replace(" ", " –\n"),
        replace_random_words(rng, items[2], 11),
        " ".join(words[:12] + ["extra", "words"] + words[12:25] + words[29:]),
        " ".join(items[4].split()[20:34]),
    ]
    leaks = [
        f"{generate_text(rng, 50)} {copy} {generate_text(rng, 50)}" for copy in copies
    ]
    leaks += [
        f"{generate_text(rng, 200_000)} {items[5]}",
        *[replace_random_words(rng, items[6], 10)] * 300,
    ]
    shuffled = " ".join(rng.sample(words, len(words)))
    clean = [
        *EDGE_CASE_TEXTS,
        shuffled,
        " ".join(words[10:18]),
        *(f"{instruction} {generate_text(rng, 200)}" for _ in range(100)),
    ]

    result = collect_sorted_tuples(
        find_leaks(
            documents(spark, leaks + clean), table(spark, ITEM_SCHEMA, enumerate(items))
        )
    )
    assert [row[:2] for row in result] == [
        (doc_id, min(doc_id, 6)) for doc_id in range(len(leaks))
    ]
    assert result[0][2:] == result[1][2:] == (92, 1.0, 50, 96)


@pytest.mark.parametrize("count", [11, 1100])
def test_shared_passage_matches_every_item_containing_it(spark, count):
    rng = random.Random(13)
    passage = generate_text(rng, 60)
    items = [f"{passage} {generate_text(rng, 10, 'bb')}" for _ in range(count)]
    docs = documents(
        spark,
        [
            f"{generate_text(rng, 50)} {passage} {generate_text(rng, 50)}",
            generate_text(rng, 5000),
        ],
    )
    result = collect_sorted_tuples(
        find_leaks(docs, table(spark, ITEM_SCHEMA, enumerate(items))).drop("similarity")
    )
    assert result == [(0, item_id, 60 * MATCH, 50, 110) for item_id in range(count)]


def test_matches_all_near_duplicate_items_when_differing_word_is_edited(spark):
    rng = random.Random(14)
    prefix = generate_text(rng, 15)
    suffix = generate_text(rng, 15)
    benchmark = table(
        spark,
        ITEM_SCHEMA,
        [(item_id, f"{prefix} {item_id} {suffix}") for item_id in range(12)],
    )
    result = find_leaks(
        documents(spark, [f"{prefix} some {suffix}", generate_text(rng, 5000)]),
        benchmark,
    )
    assert [row[:3] for row in collect_sorted_tuples(result)] == [
        (0, item_id, 30 * MATCH + MISMATCH) for item_id in range(12)
    ]


def test_detects_common_word_questions_when_items_share_a_rare_passage(spark):
    rng = random.Random(15)
    passage = generate_text(rng, 60)
    common_words = list("abcdefghijklm")
    questions = [" ".join(rng.sample(common_words, 13)) for _ in range(11)]
    benchmark = table(
        spark, ITEM_SCHEMA, enumerate(f"{passage} {question}" for question in questions)
    )
    result = find_leaks(documents(spark, questions), benchmark)
    assert [row[:3] for row in collect_sorted_tuples(result)] == [
        (item_id, item_id, 13 * MATCH) for item_id in range(11)
    ]


def test_detects_cjk_items_without_spaces(spark):
    rng = random.Random(12)
    item, prefix, suffix = (
        "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(40)) for _ in range(3)
    )
    docs = documents(
        spark,
        [
            prefix + item + suffix,
            prefix + item[:20] + "改，" + item[21:],
            prefix + suffix,
        ],
    )
    result = find_leaks(docs, table(spark, ITEM_SCHEMA, [(1, item)])).select(
        "doc_id", "score", "start_word", "end_word"
    )
    assert collect_sorted_tuples(result) == [
        (0, 40 * MATCH, 40, 80),
        (1, 39 * MATCH + MISMATCH, 40, 80),
    ]


def test_handles_edge_case_rows_and_ties(spark):
    item = "one two three four five"
    benchmark = table(
        spark,
        ITEM_SCHEMA,
        [(1, item), (1, item), (2, item), (3, None), (4, "one two"), (None, "a b c")],
    )
    docs = documents(
        spark,
        [f"{item} and {item}", "a b c"],
        (0, f"{item} and {item}"),
        (0, ""),
        (None, item),
    )
    assert collect_sorted_tuples(find_leaks(docs, benchmark)) == [
        (0, 1, 10, 1.0, 0, 5),
        (0, 2, 10, 1.0, 0, 5),
    ]


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    assert (
        find_leaks(
            documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "a b c")])
        ).collect()
        == []
    )
    assert (
        find_leaks(documents(spark, ["a b c"]), table(spark, ITEM_SCHEMA, [])).collect()
        == []
    )


def test_job_detects_verbatim_items_in_sample_data(spark, sample_dir):
    docs, items = (
        read_corpus_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert (
        {row[:2] for row in benchmark_leaks(spark, sample_dir).collect()}
        == expected
        != set()
    )
