import itertools
import random
import re

import pytest
import xxhash

from chartlake.llm.jobs import simhash_groups
from chartlake.llm.simhash import find_hamming_pairs, fingerprint, near_duplicate_groups
from tests.llm.corpora import documents, generate_repetitive_texts, table
from tests.support import collect_sorted_tuples


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_groups_match_brute_force(spark, tmp_path):
    texts = [*generate_repetitive_texts(3), "TWO Words", "É", "é"]
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = {}
    for root_id in range(len(texts)):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += [
                    other_id
                    for other_id, value in enumerate(fingerprints)
                    if (value ^ fingerprints[doc_id]).bit_count() <= 2
                ]
    assert len(set(component_ids.values())) < len(
        set(fingerprints)
    ), "some different fingerprints should link"

    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert collect_sorted_tuples(simhash_groups(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 32), (1, 32), (2, 3), (3, 32)]
)
def test_finds_all_pairs_with_skewed_signatures(spark, distance, bucket_size):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64) - 2**63
    bit_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(6)))
        for _ in range(150)
    ]
    fingerprints = sorted(
        {base_fingerprint ^ mask for mask in [*bit_masks, *range(40), -(2**63)]}
    )
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints))
    actual_pairs = set(
        map(
            frozenset,
            find_hamming_pairs(fingerprints_df, distance, bucket_size).collect(),
        )
    )
    all_pairs = itertools.combinations(fingerprints, 2)
    assert actual_pairs == {
        frozenset((a, b))
        for a, b in all_pairs
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        find_hamming_pairs(table(spark, "fingerprint long", []), 5)


def test_fingerprint_counts_every_shingle_of_long_text():
    assert fingerprint(
        b"a " * 70_000 + b"b " * 70_010, 3
    ) % 2**64 == plain_fingerprint("b b b")


def test_preserves_duplicate_rows_and_drops_null_ids(spark):
    docs = documents(
        spark, ["a b c", None, " "], (0, "a b c"), (None, "a b c"), (7, "A B C")
    )
    groups_df = near_duplicate_groups(docs).drop("fingerprint")
    assert collect_sorted_tuples(groups_df) == [(0, 0), (0, 0), (1, 1), (2, 1), (7, 0)]


def test_empty_corpus(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
