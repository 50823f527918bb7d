"""Tests for secret detection and masking. All credentials in this file are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.jobs import secret_findings
from chartlake.llm.secret_scan import RULES, find_secrets, mask_secrets
from chartlake.llm.trigrams import (
    MATCH_ALL,
    TrigramIndexer,
    all_of,
    any_of,
    trigram_query,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_tuples

REGEX_TEMPLATES = [
    "{}{}",
    "(?:{}|{})",
    "({})?{}",
    "({})+{}",
    "({}){{2}}{}",
    "(?i:{}){}",
    "(?={}){}",
    "(?!{}){}",
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "é", "abc", "ca", "[ab]", "[^a]", "[A-C]", ".", r"\b", r"\w"]
    ),
    lambda inner: st.builds(str.format, st.sampled_from(REGEX_TEMPLATES), inner, inner),
    max_leaves=6,
)


def test_builds_trigram_query_from_regex():
    assert trigram_query(r"(?i)Abcd\d+(xyz|uvw)") == all_of(
        [b"abc", b"bcd", any_of([b"xyz", b"uvw"])]
    )
    assert trigram_query("ab_?c") == any_of([b"abc", all_of([b"ab_", b"b_c"])])
    assert trigram_query("abc|x") == trigram_query("(abc)*") == MATCH_ALL
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_index_filters_candidates_without_crossing_text_boundaries():
    query = trigram_query("token|secret")
    index = TrigramIndexer([query]).index(
        pa.array(["a TOKEN", "tok ken", "sec", "ret", "", "secre ret", "oke"])
    )
    assert index.search(query).tolist() == [0, 5]


@settings(max_examples=300)
@given(PATTERNS, st.randoms(use_true_random=True))
def test_index_has_no_false_negatives(pattern, rng):
    texts = [
        "".join(
            rng.choices(
                ["a", "B", "b", "é", "abc", "CA", "ca", " "], k=rng.randrange(7)
            )
        )
        for _ in range(200)
    ]
    query = trigram_query(pattern)
    candidates = set(TrigramIndexer([query]).index(pa.array(texts)).search(query))
    assert {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= candidates


def test_job_matches_full_regex_scan(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "Token",
        "api_key",
        "apikey",
        "PASSWD",
        "toKen",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\U0001f600",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789ab", "ABCDEFGH", "secret="]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 3_000_000 + " token=abcdef",
        *("".join(rng.choices(fragments, k=30)) for _ in range(2000)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    reference_rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                reference_rules.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span[2] for span in spans)
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert collect_sorted_tuples(secret_findings(spark, str(tmp_path))) == expected


def test_detects_additional_secret_formats(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-made-up-for-a-test",
        "jwt": "eyJmadeupXX.eyJmadeupXX.madeupXX",
    }
    findings_df = find_secrets(
        documents(spark, [*samples.values(), "db://me:pw@host.example"])
    )
    full_text_spans = [[(kind, 0, len(text))] for kind, text in samples.items()]
    assert [spans for _, spans in collect_sorted_tuples(findings_df)] == [
        *full_text_spans,
        [("url_login", 5, 10)],
    ]


@pytest.mark.parametrize(
    "key",
    [
        r"-----BEGIN PRIVATE KEY-----\n{0}\n{0}\n-----END PRIVATE KEY-----",
        "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{0}\n-----END RSA PRIVATE KEY-----",
        "-----BEGIN PGP PRIVATE KEY BLOCK-----\n> {0}\n> =TUFE\n> -----END PGP PRIVATE KEY BLOCK-----",
        "-----BEGIN EC PRIVATE KEY-----\r\n{0}\r\n{0}",
    ],
    ids=["in_json", "encrypted", "quoted_in_mail", "cut_off"],
)
def test_masks_every_line_of_private_key(spark, key):
    docs = documents(spark, [f"before {key.format('TUFERVVQ' * 8)}\nand after"])
    assert mask_secrets(docs, mask="#").first().text == "before #\nand after"


def test_masking_preserves_all_rows_and_columns(spark):
    docs = documents(
        spark,
        [None, "clean", f"é token={'0a' * 12} and {'b' * 24}!"],
        (1, "clean"),
        (None, "f" * 30),
    )
    masked_df = mask_secrets(docs, mask="#")
    assert masked_df.columns == docs.columns
    expected = [(None, "#"), (0, None), (1, "clean"), (1, "clean"), (2, "é # and #!")]
    assert collect_sorted_tuples(masked_df.select("doc_id", "text")) == expected
    assert [doc_id for doc_id, _ in collect_sorted_tuples(find_secrets(docs))] == [
        0,
        1,
        1,
        2,
    ]


def test_empty_corpus(spark):
    assert (
        find_secrets(documents(spark, [])).collect()
        == mask_secrets(documents(spark, [])).collect()
        == []
    )
