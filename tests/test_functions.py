"""Scalar column functions. All names and numbers in these tests are synthetic."""

import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from chartlake.functions.ages import admission_age_group, age_band
from chartlake.functions.dates import (
    leading_date,
    parse_birth_date,
    truncate_to_utc_hour,
)
from chartlake.functions.identifiers import (
    gender_letter,
    gender_word,
    master_id,
    master_number,
    national_id,
    phone_number,
)
from chartlake.functions.rates import pairs_among, percent
from chartlake.functions.similarity import lcs_length_column, similarity
from chartlake.functions.text import fold, sort_words, tidy
from tests import brute_force
from tests.support import frame, settings

MAY_12 = date(1990, 5, 12)

TEXT_FUNCTION_CASES = [
    (tidy, {None: "", "  Ana \t   Velo\n": "Ana Velo"}),
    (sort_words, {"date  birth": "birth date", "birth_date": "birth_date", "": ""}),
    (
        fold,
        {
            "Éloïse  d'Arc": "eloisedarc",
            "ÉＢＯ": "ebo",
            "Иво Øst": "st",
            "ﬁ½": "fi12",
            "": "",
            None: None,
        },
    ),
    (
        national_id,
        {
            "101 02404 5": "101024045",
            "12345": "",
            "123456": "123456",
            "1" * 13: "",
            "１２３４５６": "",
            None: "",
        },
    ),
    (phone_number, {"+261 91 11 222 33": "0911122233", "26191112223": "0191112223"}),
    (phone_number, {"2619111222": "2619111222", None: ""}),
    (
        gender_letter,
        {
            " homme ": "M",
            "MASCULIN": "M",
            "Femme": "F",
            "Féminin": "",
            "x": "",
            None: "",
        },
    ),
    (
        gender_word,
        {" H ": "male", "FEMME": "female", "Masculin": "masculin", None: None},
    ),
    (
        parse_birth_date,
        {
            "1990-05-12": MAY_12,
            "1990/05/12": MAY_12,
            "12/05/1990": MAY_12,
            "12-05-1990": MAY_12,
        },
    ),
    (
        parse_birth_date,
        dict.fromkeys(["1990-5-12", "05/13/1990", "1900-02-29", "0000-01-01"]),
    ),
    (parse_birth_date, dict.fromkeys(["1990-05-12\n", "", None])),
    (
        leading_date,
        {"1990-05-12T10:00": MAY_12, " 1990-05-12": None, "12/05/1990": None},
    ),
]


def apply_to_values(spark, function, data_type, values):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize(
    ("function", "cases"),
    TEXT_FUNCTION_CASES,
    ids=[function.__name__ for function, _ in TEXT_FUNCTION_CASES],
)
def test_text_function_returns_expected_values(spark, function, cases):
    assert apply_to_values(spark, function, "string", cases) == cases


def test_fold_matches_unicode_normalization_for_every_character(spark):
    chars = [
        chr(code_point)
        for code_point in range(1, 0x30000)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Cn", "Co")
    ]
    texts = ["".join(chars[start : start + 200]) for start in range(0, len(chars), 200)]
    assert apply_to_values(spark, fold, "string", texts) == {
        text: brute_force.fold(text) for text in texts
    }


def test_lcs_length_and_similarity_match_brute_force(spark):
    rng = random.Random(3)

    def random_string(length_bound):
        return "".join(rng.choices("abé𝐀 .\\", k=rng.randrange(length_bound)))

    pairs = [(random_string(9), random_string(9)) for _ in range(3000)] + [
        (random_string(300), random_string(300)) for _ in range(8)
    ]
    pairs += [(random_string(70), random_string(70)) for _ in range(300)]
    result_df = frame(spark, "a string, b string", pairs).select(
        "a", "b", lcs_length_column("a", "b"), similarity("a", "b")
    )
    for left, right, lcs_length, ratio in result_df.collect():
        assert (lcs_length, ratio) == (
            brute_force.common_length(left, right),
            float(brute_force.similarity(left, right)),
        )


def test_master_ids_are_padded_and_reversible(spark):
    ids = {7: "PAT-0007", 9999: "PAT-9999", 123456: "PAT-123456"}
    assert apply_to_values(spark, master_id, "bigint", ids) == ids
    assert apply_to_values(spark, master_number, "string", ["PAT-0042"]) == {
        "PAT-0042": 42
    }


def test_age_bands_have_gaps_unless_close_gaps_is_set(spark):
    official_bands = {
        0.0: "0-28 j",
        4.0: "1-4 ans",
        4.5: "unknown",
        5.0: "5-14 ans",
        -0.1: "unknown",
        121.0: "unknown",
    }
    assert apply_to_values(spark, age_band, "double", official_bands) == official_bands
    contiguous_bands = apply_to_values(
        spark, lambda age: age_band(age, close_gaps=True), "double", official_bands
    )
    assert contiguous_bands == official_bands | {4.5: "1-4 ans"}


def test_admission_age_groups_are_contiguous(spark):
    groups = {
        -3: "age_0_28j",
        28: "age_0_28j",
        29: "age_29_59j",
        21548: "age_25_59a",
        21549: "age_60plus",
        None: None,
    }
    birth_date = F.lit(MAY_12)
    assert (
        apply_to_values(
            spark,
            lambda days: admission_age_group(F.date_add(birth_date, days), birth_date),
            "int",
            groups,
        )
        == groups
    )


def test_percent_rounds_half_up_exactly(spark):
    assert apply_to_values(
        spark, lambda total: percent(F.lit(201), total, 2), "bigint", [20000, 0]
    ) == {20000: 1.01, 0: None}


def test_pair_counts_of_large_groups_do_not_overflow(spark):
    sizes = [0, 1, 2, 5, 4_000_000_000]
    assert apply_to_values(spark, pairs_among, "bigint", sizes) == {
        size: size * (size - 1) // 2 for size in sizes
    }


def test_truncate_to_utc_hour_ignores_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        hours = apply_to_values(
            spark,
            lambda epoch_seconds: F.unix_seconds(
                truncate_to_utc_hour(F.timestamp_seconds(epoch_seconds))
            ),
            "bigint",
            [7199, -1],
        )
    assert hours == {7199: 3600, -1: -3600}
