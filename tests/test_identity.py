"""Identity resolution. All personal data in these tests is synthetic."""

import json
import random
from dataclasses import replace
from datetime import date
from itertools import combinations

import pytest

from chartlake.identity.canonical import (
    CANONICAL_SCHEMA,
    PatientLayout,
    PatientTable,
    build_canonical_records,
    patient_rows,
)
from chartlake.identity.graph import MatchGraph
from chartlake.identity.jobs import canonical_patients, match_pairs, similar_name_search
from chartlake.identity.name_search import suggest_matches_by_name
from chartlake.identity.resolve import resolve, resolve_by_cluster, resolve_graph
from chartlake.identity.scoring import find_sufficient_agreements
from chartlake.identity.settings import (
    BY_NATIONAL_ID,
    BY_PHONE,
    MatchSettings,
    load_settings,
)
from chartlake.sources.lake import QUARANTINE
from tests import brute_force
from tests.support import (
    LARGE_DATA_SETTINGS,
    executed_plan,
    frame,
    settings,
    collect_sorted_tuples,
)


def person(local_id, name, birth=None, cin="", town="", phone="", system="pharmacy"):
    key_fields = {
        "patient_key": f"{system}_{local_id}",
        "source_system": system,
        "source_patient_id": local_id,
    }
    birth = date(birth, 5, 12) if birth else None
    return key_fields | {
        "full_name": name,
        "birth_date": birth,
        "cin": cin,
        "birth_city": town,
        "phone": phone,
    }


def collect_decisions(decisions_df):
    return {
        row.patient_key: (row.master_patient_id, row.match_method, row.match_score)
        for row in decisions_df.collect()
    }


def test_resolve_assigns_expected_master_id_method_and_score(spark):
    cases = [
        (
            person("01", "Ivo Velomar", 1990, "101024045", "Emora"),
            "PAT-0001",
            "new_master",
            1.0,
        ),
        (person("02", "IVO  VÉLOMAR", 1990, "101024045"), "PAT-0001", "exact", 1.0),
        (
            person("03", "Velomar Ivo", 1990, "101024045", "Tiska"),
            "PAT-0001",
            "exact",
            1.0,
        ),
        (
            person("04", "Ivo Velomar", 1990, "102077713"),
            "PAT-0001",
            "probabilistic",
            0.8,
        ),
        (
            person("05", "Ivo Velomar", 1990, "", "émora"),
            "PAT-0001",
            "probabilistic",
            0.9,
        ),
        (
            person("06", "Ivo Velonar", 1990, "", "Emora"),
            "PAT-0001",
            "probabilistic",
            0.855,
        ),
        (person("07", "Ivo Velonar", 1990), "PAT-0002", "new_master", 1.0),
        (
            person("08", "Ivo Velomar", 1985, "101024045", "Emora"),
            "PAT-0003",
            "new_master",
            1.0,
        ),
        (person("09", "Ana Odil"), "PAT-0004", "new_master", 1.0),
        (person("10", "ana o'dil"), "PAT-0004", "exact", 1.0),
        (person("11", "?"), "PAT-0005", "new_master", 1.0),
        (person("12", "?"), "PAT-0006", "new_master", 1.0),
        (
            person("00", "Ivo Velomar", 1985, system="clinic"),
            "PAT-0003",
            "probabilistic",
            0.8,
        ),
    ]
    records_df = frame(
        spark, CANONICAL_SCHEMA, [record for record, *_ in reversed(cases)]
    )
    assert collect_decisions(resolve(records_df).decisions()) == {
        record["patient_key"]: tuple(expected) for record, *expected in cases
    }


def test_exact_duplicate_inherits_master_id_only_when_resolving_by_cluster(spark):
    patients = [
        person("1", "Ivo Velomar", 1990, town="Emora"),
        person("2", "Ivo Velonar", 1990, town="Emora"),
    ]
    records_df = frame(
        spark, CANONICAL_SCHEMA, [*patients, person("3", "Ivo Velonar", 1990)]
    )
    assert collect_decisions(resolve(records_df).decisions())["pharmacy_3"] == (
        "PAT-0002",
        "new_master",
        1.0,
    )
    assert collect_decisions(resolve_by_cluster(records_df))["pharmacy_3"] == (
        "PAT-0001",
        "exact",
        1.0,
    )


@pytest.mark.parametrize(
    "rule",
    [
        MatchSettings(threshold=0.45, prefix_length=2),
        MatchSettings(
            threshold=0.75,
            name_weight=0.4,
            birth_weight=0.05,
            identifier_weight=0.35,
            city_weight=0.2,
        ),
        MatchSettings(
            threshold=0.6, name_weight=0.0, birth_weight=0.5, identifier_weight=0.4
        ),
        MatchSettings(threshold=1.0),
    ],
    ids=["name alone can match", "identifier first", "name ignored", "exact only"],
)
def test_custom_settings_match_brute_force(spark, odd_expected, rule):
    records = brute_force.sort_by_ingest_order(odd_expected["canonical_patients"])[::2]
    graph = MatchGraph.of(frame(spark, CANONICAL_SCHEMA, records), rule)
    assert collect_decisions(
        resolve_graph(graph).decisions()
    ) == brute_force.resolve_sequentially(records, rule)
    comparisons = (
        (a, b, brute_force.match_records(a, b, rule))
        for a, b in combinations(records, 2)
    )
    expected_pairs = sorted(
        (a["patient_key"], b["patient_key"], *match)
        for a, b, match in comparisons
        if match
    )
    assert collect_sorted_tuples(graph.pairs()) == expected_pairs


@pytest.mark.parametrize(
    "island_items", [2000, 3000], ids=["in passes", "in one sweep"]
)
def test_resolution_with_skewed_birth_dates_matches_brute_force(spark, island_items):
    rng = random.Random(8)

    def random_name():
        return "".join(rng.choices(["ve", "lo", "ma", "ti", "ska"], k=4)) + rng.choice(
            [" ana", " ivo"]
        )

    records = [
        person(
            f"{i:04}",
            random_name(),
            rng.choice([1990] * 9 + [1991]),
            rng.choice([""] * 9 + ["555555"]),
            "Emora",
        )
        for i in range(3000)
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        graph = MatchGraph.of(frame(spark, CANONICAL_SCHEMA, records).repartition(4))
        actual = collect_decisions(
            resolve_graph(replace(graph, island_items=island_items)).decisions()
        )
    assert actual == brute_force.resolve_sequentially(records, BY_NATIONAL_ID)


def test_resolves_20k_placeholder_names_without_materializing_pairs(spark):
    placeholders_df = spark.range(20_000).selectExpr(
        "'pharmacy_' || (100000 + id) AS patient_key",
        "'pharmacy' AS source_system",
        "'unknown walk-in patient ' || (100000 + id) AS full_name",
        "DATE '1990-01-01' AS birth_date",
        "'' AS cin",
        "'Emora' AS birth_city",
    )
    graph = MatchGraph.of(placeholders_df)
    method_counts_df = (
        resolve_graph(graph)
        .decisions()
        .groupBy("master_patient_id", "match_method")
        .count()
    )
    assert collect_sorted_tuples(method_counts_df) == [
        ("PAT-0001", "new_master", 1),
        ("PAT-0001", "probabilistic", 19_999),
    ]
    assert collect_sorted_tuples(
        graph.components().select("component_size").distinct()
    ) == [(20_000,)]


def test_very_long_names_match_despite_one_edit(spark):
    long_name = "".join(random.Random(4).choices("abcdefgh", k=600))
    records_df = frame(
        spark,
        CANONICAL_SCHEMA,
        [person("1", long_name, 1990), person("2", long_name + "x", 1990)],
    )
    assert collect_sorted_tuples(MatchGraph.of(records_df).pairs()) == [
        ("pharmacy_1", "pharmacy_2", "probabilistic", 0.8)
    ]


def test_match_pairs_does_not_broadcast_records(spark, odd_dir):
    assert "Broadcast" not in executed_plan(match_pairs(spark, odd_dir))


def test_empty_input_returns_no_decisions(spark):
    assert resolve(frame(spark, CANONICAL_SCHEMA, [])).decisions().count() == 0


def test_blocking_uses_only_keys_that_can_reach_threshold():
    def get_block_thresholds(rule):
        return {
            agreement.fields: agreement.minimum
            for agreement in find_sufficient_agreements(rule)
        }

    assert get_block_thresholds(BY_NATIONAL_ID) == {
        ("birth_date",): 0.999,
        ("birth_date", "city"): 0.799,
    }
    assert get_block_thresholds(BY_PHONE) == {("birth_date",): 0.999}


def test_settings_files_override_only_specified_keys(tmp_path):
    (tmp_path / "rule.json").write_text(
        json.dumps({"threshold": 0.7, "weights": {"cin": 0.2}})
    )
    (tmp_path / "rule.yaml").write_text("blocking:\n  name_prefix_len: 3\n")
    assert load_settings(tmp_path / "rule.json") == MatchSettings(
        threshold=0.7, identifier_weight=0.2
    )
    (tmp_path / "phone.json").write_text(json.dumps({"identifier": "phone"}))
    assert load_settings(tmp_path / "phone.json") == BY_PHONE
    pytest.importorskip("yaml")
    assert load_settings(tmp_path / "rule.yaml") == MatchSettings(prefix_length=3)


@pytest.mark.parametrize(
    "text",
    [
        None,
        "{",
        "[1]",
        '{"threshold": "high"}',
        '{"threshold": 7}',
        '{"weights": 1}',
        '{"identifier": "shoe"}',
    ],
)
@pytest.mark.parametrize("name", ["rule.json", "rule.yaml"])
def test_missing_or_invalid_settings_fall_back_to_defaults(tmp_path, name, text):
    if text is not None:
        (tmp_path / name).write_text(text)
    assert load_settings(tmp_path / name, BY_PHONE) == BY_PHONE


def test_new_source_system_requires_only_a_layout(spark):
    rows = [
        (1, "Ana Maria Odil", "x", "y"),
        (2, " ", "Ivo", "Velomar"),
        (3, "Solo", None, None),
    ]
    layout = PatientLayout(
        local_id="no",
        line_no=None,
        full_name="whole",
        given_name="given",
        family_name="family",
    )
    source_df = frame(spark, "no int, whole string, given string, family string", rows)
    patients_df = patient_rows([PatientTable("lab", source_df, layout)])
    assert collect_sorted_tuples(
        build_canonical_records(patients_df).select(
            "patient_key", "first_name", "last_name", "full_name"
        )
    ) == [
        ("lab_1", "Ana", "Maria Odil", "Ana Maria Odil"),
        ("lab_2", "Ivo", "Velomar", "Ivo Velomar"),
        ("lab_3", "Solo", "", "Solo"),
    ]


def test_rows_without_an_id_are_quarantined(spark, odd_dir, odd_expected, lake):
    canonical_patients(spark, odd_dir, lake)
    missing_id_rows = [
        row
        for row in odd_expected["standardized_patients"]
        if not row["source_patient_id"]
    ]
    quarantined_df = (
        lake.table(QUARANTINE, "patients_without_id")
        .read()
        .select("source_system", "line_no")
    )
    assert collect_sorted_tuples(quarantined_df) == sorted(
        (row["source_system"], row["line_no"]) for row in missing_id_rows
    )


def test_name_search_handles_edge_case_names(spark):
    patients_with_dob = [
        person("1", "Anna Velomar", 1990),
        person("2", "Иванна Кирова", 1990),
        person("3", "X", 1990),
    ]
    names_without_dob = [
        "ANNA VELOMAR",
        "Anna Vélonar",
        "Иванна Кирава",
        "x",
        "Anna Tiska",
        "",
        "Ivo Odil",
        "Ivo Odil",
    ]
    records_df = frame(
        spark,
        CANONICAL_SCHEMA,
        patients_with_dob
        + [person(f"u{i}", name) for i, name in enumerate(names_without_dob)],
    )
    assert collect_sorted_tuples(suggest_matches_by_name(records_df, minimum=0.8)) == [
        ("pharmacy_u0", "pharmacy_1", 1.0),
        ("pharmacy_u1", "pharmacy_1", 20 / 24),
        ("pharmacy_u2", "pharmacy_2", 24 / 26),
        ("pharmacy_u3", "pharmacy_3", 1.0),
    ]


def test_name_search_does_not_truncate_very_long_names(spark):
    long_name = "".join(random.Random(6).choices("abcdefgh", k=60_000))
    patients = [
        person("1", long_name, 1990),
        person("2", long_name[:50_000] + "x" * 1000 + long_name[50_000:]),
    ]
    matches_df = suggest_matches_by_name(frame(spark, CANONICAL_SCHEMA, patients))
    assert collect_sorted_tuples(matches_df) == [
        ("pharmacy_2", "pharmacy_1", 120_000 / 121_000)
    ]


def test_name_search_tolerates_typo_regardless_of_position_and_name_length(spark):
    rng, patients = random.Random(3), []
    for i, length in enumerate([16, 24, 63, 64, 65, 130, 300, 1000] * 10):
        name = "".join(rng.choices("abcdefgh", k=length))
        position = rng.randrange(length)
        misspelled_name = (
            name[:position] + rng.choice(["", "x", "xx"]) + name[position + 1 :]
        )
        patients += [person(f"d{i}", name, 1990), person(f"u{i}", misspelled_name)]
    matches_df = suggest_matches_by_name(frame(spark, CANONICAL_SCHEMA, patients))
    assert {row[:2] for row in matches_df.collect()} == {
        (f"pharmacy_u{n}", f"pharmacy_d{n}") for n in range(80)
    }


def test_name_search_has_high_recall_of_best_candidates(
    spark, sample_dir, sample_expected
):
    records = {
        row["patient_key"]: row
        for row in sample_expected["canonical_patients"]
        if row["full_name"]
    }
    names = {key: row["full_name"].lower() for key, row in records.items()}
    chars_by_candidate = {
        names[key]: set(names[key]) for key, row in records.items() if row["birth_date"]
    }

    def compute_best_similarity(name):
        chars = set(name)
        candidates = (
            other
            for other, other_chars in chars_by_candidate.items()
            if len(chars ^ other_chars) <= 0.15 * len(name + other)
        )
        return max(
            (brute_force.similarity(name, other) for other in candidates), default=0
        )

    best_scores = {
        key: compute_best_similarity(names[key])
        for key, row in records.items()
        if not row["birth_date"]
    }
    matches = similar_name_search(spark, sample_dir).collect()
    assert len({row.patient_key for row in matches}) == len(matches)
    for key, candidate_key, score in matches:
        assert records[candidate_key]["birth_date"]
        assert (
            0.85
            <= score
            == float(brute_force.similarity(names[key], names[candidate_key]))
        )
    near_best_count = sum(score >= best_scores[key] - 0.05 for key, _, score in matches)
    assert near_best_count >= 0.95 * sum(
        float(score) >= 0.85 for score in best_scores.values()
    )
