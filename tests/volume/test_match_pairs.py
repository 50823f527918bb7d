"""Tests for how one skewed birth date affects the cost of matching other records. All patients are synthetic."""

from chartlake.identity import graph
from tests.support import collect_sorted_tuples


def test_tiled_join_is_used_only_for_skewed_birth_dates(spark, monkeypatch):
    records_df = spark.range(1300).selectExpr(
        "'pharmacy_' || (10000 + id) AS patient_key",
        "'pharmacy' AS source_system",
        "left(md5(string(id div 2)), 19) || (id % 2) AS full_name",
        "if(id < 1100, DATE '1990-01-01', DATE '1991-05-12') AS birth_date",
        "'' AS cin",
        "'Emora' AS birth_city",
    )
    tiled_inputs, original_join = [], graph.tiled_join
    monkeypatch.setattr(
        graph,
        "tiled_join",
        lambda left, right, on: tiled_inputs.append(right)
        or original_join(left, right, on),
    )
    expected_pairs = [
        (f"pharmacy_{n}", f"pharmacy_{n + 1}", "probabilistic", 0.875)
        for n in range(10_000, 11_300, 2)
    ]
    assert (
        collect_sorted_tuples(graph.MatchGraph.of(records_df).pairs()) == expected_pairs
    )
    assert [df.select("later").distinct().count() for df in tiled_inputs] == [1100]
