"""Tests for name search shuffle volume. All names are synthetic."""

from chartlake.identity.name_search import suggest_matches_by_name
from tests.support import measure_shuffle_bytes, collect_sorted_tuples
from tests.volume.bulky import TOTAL_BYTES, patients


def test_non_candidate_names_are_not_shuffled_per_blocking_key(spark):
    with_birth_date_df = patients(spark)[0].rows.selectExpr(
        "id AS patient_key", "address AS full_name", "now() AS birth_date"
    )
    records_df = with_birth_date_df.union(
        with_birth_date_df.filter("patient_key = 'P1'").selectExpr(
            "'undated'", "full_name || 'x'", "NULL"
        )
    )

    def run_search():
        assert collect_sorted_tuples(
            suggest_matches_by_name(records_df).drop("name_similarity")
        ) == [("undated", "P1")]

    assert measure_shuffle_bytes(spark, run_search) < 6 * TOTAL_BYTES
