"""Tests for the key filter that limits care line shuffle volume during an index load."""

from chartlake.operators import key_filter
from chartlake.operators.key_filter import KeyFilter
from tests.support import assert_same_rows
from tests.volume.bulky import patients


def test_saturated_key_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 2)
    df = spark.range(1000).selectExpr("nullif(id % 900, 7) AS key")
    duplicate_filter = KeyFilter.of_repeats(df, ["key"])
    assert (
        duplicate_filter.words.count() == 2
        and 200 < duplicate_filter.passing(df).count() < 1000
    )
    assert_same_rows(
        duplicate_filter.apply_to_passing(
            df, lambda candidates_df: candidates_df.distinct()
        ),
        df.distinct(),
    )
