"""Tests for shuffle volume when matching an incoming batch against stored master records."""

from chartlake.identity.canonical import (
    CANONICAL_FIELDS,
    build_canonical_records,
    patient_rows,
)
from chartlake.identity.graph import with_blocking_tokens
from chartlake.identity.resolve import resolve, resolve_arrivals
from chartlake.identity.settings import BY_NATIONAL_ID
from chartlake.session import materialize
from tests.support import measure_shuffle_bytes
from tests.volume.bulky import TOTAL_BYTES, ROWS, patients


def test_columns_unused_by_matching_are_not_shuffled(spark):
    existing_df = build_canonical_records(patient_rows(patients(spark)))
    masters_df = materialize(
        resolve(existing_df, carried=CANONICAL_FIELDS)
        .founding_records()
        .drop("master_patient_id")
    )
    incoming_df = materialize(
        with_blocking_tokens(
            existing_df.selectExpr(
                "patient_key || 'b' AS patient_key", *existing_df.columns[1:]
            )
        )
    )

    def run_matching():
        decisions_df = resolve_arrivals(
            incoming_df, masters_df, ROWS, BY_NATIONAL_ID
        ).decisions()
        assert decisions_df.filter("patient_key = founder_key || 'b'").count() == ROWS

    assert measure_shuffle_bytes(spark, run_matching) < TOTAL_BYTES / 2
