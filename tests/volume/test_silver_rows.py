"""Tests for shuffle volume when writing a SILVER entity."""

from chartlake.mapping.entities import PATIENT
from chartlake.session import materialize
from chartlake.sources.connectors import SOURCE_SYSTEM
from chartlake.zones.silver import Feed, entity_table, store_entity
from tests.support import frame, measure_shuffle_bytes
from tests.volume.bulky import TOTAL_BYTES, ROWS, patients


def test_patient_rows_are_shuffled_once_and_deduplicated(spark, lake):
    patients_df = patients(spark)[0].rows.selectExpr(
        "*", f"'pharmacy' AS {SOURCE_SYSTEM}"
    )
    input_df = materialize(
        patients_df.union(patients_df.filter("id = 'P1'")).repartition(2)
    )
    feed = Feed(PATIENT, "patients", input_df, "id", {"address": "address"})
    schema = "patient_key string, master_patient_id string, match_method string, match_score double"
    decisions_df = frame(
        spark, schema, [("pharmacy_P1", "PAT-0001", "new_master", 1.0)]
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: store_entity(lake, PATIENT, [feed], decisions_df)
        )
        < 1.5 * TOTAL_BYTES
    )
    assert entity_table(lake, PATIENT).read().count() == ROWS
