"""Tests for shuffle volume when building GOLD events from stored entities."""

from datetime import date

from chartlake.mapping.entities import ENCOUNTER, PATIENT
from chartlake.session import materialize
from chartlake.zones import gold
from chartlake.zones.silver import entity_schema
from tests.support import frame, measure_shuffle_bytes, collect_sorted_tuples
from tests.volume.bulky import TOTAL_BYTES, ROWS, bulk


def test_only_skewed_patient_keys_are_shuffled_more_than_once(spark, monkeypatch):
    monkeypatch.setattr(gold, "BUSY_ENCOUNTERS", 3, raising=False)
    names = {f"u{n}": bulk(n) for n in range(ROWS)} | {"busy": "Made Up"}
    visits = [(f"u{n}", f"e{n}") for n in range(3 * ROWS)] + [
        ("busy", f"b{n}") for n in range(9)
    ]
    patients_df = frame(
        spark,
        entity_schema(PATIENT),
        [{"patient_uuid": key, "name": name} for key, name in names.items()],
    )
    encounters_df = frame(spark, entity_schema(ENCOUNTER), visits + visits[:1])
    entities = {
        PATIENT: materialize(patients_df.repartition(2)),
        ENCOUNTER: materialize(encounters_df.repartition(2)),
    }
    events = []

    def collect_events():
        events.extend(
            collect_sorted_tuples(
                gold.build_events(entities, date(2024, 1, 1)).select(
                    "encounter_id", "name"
                )
            )
        )

    assert measure_shuffle_bytes(spark, collect_events) < 1.5 * TOTAL_BYTES
    assert events == sorted(
        (encounter_id, names.get(patient_uuid)) for patient_uuid, encounter_id in visits
    )
