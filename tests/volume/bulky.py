"""Synthetic rows with one large, incompressible value, so every shuffle of it is visible in the metrics."""

import random

from chartlake.identity.canonical import PatientLayout, PatientTable
from tests.support import frame

ROWS, VALUE_BYTES = 40, 25_000
TOTAL_BYTES = ROWS * VALUE_BYTES


def bulk(seed):
    return random.Random(seed).randbytes(VALUE_BYTES // 2).hex()


def patients(spark, address_factory=bulk, patient_ids=range(ROWS)):
    df = frame(
        spark,
        "id string, name string, address string",
        [(f"P{n}", f"Ivo {n}", address_factory(n)) for n in patient_ids],
    )
    return [
        PatientTable(
            "pharmacy",
            df.localCheckpoint(),
            PatientLayout("id", None, "name", address="address"),
        )
    ]
