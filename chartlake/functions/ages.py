"""Age calculation and the age bands used in the hospital activity report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.text import as_column

DAYS_PER_YEAR = 365.25
UNKNOWN_BAND = "unknown"

# Official age bands as (min age, max age, label). Bounds are in years and inclusive.
AGE_BANDS = (
    (0.0, 0.0767, "0-28 j"),
    (0.0795, 0.1616, "29-59 j"),
    (0.1667, 0.9167, "2-11 m"),
    (1.0, 4.0, "1-4 ans"),
    (5.0, 14.0, "5-14 ans"),
    (15.0, 24.0, "15-24 ans"),
    (25.0, 59.0, "25-59 ans"),
    (60.0, 120.0, "60 ans et plus"),
)

# Age group at admission -> inclusive upper bound in days, in ascending order.
ADMISSION_AGE_GROUPS = {
    "age_0_28j": 28,
    "age_29_59j": 59,
    "age_2_11m": 335,
    "age_1_4a": 1460,
    "age_5_14a": 5110,
    "age_15_24a": 8765,
    "age_25_59a": 21548,
    "age_60plus": 2**31 - 1,
}


def age_in_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in fractional years on the ``as_of`` date."""
    return F.datediff(F.lit(as_of), birth_date) / DAYS_PER_YEAR


def age_band(age: Column | str, close_gaps: bool = False) -> Column:
    """Return the label of the band containing ``age``, or 'unknown' if there is none.

    The official bands have gaps (e.g. at 4.5 years). With ``close_gaps``, each band extends to
    the start of the next one.
    """
    age = as_column(age)
    max_age = AGE_BANDS[-1][1]
    labels = [
        F.when(age.between(low, max_age if close_gaps else high), label)
        for low, high, label in AGE_BANDS
    ]
    return F.coalesce(*reversed(labels), F.lit(UNKNOWN_BAND))


def admission_age_group(
    admission_date: Column | str, birth_date: Column | str
) -> Column:
    """Return the age group at admission, or null if either date is null."""
    age_days = F.datediff(admission_date, birth_date)
    return F.coalesce(
        *(
            F.when(age_days <= max_days, group)
            for group, max_days in ADMISSION_AGE_GROUPS.items()
        )
    )
