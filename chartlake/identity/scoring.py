"""Weighted match scoring and the blocking rules derived from it.

Scores are represented as integer *points* (thousandths) and computed with integer arithmetic, so a pair
exactly at the threshold is never dropped because of floating-point error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.rates import divide_half_up
from chartlake.identity.settings import MatchSettings

FULL_POINTS = 1000
_UNITS_PER_POINT = 1000


def units(weight: float) -> int:
    """Convert a weight to integer units (millionths)."""
    return round(weight * FULL_POINTS * _UNITS_PER_POINT)


def threshold_points(settings: MatchSettings) -> int:
    """Return the minimum number of points required for a match."""
    return math.ceil(Fraction(units(settings.threshold), _UNITS_PER_POINT))


def min_units_for_points(target_points: int) -> int:
    """Return the lowest score, in units, that rounds up to ``target_points``."""
    return target_points * _UNITS_PER_POINT - _UNITS_PER_POINT // 2


def points(
    common_length: Column, total_length: Column, bonus: Column, settings: MatchSettings
) -> Column:
    """Compute the score in points, rounded half up: weighted name similarity plus ``bonus`` units for other fields."""
    denominator = F.greatest(total_length, F.lit(1)).cast("long")
    numerator = F.when(total_length == 0, 1).otherwise(common_length * 2).cast("long")
    return divide_half_up(
        numerator * units(settings.name_weight) + denominator * bonus,
        denominator * _UNITS_PER_POINT,
    )


@dataclass(frozen=True)
class Agreement:
    """Fields on which two records agree, their score contribution, and the minimum name similarity for a match."""

    fields: tuple[str, ...]
    bonus: int
    minimum: float
    equal_name_points: int


def find_sufficient_agreements(settings: MatchSettings) -> list[Agreement]:
    """Return every combination of agreeing fields that lets a non-exact pair reach the threshold.

    Only these blocks need to be searched. The default weights yield two: birth date alone, which requires
    near-identical names, and birth date plus city, which requires a name similarity of 0.799.
    """
    weights = {
        "birth_date": units(settings.birth_weight),
        "identifier": units(settings.identifier_weight),
        "city": units(settings.city_weight),
    }
    weighted_fields = [field for field, weight in weights.items() if weight]
    threshold_units = min_units_for_points(threshold_points(settings))
    name_weight = units(settings.name_weight)

    agreements = []
    for fields in (
        subset
        for size in range(len(weighted_fields) + 1)
        for subset in combinations(weighted_fields, size)
    ):
        bonus = sum(weights[field] for field in fields)
        if bonus + name_weight >= threshold_units and not {
            "birth_date",
            "identifier",
        } <= set(fields):
            min_similarity = (
                (threshold_units - bonus) / name_weight
                if threshold_units > bonus
                else 0.0
            )
            equal_name_points = (
                bonus + name_weight + _UNITS_PER_POINT // 2
            ) // _UNITS_PER_POINT
            agreements.append(
                Agreement(fields, bonus, min_similarity, equal_name_points)
            )
    return agreements
