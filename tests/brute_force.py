"""Brute-force reference implementations used to verify the distributed matching logic."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import cache

from chartlake.identity.keys import INGEST_ORDER
from chartlake.identity.settings import MatchSettings


@cache
def common_length(left: str, right: str) -> int:
    prev_row = [0] * (len(right) + 1)
    for left_char in left:
        row = [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[-1])
            )
        prev_row = row
    return prev_row[-1]


def similarity(left: str, right: str) -> Fraction:
    return (
        Fraction(2 * common_length(left, right), len(left + right))
        if left or right
        else Fraction(1)
    )


@cache
def fold(text: str) -> str:
    return re.sub(
        "[^a-z0-9]",
        "",
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().lower(),
    )


def match_records(
    a: Mapping, b: Mapping, settings: MatchSettings
) -> tuple[str, float] | None:
    """Return the match method and score for two canonical records, or None if they do not match."""
    keys = [
        (record["birth_date"], record[settings.identifier], fold(record["full_name"]))
        for record in (a, b)
    ]
    same_birth, same_identifier, _ = (
        bool(left) and left == right for left, right in zip(*keys)
    )
    if not all(map(any, keys)):
        return None
    if keys[0] == keys[1] or (same_birth and same_identifier):
        return "exact", 1.0
    same_city = bool(a["birth_city"] and b["birth_city"]) and fold(
        a["birth_city"]
    ) == fold(b["birth_city"])
    field_scores = (
        similarity(a["full_name"].lower(), b["full_name"].lower()),
        same_birth,
        same_identifier,
        same_city,
    )
    weights = (
        settings.name_weight,
        settings.birth_weight,
        settings.identifier_weight,
        settings.city_weight,
    )
    exact_score = sum(
        Fraction(str(weight)) * value for weight, value in zip(weights, field_scores)
    )
    score = math.floor(exact_score * 1000 + Fraction(1, 2)) / 1000
    return ("probabilistic", score) if score >= settings.threshold else None


def sort_by_ingest_order(records: Sequence[Mapping]) -> list[Mapping]:
    return sorted(
        records,
        key=lambda row: (
            INGEST_ORDER.index(row["source_system"]),
            row["source_patient_id"],
        ),
    )


def resolve_sequentially(
    records: Sequence[Mapping], settings: MatchSettings
) -> dict[str, tuple[str, str, float]]:
    """Map each patient key to (master ID, method, score) by comparing each record with all earlier masters."""
    masters, decisions = [], {}
    for record in sort_by_ingest_order(records):
        candidates = []
        for master_number, master in enumerate(masters, start=1):
            if match := match_records(record, master, settings):
                prefixes = {
                    fold(row["full_name"])[: settings.prefix_length]
                    for row in (record, master)
                }
                candidates.append(
                    (
                        match[0],
                        -match[1],
                        match[0] != "exact" and len(prefixes),
                        master_number,
                    )
                )
        if not candidates:
            masters.append(record)
        method, negated_score, _, master_number = min(
            candidates, default=("new_master", -1.0, 0, len(masters))
        )
        decisions[record["patient_key"]] = (
            f"PAT-{master_number:04}",
            method,
            -negated_score,
        )
    return decisions
