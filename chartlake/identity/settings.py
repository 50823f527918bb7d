"""Configuration for record matching."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchSettings:
    """Matching parameters. Two records match when their weighted score reaches ``threshold``.

    ``identifier`` is the canonical field that identifies a person: ``cin`` (the national ID number)
    or ``phone``. ``prefix_length`` is the number of characters in the normalized name prefix.
    """

    threshold: float = 0.80
    name_weight: float = 0.5
    birth_weight: float = 0.3
    identifier_weight: float = 0.1
    city_weight: float = 0.1
    prefix_length: int = 4
    identifier: str = "cin"

    def __post_init__(self) -> None:
        weights = (
            self.name_weight,
            self.birth_weight,
            self.identifier_weight,
            self.city_weight,
        )
        if not 0 < self.threshold <= 1 or not all(
            0 <= weight <= 1 for weight in weights
        ):
            raise ValueError(
                "the threshold must be above 0, and it and the weights must lie between 0 and 1"
            )
        if self.prefix_length < 1:
            raise ValueError("the prefix length must be at least 1")
        if self.identifier not in ("cin", "phone"):
            raise ValueError("the identifier must be 'cin' or 'phone'")


BY_NATIONAL_ID = MatchSettings()
BY_PHONE = MatchSettings(identifier="phone", identifier_weight=0.2, city_weight=0.0)

_BY_IDENTIFIER = {preset.identifier: preset for preset in (BY_NATIONAL_ID, BY_PHONE)}


def load_settings(
    path: str | Path | None, defaults: MatchSettings = BY_NATIONAL_ID
) -> MatchSettings:
    """Load settings from a JSON or YAML file, using defaults for omitted keys.

    If the file is missing or invalid, log a warning and return ``defaults`` so the nightly run doesn't fail.
    """
    if path is None:
        return defaults
    try:
        return _settings_from_dict(_parse_settings_file(Path(path)), defaults)
    except (
        OSError,
        ImportError,
        KeyError,
        ValueError,
        TypeError,
        AttributeError,
        OverflowError,
    ) as error:
        log.warning(
            "match settings in %s are unusable, using the defaults: %s", path, error
        )
        return defaults


def _parse_settings_file(path: Path) -> Any:
    text = path.read_text(encoding="utf-8")
    if path.suffix not in (".yaml", ".yml"):
        return json.loads(text)
    import yaml

    try:
        return yaml.safe_load(text) or {}
    except yaml.YAMLError as error:
        raise ValueError(str(error)) from error


def _settings_from_dict(
    config: Mapping[str, Any], defaults: MatchSettings
) -> MatchSettings:
    if config.get("identifier", defaults.identifier) != defaults.identifier:
        defaults = _BY_IDENTIFIER[config["identifier"]]
    weights = config.get("weights", {})
    return MatchSettings(
        threshold=float(config.get("threshold", defaults.threshold)),
        name_weight=float(weights.get("name", defaults.name_weight)),
        birth_weight=float(weights.get("birth_date", defaults.birth_weight)),
        identifier_weight=float(
            weights.get(defaults.identifier, defaults.identifier_weight)
        ),
        city_weight=float(weights.get("birth_city", defaults.city_weight)),
        prefix_length=int(
            config.get("blocking", {}).get("name_prefix_len", defaults.prefix_length)
        ),
        identifier=defaults.identifier,
    )
