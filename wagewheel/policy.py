"""Business rule configuration for warehouse loads and settlement."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from wagewheel.functions.tariffs import STANDARD_TARIFF, Tariff, Tier


@dataclass(frozen=True)
class Policy:
    """Tariff and validation settings.

    ``feed_start`` is the initial watermark for an empty staging table. The year range is inclusive.
    """

    tariff: Tariff = STANDARD_TARIFF
    first_year: int = 2022
    last_year: int = 2499
    name_limit: int = 50
    feed_start: datetime = datetime(2022, 6, 1)

    @classmethod
    def from_json(cls, json_text: str) -> Policy:
        """Build a policy from JSON overrides of the defaults. A tier is [rating, share, minimum]."""
        settings = json.loads(json_text, parse_float=Decimal)
        if tariff_settings := settings.get("tariff"):
            tiers = tuple(
                Tier(*tier)
                for tier in tariff_settings.pop("tiers", STANDARD_TARIFF.tiers)
            )
            settings["tariff"] = Tariff(tiers, **tariff_settings)
        if feed_start := settings.get("feed_start"):
            settings["feed_start"] = datetime.fromisoformat(feed_start)
        return cls(**settings)

    def bad_year(self, year_expr: str) -> str:
        return f"{year_expr} NOT BETWEEN {self.first_year} AND {self.last_year}"

    def long_name(self, name_expr: str) -> str:
        return f"length({name_expr}) > {self.name_limit}"


DEFAULT_POLICY = Policy()
