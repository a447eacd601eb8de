"""Courier tariffs: pay is a share of the delivered order value, tiered by mean monthly rating."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple


class Tier(NamedTuple):
    """A pay tier for ratings from ``rate_from`` (inclusive; ``None`` if lowest) to the next tier."""

    rate_from: Decimal | None
    share: Decimal
    minimum: Decimal


@dataclass(frozen=True)
class Tariff:
    """Tiers in ascending order, the company's share of order value and the courier's share of tips."""

    tiers: tuple[Tier, ...]
    fee_share: Decimal = Decimal("0.25")
    tip_share: Decimal = Decimal("0.95")

    def __post_init__(self) -> None:
        if not self.tiers or self.tiers[0].rate_from is not None:
            raise ValueError("a tariff starts with a tier that has no lower bound")
        bounds = [tier.rate_from for tier in self.tiers[1:]]
        if None in bounds or bounds != sorted(set(bounds)):
            raise ValueError("the lower bounds of a tariff's tiers must rise")

    def tier(self, rate_sum: str = "rate_sum", rated_count: str = "rated_count") -> str:
        """Return the 1-based tier for a mean rating, or null if there are no ratings.

        Compares the sum with bound * count to avoid rounding, so a mean of 4.896 stays below 4.9.
        """
        tier_increments = "".join(
            f" + CAST({rate_sum} >= {tier.rate_from:f} * {rated_count} AS int)"
            for tier in self.tiers[1:]
        )
        return f"IF({rated_count} > 0, 1{tier_increments}, NULL)"

    def rate_from(self, tier: str) -> str:
        return self._of_tier(tier, "rate_from")

    def share(self, tier: str) -> str:
        return self._of_tier(tier, "share")

    def minimum(self, tier: str) -> str:
        return self._of_tier(tier, "minimum")

    def pay(self, tier: str, order_value: str) -> str:
        """Return the greater of the tier's share of ``order_value`` and its minimum, unrounded."""
        return f"greatest({self.share(tier)} * {order_value}, {self.minimum(tier)})"

    def reward(self, pay: str, tips: str) -> str:
        """Return the unrounded payout: pay plus the courier's share of tips."""
        return f"({pay} + {self.tip_share:f} * {tips})"

    def fee(self, order_value: str) -> str:
        return f"({self.fee_share:f} * {order_value})"

    def _of_tier(self, tier: str, field_name: str) -> str:
        values = (getattr(tier_config, field_name) for tier_config in self.tiers)
        cases = " ".join(
            f"WHEN {tier_number} THEN {'NULL' if value is None else format(value, 'f')}"
            for tier_number, value in enumerate(values, 1)
        )
        return f"CASE {tier} {cases} END"


# The current tariff. Each tier lists its minimum mean rating, share of order value and minimum pay.
STANDARD_TARIFF = Tariff(
    (
        Tier(None, Decimal("0.05"), Decimal("100.00")),
        Tier(Decimal("4.0"), Decimal("0.07"), Decimal("150.00")),
        Tier(Decimal("4.5"), Decimal("0.08"), Decimal("175.00")),
        Tier(Decimal("4.9"), Decimal("0.10"), Decimal("200.00")),
    )
)
